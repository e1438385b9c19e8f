"""Groups of near-duplicate documents by a chosen-path similarity join.

A document is the set of its five-word shingles; two are linked when their Jaccard
similarity is at least 0.75. Documents with equal sets count as one throughout.

The join grows several independent trees. Below each node a document follows the
branches named by its minwise tokens, so similar documents meet in a node with high
probability and unrelated ones part. A small node is compared exhaustively on short
sketches. A node too large for that is compared in pieces that share some documents,
which joins up the copies of one text in linear time. If many documents are then left
outside the node's largest group, the node branches again, as long as that at least halves
the pairs to compare. In the end every piece is compared with all documents outside the
largest group, in blocks, so no pair that shares a last node is left out.

From a node come clusters: documents connected by pairs whose sketches allow the
similarity. Within a cluster every pair is compared on the full sets, except pairs that
links have already joined, and the links found give the groups. The first tree goes ahead
of the others, which compare only documents of different groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachflow.llm.components import connected_components
from reachflow.llm.hashing import BLANK_SEPARATED, hash_shingles, hash_words, mix
from reachflow.llm.tables import KeyFilter, broadcast, list_column, map_texts, materialize

SHINGLE = 5
TREES = 4
BRANCHES = 2
#: Documents compared exhaustively in one node, or in one piece of a larger node, and
#: documents outside its largest group that a piece is compared with at a time.
NODE_SIZE = 256
#: Documents that all pieces of a node share while its groups are not known.
SHARED = 24
#: Places of a sketch, one byte each.
SKETCH = 512
#: How far a sketch's similarity may lie below the threshold: four standard errors.
SLACK = 0.077

_TOKENS = TREES * BRANCHES
_ODD = np.random.default_rng(5).integers(0, 1 << 31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, with the bounds of each text's part."""
    hashes, bounds = hash_shingles(*hash_words(texts, BLANK_SEPARATED), SHINGLE)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document: the size and a 128-bit hash of its set, minwise tokens and a sketch
    (both null for an empty set)."""

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        sets, bounds = _shingle_sets(texts)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        least = np.empty((len(full), SKETCH), np.uint32)
        key = np.zeros((2, len(texts)), np.int64)
        if len(full):
            starts = bounds[:-1][full]
            short = (sets >> np.uint64(32)).astype(np.uint32)
            for k, odd in enumerate(_ODD):
                least[:, k] = np.minimum.reduceat(short * odd, starts)
            key[0, full] = np.add.reduceat(mix(sets), starts).view(np.int64)
            key[1, full] = np.add.reduceat(mix(~sets), starts).view(np.int64)
        place = np.full(len(texts), -1)
        place[full] = np.arange(len(full))
        # the high bits of a minimum are mostly zero, so all of them are mixed into one byte
        sketches = (mix(least.astype(np.uint64)) & np.uint64(0xFF)).astype(np.uint8)
        tokens = least[:, :_TOKENS].astype(np.int64)
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(sizes, pa.int64()),
            "key_a": pa.array(key[0], mask=sizes == 0),
            "key_b": pa.array(key[1], mask=sizes == 0),
            "tokens": pa.array([tokens[p] if p >= 0 else None for p in place], pa.list_(pa.int64())),
            "sketch": pa.array([sketches[p].tobytes() if p >= 0 else None for p in place], pa.binary()),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, key_a long, key_b long, tokens array<long>, sketch binary"
    return map_texts(docs.select("doc_id", "text"), work, schema)


def _whole() -> Column:
    """Whether a node is compared as a whole, and not only joined up before it branches."""
    return F.col("last") | (F.col("outside") <= NODE_SIZE)


def _clusters(groups: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """A number for each document of a node, the same for those connected by pairs of
    different groups whose sketches and set sizes allow a similarity of ``percent``."""
    least = (percent / 100 - SLACK) * SKETCH
    cluster = np.arange(len(groups))
    for i in range(len(groups) - 1):
        rest = slice(i + 1, None)
        larger, smaller = np.maximum(sizes[rest], sizes[i]), np.minimum(sizes[rest], sizes[i])
        apart = (cluster[rest] != cluster[i]) & (groups[rest] != groups[i])
        other = i + 1 + np.flatnonzero(apart & (smaller * 100 >= larger * percent))
        near = other[np.count_nonzero(sketches[other] == sketches[i], axis=1) >= least]
        joined = np.zeros(len(groups), bool)
        joined[cluster[near]] = True
        cluster[joined[cluster]] = cluster[i]
    return cluster


def _links_within(members: list[tuple[int, int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links that join up all similar documents (doc_id, group, shingles) of a cluster. Every
    pair is compared on its full sets unless earlier links have already joined it."""
    sizes = np.array([len(s) for _, _, s in members])
    values, shingles = np.unique(np.concatenate([s for _, _, s in members]), return_inverse=True)
    shingles = np.split(shingles, np.cumsum(sizes)[:-1])
    group = np.array([g for _, g, _ in members])
    held = np.zeros(len(values), bool)
    links = []
    for i in range(len(members) - 1):
        larger, smaller = np.maximum(sizes, sizes[i]), np.minimum(sizes, sizes[i])
        other = (group != group[i]) & (smaller * 100 >= larger * percent)
        held[shingles[i]] = True
        for j in (i + 1 + np.flatnonzero(other[i + 1 :])).tolist():
            if group[j] == group[i]:
                continue
            both = np.count_nonzero(held[shingles[j]])
            if both * 100 >= (sizes[i] + sizes[j] - both) * percent:
                links.append((members[i][0], members[j][0]))
                group[group == group[j]] = group[i]
        held[shingles[i]] = False
    return links


def _candidates(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Clusters (cluster, doc_id, grp) of documents that share a node and may be similar. A
    cluster is named by its documents, so one found in several nodes comes once."""
    pieces, blocks = (F.ceil(F.col(c) / NODE_SIZE).cast("int") for c in ("n", "outside"))
    own = F.pmod(F.xxhash64("doc_id", "node"), pieces).cast("int")
    drawn = F.pmod(F.xxhash64("node", "doc_id"), F.col("n")) < SHARED
    some = F.when(drawn, F.sequence(F.lit(0), pieces - 1)).otherwise(F.array(own))
    # each piece meets each block of the documents outside the largest group
    block = F.pmod(F.xxhash64("node", "doc_id"), blocks).cast("int")
    as_piece = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: b * pieces + own)
    as_block = F.sequence(block * pieces, block * pieces + pieces - 1)
    whole = F.when(F.col("grp") == F.col("core"), as_piece).otherwise(F.array_union(as_piece, as_block))
    every = F.when(_whole(), whole).otherwise(some)
    members = (
        nodes.select("node", "doc_id", "grp", F.explode(every).alias("piece"))
        .join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .groupBy("node", "piece")
        .agg(F.collect_list(F.struct("doc_id", "grp", "n_shingles", "sketch")).alias("members"))
        .select("members")
    )

    def run(batches):
        for batch in batches:
            lists = batch.column("members")
            bounds, rows = lists.offsets.to_numpy(), lists.values
            ids, groups = rows.field("doc_id").to_numpy(), rows.field("grp").to_numpy()
            sizes = rows.field("n_shingles").to_numpy()
            sketches = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
            names, chosen = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                cluster = _clusters(groups[lo:hi], sizes[lo:hi], sketches[lo:hi], percent)
                name = np.zeros(hi - lo, np.uint64)
                np.add.at(name, cluster, mix(ids[lo:hi].astype(np.uint64)))
                some = np.flatnonzero(np.bincount(cluster, minlength=hi - lo)[cluster] > 1)
                names.append(name[cluster[some]].view(np.int64))
                chosen.append(lo + some)
            rows = np.concatenate(chosen)
            yield pa.RecordBatch.from_pydict({
                "cluster": pa.array(np.concatenate(names)), "doc_id": pa.array(ids[rows]), "grp": pa.array(groups[rows])
            })

    return members.mapInArrow(run, "cluster long, doc_id long, grp long").distinct()


def _confirmed(clusters: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join up the documents of each cluster whose full shingle sets are
    similar enough."""
    wanted = clusters.select(F.xxhash64("doc_id").alias("key")).distinct()
    held = broadcast(docs.sparkSession, KeyFilter.of(wanted, "key"))

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        rows = np.flatnonzero(held.value.may_hold(batch.column("key").to_numpy()))
        sets, bounds = _shingle_sets([texts[r] for r in rows])
        return {"doc_id": batch.column("doc_id").take(pa.array(rows)), "shingles": list_column(sets.view(np.int64), bounds)}

    def run(batches):
        name, members = None, []
        for batch in batches:
            lists, links = batch.column("shingles"), []
            bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            rows = zip(*(batch.column(c).to_pylist() for c in ("cluster", "doc_id", "grp")), bounds[:-1], bounds[1:], strict=True)
            for cluster, doc_id, group, lo, hi in rows:
                if cluster != name:
                    links += _links_within(members, percent) if members else []
                    name, members = cluster, []
                members.append((doc_id, group, values[lo:hi]))
            yield _link_rows(links)
        if members:
            yield _link_rows(_links_within(members, percent))

    known = docs.filter("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    sets = materialize(map_texts(known, work, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "shingle-sets")
    together = clusters.join(sets, "doc_id").select("cluster", "doc_id", "grp", "shingles")
    return together.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(run, "a long, b long").distinct()


def _link_rows(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())
    })


def _joined_groups(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """The groups (doc_id, grp) after new links (a, b). A group is named by its smallest
    document. Only links between groups are followed, not those that made the groups."""
    ends = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().withColumn("grp", F.col("doc_id"))
    if groups is not None:
        if links.isEmpty():
            return groups
        ends = groups.union(ends).groupBy("doc_id").agg(F.min("grp").alias("grp"))
        links = links.join(ends.toDF("a", "grp_a"), "a").join(ends.toDF("b", "grp_b"), "b").select(
            F.col("grp_a").alias("a"), F.col("grp_b").alias("b")
        )
    named = connected_components(links).toDF("grp", "component")
    joined = ends.join(named, "grp", "left").select("doc_id", F.coalesce("component", "grp").alias("grp"))
    return materialize(joined, "groups")


def _open_nodes(nodes: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The rows (doc_id, tree, node, last) of nodes that hold several groups, with the group of
    each document, the node's size n, its largest group core, and how many are outside of it."""
    nodes = nodes.select("doc_id", "tree", "node", "last")
    if groups is None:
        nodes = nodes.withColumn("grp", F.col("doc_id"))
    else:
        nodes = nodes.join(groups, "doc_id", "left").withColumn("grp", F.coalesce("grp", "doc_id"))
    sizes = (
        nodes.groupBy("node", "grp")
        .agg(F.count("*").alias("size"))
        .groupBy("node")
        .agg(F.sum("size").alias("n"), F.max(F.struct("size", "grp")).alias("top"))
        .select("node", "n", F.col("top.grp").alias("core"), (F.col("n") - F.col("top.size")).alias("outside"))
        .filter("outside > 0")
    )
    return nodes.join(sizes, "node")


def _next_nodes(nodes: DataFrame, sets: DataFrame, level: int) -> DataFrame:
    """What follows the open ``nodes``: the branches of each, named by places of the sketch, if
    they hold at most half as many pairs; otherwise the node itself, to be compared as a whole."""
    columns = ["doc_id", "tree", "node", "last"]
    large = nodes.filter(~_whole())
    stay = nodes.filter(_whole())
    first = level * TREES * BRANCHES
    if first + TREES * BRANCHES > SKETCH:
        return nodes.withColumn("last", F.lit(True)).select(columns)
    place = (F.col("tree") * BRANCHES + F.col("branch") + first + 1).cast("int")
    parts = (
        large.join(sets.select("doc_id", "sketch"), "doc_id")
        .withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))))
        .select("doc_id", "tree", "node", "n", F.xxhash64("node", "branch", F.substring("sketch", place, F.lit(1))).alias("part"))
    )
    parts = materialize(parts, "branches")
    pairs = parts.groupBy("node", "n", "part").agg(F.count("*").cast("double").alias("size"))
    pairs = pairs.groupBy("node", "n").agg(F.sum(F.col("size") * F.col("size")).alias("pairs"))
    shrinks = materialize(pairs.select("node", (F.col("pairs") * 2 <= F.col("n") * F.col("n")).alias("shrinks")), "shrinking")
    branched = parts.join(shrinks.filter("shrinks"), "node").select("doc_id", "tree", F.col("part").alias("node"), F.lit(False).alias("last"))
    whole = large.join(shrinks.filter("not shrinks"), "node").withColumn("last", F.lit(True)).select(columns)
    return stay.select(columns).union(branched).union(whole)


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included) and kept (doc_id = component_id).

    Words are runs of anything but white space, with A-Z lower-cased. A text of fewer
    than five words is one shingle; one without words, or null, has an empty set and
    is linked with nothing. Repeated rows of a document are linked with each other and
    keep the same answer. A row without doc_id has no component and is kept.
    """
    profiles = materialize(_profiles(docs), "profiles")
    keyed = profiles.filter("n_shingles > 0 and doc_id is not null")
    # copies of a set are one from here on, however many there are
    sets = keyed.groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "tokens", "sketch"))
    )
    sets = materialize(sets, "distinct-sets")
    nodes = sets.select("doc_id", F.posexplode("tokens").alias("branch", "token")).select(
        "doc_id", F.floor(F.col("branch") / BRANCHES).alias("tree"), F.xxhash64("branch", "token").alias("node"), F.lit(False).alias("last")
    )
    # The first tree alone joins up most groups. The others then look for links between
    # groups, and a node whose documents are all of one group has nothing left to find.
    nodes, others = nodes.filter("tree = 0"), nodes.filter("tree > 0")
    groups, level = None, 0
    while level < 2 or not nodes.isEmpty():
        open_nodes = materialize(_open_nodes(nodes, groups), "nodes")
        clusters = materialize(_candidates(open_nodes, sets, percent), "clusters")
        groups = _joined_groups(groups, materialize(_confirmed(clusters, docs, percent), "links"))
        level += 1
        large = materialize(_open_nodes(open_nodes.filter(~_whole()), groups), "large-nodes")
        nodes = large.select("doc_id", "tree", "node", "last") if large.isEmpty() else _next_nodes(large, sets, level)
        if level == 1:
            nodes = nodes.union(others)
    named = sets.select("key_a", "key_b", "doc_id").join(groups, "doc_id", "left")
    named = named.select("key_a", "key_b", F.coalesce("grp", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return profiles.join(named, ["key_a", "key_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
