"""A manifest of hash trees over a table, by which any row can be proved unchanged.

Every row is a leaf. The leaves of a group, in the order of their keys, are hashed in runs of
three, these hashes again, and so on up to the group's root; the groups' roots are hashed alike
to one root. Nodes are stored in pages: a page holds all nodes of five levels below one node and
is linked to the page above it. A recursive query takes each leaf from page to page up to the
root, appends the siblings it passes and folds the leaf's claimed hash with them. The claim holds
if that ends at the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachflow.llm.tables import materialize

#: Levels that a page holds, and the nodes on its lowest level.
PAGE_LEVELS = 5
PAGE_NODES = 3**PAGE_LEVELS


def row_hash(values: list[Column]) -> Column:
    """SHA-256 of columns as text, each as its length in bytes, a colon and the value, or as a
    dash if it is null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in text]), 256)


def _numbered(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with their place (from 0) within their group by ``order``, and the group's size.

    Rows are partitioned by range and stored; places follow from the numbers of rows that the
    partitions before hold of the group, so a group of any size is spread over tasks.
    """
    dealt = rows.repartitionByRange(group, order, "hash").sortWithinPartitions(group, order, "hash")
    dealt = materialize(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")), "sorted-leaves")
    parts = dealt.groupBy(group, "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    # a group has one row here for each partition that it reaches into
    before = F.expr(f"coalesce(sum(n) over (partition by {group} order by part rows between unbounded preceding and 1 preceding), 0)")
    parts = parts.select(F.col(group).alias("of"), F.col("part").alias("in"), (before - F.col("first")).alias("shift"), F.expr(f"sum(n) over (partition by {group})").alias("size"))
    joined = dealt.join(parts, dealt[group].eqNullSafe(parts["of"]) & (dealt["part"] == parts["in"]))
    return joined.select(*rows.columns, (F.col("line") + F.col("shift")).alias("place"), "size")


def _pages(nodes: DataFrame, height: int) -> DataFrame:
    """Pages of the nodes (tree, place, size, hash, leaf) of one height. Only a tree's last page,
    which holds all nodes of its height, ends where one node is left."""
    page = F.expr(f"place div {PAGE_NODES}").alias("page")
    rows = nodes.groupBy("tree", page).agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "hash", "leaf"))).alias("nodes"))
    up = "transform(sequence(0, (size(x) - 1) div 3), i -> sha2(array_join(slice(x, 3 * i + 1, 3), ''), 256))"
    levels = f"""aggregate(sequence(1, {PAGE_LEVELS}), array(transform(nodes, n -> n.hash)), (levels, i) ->
        if(size > {PAGE_NODES} or size(element_at(levels, -1)) > 1,
           concat(levels, transform(array(element_at(levels, -1)), x -> {up})), levels))"""
    rows = rows.withColumns({"levels": F.expr(levels), "height": F.lit(height)})
    last = F.col("size") <= PAGE_NODES
    return rows.select(
        "tree", "height", "page", "levels", F.element_at(F.element_at("levels", -1), 1).alias("top"),
        F.when(F.lit(height == 0), F.col("nodes")).alias("nodes"), last.alias("last"), "size",
    )


def _tree(leaves: DataFrame) -> DataFrame:
    """All pages over numbered leaves (tree, place, size, hash, leaf); every page of a tree but the
    last is linked to the one above it: up_tree, up_height, up_page and up_place."""
    nodes, levels, height = leaves, [], 0
    while height == 0 or not nodes.isEmpty():
        pages = materialize(_pages(nodes, height), "pages")
        levels.append(pages)
        nodes = pages.filter("not last").select(
            "tree", F.col("page").alias("place"), F.expr(f"(size - 1) div {PAGE_NODES} + 1").alias("size"), F.col("top").alias("hash"), F.lit(None).cast(leaves.schema["leaf"].dataType).alias("leaf")
        )
        height += 1
    pages = reduce(DataFrame.unionByName, levels)
    above = lambda column: F.when(~F.col("last"), column)
    return pages.withColumns({
        "up_tree": above(F.col("tree")), "up_height": above(F.col("height") + 1),
        "up_page": above(F.expr(f"page div {PAGE_NODES}")), "up_place": above(F.col("page") % PAGE_NODES),
    })


def build_manifest(rows: DataFrame) -> DataFrame:
    """Linked pages over rows with key, grp (the group, may be null), hash (of the row) and
    claim (a hash to be tested). Groups are ordered by name, null first. Rows with equal keys
    are ordered by their hashes."""
    # a null group and each name have trees of their own; the empty name is the tree of the groups
    rows = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), "grp"), F.lit("-")))
    leaves = _numbered(rows, "tree", "key").withColumn("leaf", F.struct("key", "claim"))
    lower = _tree(leaves.select("tree", "place", "size", "hash", "leaf"))
    roots = lower.filter("last").select("tree", F.col("top").alias("hash"), F.lit("").alias("all"))
    # '-' sorts before '=', so the null group comes first
    roots = materialize(_numbered(roots, "all", "tree"), "group-roots")
    leaf = F.lit(None).cast(leaves.schema["leaf"].dataType).alias("leaf")
    upper = _tree(roots.select(F.lit("").alias("tree"), "place", "size", "hash", leaf))
    places = roots.select("tree", F.lit("").alias("r_tree"), F.lit(0).alias("r_height"), F.expr(f"place div {PAGE_NODES}").alias("r_page"), (F.col("place") % PAGE_NODES).alias("r_place"))
    linked = lower.filter("last").drop("up_tree", "up_height", "up_page", "up_place").join(places.withColumnsRenamed({f"r_{c}": f"up_{c}" for c in ("tree", "height", "page", "place")}), "tree")
    columns = ["tree", "height", "page", "levels", "top", "nodes", "last", "up_tree", "up_height", "up_page", "up_place"]
    return lower.filter("not last").select(columns).union(linked.select(columns)).union(upper.select(columns))


#: What a leaf passes on its way through a page: its hash folded with the siblings of each level,
#: and these siblings. ``at`` is its ancestor's place on the level.
_THROUGH_PAGE = """aggregate(slice({page}.levels, 1, size({page}.levels) - 1),
    named_struct('hash', {hash}, 'siblings', '', 'at', cast({at} as int)),
    (s, level) -> named_struct(
        'hash', sha2(concat(array_join(slice(level, s.at - s.at % 3 + 1, s.at % 3), ''), s.hash, array_join(slice(level, s.at + 2, 2 - s.at % 3), '')), 256),
        'siblings', concat(s.siblings, array_join(slice(level, s.at - s.at % 3 + 1, s.at % 3), ''), array_join(slice(level, s.at + 2, 2 - s.at % 3), '')),
        'at', cast(s.at div 3 as int)))"""

CLIMB_SQL = """
WITH RECURSIVE climb (key, leaf, subroot, folded, siblings, up_tree, up_height, up_page, up_place) AS (
  SELECT key, leaf, subroot, unhex(step.hash), unhex(step.siblings), up_tree, up_height, up_page, up_place FROM (
    SELECT n.leaf.key AS key, unhex(n.hash) AS leaf, IF(last, unhex(top), CAST(NULL AS BINARY)) AS subroot, up_tree, up_height, up_page, up_place,
           {first_step} AS step
    FROM {{pages}} p LATERAL VIEW explode(nodes) AS n WHERE p.tree <> '' AND p.height = 0)
  UNION ALL
  SELECT key, leaf, subroot, unhex(step.hash), concat(siblings, unhex(step.siblings)), up_tree, up_height, up_page, up_place FROM (
    SELECT c.key, c.leaf, coalesce(c.subroot, IF(p.last, unhex(p.top), CAST(NULL AS BINARY))) AS subroot, c.siblings, p.up_tree, p.up_height, p.up_page, p.up_place,
           {next_step} AS step
    FROM climb c JOIN {{upper}} p ON p.tree = c.up_tree AND p.height = c.up_height AND p.page = c.up_page)
)
SELECT *, folded_root = root AS verified FROM (
  SELECT key, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, (SELECT max(top) FROM {{upper}} WHERE tree = '' AND last) AS root,
         lower(hex(siblings)) AS siblings, lower(hex(folded)) AS folded_root
  FROM climb WHERE up_tree IS NULL)
"""


def prove(manifest: DataFrame) -> DataFrame:
    """For each leaf of a manifest: key, leaf (its hash), subroot (its group's root), root, siblings
    (the hashes it passes, end to end), folded_root (where its claimed hash leads) and verified."""
    spark = manifest.sparkSession
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # each leaf has a row at every step
    try:
        upper = materialize(manifest.filter("tree = '' or height > 0").drop("nodes"), "upper-pages")
        query = CLIMB_SQL.format(
            first_step=_THROUGH_PAGE.format(page="p", hash="n.leaf.claim", at=f"n.place % {PAGE_NODES}"),
            next_step=_THROUGH_PAGE.format(page="p", hash="lower(hex(c.folded))", at="c.up_place"),
        )
        return materialize(spark.sql(query, pages=manifest, upper=upper), "proofs")
    finally:
        spark.conf.set(setting, before)
