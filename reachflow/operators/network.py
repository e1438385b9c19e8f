"""Standing, suggestions and joint reach in the follow graph.

Inputs are edges (``followed_username``, ``follower_username``) without repeats. An account
that most others follow, or one that follows most others, is spread over tasks: sums are
partly added up before they are shuffled, and joins on such accounts are split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachflow.settings import PAGE_SIZE
from reachflow.sources.tables import store

#: Share of a score that goes on to the accounts a user follows.
DAMPING = 0.85
#: Followers of one account that are joined with what it follows in one piece.
HUB_SLICE = 5_000
#: Candidates whose audiences are compared at once: one bit each.
BITS = 62
#: Choices that are planned as one Spark job.
TURNS_STORED = 5


def influencer_rank(edges: DataFrame, error: float = 1e-3, most_rounds: int = 200) -> DataFrame:
    """Standing of every user (username, followers, score): users pass 85% of their score in equal
    parts to those they follow, and the rest evenly to all. Who follows nobody passes on
    everything evenly. Scores sum to 1; following oneself doesn't count.

    Rounds go on until no score changes by more than ``error`` times the least possible score.
    Scaled up or down by ``error``, the scores then bound the exact ones from above and below,
    so each lies within that share of the exact score. Every round reads the links by user
    numbers, which are shorter than names.
    """
    names = ["followed_username", "follower_username"]
    edges = store(edges.select(*names), "rank-edges")
    counted = F.col("followed_username") != F.col("follower_username")
    ends = edges.select(
        F.explode(F.array(
            F.struct(F.col(names[0]).alias("username"), counted.cast("long").alias("followers"), F.lit(0).cast("long").alias("follows")),
            F.struct(F.col(names[1]).alias("username"), F.lit(0).cast("long").alias("followers"), counted.cast("long").alias("follows")),
        )).alias("x")
    ).select("x.*")
    users = ends.groupBy("username").agg(F.sum("followers").alias("followers"), F.sum("follows").alias("follows"))
    users = store(users.withColumn("id", F.monotonically_increasing_id()), "rank-users")
    n = users.count()
    if n == 0:
        return users.select("username", "followers", F.lit(0.0).alias("score"))
    links = edges.filter("followed_username <> follower_username")
    for name, end in zip(names, ("followed", "follower")):
        links = links.join(users.select(F.col("username").alias(name), F.col("id").alias(end)), name).drop(name)
    links = store(links.select("followed", "follower"), "rank-links")
    state = users.select("id", "follows", F.lit(1.0 / n).alias("score"))
    for _ in range(most_rounds):
        idle = state.agg(F.sum(F.when(F.col("follows") == 0, F.col("score")))).first()[0] or 0.0
        shares = state.filter("follows > 0").select(F.col("id").alias("follower"), (F.col("score") / F.col("follows")).alias("share"))
        received = links.join(shares, "follower").select(F.col("followed").alias("id"), "share")
        # each user's own row keeps those without followers
        nothing = {"follows": F.lit(None).cast("long"), "score": F.lit(None).cast("double")}
        own = state.select("id", F.lit(0.0).alias("share"), "follows", "score")
        total = received.withColumns(nothing).union(own).groupBy("id").agg(
            F.max("follows").alias("follows"), F.max("score").alias("before"), F.sum("share").alias("got")
        )
        score = F.lit((1 - DAMPING + DAMPING * idle) / n) + DAMPING * F.col("got")
        state = store(total.select("id", "follows", score.alias("score"), F.abs(score - F.col("before")).alias("change")), "rank-round")
        if state.agg(F.max("change")).first()[0] <= error * (1 - DAMPING) / n:
            break
    else:
        raise RuntimeError(f"scores still change after {most_rounds} rounds")
    return users.drop("follows").join(state, "id").select("username", "followers", "score")


def follow_suggestions(edges: DataFrame, k: int = PAGE_SIZE, hub_slice: int = HUB_SLICE) -> DataFrame:
    """For every user up to ``k`` accounts (username, rank, suggested, shared) they don't follow:
    those that most of the accounts they follow do follow, the smallest name first among equals.

    A pair of a user and an account is found once for each account between them. An account with
    very many followers is cut into slices of ``hub_slice`` of them, and what it follows is copied
    to each slice.
    """
    links = edges.filter("followed_username <> follower_username").select(F.col("follower_username").alias("a"), F.col("followed_username").alias("b"))
    slices = links.groupBy("b").agg(F.ceil(F.count("*") / hub_slice).cast("int").alias("slices"))
    into = links.join(slices, "b").select(F.col("a").alias("username"), F.col("b").alias("between"), F.pmod(F.xxhash64("a"), "slices").cast("int").alias("slice"))
    onward = links.join(slices.withColumnRenamed("b", "a"), "a").select(
        F.col("a").alias("between"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("b").alias("suggested")
    )
    found = into.join(onward, ["between", "slice"]).filter("username <> suggested").select("username", "suggested", F.lit(1).alias("n"))
    # an account already followed is marked in the same grouping
    followed = links.select(F.col("a").alias("username"), F.col("b").alias("suggested"), F.lit(None).cast("int").alias("n"))
    shared = found.union(followed).groupBy("username", "suggested").agg(F.sum("n").alias("shared"), F.bool_or(F.isnull("n")).alias("followed"))
    order = Window.partitionBy("username").orderBy(F.desc("shared"), "suggested")
    ranked = shared.filter("not followed").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("username", "rank", "suggested", "shared")


def campaign_influencers(uploaders: DataFrame, edges: DataFrame, k: int = PAGE_SIZE, bits: int = BITS) -> DataFrame:
    """For every tag up to ``k`` of its uploaders (tag, username) who together reach most people, each
    chosen for the followers they add to those before: tag, rank, username, added_reach, total_reach.
    The smallest name is taken among equals.

    What a candidate would add can only shrink. So the ``bits`` candidates of a tag that add most are
    compared exactly, with one number per follower that tells whom of them they follow, and equal
    numbers counted together. Choices stand as long as no other candidate could have added more by
    their last count; only then is that count renewed, for the tags that still need it.
    """
    candidates = uploaders.select("tag", "username").dropna().distinct()
    followers = edges.select(F.col("followed_username").alias("username"), F.col("follower_username").alias("viewer"))
    left = store(candidates.join(followers, "username").select("tag", "username", "viewer"), "campaign-audiences")
    chosen, before = [], None
    while not left.isEmpty():
        picks = store(_choose(left, before, k, bits), "campaign-choices")
        chosen.append(picks)
        # reach and number of choices so far; a tag that ran out of candidates or rounds is done
        before = picks.groupBy("tag").agg(F.max("rank").alias("done"), F.max("total_reach").alias("reached"), F.bool_or("open").alias("open"))
        before = before.filter((F.col("done") < k) & F.col("open")).select("tag", "done", "reached")
        going = left.join(before.select("tag"), "tag", "left_semi")
        covered = going.join(picks.select("tag", "username"), ["tag", "username"], "left_semi").select("tag", "viewer").distinct()
        left = store(going.join(covered, ["tag", "viewer"], "left_anti").select("tag", "username", "viewer"), "campaign-audiences")
    if not chosen:
        return left.select("tag", F.lit(0).alias("rank"), "username", F.lit(0).cast("long").alias("added_reach"), F.lit(0).cast("long").alias("total_reach"))
    return reduce(DataFrame.union, chosen).select("tag", "rank", "username", "added_reach", "total_reach")


def _choose(left: DataFrame, before: DataFrame | None, k: int, bits: int) -> DataFrame:
    """Choices that follow from the audiences ``left``: tag, rank, username, added_reach, total_reach,
    and ``open``: whether the tag may have more."""
    by_gain = Window.partitionBy("tag").orderBy(F.desc("gain"), "username")
    gains = left.groupBy("tag", "username").agg(F.count("*").alias("gain"))
    top = store(gains.withColumn("place", F.row_number().over(by_gain) - 1).filter(F.col("place") <= bits), "campaign-candidates")
    # names in order, and the best of those who aren't compared
    compared = F.col("place") < bits
    tags = top.groupBy("tag").agg(
        F.array_sort(F.collect_list(F.when(compared, F.col("username")))).alias("names"),
        F.max(F.when(~compared, F.struct("gain", "username"))).alias("next"),
    )
    place = Window.partitionBy("tag").orderBy("username")  # at most ``bits`` rows a tag
    bit = top.filter(compared).select("tag", "username", (F.row_number().over(place) - 1).alias("bit"))
    masks = left.join(bit, ["tag", "username"]).groupBy("tag", "viewer").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
    masks = store(masks.groupBy("tag", "mask").agg(F.count("*").alias("n")), "campaign-masks")
    step = "struct<bit:int,gain:bigint>"
    state = tags.select("tag", F.lit(0).cast("long").alias("taken"), F.array().cast(f"array<{step}>").alias("steps"))
    masks = masks.withColumnRenamed("tag", "of")
    for turn in range(1, k + 1):
        # a tag whose followers are all reached has one row without a number, and keeps its steps
        reached = state.join(masks, (F.col("tag") == F.col("of")) & (F.expr("mask & taken") == 0), "left")
        each = reached.select("tag", "taken", "steps", "n", F.explode_outer(F.expr(f"filter(sequence(0, {bits - 1}), i -> getbit(mask, i) = 1)")).alias("bit"))
        gain = each.groupBy("tag", "bit").agg(F.sum("n").alias("gain"), F.first("taken").alias("taken"), F.first("steps").alias("steps"))
        best = gain.groupBy("tag").agg(F.max(F.struct("gain", (-F.col("bit")).alias("bit"), "taken", "steps")).alias("x"))
        added = F.concat("x.steps", F.array(F.struct((-F.col("x.bit")).alias("bit"), F.col("x.gain").alias("gain")))).cast(f"array<{step}>")
        state = best.select(
            "tag", F.expr("if(x.gain is null, x.taken, x.taken | shiftleft(1L, -x.bit))").alias("taken"),
            F.when(F.isnull("x.gain"), F.col("x.steps")).otherwise(added).alias("steps"),
        )
        if turn % TURNS_STORED == 0 or turn == k:
            state = store(state, "campaign-turn")
            if state.filter(F.size("steps") == turn).isEmpty():
                break
    return _standing(state.join(tags, "tag"), before, k)


def _standing(state: DataFrame, before: DataFrame | None, k: int) -> DataFrame:
    """The choices that no candidate outside the comparison could have beaten."""
    steps = state.select("tag", "names", "next", F.posexplode("steps").alias("turn", "step"))
    steps = steps.select("tag", "turn", "next", F.expr("names[step.bit]").alias("username"), F.col("step.gain").alias("added_reach"))
    beaten = (F.col("next.gain") > F.col("added_reach")) | ((F.col("next.gain") == F.col("added_reach")) & (F.col("next.username") < F.col("username")))
    earlier = Window.partitionBy("tag").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)  # at most k rows a tag
    steps = steps.withColumns({"bad": F.max(F.coalesce(beaten, F.lit(False))).over(earlier), "sum": F.sum("added_reach").over(earlier)}).filter("not bad")
    if before is None:
        steps = steps.withColumns({"done": F.lit(0), "reached": F.lit(0)})
    else:
        steps = steps.join(before, "tag")
    return steps.select(
        "tag", (F.col("turn") + 1 + F.col("done")).alias("rank"), "username", "added_reach", (F.col("sum") + F.col("reached")).alias("total_reach"), F.col("next").isNotNull().alias("open")
    ).filter(F.col("rank") <= k)
