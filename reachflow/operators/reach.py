"""Two-hop brand reach over sliding windows.

For window w and brand b: M(w, b) are the pairs (upload tagged b, like or
comment on that photo) with both events inside w. Seeds are the owners and
reactors in M; reach is the number of distinct users following at least one
seed in the graph after w's last tick.

The few accounts with the most followers are in most windows. Their followers are counted
once for all windows (``popular_reach``), so what is listed grows with the log.

Pairs are found with one equi-join on the photo key (owner, photo_id) and the
windows both events share are generated after the join, rather than
replicating both sides into every window before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachflow.functions.time import last_tick_start, shared_window_starts, window_bounds
from reachflow.operators.graph import having_followers
from reachflow.settings import COMMENT, LIKE, PHOTO_UPLOAD, SLIDE_SECONDS, TICK_SECONDS, WINDOW_SECONDS
from reachflow.sources.tables import store

WINDOW = ["window_start", "window_end"]

#: Windows that end within one span of so many ticks share a viewer's bitmap.
SPAN_TICKS = 32

#: What the windows of one span of ticks have in common.
SPAN = ["tag", "length", "tail", "span"]

#: Accounts with the most followers, whose audiences overlap in most windows: one bit each.
POPULAR = 8

#: Followers of a popular account that are listed in one task.
SLICE_FOLLOWERS = 1000

#: A tick after all others.
ENDLESS = 1 << 40

#: Registers of an audience sketch, as a power of two.
SKETCH_SIZE_LOG2 = 12


def photo_reactions(events: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """One row per window, upload and reaction that both fall in the window, with
    reaction.followed_username = upload.username and reaction.photo_id =
    upload.created_time. Repeats stay repeated."""
    return match_reactions(
        events.where(F.col("event") == PHOTO_UPLOAD), events.where(F.col("event").isin(LIKE, COMMENT)), length, slide
    )


def match_reactions(
    uploads: DataFrame, reactions: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> DataFrame:
    """``photo_reactions`` over uploads and reactions read separately, so each
    side's scan reads only its own columns."""
    uploads = uploads.select(
        F.col("username").alias("_owner"),
        F.col("created_time").alias("_photo"),
        F.col("tags").alias("tag"),
        F.col("event_time").alias("_t_up"),
    )
    reacts = reactions.select(
        F.col("followed_username").alias("_r_owner"),
        F.col("photo_id").alias("_r_photo"),
        F.col("follower_username").alias("reactor"),
        "event",
        F.col("event_time").alias("_t_r"),
    )
    pairs = uploads.join(
        reacts,
        (uploads["_owner"] == reacts["_r_owner"]) & (uploads["_photo"] == reacts["_r_photo"]),
        "inner",
    ).where(F.abs(F.unix_seconds("_t_up") - F.unix_seconds("_t_r")) < F.lit(length))
    pairs = pairs.select(
        F.explode(shared_window_starts("_t_up", "_t_r", length, slide)).alias("_k"),
        "_owner",
        "_photo",
        "tag",
        "reactor",
        "event",
    )
    ws, we = window_bounds("_k", length, slide)
    return pairs.select(
        ws,
        we,
        F.col("_owner").alias("username"),
        F.col("_photo").alias("photo_id"),
        "tag",
        "reactor",
        "event",
    )


def reaction_counts(pairs: DataFrame) -> DataFrame:
    """Per window and tag (NULL its own group): matched likes and comments; both
    counted in one aggregation pass."""
    return pairs.groupBy(*WINDOW, "tag").agg(
        F.count_if(F.col("event") == LIKE).alias("like_frequency"),
        F.count_if(F.col("event") == COMMENT).alias("comment_frequency"),
    )


def brand_like_counts(pairs: DataFrame) -> DataFrame:
    return reaction_counts(pairs).where("like_frequency > 0").select(*WINDOW, "tag", "like_frequency")


def brand_comment_counts(pairs: DataFrame) -> DataFrame:
    return reaction_counts(pairs).where("comment_frequency > 0").select(*WINDOW, "tag", "comment_frequency")


def owner_seeds(pairs: DataFrame) -> DataFrame:
    return pairs.select(*WINDOW, "tag", F.col("username").alias("seed")).distinct()


def reactor_seeds(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("reactor").isNotNull()).select(*WINDOW, "tag", F.col("reactor").alias("seed")).distinct()


def first_degree_audience(pairs: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Followers of the owners of reacted photos, distinct per window and tag."""
    return audience_of(owner_seeds(pairs), history, tick_seconds)


def second_degree_audience(pairs: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Followers of the reactors (not followers of followers), distinct."""
    return audience_of(reactor_seeds(pairs), history, tick_seconds)


def brand_audience(first: DataFrame, second: DataFrame) -> DataFrame:
    """Bag union of both audiences; a viewer in both appears twice."""
    return first.unionByName(second)


def all_seeds(pairs: DataFrame) -> DataFrame:
    """Owners and reactors of the pairs per window and tag, with repeats; one pass
    over the pairs (an exploded two-element array), not a union of two."""
    seed = F.explode(F.array(F.col("username"), F.col("reactor"))).alias("seed")
    return pairs.select(*WINDOW, "tag", seed).where(F.col("seed").isNotNull())


def unique_reach(
    pairs: DataFrame, history: DataFrame, exact: bool = True, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Distinct viewers per window and non-NULL tag (reach > 0), exact or estimated."""
    seeds = all_seeds(pairs.where(F.col("tag").isNotNull()))
    return reach_counts(seeds, history, exact, tick_seconds)


def audience_of(seeds: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Who follows a seed in the graph after the window's last tick (viewer), once per window and tag."""
    wanted, follows = _by_popularity(seeds, history, tick_seconds)
    # a popular account's followers are dealt into slices, each of which meets all windows that ask for them
    everywhere = wanted.where("place is not null").withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    dealt = follows.where("place is not null").withColumn("_slice", F.pmod(F.xxhash64("viewer"), F.col("slices")).cast("int"))
    popular = _newly_reached(everywhere, dealt, ["followed_username", "_slice"])
    audience = _merged(_reached_by_others(wanted, follows)).unionByName(popular)
    return _each_window(audience, tick_seconds).select(*WINDOW, "tag", "viewer")


def reach_counts(seeds: DataFrame, history: DataFrame, exact: bool = True, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Reach per window and tag (above 0) from seeds, exact or estimated.

    Seeds and follows are read several times, so both are stored first, the seeds as one
    bitmap for all windows of a span. The followers of popular accounts are counted once for all windows and tags, and never
    listed. Those of other seeds are listed unless they follow a popular seed of the same
    window and tag, and counted exactly or estimated by ``count_viewers``.
    """
    spans, history = store(_seed_spans(seeds, tick_seconds), "reach-seeds"), store(history, "reach-follows")
    others = _reached_by_others(*_with_popularity(spans, history, tick_seconds))
    seeds = _each_window(spans.withColumnsRenamed({"followed_username": "viewer", "bits": "windows"}), tick_seconds).withColumnRenamed("viewer", "seed")
    if exact:
        counted = _each_window(_merged(others), tick_seconds).groupBy(*WINDOW, "tag").agg(F.count(F.lit(1)).alias("reach"))
    else:
        counted = count_viewers(_each_window(others, tick_seconds), exact)
    both = counted.unionByName(popular_reach(seeds, history, tick_seconds))
    return both.groupBy(*WINDOW, "tag").agg(F.sum("reach").alias("reach")).where("reach > 0")


def popular_accounts(history: DataFrame) -> DataFrame:
    """The ``POPULAR`` accounts with the most followers (followed_username), numbered (place),
    with the ``slices`` that their followers are dealt into."""
    followers = history.groupBy("followed_username").agg(F.count(F.lit(1)).alias("n"))
    top = followers.orderBy(F.desc("n"), "followed_username").limit(POPULAR)
    slices = F.ceil(F.col("n") / SLICE_FOLLOWERS).cast("int").alias("slices")
    return top.agg(F.sort_array(F.collect_list(F.struct("followed_username", slices))).alias("accounts")).select(
        F.posexplode("accounts").alias("place", "account")
    ).select("place", "account.*")


def _last_tick(tick_seconds: int) -> Column:
    return F.floor((F.unix_seconds("window_end") - 1) / F.lit(tick_seconds)).cast("long")


def _ticks(history: DataFrame, tick_seconds: int) -> DataFrame:
    """The follows with the first tick in which they exist (``since``) and no longer exist (``until``)."""

    def first(time: str, missing: int) -> Column:
        return F.coalesce(F.ceil(F.unix_seconds(time) / F.lit(tick_seconds)), F.lit(missing)).cast("long")

    return history.select(
        "followed_username", F.col("follower_username").alias("viewer"),
        first("valid_from", -ENDLESS).alias("since"), first("valid_to", ENDLESS).alias("until"),
    ).where("since < until")


def popular_reach(seeds: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Distinct followers of the popular seeds per window and tag.

    Viewers are counted by which popular accounts they follow, one bit each. Only the changes
    of these counts from tick to tick are kept, and added up for every set of popular seeds.
    """
    popular = popular_accounts(history)
    own = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))
    wanted = seeds.join(popular, seeds["seed"] == popular["followed_username"]).groupBy(*WINDOW, "tag").agg(F.bit_or(own).alias("asked"))
    wanted = wanted.withColumn("tick", _last_tick(tick_seconds))
    follows = _ticks(history, tick_seconds).join(popular, "followed_username")
    ends = follows.select("viewer", "place", F.explode(F.array(
        F.struct(F.col("since").alias("tick"), F.lit(1).alias("n")), F.struct(F.col("until").alias("tick"), F.lit(-1).alias("n"))
    )).alias("x")).groupBy("viewer", "place", "x.tick").agg(F.sum("x.n").alias("n"))
    held = F.sum("n").over(Window.partitionBy("viewer", "place").orderBy("tick"))
    step = ((F.col("held") > 0).cast("long") - (F.col("held") - F.col("n") > 0).cast("long")) * own
    steps = ends.withColumn("held", held).groupBy("viewer", "tick").agg(F.sum(step).alias("step"))
    now = F.sum("step").over(Window.partitionBy("viewer").orderBy("tick"))
    changes = steps.withColumn("now", now).select("tick", F.explode(F.array(
        F.struct(F.col("now").alias("follows"), F.lit(1).alias("n")), F.struct((F.col("now") - F.col("step")).alias("follows"), F.lit(-1).alias("n"))
    )).alias("x")).groupBy("x.follows", "tick").agg(F.sum("x.n").alias("n")).where("n <> 0")
    # at most 2 ** POPULAR of either
    sets, kinds = wanted.select("asked").distinct(), changes.select("follows").distinct()
    matching = sets.join(kinds, F.col("asked").bitwiseAND(F.col("follows")) != 0)
    series = changes.join(matching, "follows").groupBy("asked", "tick").agg(F.sum("n").alias("n"))
    times = series.unionByName(wanted.select("asked", "tick", F.lit(0).cast("long").alias("n"))).groupBy("asked", "tick").agg(F.sum("n").alias("n"))
    reach = times.select("asked", "tick", F.sum("n").over(Window.partitionBy("asked").orderBy("tick")).alias("reach"))
    return wanted.join(reach, ["asked", "tick"]).select(*WINDOW, "tag", "reach")


def _seed_spans(seeds: DataFrame, tick_seconds: int) -> DataFrame:
    """Each seed (followed_username) once per tag and span of ticks. Bit i of ``bits`` is set if it
    counts in the window whose last tick is number i of the span; ``length`` and ``tail`` (seconds
    from that tick's start to the window's end) tell windows with the same last tick apart."""
    end, tick = F.unix_seconds("window_end"), _last_tick(tick_seconds)
    return seeds.select(
        "tag",
        (end - F.unix_seconds("window_start")).alias("length"),
        (end - tick * tick_seconds).alias("tail"),
        F.floor(tick / F.lit(SPAN_TICKS)).alias("span"),
        F.col("seed").alias("followed_username"),
        _bit(F.pmod(tick, F.lit(SPAN_TICKS))).alias("bits"),
    ).groupBy(*SPAN, "followed_username").agg(F.bit_or("bits").alias("bits"))


def _by_popularity(seeds: DataFrame, history: DataFrame, tick_seconds: int) -> tuple[DataFrame, DataFrame]:
    return _with_popularity(_seed_spans(seeds, tick_seconds), history, tick_seconds)


def _with_popularity(spans: DataFrame, history: DataFrame, tick_seconds: int) -> tuple[DataFrame, DataFrame]:
    """The seeds of each tag and span of ticks, and the follows, both with the ``place`` of a
    popular account (else null).

    ``asked`` has the bits of the popular seeds of the
    same tag and span, and ``popular`` which popular accounts the viewer follows, and when.
    """
    popular = popular_accounts(history)
    wanted = spans.join(popular, "followed_username", "left")
    asked = F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "bits"))).over(Window.partitionBy(*SPAN))
    follows = _ticks(history, tick_seconds).join(popular, "followed_username", "left")
    of_viewer = follows.where("place is not null").groupBy("viewer").agg(F.collect_list(F.struct("place", "since", "until")).alias("popular"))
    of_viewer = of_viewer.withColumnRenamed("viewer", "_viewer")
    follows = follows.join(of_viewer, F.col("viewer").eqNullSafe(F.col("_viewer")), "left").drop("_viewer")
    return wanted.withColumn("asked", F.map_from_entries(asked)), follows


def _newly_reached(wanted: DataFrame, follows: DataFrame, place: list[str]) -> DataFrame:
    """The windows in which each seed's followers are reached by it and by no popular seed before it."""
    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = F.coalesce(F.col("place"), F.lit(POPULAR))

    def present(since: Column, until: Column) -> Column:
        """The ticks of the span in which a follow existed: all before its end but not before its start."""
        since, until = (F.greatest(F.least(t - F.col("span") * SPAN_TICKS, F.lit(SPAN_TICKS)), F.lit(0)) for t in (since, until))
        return _bit(until) - _bit(since)

    def before(bits: Column, f: Column) -> Column:
        asked = F.when(f["place"] < own, F.try_element_at("asked", f["place"]))
        return bits.bitwiseOR(F.coalesce(asked.bitwiseAND(present(f["since"], f["until"])), F.lit(0).cast("long")))

    counted = F.when(F.isnull("popular") | (F.size("asked") == 0), F.lit(0).cast("long")).otherwise(
        F.aggregate("popular", F.lit(0).cast("long"), before)
    )
    # a given number of tasks, as the few bytes shuffled say nothing of the rows made from them
    joined = wanted.repartition(parts, *place).join(follows.drop("place", "slices").repartition(parts, *place), place)
    windows = F.col("bits").bitwiseAND(present(F.col("since"), F.col("until"))).bitwiseAND(F.bitwise_not(counted))
    return joined.select(*SPAN, "viewer", windows.alias("windows")).where("windows != 0")


def _reached_by_others(wanted: DataFrame, follows: DataFrame) -> DataFrame:
    """Who follows seeds that aren't popular, but no popular seed of the same window and tag."""
    return _newly_reached(wanted.where("place is null"), follows.where("place is null"), ["followed_username"])


def _merged(audience: DataFrame) -> DataFrame:
    """One row per tag, span and viewer; merged before and after the shuffle."""
    return audience.groupBy(*SPAN, "viewer").agg(F.bit_or("windows").alias("windows"))


def _each_window(audience: DataFrame, tick_seconds: int) -> DataFrame:
    """A row for every window in which a viewer is reached."""
    places = F.filter(F.sequence(F.lit(0), F.lit(SPAN_TICKS - 1)), lambda i: F.col("windows").bitwiseAND(_bit(i)) != 0)
    end = (F.col("span") * SPAN_TICKS + F.col("_place")) * tick_seconds + F.col("tail")
    return audience.withColumn("_place", F.explode(places)).select(
        F.timestamp_seconds(end - F.col("length")).alias("window_start"), F.timestamp_seconds(end).alias("window_end"), "tag", "viewer"
    )


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def count_viewers(audience: DataFrame, exact: bool = True) -> DataFrame:
    """Distinct viewers per window and tag.

    The estimate takes one pass with a mergeable sketch for audiences of every size: it
    lists the hashes of a few hundred viewers, so small audiences are counted almost
    exactly, and becomes a HyperLogLog with about 1.6 % standard error beyond.
    """
    if exact:
        counted = audience.distinct().groupBy(*WINDOW, "tag").agg(F.count(F.lit(1)).alias("reach"))
    else:
        sketch = F.hll_sketch_agg("viewer", F.lit(SKETCH_SIZE_LOG2))
        counted = audience.groupBy(*WINDOW, "tag").agg(F.hll_sketch_estimate(sketch).alias("reach"))
    return counted.where("reach > 0")


def brand_reach(
    pairs: DataFrame, history: DataFrame, exact: bool = True, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Reach with comment and like counts for each window and non-NULL brand that
    drew at least one like and one comment and has a non-empty audience.

    Brands failing the count test are dropped before the graph lookup, so only
    qualifying (window, brand) seeds are joined with the graph.
    """
    counts, seeds = _qualifying(pairs)
    reach = reach_counts(seeds, history, exact, tick_seconds)
    return reach.join(counts, [*WINDOW, "tag"], "inner").select(
        *WINDOW, "tag", "reach", "comment_frequency", "like_frequency"
    )


def _qualifying(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The counts and the seeds of each window and brand with a like and a comment."""
    tagged = pairs.where(F.col("tag").isNotNull())
    counts = store(reaction_counts(tagged).where("like_frequency > 0 AND comment_frequency > 0"), "reach-counts")
    return counts, all_seeds(tagged.join(counts.select(*WINDOW, "tag"), [*WINDOW, "tag"], "left_semi"))


def latest_brand_reach(pairs: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Each brand's row of ``brand_reach`` from the last window in which it has one.

    Whether a window has an audience at all shows in a semi-join of its seeds with the
    graph; followers are listed and counted for each brand's last such window only.
    """
    counts, seeds = _qualifying(pairs)
    at = seeds.distinct().withColumn("_at", last_tick_start("window_end", tick_seconds))
    followed = having_followers(at, history, "seed", "_at").drop("_at")
    last = followed.groupBy("tag").agg(F.max_by(F.struct(*WINDOW), "window_end").alias("_last")).select("_last.*", "tag")
    reach = reach_counts(followed.join(last, [*WINDOW, "tag"], "left_semi"), history, True, tick_seconds)
    return reach.join(counts, [*WINDOW, "tag"], "inner").select(
        *WINDOW, "tag", "reach", "comment_frequency", "like_frequency"
    )
