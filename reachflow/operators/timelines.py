"""Posts, home feeds and the user table.

Posts (``user_posts``) gather every like and comment of a photo, independent of
the graph. Home feeds (``home_timelines``) hold, per viewer, what was delivered
while the viewer followed the owner: uploads and reactions fan out to the
owner's followers as of the event's tick (``graph.followers_at``). Following
never backfills and unfollowing never clears, so a feed is not posts joined to
the current graph.

Reactions are collapsed to one set delta per photo and tick, and the deltas of a photo
are gathered in one record that the owner's followers are brought to
(``fan_out_deltas``), so a popular owner's photo costs about one row per follower
however many reactions and ticks it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachflow.functions.time import tick_of, tick_start
from reachflow.operators.graph import followers_at
from reachflow.settings import (
    COMMENT,
    COMMENTS_TYPE,
    CREATE_USER,
    LIKE,
    LIKES_TYPE,
    PAGE_SIZE,
    PHOTO_UPLOAD,
    POST_COLUMNS,
    TICK_SECONDS,
    TIMELINE_COLUMNS,
)

#: Items of one owner that are delivered to a follower in one task.
SLICE_ITEMS = 256

#: Reactions of one owner's photos that are delivered to a follower in one task.
SLICE_REACTIONS = 4096

FEED_KEY = ["timeline_username", "photo_id", "photo_username"]
FEED_FIELDS = ("g_tags", "photo_latitude", "photo_link", "photo_longitude")
PHOTO_FIELDS = ("g_tags", "latitude", "longitude", "photo_link")

# Layouts of the stored posts and home feeds, as DDL.
POST_SCHEMA = (
    "username string, photo_id string, g_comments array<struct<commenter:string,text:string>>, "
    "g_likes array<string>, g_tags string, latitude string, longitude string, photo_link string"
)
TIMELINE_SCHEMA = (
    "timeline_username string, photo_id string, photo_username string, "
    "g_comments array<struct<commenter:string,text:string>>, g_likes array<string>, g_tags string, "
    "photo_latitude string, photo_link string, photo_longitude string"
)


def _empty_comments():
    return F.array().cast(COMMENTS_TYPE)


def _empty_likes():
    return F.array().cast(LIKES_TYPE)


def upload_photos(events: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """One row per photo key (username, photo_id) with its tick and photo fields;
    when several uploads share owner and second, the one with the greatest
    message coordinates wins, and before all others one that is ``live``, if the
    events say so."""
    ups = events.where((F.col("event") == PHOTO_UPLOAD) & F.col("username").isNotNull())
    latest = F.struct(
        *[c for c in ("live", "msg_topic", "msg_partition", "msg_offset") if c in events.columns],
        F.struct(F.col("tags").alias("g_tags"), "latitude", "longitude", "photo_link").alias("f"),
    )
    return ups.groupBy(F.col("username"), F.col("created_time").alias("photo_id")).agg(
        F.max(latest)["f"].alias("_f"), F.min("event_time").alias("_t")
    ).select(
        "username",
        "photo_id",
        tick_of("_t", tick_seconds).alias("tick"),
        *[F.col(f"_f.{f}").alias(f) for f in PHOTO_FIELDS],
    )


def reaction_deltas(events: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Per photo (owner, photo_id) and tick: sorted distinct likers and (commenter,
    text) pairs that arrived, ready to merge into stored sets."""
    df = events.where(
        F.col("event").isin(LIKE, COMMENT)
        & F.col("followed_username").isNotNull()
        & F.col("photo_id").isNotNull()
        & F.col("follower_username").isNotNull()
    )
    liker = F.when(F.col("event") == LIKE, F.col("follower_username"))
    comment = F.when(
        F.col("event") == COMMENT,
        F.struct(F.col("follower_username").alias("commenter"), F.col("text").alias("text")),
    )
    return df.groupBy(
        F.col("followed_username").alias("username"), "photo_id", tick_of("event_time", tick_seconds).alias("tick")
    ).agg(
        F.sort_array(F.collect_set(liker)).alias("g_likes"),
        F.sort_array(F.collect_set(comment)).alias("g_comments"),
    )


def user_posts(stored_posts: DataFrame, events: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Stored posts merged with the log: one row per photo key with sorted distinct
    likers and comments; photo fields from an upload in the log, else the stored
    row, else NULL (a stub for reactions to unknown photos)."""
    photos = upload_photos(events, tick_seconds).select(
        "username", "photo_id", F.struct(*PHOTO_FIELDS).alias("_up"),
        F.lit(None).cast(LIKES_TYPE).alias("_likes"), F.lit(None).cast(COMMENTS_TYPE).alias("_comments"),
        F.lit(None).cast("struct<g_tags:string,latitude:string,longitude:string,photo_link:string>").alias("_st"),
    )
    deltas = reaction_deltas(events, tick_seconds).select(
        "username", "photo_id",
        F.lit(None).cast("struct<g_tags:string,latitude:string,longitude:string,photo_link:string>").alias("_up"),
        F.col("g_likes").alias("_likes"), F.col("g_comments").alias("_comments"),
        F.lit(None).cast("struct<g_tags:string,latitude:string,longitude:string,photo_link:string>").alias("_st"),
    )
    stored = stored_posts.select(
        "username", "photo_id",
        F.lit(None).cast("struct<g_tags:string,latitude:string,longitude:string,photo_link:string>").alias("_up"),
        F.col("g_likes").alias("_likes"), F.col("g_comments").alias("_comments"),
        F.struct(*PHOTO_FIELDS).alias("_st"),
    )
    merged = photos.unionByName(deltas).unionByName(stored).groupBy("username", "photo_id").agg(
        F.max("_up").alias("_up"),
        F.max("_st").alias("_st"),
        F.flatten(F.collect_list(F.coalesce("_likes", _empty_likes()))).alias("_likes"),
        F.flatten(F.collect_list(F.coalesce("_comments", _empty_comments()))).alias("_comments"),
    )
    fields = F.coalesce(F.col("_up"), F.col("_st"))
    return merged.select(
        "username",
        "photo_id",
        F.sort_array(F.array_distinct("_comments")).alias("g_comments"),
        F.sort_array(F.array_distinct("_likes")).alias("g_likes"),
        *[fields[f].alias(f) for f in PHOTO_FIELDS],
    ).select(*POST_COLUMNS)


def fan_out_photos(photos: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Each photo to the feed of every follower its owner had after its tick."""
    at = photos.withColumn("_at", tick_start("tick", tick_seconds))
    fanned = followers_at(at, history, "username", "_at", alias="timeline_username")
    return fanned.select(
        "timeline_username",
        "photo_id",
        F.col("username").alias("photo_username"),
        "g_tags",
        F.col("latitude").alias("photo_latitude"),
        "photo_link",
        F.col("longitude").alias("photo_longitude"),
    )


def fan_out_deltas(records: DataFrame, history: DataFrame, known: DataFrame) -> DataFrame:
    """Each photo's upload and reactions (``photo_records``) to the feeds of the owner's followers,
    one row per viewer and photo with what the follow let through; photo fields are in ``_up``.

    Rows whose key is in ``known`` are left out. The followers come to the photos, so what
    they get is never shuffled.
    """
    photos = records.withColumnRenamed("photo_username", "username")
    known = known.groupBy(F.col("photo_username").alias("username"), "timeline_username").agg(F.collect_set("photo_id").alias("known"))
    spans = follow_spans(history).join(known, ["username", "timeline_username"], "left")
    reactions = F.coalesce(F.size("_all_likes") + F.size("_all_comments"), F.lit(0))
    fanned = _to_followers(photos, ["photo_id"], spans, reactions / SLICE_REACTIONS + 1 / SLICE_ITEMS)
    reacted = F.exists("_deltas", lambda d: F.exists("spans", lambda s: _holds(s, d["at"])))
    reached = F.coalesce(F.exists("spans", lambda s: _holds(s, F.col("_up_at"))), F.lit(False)) | F.coalesce(reacted, F.lit(False))
    new = fanned.where(reached & ~F.coalesce(F.array_contains("known", F.col("photo_id")), F.lit(False)))
    return new.withColumnRenamed("username", "photo_username").select(*FEED_KEY, *_from_log())


def follow_spans(history: DataFrame) -> DataFrame:
    """One row per follower and owner (username), with all spans of time the follow existed."""
    return history.groupBy(
        F.col("followed_username").alias("username"), F.col("follower_username").alias("timeline_username")
    ).agg(F.collect_list(F.struct("valid_from", "valid_to")).alias("spans"))


def _holds(span: Column, at: Column) -> Column:
    start, end = span["valid_from"], span["valid_to"]
    return (start.isNull() | (start <= at)) & (end.isNull() | (at < end))


def _followed(spans: str, times: str) -> Column:
    """Whether one of the spans holds one of the times; mostly there is one of each."""
    single = (F.size(spans) == 1) & (F.size(times) == 1)
    any_of = F.exists(times, lambda at: F.exists(spans, lambda s: _holds(s, at)))
    return F.when(single, _holds(F.col(spans)[0], F.col(times)[0])).otherwise(any_of)


def _to_followers(items: DataFrame, key: list[str], spans: DataFrame, share: Column | None = None) -> DataFrame:
    """Every item (unique by username and ``key``) with every follower its owner ever had.

    An owner's items are dealt into slices of about ``SLICE_ITEMS`` (or by the ``share`` of a
    slice that each takes), and only the followers are copied to each slice. So a popular
    owner's work is spread over many tasks, and what is shuffled stays a small part of what
    is delivered. Of photos that a follower has already (``known``), each slice gets its own.
    """
    spark = items.sparkSession
    # a given number, as the few bytes shuffled say nothing of the rows made from them
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    taken = F.count(F.lit(1)) / SLICE_ITEMS if share is None else F.sum(share)
    slices = items.groupBy("username").agg(F.ceil(taken).cast("int").alias("_slices"))
    dealt = items.join(slices, "username").withColumn("_slice", F.pmod(F.xxhash64(*key), F.col("_slices")).cast("int")).drop("_slices")
    copied = spans.join(slices, "username").withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
    if "known" in spans.columns:
        copied = copied.withColumn("known", F.filter("known", lambda k: F.pmod(F.xxhash64(k), F.col("_slices")) == F.col("_slice")))
    copied = copied.drop("_slices")
    place = ["username", "_slice"]
    return dealt.repartition(parts, *place).join(copied.repartition(parts, *place), place).drop("_slice")


def _fan_out_reactions(reactions: DataFrame, key: list[str], history: DataFrame, tick_seconds: int) -> DataFrame:
    """Each distinct reaction once to every follower its owner had at one of its ticks."""
    times = F.collect_list(tick_start("tick", tick_seconds)).alias("times")
    distinct = reactions.groupBy("username", *key).agg(times)
    fanned = _to_followers(distinct, key, follow_spans(history))
    return fanned.where(_followed("spans", "times"))


def fan_out_likes(deltas: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    likes = deltas.select("username", "photo_id", "tick", F.explode("g_likes").alias("liker"))
    fanned = _fan_out_reactions(likes, ["photo_id", "liker"], history, tick_seconds)
    return fanned.select("timeline_username", "photo_id", F.col("username").alias("photo_username"), "liker")


def fan_out_comments(deltas: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    comments = deltas.select("username", "photo_id", "tick", F.explode("g_comments").alias("c")).select(
        "username", "photo_id", "tick", "c.commenter", "c.text"
    )
    fanned = _fan_out_reactions(comments, ["photo_id", "commenter", "text"], history, tick_seconds)
    return fanned.select("timeline_username", "photo_id", F.col("username").alias("photo_username"), "commenter", "text")


def home_timelines(
    stored_timelines: DataFrame, events: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Stored feeds merged with what the log delivered.

    Photo fields come from a delivered upload, else the stored row, else NULL (a stub row for a
    reaction to a photo the viewer never received). Only stored rows are looked up by key, and
    merged with what the log adds to them; all others come from ``fan_out_deltas``.
    """
    stored = stored_timelines.select(*FEED_KEY).distinct()
    records = photo_records(events, tick_seconds)
    delivered = fan_out_deltas(records, history, stored)
    # by viewer and owner, as the follows are that they meet next
    kept = _complete(_stored_rows(stored_timelines.repartition("timeline_username", "photo_username")), FEED_KEY, records, history)
    fields = [F.col("_up")[f].alias(f) for f in FEED_FIELDS]
    return delivered.select(*FEED_KEY, "g_comments", "g_likes", *fields).unionByName(kept).select(*TIMELINE_COLUMNS)


def newest_feed_keys(
    stored_timelines: DataFrame, events: DataFrame, history: DataFrame, k: int = PAGE_SIZE, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Keys of home feed rows, each once, among them the newest ``k`` of every viewer.

    Of one owner's photos a viewer's page can show the newest ``k`` delivered, so no more
    are looked up. An owner's active time is halved again and again; the newest ``k`` photos
    of each part are listed once, and every span of a follow is made of a few whole parts.
    The rows grow with the follows, not with follows times photos.
    """
    uploads = upload_photos(events, tick_seconds).select("username", "photo_id", "tick")
    active = uploads.unionByName(reaction_deltas(events, tick_seconds).select("username", "photo_id", "tick"))
    times = active.groupBy("username").agg(F.min("tick").alias("_first"), F.max("tick").alias("_last"))
    # halvings until a part is one tick
    times = times.withColumn("_top", F.length(F.bin(F.col("_last") - F.col("_first"))))
    levels = F.sequence(F.lit(0), F.col("_top"))
    part = F.transform(levels, lambda n: F.struct(n.alias("level"), _halved(F.col("tick") - F.col("_first"), n).alias("part")))
    newest = (
        active.join(times, "username")
        .select("username", "photo_id", F.explode(part).alias("_p"))
        .groupBy("username", "_p")
        .agg(F.slice(F.sort_array(F.collect_set("photo_id"), False), 1, k).alias("_photos"))
    )
    begin = F.ceil(F.unix_seconds("valid_from") / F.lit(tick_seconds)) - F.col("_first")
    end = F.ceil(F.unix_seconds("valid_to") / F.lit(tick_seconds)) - F.col("_first")
    whole = _halved_back(F.lit(1).cast("long"), F.col("_top"))
    spans = history.withColumnRenamed("followed_username", "username").join(times, "username").select(
        "username",
        F.col("follower_username").alias("timeline_username"),
        "_top",
        F.greatest(F.coalesce(begin, F.lit(0)), F.lit(0)).cast("long").alias("_begin"),
        F.when(end <= F.col("_last") - F.col("_first"), end).otherwise(whole).cast("long").alias("_end"),
    ).where("_begin < _end")
    delivered = (
        spans.select("username", "timeline_username", F.explode(_whole_parts("_begin", "_end", levels)).alias("_p"))
        .join(newest, ["username", "_p"])
        .select("timeline_username", F.col("username").alias("photo_username"), "_photos")
    )
    keys = delivered.unionByName(stored_timelines.select("timeline_username", "photo_username", F.array("photo_id").alias("_photos")))
    # by viewer, so that ranking each viewer's rows needs no further shuffle
    return keys.repartition("timeline_username").select("timeline_username", F.explode("_photos").alias("photo_id"), "photo_username").distinct()


def _halved(number: Column, times: Column) -> Column:
    return F.call_function("shiftright", number.cast("long"), times)


def _halved_back(number: Column, times: Column) -> Column:
    return F.call_function("shiftleft", number, times)


def _whole_parts(begin: str, end: str, levels: Column) -> Column:
    """The fewest parts that make up the ticks from ``begin`` to before ``end``: of every
    level at most one at either side, where the part twice as long would reach too far."""

    def at(n: Column) -> Column:
        first = _halved(F.col(begin) + _halved_back(F.lit(1).cast("long"), n) - 1, n)
        last = _halved(F.col(end), n) - 1
        left = F.when((first <= last) & (first % 2 == 1), first)
        right = F.when((first <= last) & (last % 2 == 0), last)
        return F.transform(F.array(left, right), lambda p: F.struct(n.alias("level"), p.alias("part")))

    return F.filter(F.flatten(F.transform(levels, at)), lambda p: p["part"].isNotNull())


def feed_rows(
    keys: DataFrame, stored_timelines: DataFrame, events: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """The rows of ``home_timelines`` with the given keys; other columns of ``keys`` stay.

    Each key meets its photo's record, and takes from it what the viewer's follow let through.
    """
    # by viewer, as the keys are
    found = keys.join(_stored_rows(stored_timelines.repartition("timeline_username")), FEED_KEY, "left")
    return _complete(found, keys.columns, photo_records(events, tick_seconds), history)


def _complete(rows: DataFrame, columns: list[str], records: DataFrame, history: DataFrame) -> DataFrame:
    """The ``columns`` of feed rows, and their stored fields merged with what the log delivered."""
    spans = follow_spans(history).withColumnRenamed("username", "photo_username")
    found = rows.join(spans, ["timeline_username", "photo_username"], "left").join(records, ["photo_username", "photo_id"], "left")
    stored = [c for c in rows.columns if c.startswith("_st")]
    return found.select(*columns, *stored, *_from_log()).select(*columns, *_with_stored())


def _stored_rows(stored_timelines: DataFrame) -> DataFrame:
    return stored_timelines.groupBy(*FEED_KEY).agg(
        F.max(F.when(_any_photo_field(), F.struct(*FEED_FIELDS))).alias("_st"),
        F.flatten(F.collect_list("g_likes")).alias("_st_likes"),
        F.flatten(F.collect_list("g_comments")).alias("_st_comments"),
    )


def _from_log() -> list[Column]:
    """What a follow (``spans``) let through of a photo's record."""
    sent = F.filter("_deltas", lambda d: F.exists("spans", lambda s: _holds(s, d["at"])))
    followed_all = F.exists("spans", lambda s: _holds(s, F.col("_first")) & _holds(s, F.col("_last")))

    def gathered(name: str, empty: Column) -> Column:
        some = F.sort_array(F.array_distinct(F.flatten(F.transform(sent, lambda d: d[f"g_{name}"]))))
        return F.coalesce(F.when(followed_all, F.col(f"_all_{name}")).otherwise(some), empty).alias(f"g_{name}")

    uploaded = F.when(F.exists("spans", lambda s: _holds(s, F.col("_up_at"))), F.col("_up")).alias("_up")
    return [gathered("comments", _empty_comments()), gathered("likes", _empty_likes()), uploaded]


def _with_stored() -> list[Column]:
    """The columns of a feed row, from the log and the stored row."""

    def merged(name: str, empty: Column) -> Column:
        new, old = F.coalesce(f"g_{name}", empty), F.coalesce(F.col(f"_st_{name}"), empty)
        return F.when(F.size(old) == 0, new).otherwise(F.sort_array(F.array_distinct(F.concat(new, old)))).alias(f"g_{name}")

    fields = F.coalesce("_up", "_st")
    return [merged("comments", _empty_comments()), merged("likes", _empty_likes()), *[fields[f].alias(f) for f in FEED_FIELDS]]


def photo_records(events: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """One row per photo in the log: its upload, and its reactions by tick and all together.

    Reactions are dealt by photo first, so that no later grouping or join moves the comments again.
    """
    uploads = upload_photos(events, tick_seconds).select(
        "username", "photo_id", tick_start("tick", tick_seconds).alias("_up_at"),
        F.struct("g_tags", F.col("latitude").alias("photo_latitude"), "photo_link", F.col("longitude").alias("photo_longitude")).alias("_up"),
    )
    reacted = events.where(F.col("event").isin(LIKE, COMMENT)).repartition("followed_username", "photo_id")
    reactions = (
        reaction_deltas(reacted, tick_seconds)
        .withColumn("at", tick_start("tick", tick_seconds))
        .groupBy("username", "photo_id")
        .agg(
            F.collect_list(F.struct("at", "g_likes", "g_comments")).alias("_deltas"),
            F.min("at").alias("_first"),
            F.max("at").alias("_last"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("g_likes")))).alias("_all_likes"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("g_comments")))).alias("_all_comments"),
        )
    )
    return uploads.join(reactions, ["username", "photo_id"], "full_outer").withColumnRenamed("username", "photo_username")


def _any_photo_field() -> Column:
    return F.coalesce(*[F.col(f) for f in FEED_FIELDS]).isNotNull()


def conform_posts_to_timeline(posts: DataFrame) -> DataFrame:
    """Stored posts in the home-feed layout, as each owner's own feed copy."""
    return posts.select(
        F.col("username").alias("timeline_username"),
        "photo_id",
        F.col("username").alias("photo_username"),
        F.coalesce("g_comments", _empty_comments()).alias("g_comments"),
        F.coalesce("g_likes", _empty_likes()).alias("g_likes"),
        "g_tags",
        F.col("latitude").alias("photo_latitude"),
        "photo_link",
        F.col("longitude").alias("photo_longitude"),
    )


def append_comments(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Stored comment lists (in stored order) followed by each photo's comments
    in time order (ties by message coordinates), repeats kept."""
    comments = events.where(
        (F.col("event") == COMMENT) & F.col("followed_username").isNotNull() & F.col("photo_id").isNotNull()
    )
    ordered = comments.groupBy(F.col("followed_username").alias("username"), "photo_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "created_time", "msg_topic", "msg_partition", "msg_offset",
                    F.struct(F.col("follower_username").alias("commenter"), F.col("text").alias("text")).alias("c"),
                )
            )
        ).alias("_new")
    )
    joined = posts.select("username", "photo_id", "g_comments").join(ordered, ["username", "photo_id"], "left")
    new = F.coalesce(F.transform("_new", lambda s: s["c"]), _empty_comments())
    return joined.select(
        "username", "photo_id", F.concat(F.coalesce("g_comments", _empty_comments()), new).alias("comments")
    )


def user_directory(stored_users: DataFrame, events: DataFrame) -> DataFrame:
    """One row per username: the sign-up with the greatest (created_time,
    full_name), NULL lowest, overwrites the stored row; users without sign-ups
    keep theirs."""
    signups = events.where((F.col("event") == CREATE_USER) & F.col("username").isNotNull())
    latest = signups.groupBy("username").agg(F.max(F.struct("created_time", "full_name")).alias("_s"))
    return upsert_latest(stored_users, latest)


def upsert_latest(stored_users: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace stored users by (username, _s struct of created_time, full_name)."""
    updates = latest.select("username", F.col("_s.created_time").alias("created_time"), F.col("_s.full_name").alias("full_name"))
    kept = stored_users.select("username", "created_time", "full_name").join(updates.select("username"), "username", "left_anti")
    return kept.unionByName(updates)
