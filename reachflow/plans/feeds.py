"""Posts, home feeds, users and feed pages, from the stored state and the log,
plus incremental merges of the live messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.functions.time import tick_start
from reachflow.operators import reports
from reachflow.operators import timelines as TL
from reachflow.plans import inputs
from reachflow.plans.graph import wire_events
from reachflow.settings import COMMENT, CREATE_USER, LIKE, POST_COLUMNS
from reachflow.sources.events import read_events
from reachflow.sources.stores import merge_touched_buckets, read_bucketed, read_keys, read_version, write_bucketed, write_version
from reachflow.plans.sql import BOTH_LOGS_CTE, EVENTS_CTE, WIRE_CTE
from reachflow.sources.tables import new_run_dir, read_table


def _posts(spark, root):
    return read_table(spark, root, "post_state")


def _timelines(spark, root):
    return read_table(spark, root, "timeline_state")


def reaction_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per photo and tick: the likers and comments that arrived, as sorted set deltas."""
    ev = read_events(spark, root, [LIKE, COMMENT], ["follower_username", "followed_username", "photo_id", "text"])
    d = TL.reaction_deltas(ev)
    return d.select("username", "photo_id", tick_start("tick").alias("tick_start"), "g_likes", "g_comments")


def fan_out_photos(spark: SparkSession, root: str) -> DataFrame:
    """Each upload copied to the feed of every follower its owner had at the upload's tick."""
    photos = TL.upload_photos(inputs.photo_events(spark, root))
    return TL.fan_out_photos(photos, inputs.history(spark, root))


def fan_out_likes(spark: SparkSession, root: str) -> DataFrame:
    """Each like sent to the feeds of the photo owner's followers at the like's tick."""
    deltas = TL.reaction_deltas(inputs.photo_events(spark, root))
    return TL.fan_out_likes(deltas, inputs.history(spark, root))


def fan_out_comments(spark: SparkSession, root: str) -> DataFrame:
    """Each comment sent to the feeds of the photo owner's followers at its tick."""
    deltas = TL.reaction_deltas(inputs.photo_events(spark, root))
    return TL.fan_out_comments(deltas, inputs.history(spark, root))


def user_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each photo with all its likers and comments after the log."""
    return TL.user_posts(_posts(spark, root), inputs.photo_events(spark, root))


def home_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's home feed after the log."""
    return TL.home_timelines(_timelines(spark, root), inputs.photo_events(spark, root), inputs.history(spark, root))


def timeline_page(spark: SparkSession, root: str) -> DataFrame:
    """The newest 20 rows of every home feed (stub rows count).

    Rows are ranked by their keys alone; likes and comments are gathered for the page only.
    """
    return _page(spark, root)


def _page(spark: SparkSession, root: str, unused: tuple[str, ...] = ()) -> DataFrame:
    """``timeline_page``, where the ``unused`` fields of events and stored feeds are not read, but null."""
    events = inputs.photo_events(spark, root, [c for c in inputs.PHOTO_COLUMNS if c not in unused])
    events = events.withColumns({c: F.lit(None).cast("string") for c in inputs.PHOTO_COLUMNS if c in unused})
    stored, history = _timelines(spark, root), inputs.history(spark, root)
    stored = stored.select([F.lit(None).cast(t).alias(c) if c in unused else F.col(c) for c, t in stored.dtypes])
    page = reports.timeline_page(TL.newest_feed_keys(stored, events, history))
    return TL.feed_rows(page, stored, events, history)


def feed_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards of each feed page: rows with a photo link, like count and likers."""
    return reports.feed_cards(_page(spark, root, ("text", "latitude", "longitude", "g_comments")))


def feed_comments(spark: SparkSession, root: str) -> DataFrame:
    """One row per comment shown on the feed cards, in set order."""
    return reports.feed_comments(_page(spark, root, ("tags", "latitude", "longitude", "g_likes")))


def conform_posts_to_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts in the home-feed layout, as each owner's own copy."""
    return TL.conform_posts_to_timeline(_posts(spark, root))


def append_comments(spark: SparkSession, root: str) -> DataFrame:
    """Stored comment lists followed by each photo's comments in time order, repeats kept."""
    ev = read_events(spark, root, [COMMENT], ["follower_username", "followed_username", "photo_id", "text"])
    return TL.append_comments(_posts(spark, root), ev)


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """The user table after the log: sign-ups overwrite stored profiles."""
    ev = read_events(spark, root, [CREATE_USER], ["username", "full_name"])
    return TL.user_directory(read_table(spark, root, "user_profiles"), ev)


def user_directory_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert live sign-ups into the user table built from the archive: the table is stored,
    and the merged one becomes its next version, which is read back."""
    table = new_run_dir(spark, "user_directory")
    write_version(user_directory(spark, root), table, 0)
    write_version(TL.user_directory(read_version(spark, table, 0), wire_events(spark, root)), table, 1)
    return read_version(spark, table, 1)


def posts_for_live_comments(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """Stored posts targeted by live comments: the posts are stored by hash of their key,
    and only the buckets that the comments' keys fall into are read."""
    live = wire_events(spark, root).where(F.col("event") == COMMENT)
    keys = live.select(F.col("followed_username").alias("username"), "photo_id")
    path, key = f"{new_run_dir(spark, 'post-store')}/table", ["username", "photo_id"]
    write_bucketed(_posts(spark, root), path, key, buckets)
    return read_keys(spark, path, keys, key, buckets, [*key, "g_comments"])


def user_posts_merge(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """Merge live uploads, likes and comments into the stored posts.

    The posts built from the archive are stored in hash buckets of the photo
    key; the live batch rewrites only the buckets it touches. Sets absorb
    repeats and live uploads replace photo fields, so a repeated batch changes
    nothing.
    """
    path = new_run_dir(spark, "user_posts")
    write_bucketed(user_posts(spark, root), f"{path}/table", ["username", "photo_id"], buckets)
    live = wire_events(spark, root).where(F.col("event").isin("photo-upload", "like", "comment"))
    live_keys = live.select(
        F.when(F.col("event") == "photo-upload", F.col("username")).otherwise(F.col("followed_username")).alias("username"),
        F.when(F.col("event") == "photo-upload", F.col("created_time")).otherwise(F.col("photo_id")).alias("photo_id"),
    )
    merge_touched_buckets(
        spark, f"{path}/table", live_keys, ["username", "photo_id"], ["username", "photo_id"], buckets,
        lambda old, _keys: TL.user_posts(old, live),
    )
    return read_bucketed(spark, f"{path}/table").select(*POST_COLUMNS)


def home_timelines_merge(spark: SparkSession, root: str) -> DataFrame:
    """Deliver live uploads and reactions into the feeds built from the archive,
    using the graph (archive plus live changes) as of each event's tick. Both are
    delivered at once, so the archive's feeds are not gathered twice."""
    from reachflow.operators.graph import edge_changes, follow_history

    live = wire_events(spark, root)
    changes = inputs.graph_changes(spark, root).unionByName(edge_changes(live)).groupBy(
        "followed_username", "follower_username", "tick"
    ).agg(F.bool_and("present").alias("present"))
    hist = follow_history(inputs.stored_edges(spark, root), changes)
    archived = inputs.photo_events(spark, root)
    events = archived.withColumn("live", F.lit(False)).unionByName(live.select(*archived.columns).withColumn("live", F.lit(True)))
    return TL.home_timelines(_timelines(spark, root), events, hist)


def _sorted_comments(expr: str) -> str:
    """DuckDB: the distinct (commenter, text) pairs of a list expression, sorted
    by commenter then text with NULLs first, as Spark's sort_array orders them."""
    return (
        "coalesce((SELECT list(c ORDER BY c.commenter NULLS FIRST, c.text NULLS FIRST) "
        f"FROM (SELECT DISTINCT unnest({expr}) AS c)), [])"
    )


# DuckDB statements of the feed jobs (see plans.sql).
REACTION_DELTAS_SQL = EVENTS_CTE + """
SELECT followed_username AS username, photo_id, make_timestamp(floor(es / 90)::BIGINT * 90 * 1000000) AS tick_start,
       coalesce(list_sort(list_distinct(list(follower_username) FILTER (WHERE event = 'like'))), []) AS g_likes,
       """ + _sorted_comments("list({'commenter': follower_username, 'text': text}) FILTER (WHERE event = 'comment')") + """ AS g_comments
FROM evs
WHERE event IN ('like', 'comment') AND followed_username IS NOT NULL AND photo_id IS NOT NULL AND follower_username IS NOT NULL
GROUP BY ALL
"""

_PHOTO_CTE = """
, up1 AS (
  SELECT username, created_time AS photo_id, floor(min(es) / 90)::BIGINT AS tick,
         max({'t': msg_topic, 'p': msg_partition, 'o': msg_offset,
              'f': {'g_tags': tags, 'latitude': latitude, 'longitude': longitude, 'photo_link': photo_link}}).f AS f
  FROM evs WHERE event = 'photo-upload' AND username IS NOT NULL GROUP BY ALL
), rx1 AS (
  SELECT DISTINCT followed_username AS username, photo_id, follower_username AS reactor, event,
         CASE WHEN event = 'comment' THEN text END AS text, floor(es / 90)::BIGINT AS tick
  FROM evs WHERE event IN ('like', 'comment')
    AND followed_username IS NOT NULL AND photo_id IS NOT NULL AND follower_username IS NOT NULL
)
"""

USER_POSTS_SQL = EVENTS_CTE + _PHOTO_CTE + """
, keys AS (
  SELECT username, photo_id FROM up1 UNION SELECT username, photo_id FROM rx1
  UNION SELECT username, photo_id FROM post_state
), lk AS (
  SELECT username, photo_id, list(DISTINCT reactor) AS l FROM rx1 WHERE event = 'like' GROUP BY ALL
), cm AS (
  SELECT username, photo_id, list(DISTINCT {'commenter': reactor, 'text': text}) AS c FROM rx1 WHERE event = 'comment' GROUP BY ALL
)
SELECT k.username, k.photo_id,
       """ + _sorted_comments("coalesce(cm.c, []) || coalesce(p.g_comments, [])") + """ AS g_comments,
       list_sort(list_distinct(coalesce(lk.l, []) || coalesce(p.g_likes, []))) AS g_likes,
       CASE WHEN u.f IS NOT NULL THEN u.f.g_tags ELSE p.g_tags END AS g_tags,
       CASE WHEN u.f IS NOT NULL THEN u.f.latitude ELSE p.latitude END AS latitude,
       CASE WHEN u.f IS NOT NULL THEN u.f.longitude ELSE p.longitude END AS longitude,
       CASE WHEN u.f IS NOT NULL THEN u.f.photo_link ELSE p.photo_link END AS photo_link
FROM keys k
LEFT JOIN up1 u USING (username, photo_id)
LEFT JOIN lk USING (username, photo_id)
LEFT JOIN cm USING (username, photo_id)
LEFT JOIN post_state p USING (username, photo_id)
"""

_DELIVERY_CTE = _PHOTO_CTE + """
, dup AS (
  SELECT g.fr AS viewer, u.username, u.photo_id, u.f
  FROM up1 u JOIN gall g ON g.fu = u.username AND g.tick <= u.tick
  GROUP BY g.fr, u.username, u.photo_id, u.f HAVING arg_max(g.present, g.tick)
), drx AS (
  SELECT g.fr AS viewer, r.username, r.photo_id, r.reactor, r.event, r.text
  FROM rx1 r JOIN gall g ON g.fu = r.username AND g.tick <= r.tick
  GROUP BY g.fr, r.username, r.photo_id, r.reactor, r.event, r.text, r.tick HAVING arg_max(g.present, g.tick)
)
"""

_HOME_CTE = """
, keys AS (
  SELECT viewer, photo_id, username FROM dup UNION SELECT viewer, photo_id, username FROM drx
  UNION SELECT timeline_username, photo_id, photo_username FROM timeline_state
), lk AS (
  SELECT viewer, photo_id, username, list(DISTINCT reactor) AS l FROM drx WHERE event = 'like' GROUP BY ALL
), cm AS (
  SELECT viewer, photo_id, username, list(DISTINCT {'commenter': reactor, 'text': text}) AS c FROM drx WHERE event = 'comment' GROUP BY ALL
), home AS (
  SELECT k.viewer AS timeline_username, k.photo_id, k.username AS photo_username,
         """ + _sorted_comments("coalesce(cm.c, []) || coalesce(t.g_comments, [])") + """ AS g_comments,
         list_sort(list_distinct(coalesce(lk.l, []) || coalesce(t.g_likes, []))) AS g_likes,
         CASE WHEN d.f IS NOT NULL THEN d.f.g_tags ELSE t.g_tags END AS g_tags,
         CASE WHEN d.f IS NOT NULL THEN d.f.latitude ELSE t.photo_latitude END AS photo_latitude,
         CASE WHEN d.f IS NOT NULL THEN d.f.photo_link ELSE t.photo_link END AS photo_link,
         CASE WHEN d.f IS NOT NULL THEN d.f.longitude ELSE t.photo_longitude END AS photo_longitude
  FROM keys k
  LEFT JOIN dup d ON d.viewer = k.viewer AND d.photo_id = k.photo_id AND d.username = k.username
  LEFT JOIN lk ON lk.viewer = k.viewer AND lk.photo_id = k.photo_id AND lk.username = k.username
  LEFT JOIN cm ON cm.viewer = k.viewer AND cm.photo_id = k.photo_id AND cm.username = k.username
  LEFT JOIN timeline_state t ON t.timeline_username = k.viewer AND t.photo_id = k.photo_id AND t.photo_username = k.username
), page AS (
  SELECT timeline_username, row_number() OVER (PARTITION BY timeline_username ORDER BY photo_id DESC, photo_username)::INTEGER AS rank,
         photo_id, photo_username, g_comments, g_likes, g_tags, photo_latitude, photo_link, photo_longitude
  FROM home QUALIFY rank <= 20
)
"""

HOME_TIMELINES_SQL = EVENTS_CTE + _DELIVERY_CTE + _HOME_CTE + """
SELECT * FROM home
"""

TIMELINE_PAGE_SQL = EVENTS_CTE + _DELIVERY_CTE + _HOME_CTE + """
SELECT * FROM page
"""

FEED_CARDS_SQL = EVENTS_CTE + _DELIVERY_CTE + _HOME_CTE + """
SELECT timeline_username, rank, photo_id, photo_username, g_tags, photo_link, len(g_likes)::INTEGER AS like_count,
       array_to_string(g_likes, ',') AS liked_by
FROM page WHERE photo_link IS NOT NULL AND photo_link <> ''
"""

FEED_COMMENTS_SQL = EVENTS_CTE + _DELIVERY_CTE + _HOME_CTE + """
SELECT timeline_username, rank, photo_id, photo_username, (generate_subscripts(g_comments, 1) - 1)::INTEGER AS pos,
       unnest(g_comments).commenter AS commenter, unnest(g_comments).text AS text
FROM page WHERE photo_link IS NOT NULL AND photo_link <> ''
"""

FAN_OUT_PHOTOS_SQL = EVENTS_CTE + _DELIVERY_CTE + """
SELECT viewer AS timeline_username, photo_id, username AS photo_username, f.g_tags AS g_tags,
       f.latitude AS photo_latitude, f.photo_link AS photo_link, f.longitude AS photo_longitude
FROM dup
"""

FAN_OUT_LIKES_SQL = EVENTS_CTE + _DELIVERY_CTE + """
SELECT DISTINCT viewer AS timeline_username, photo_id, username AS photo_username, reactor AS liker
FROM drx WHERE event = 'like'
"""

FAN_OUT_COMMENTS_SQL = EVENTS_CTE + _DELIVERY_CTE + """
SELECT DISTINCT viewer AS timeline_username, photo_id, username AS photo_username, reactor AS commenter, text
FROM drx WHERE event = 'comment'
"""

CONFORM_POSTS_TO_TIMELINE_SQL = """
SELECT username AS timeline_username, photo_id, username AS photo_username, coalesce(g_comments, []) AS g_comments,
       coalesce(g_likes, []) AS g_likes, g_tags, latitude AS photo_latitude, photo_link, longitude AS photo_longitude
FROM post_state
"""

APPEND_COMMENTS_SQL = EVENTS_CTE + """
, c AS (
  SELECT followed_username AS username, photo_id,
         list({'commenter': follower_username, 'text': text} ORDER BY created_time, msg_topic, msg_partition, msg_offset) AS l
  FROM evs WHERE event = 'comment' AND followed_username IS NOT NULL AND photo_id IS NOT NULL GROUP BY ALL
)
SELECT p.username, p.photo_id, coalesce(p.g_comments, []) || coalesce(c.l, []) AS comments
FROM post_state p LEFT JOIN c USING (username, photo_id)
"""

USER_DIRECTORY_SQL = EVENTS_CTE + """
, s AS (
  SELECT username, max({'created_time': created_time, 'full_name': full_name}) AS m
  FROM evs WHERE event = 'create-user' AND username IS NOT NULL GROUP BY username
)
SELECT username, m.created_time AS created_time, m.full_name AS full_name FROM s
UNION ALL
SELECT username, created_time, full_name FROM user_profiles WHERE username NOT IN (SELECT username FROM s)
"""


USER_DIRECTORY_MERGE_SQL = BOTH_LOGS_CTE + """
, arch AS (
  SELECT username, max({'created_time': created_time, 'full_name': full_name}) AS m
  FROM both_ev WHERE src = 'log' AND event = 'create-user' AND username IS NOT NULL GROUP BY username
), live AS (
  SELECT username, max({'created_time': created_time, 'full_name': full_name}) AS m
  FROM both_ev WHERE src = 'wire' AND event = 'create-user' AND username IS NOT NULL GROUP BY username
), base AS (
  SELECT username, m.created_time AS created_time, m.full_name AS full_name FROM arch
  UNION ALL
  SELECT username, created_time, full_name FROM user_profiles WHERE username NOT IN (SELECT username FROM arch)
)
SELECT username, m.created_time, m.full_name FROM live
UNION ALL
SELECT username, created_time, full_name FROM base WHERE username NOT IN (SELECT username FROM live)
"""


# Posts after the archive and the live messages: live uploads take precedence
# for photo fields, then the upload with the greatest message coordinates.
_POSTS_TAIL = "\n, keys AS (" + USER_POSTS_SQL.split("\n, keys AS (", 1)[1]

USER_POSTS_MERGE_SQL = WIRE_CTE + """
, lev AS (
  SELECT DISTINCT ON (msg_topic, msg_partition, msg_offset) *
  FROM event_log
  WHERE regexp_full_match(created_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(created_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), allp AS (
  SELECT false AS live, msg_topic, msg_partition, msg_offset, event, created_time, username, tags, photo_link,
         latitude, longitude, follower_username, followed_username, photo_id, text
  FROM lev WHERE event IN ('photo-upload', 'like', 'comment')
  UNION ALL
  SELECT true, msg_topic, msg_partition, msg_offset, event, created_time, username, tags, photo_link,
         latitude, longitude, follower_username, followed_username, photo_id, text
  FROM wev WHERE event IN ('photo-upload', 'like', 'comment')
), up1 AS (
  SELECT username, created_time AS photo_id,
         max({'l': live, 't': msg_topic, 'p': msg_partition, 'o': msg_offset,
              'f': {'g_tags': tags, 'latitude': latitude, 'longitude': longitude, 'photo_link': photo_link}}).f AS f
  FROM allp WHERE event = 'photo-upload' AND username IS NOT NULL GROUP BY ALL
), rx1 AS (
  SELECT DISTINCT followed_username AS username, photo_id, follower_username AS reactor, event,
         CASE WHEN event = 'comment' THEN text END AS text
  FROM allp WHERE event IN ('like', 'comment')
    AND followed_username IS NOT NULL AND photo_id IS NOT NULL AND follower_username IS NOT NULL
)""" + _POSTS_TAIL
