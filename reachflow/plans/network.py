"""Jobs on influence: who stands high in the follow graph, whom to follow, whom to hire for a
campaign, and which brands spread through feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.operators import brands, network
from reachflow.plans import inputs
from reachflow.plans.graph import FOLLOWERS_OF_SQL, follow_graph
from reachflow.plans.sql import EVENTS_CTE
from reachflow.settings import PHOTO_UPLOAD
from reachflow.sources.events import distinct_messages, read_events
from reachflow.sources.tables import read_table


def influencer_rank(spark: SparkSession, root: str) -> DataFrame:
    """Standing of every user in the follow graph; a follower counts more the higher they stand."""
    return network.influencer_rank(follow_graph(spark, root))


def follow_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20 accounts for every user that those they follow do follow, but they don't."""
    return network.follow_suggestions(follow_graph(spark, root))


FOLLOW_SUGGESTIONS_SQL = EVENTS_CTE + """
, g AS (
  SELECT fr AS a, fu AS b FROM gall WHERE fr <> fu GROUP BY fu, fr HAVING arg_max(present, tick)
), shared AS (
  SELECT x.a AS username, y.b AS suggested, count(*)::BIGINT AS shared
  FROM g x JOIN g y ON y.a = x.b WHERE x.a <> y.b GROUP BY ALL
), ranked AS (
  SELECT username, row_number() OVER (PARTITION BY username ORDER BY shared DESC, suggested)::INT AS rank, suggested, shared
  FROM shared s WHERE NOT EXISTS (FROM g WHERE g.a = s.username AND g.b = s.suggested)
)
FROM ranked WHERE rank <= 20
"""


def campaign_influencers(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20 uploaders of every tag who together reach most people."""
    uploads = read_events(spark, root, [PHOTO_UPLOAD], ["username", "tags"])
    return network.campaign_influencers(uploads.select(F.col("tags").alias("tag"), "username"), follow_graph(spark, root))


def brand_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Of the people who saw a brand in their feed, how many later posted it themselves."""
    uploads = read_events(spark, root, [PHOTO_UPLOAD], ["username", "tags"])
    return brands.brand_adoption(uploads, inputs.history(spark, root))


BRAND_ADOPTION_SQL = FOLLOWERS_OF_SQL.replace("SELECT msg_topic, msg_partition, msg_offset, username, created_time AS photo_id, g.fr AS follower_username\nFROM up", """, fo AS (
SELECT msg_topic, msg_partition, msg_offset, username, created_time, g.fr AS viewer
FROM up""") + """), tagged AS (
  SELECT msg_topic, msg_partition, msg_offset, username, tags AS tag, et FROM evs
  WHERE event = 'photo-upload' AND username IS NOT NULL AND tags IS NOT NULL
), seen AS (
  SELECT tag, viewer AS username, min(et) AS s FROM fo JOIN tagged t USING (msg_topic, msg_partition, msg_offset)
  WHERE viewer <> t.username GROUP BY ALL
), posted AS (
  SELECT tag, username, min(et) AS p FROM tagged GROUP BY ALL
), both_times AS (
  SELECT tag, username, s, p, s IS NOT NULL AND (p IS NULL OR p > s) AS is_exposed
  FROM seen FULL JOIN posted USING (tag, username)
)
SELECT tag, count(*) FILTER (is_exposed) AS exposed, count(*) FILTER (is_exposed AND p IS NOT NULL) AS adopted,
       count(*) FILTER (p IS NOT NULL AND NOT is_exposed) AS unprompted,
       100 * count(*) FILTER (is_exposed AND p IS NOT NULL) / nullif(count(*) FILTER (is_exposed), 0) AS adoption_rate
FROM both_times GROUP BY tag
"""


def resolve_brands(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue brand of every uploaded photo, and by which rule it was found."""
    uploads = distinct_messages(read_table(spark, root, "event_log").where(F.col("event") == PHOTO_UPLOAD), ["tags", "photo_link"])
    return brands.resolve_brands(uploads, read_table(spark, root, "brand_tags"))


RESOLVE_BRANDS_SQL = """
WITH up AS (
  SELECT DISTINCT msg_topic, msg_partition, msg_offset, tags, photo_link FROM event_log WHERE event = 'photo-upload'
), found AS (
  SELECT up.*,
         (SELECT min(tag) FROM brand_tags b WHERE b.tag = up.tags AND trim(up.tags, ' ') <> '') AS t,
         (SELECT min(tag) FROM brand_tags b WHERE lower(trim(b.tag, ' ')) = lower(trim(up.tags, ' ')) AND trim(up.tags, ' ') <> '') AS s,
         (SELECT min(tag) FROM brand_tags b WHERE b.link = up.photo_link AND trim(up.photo_link, ' ') <> '') AS l
  FROM up
)
SELECT msg_topic, msg_partition, msg_offset, tags, coalesce(t, s, l) AS brand,
       CASE WHEN t IS NOT NULL THEN 'tag' WHEN s IS NOT NULL THEN 'spelling' WHEN l IS NOT NULL THEN 'link' ELSE 'none' END AS matched_by
FROM found
"""
