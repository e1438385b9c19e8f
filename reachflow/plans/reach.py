"""Brand reach jobs: matched photo reactions, audiences, reach, engagement and
the served reach table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.operators import reach as R
from reachflow.operators import reports
from reachflow.operators.state import replace_rows
from reachflow.operators.trends import top_per_window
from reachflow.plans import inputs
from reachflow.plans.sql import AUDIENCE_CTE, EVENTS_CTE
from reachflow.sources.stores import write_version
from reachflow.sources.tables import new_run_dir, read_table

REACH_VALUES = ["reach", "comment_frequency", "like_frequency"]


def photo_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Reactions matched to photos uploaded in the same window, with the photo's tag."""
    return inputs.pairs(spark, root)


PHOTO_REACTIONS_SQL = EVENTS_CTE + """
SELECT window_start, window_end, username, photo_id, tag, reactor, event FROM pairs
"""


def brand_like_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matched likes per window and tag (repeats counted)."""
    return R.brand_like_counts(inputs.pairs(spark, root))


BRAND_LIKE_COUNTS_SQL = EVENTS_CTE + """
SELECT window_start, window_end, tag, count(*)::BIGINT AS like_frequency
FROM pairs WHERE event = 'like' GROUP BY ALL
"""


def brand_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matched comments per window and tag (repeats counted)."""
    return R.brand_comment_counts(inputs.pairs(spark, root))


BRAND_COMMENT_COUNTS_SQL = EVENTS_CTE + """
SELECT window_start, window_end, tag, count(*)::BIGINT AS comment_frequency
FROM pairs WHERE event = 'comment' GROUP BY ALL
"""


def first_degree_audience(spark: SparkSession, root: str) -> DataFrame:
    """Followers of the owners of reacted photos, per window and tag."""
    return R.first_degree_audience(inputs.pairs(spark, root), inputs.history(spark, root))


FIRST_DEGREE_AUDIENCE_SQL = EVENTS_CTE + """
, seeds AS (SELECT DISTINCT window_start, window_end, k, tag, username AS seed FROM pairs)
""" + AUDIENCE_CTE + """
SELECT DISTINCT window_start, window_end, tag, viewer FROM audience
"""


def second_degree_audience(spark: SparkSession, root: str) -> DataFrame:
    """Followers of the reactors of a tag's photos, per window and tag."""
    return R.second_degree_audience(inputs.pairs(spark, root), inputs.history(spark, root))


SECOND_DEGREE_AUDIENCE_SQL = EVENTS_CTE + """
, seeds AS (SELECT DISTINCT window_start, window_end, k, tag, reactor AS seed FROM pairs WHERE reactor IS NOT NULL)
""" + AUDIENCE_CTE + """
SELECT DISTINCT window_start, window_end, tag, viewer FROM audience
"""


def brand_audience(spark: SparkSession, root: str) -> DataFrame:
    """Both audiences stacked (a viewer in both appears twice), before distinct counting."""
    p, h = inputs.pairs(spark, root), inputs.history(spark, root)
    return R.brand_audience(R.first_degree_audience(p, h), R.second_degree_audience(p, h))


BRAND_AUDIENCE_SQL = FIRST_DEGREE_AUDIENCE_SQL.replace(
    "SELECT DISTINCT window_start, window_end, tag, viewer FROM audience",
    """, first_audience AS (SELECT DISTINCT window_start, window_end, tag, viewer FROM audience)
, seeds2 AS (SELECT DISTINCT window_start, window_end, k, tag, reactor AS seed FROM pairs WHERE reactor IS NOT NULL)
, second_src AS (
  SELECT s.window_start, s.window_end, s.tag, s.seed, g.fr AS viewer, g.tick, g.present
  FROM seeds2 s JOIN gall g ON g.fu = s.seed AND g.tick <= s.k + 3
), second_audience AS (
  SELECT DISTINCT window_start, window_end, tag, viewer FROM (
    SELECT window_start, window_end, tag, seed, viewer FROM second_src
    GROUP BY window_start, window_end, tag, seed, viewer HAVING arg_max(present, tick))
)
SELECT * FROM first_audience UNION ALL SELECT * FROM second_audience""",
)


def unique_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct audience per window and non-NULL tag."""
    return R.unique_reach(inputs.pairs(spark, root), inputs.history(spark, root), exact=True)


UNIQUE_REACH_SQL = EVENTS_CTE + """
, seeds AS (
  SELECT DISTINCT window_start, window_end, k, tag, username AS seed FROM pairs WHERE tag IS NOT NULL
  UNION
  SELECT DISTINCT window_start, window_end, k, tag, reactor FROM pairs WHERE tag IS NOT NULL AND reactor IS NOT NULL
)
""" + AUDIENCE_CTE + """
SELECT window_start, window_end, tag, count(DISTINCT viewer)::BIGINT AS reach FROM audience GROUP BY ALL
"""


def brand_reach(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: exact reach with comment and like counts per window and brand."""
    return R.brand_reach(inputs.pairs(spark, root), inputs.history(spark, root), exact=True)


BRAND_REACH_SQL = EVENTS_CTE + """
, counts AS (
  SELECT window_start, window_end, tag,
         count(*) FILTER (WHERE event = 'comment')::BIGINT AS comment_frequency,
         count(*) FILTER (WHERE event = 'like')::BIGINT AS like_frequency
  FROM pairs WHERE tag IS NOT NULL GROUP BY ALL
), seeds AS (
  SELECT DISTINCT window_start, window_end, k, tag, username AS seed FROM pairs WHERE tag IS NOT NULL
  UNION
  SELECT DISTINCT window_start, window_end, k, tag, reactor FROM pairs WHERE tag IS NOT NULL AND reactor IS NOT NULL
)
""" + AUDIENCE_CTE + """
, reach AS (
  SELECT window_start, window_end, tag, count(DISTINCT viewer)::BIGINT AS reach FROM audience GROUP BY ALL
)
SELECT r.window_start, r.window_end, r.tag, r.reach, c.comment_frequency, c.like_frequency
FROM reach r JOIN counts c USING (window_start, window_end, tag)
WHERE r.reach > 0 AND c.comment_frequency > 0 AND c.like_frequency > 0
"""


def brand_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Brand reach with the audience estimated by a mergeable sketch (about 1.6%
    standard error); counts stay exact."""
    return R.brand_reach(inputs.pairs(spark, root), inputs.history(spark, root), exact=False)


def latest_brand_reach(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's reach and counts from the last window in which it had a row."""
    latest = R.latest_brand_reach(inputs.pairs(spark, root), inputs.history(spark, root))
    return latest.select("tag", *REACH_VALUES, "window_end")


LATEST_BRAND_REACH_SQL = BRAND_REACH_SQL.replace(
    "SELECT r.window_start, r.window_end, r.tag, r.reach",
    ", br AS (SELECT r.window_start, r.window_end, r.tag, r.reach",
).rstrip() + """
)
SELECT tag, arg_max(reach, window_end) AS reach, arg_max(comment_frequency, window_end) AS comment_frequency,
       arg_max(like_frequency, window_end) AS like_frequency, max(window_end) AS window_end
FROM br GROUP BY tag
"""


def merged_served_reach(spark: SparkSession, root: str) -> DataFrame:
    """The served reach table after publishing the latest exact reach rows: whole
    rows replaced by tag, other tags untouched."""
    snapshot = latest_brand_reach(spark, root).select("tag", *REACH_VALUES)
    served = read_table(spark, root, "served_reach").select("tag", *REACH_VALUES)
    return replace_rows(served, snapshot, ["tag"])


def merge_served_reach(spark: SparkSession, root: str) -> DataFrame:
    """Publish into a new version of the served reach table and read it back."""
    path = new_run_dir(spark, "served_reach")
    write_version(merged_served_reach(spark, root), path, 1)
    return spark.read.parquet(f"{path}/v={1:012d}")


MERGE_SERVED_REACH_SQL = LATEST_BRAND_REACH_SQL.replace(
    "SELECT tag, arg_max(reach, window_end) AS reach", ", snap AS (SELECT tag, arg_max(reach, window_end) AS reach"
).rstrip() + """
)
SELECT tag, reach, comment_frequency, like_frequency FROM snap
UNION ALL
SELECT tag, reach, comment_frequency, like_frequency FROM served_reach WHERE tag NOT IN (SELECT tag FROM snap)
"""


def engagement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Served reach rows with comment, like and total engagement as percentages of reach."""
    return reports.engagement_rates(merge_served_reach(spark, root))


ENGAGEMENT_RATES_SQL = MERGE_SERVED_REACH_SQL.replace(
    "SELECT tag, reach, comment_frequency, like_frequency FROM snap\nUNION ALL",
    ", served AS (SELECT tag, reach, comment_frequency, like_frequency FROM snap\nUNION ALL",
).rstrip() + """
)
SELECT tag, reach, comment_frequency, like_frequency,
       CASE WHEN reach <> 0 THEN floor((comment_frequency * 2000000 + reach)::DOUBLE / (2 * reach)) / 10000 END AS comment_rate,
       CASE WHEN reach <> 0 THEN floor((like_frequency * 2000000 + reach)::DOUBLE / (2 * reach)) / 10000 END AS like_rate,
       CASE WHEN reach <> 0 THEN floor(((comment_frequency + like_frequency) * 2000000 + reach)::DOUBLE / (2 * reach)) / 10000 END AS engagement_rate
FROM served
"""


def top_brand_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The 20 served brands with the highest engagement rate, ranked."""
    return reports.top_brand_metrics(engagement_rates(spark, root))


TOP_BRAND_METRICS_SQL = ENGAGEMENT_RATES_SQL.replace(
    "SELECT tag, reach, comment_frequency, like_frequency,\n       CASE",
    ", rated AS (SELECT tag, reach, comment_frequency, like_frequency,\n       CASE",
).rstrip() + """
)
SELECT row_number() OVER (ORDER BY engagement_rate DESC NULLS LAST, tag)::INTEGER AS rank, tag, reach,
       comment_frequency, like_frequency, comment_rate, like_rate, engagement_rate
FROM rated ORDER BY engagement_rate DESC NULLS LAST, tag LIMIT 20
"""


def format_rates(spark: SparkSession, root: str) -> DataFrame:
    """The top brand metrics with rates as text ('33.33%')."""
    return reports.format_rates(top_brand_metrics(spark, root))


def metrics_json(spark: SparkSession, root: str) -> DataFrame:
    """The top brand metrics as one JSON object per brand."""
    return reports.metrics_json(top_brand_metrics(spark, root))


def top_engagement_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Which brands had the highest engagement rate in each window: exact reach,
    counts and rates, top 20 per window."""
    rated = reports.engagement_rates(brand_reach(spark, root))
    ranked = top_per_window(rated, [F.desc_nulls_last("engagement_rate"), F.asc("tag")])
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), *reports.METRIC_COLUMNS, *reports.RATE_COLUMNS
    )


TOP_ENGAGEMENT_BY_WINDOW_SQL = BRAND_REACH_SQL.replace(
    "SELECT r.window_start, r.window_end, r.tag, r.reach",
    ", br AS (SELECT r.window_start, r.window_end, r.tag, r.reach",
).rstrip() + """
), rated AS (
  SELECT *, floor((comment_frequency * 2000000 + reach)::DOUBLE / (2 * reach)) / 10000 AS comment_rate,
         floor((like_frequency * 2000000 + reach)::DOUBLE / (2 * reach)) / 10000 AS like_rate,
         floor(((comment_frequency + like_frequency) * 2000000 + reach)::DOUBLE / (2 * reach)) / 10000 AS engagement_rate
  FROM br
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY engagement_rate DESC, tag) AS rank FROM rated
)
SELECT window_start, window_end, rank::INTEGER AS rank, tag, reach, comment_frequency, like_frequency,
       comment_rate, like_rate, engagement_rate
FROM ranked WHERE rank <= 20
"""
