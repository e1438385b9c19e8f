"""Which brand a photo shows, and how brands spread from feed to feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachflow.functions.time import tick_of, tick_start
from reachflow.settings import MESSAGE_KEY, TICK_SECONDS


def resolve_brands(uploads: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The catalogue's brand of every upload (message key, tags, photo_link), by the first rule that
    gives one: its tag as it is ('tag'), without regard to case and outer blanks ('spelling'), or
    its photo link ('link'); else null and 'none'.

    ``catalogue`` (tag, link) may hold nulls and repeats; of several brands that fit a rule the
    smallest counts. Null, empty and blank text fits nothing.
    """
    filled = lambda column: F.when(F.trim(column) != "", F.col(column))
    spelling = lambda column: F.lower(F.trim(column))
    brands = catalogue.select(F.col("tag").alias("brand"), filled("link").alias("link")).filter("brand is not null").distinct()
    rules = [("tag", filled("tags"), F.col("brand")), ("spelling", spelling(filled("tags")), spelling("brand")), ("link", filled("photo_link"), F.col("link"))]
    rows = uploads
    for rule, given, known in rules:
        # one brand for each key, so no upload is doubled
        of_key = brands.groupBy(known.alias("_key")).agg(F.min("brand").alias(f"by_{rule}")).filter("_key is not null")
        rows = rows.withColumn("_given", given).join(of_key, F.col("_given") == F.col("_key"), "left").drop("_given", "_key")
    matched = F.coalesce(*[F.when(F.col(f"by_{rule}").isNotNull(), F.lit(rule)) for rule, *_ in rules], F.lit("none"))
    return rows.select(*MESSAGE_KEY, "tags", F.coalesce("by_tag", "by_spelling", "by_link").alias("brand"), matched.alias("matched_by"))


def first_exposures(uploads: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """When each user first saw a tag (username, tag, seen) in an upload (username, tags, event_time)
    of somebody whom they followed at its tick.

    Followers of one owner mostly came in the same few ticks. The first upload of a tag is therefore
    found for each of the owner's follow intervals, and only that one is copied to the followers:
    one row for each follower, owner and tag, however many photos there are.
    """
    ups = uploads.groupBy("username", F.col("tags").alias("tag"), tick_start(tick_of("event_time", tick_seconds), tick_seconds).alias("at")).agg(F.min("event_time").alias("seen"))
    interval = [F.col("followed_username").alias("owner"), F.col("valid_from").alias("from"), F.col("valid_to").alias("to")]
    spans = history.select(*interval).distinct()
    inside = (F.col("from").isNull() | (F.col("from") <= F.col("at"))) & (F.col("to").isNull() | (F.col("at") < F.col("to")))
    first = ups.join(spans, (F.col("username") == F.col("owner")) & inside).groupBy("owner", "from", "to", "tag").agg(F.min("seen").alias("seen"))
    members = history.select(F.col("followed_username").alias("m_owner"), F.col("valid_from").alias("m_from"), F.col("valid_to").alias("m_to"), F.col("follower_username").alias("username"))
    same = (F.col("owner") == F.col("m_owner")) & F.col("from").eqNullSafe(F.col("m_from")) & F.col("to").eqNullSafe(F.col("m_to"))
    fanned = first.join(members, same).filter("username <> owner")
    return fanned.groupBy("username", "tag").agg(F.min("seen").alias("seen"))


def brand_adoption(uploads: DataFrame, history: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """For every uploaded tag: how many users saw it before they posted it, if they ever did
    (exposed), how many of these posted it later (adopted), how many posted it without having seen
    it before (unprompted), and adopted as a percentage of exposed."""
    uploads = uploads.dropna(subset=["username", "tags"])
    seen = first_exposures(uploads, history, tick_seconds).select("tag", "username", "seen", F.lit(None).cast("timestamp").alias("posted"))
    posted = uploads.select(F.col("tags").alias("tag"), "username", F.lit(None).cast("timestamp").alias("seen"), F.col("event_time").alias("posted"))
    users = seen.union(posted).groupBy("tag", "username").agg(F.min("seen").alias("seen"), F.min("posted").alias("posted"))
    exposed = F.col("seen").isNotNull() & (F.col("posted").isNull() | (F.col("posted") > F.col("seen")))
    count = lambda condition: F.count_if(condition).cast("long")
    rows = users.groupBy("tag").agg(
        count(exposed).alias("exposed"), count(exposed & F.col("posted").isNotNull()).alias("adopted"), count(F.col("posted").isNotNull() & ~exposed).alias("unprompted")
    )
    return rows.withColumn("adoption_rate", F.try_divide(100 * F.col("adopted"), F.col("exposed")))
