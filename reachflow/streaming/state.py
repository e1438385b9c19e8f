"""One streaming job that keeps users, the follow graph, posts, home feeds, the
three window metrics and the served tables current from the event stream.

Every micro-batch goes through ``foreachBatch`` (``LiveStateJob.process``):

1. The batch's parsed events are kept in a retained-events store, one folder
   per batch id (a retried batch overwrites its own folder).
2. Keyed state tables (graph, users, posts, feeds) live in hash buckets of
   their key; a batch rewrites only the buckets it touches, with merges that
   are idempotent, so a retry changes nothing.
3. Window metrics (brand and influencer counts, brand reach) are recomputed
   for the windows the batch can change, from the retained events and the
   graph history, and replace those windows' rows. A late message therefore
   lands in the windows of its own created_time, and a late follow change
   re-reads the windows from its tick on.
4. Served tables take, per key, the value of its last closed window.

Ticks and windows come from created_time (not arrival), so the final state
equals the batch jobs over the archive plus the parsed live messages,
whatever the batch boundaries.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reachflow.operators import reach as R
from reachflow.operators import trends as TR
from reachflow.operators import timelines as TL
from reachflow.operators.graph import (
    EDGE,
    edge_changes,
    follow_history,
    history_from_changes,
    latest_edge_state,
    merge_edge_state,
    stored_state,
)
from reachflow.operators.state import replace_rows
from reachflow.settings import COMMENT, CREATE_USER, LIKE, PHOTO_UPLOAD, SLIDE_SECONDS, TICK_SECONDS, TIMELINE_COLUMNS, WINDOW_SECONDS
from reachflow.sources.messages import EVENT_COLUMNS
from reachflow.sources.stores import (
    bucket_of,
    merge_touched_buckets,
    read_bucketed,
    read_version,
    version_path,
    rewrite_buckets,
    key_buckets,
    touched_buckets,
    write_bucketed,
    write_version,
)
from reachflow.streaming.ingest import _trigger

PHOTO_KEY = ["username", "photo_id"]
#: A viewer's rows of one owner's photos share a bucket.
FEED_BUCKET = ["timeline_username", "photo_username"]
#: Stands for the archive where batches are numbered.
ARCHIVED = -1
PARTS = ("graph", "users", "posts", "timelines", "metrics", "reach", "served")
# Served tables: (metric table, key column, value columns).
_SERVED = (
    ("brands", "tag", ["frequency"]),
    ("influencers", "username", ["frequency"]),
    ("reach", "tag", ["reach", "comment_frequency", "like_frequency"]),
)

_COMMENTS = "array<struct<commenter:string,text:string>>"
# Layout of every bucketed state table (without its bucket column).
_TABLE_DDL = {
        "graph": "followed_username string, follower_username string, tick bigint, present boolean",
        "changes": "followed_username string, follower_username string, tick bigint, present boolean",
        "history": "followed_username string, follower_username string, valid_from timestamp, valid_to timestamp",
        "users": "username string, created_time string, full_name string, live boolean",
        "posts": f"username string, photo_id string, g_comments {_COMMENTS}, g_likes array<string>, "
                 "g_tags string, latitude string, longitude string, photo_link string",
        "timelines": f"timeline_username string, photo_id string, photo_username string, g_comments {_COMMENTS}, "
                     "g_likes array<string>, g_tags string, photo_latitude string, photo_link string, photo_longitude string",
        "brands": "window_start timestamp, window_end timestamp, tag string, frequency bigint",
        "influencers": "window_start timestamp, window_end timestamp, username string, frequency bigint",
        "reach": "window_start timestamp, window_end timestamp, tag string, reach bigint, "
                 "comment_frequency bigint, like_frequency bigint",
}


class _Schemas:
    """Table layouts, parsed on first use (parsing needs a running session)."""

    def __init__(self):
        self._cache = {}

    def __getitem__(self, name: str) -> T.StructType:
        if name not in self._cache:
            self._cache[name] = T.StructType.fromDDL(_TABLE_DDL[name])
        return self._cache[name]


SCHEMAS = _Schemas()


@dataclass
class StoredState:
    """The stored tables a job starts from and the archived events before the
    stream; any of them may be None when the part using it is off."""

    follow_edges: DataFrame | None = None
    archive_events: DataFrame | None = None
    user_profiles: DataFrame | None = None
    post_state: DataFrame | None = None
    timeline_state: DataFrame | None = None
    served: dict = field(default_factory=dict)


class LiveStateJob:
    """Folders under ``root`` hold every state table of the job."""

    def __init__(self, spark: SparkSession, root: str, parts=PARTS, buckets: int = 32, spread: int = 4):
        """``buckets`` hash buckets per state table; the graph tables spread each
        followed user's edges over ``spread`` of them (by follower), so one
        very popular account does not make one huge bucket."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = set(parts)
        self.buckets = buckets
        self.spread = spread
        self._touched = {}

    def _edge_buckets(self) -> dict:
        return {"spread_by": "follower_username", "spread": self.spread}

    # ----- layout -------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return read_bucketed(self.spark, self.path(name), SCHEMAS[name]).drop("bucket")

    def retained(self, first_day: str | None = None) -> DataFrame:
        """Retained live events, optionally only those of days >= ``first_day``
        (a folder test, so earlier days are not read)."""
        df = self.spark.read.schema(_retained_schema()).parquet(self.path("retained"))
        if first_day is not None:
            df = df.where(F.col("event_day") >= F.lit(first_day))
        return df.drop("event_day", "batch")

    # ----- initial state ------------------------------------------------
    def initialize(self, stored: StoredState) -> None:
        """Build every state table from the stored tables and the archive. Run
        once before the first start; a restart resumes from the checkpoint
        and the tables as they are."""
        spark = self.spark
        archive = stored.archive_events
        empty_events = spark.createDataFrame([], _event_schema())
        if archive is None:
            archive = empty_events
        archive = archive.select(*EVENT_COLUMNS)
        # The retained store starts empty.
        spark.createDataFrame([], _retained_schema()).write.mode("overwrite").partitionBy(
            "event_day", "batch").parquet(self.path("retained"))
        changes = edge_changes(archive)
        edges = stored.follow_edges.select(*EDGE)
        if self.parts & {"graph", "timelines", "reach"}:
            state = latest_edge_state(edges, changes)
            write_bucketed(state, self.path("graph"), ["followed_username"], self.buckets, **self._edge_buckets())
            # Every change of every edge (stored edges as rows before all ticks)
            # and the validity intervals derived from them, both bucketed by the
            # followed user, so a batch rewrites and reads only its users' buckets.
            all_changes = stored_state(edges).unionByName(changes.select(*EDGE, "tick", "present"))
            write_bucketed(all_changes, self.path("changes"), ["followed_username"], self.buckets, **self._edge_buckets())
            write_bucketed(history_from_changes(all_changes), self.path("history"), ["followed_username"], self.buckets,
                           **self._edge_buckets())
        if "users" in self.parts:
            users = TL.user_directory(stored.user_profiles, archive).withColumn("live", F.lit(False))
            write_bucketed(users, self.path("users"), ["username"], self.buckets)
        if "posts" in self.parts:
            write_bucketed(TL.user_posts(stored.post_state, archive), self.path("posts"), PHOTO_KEY, self.buckets)
        if "timelines" in self.parts:
            hist = follow_history(edges, changes)
            feeds = TL.home_timelines(stored.timeline_state, archive, hist)
            write_bucketed(feeds, self.path("timelines"), FEED_BUCKET, self.buckets)
            # what feeds are built from, for the viewers and owners that late changes concern
            write_bucketed(stored.timeline_state.select(*TIMELINE_COLUMNS), self.path("stored_feeds"), FEED_BUCKET, self.buckets)
            self._retain_photos(archive, ARCHIVED)
        if "metrics" in self.parts:
            for name in ("brands", "influencers"):
                write_bucketed(spark.createDataFrame([], SCHEMAS[name]), self.path(name), ["window_start"], self.buckets)
        if "reach" in self.parts:
            write_bucketed(spark.createDataFrame([], SCHEMAS["reach"]), self.path("reach"), ["window_start"], self.buckets)
        if "served" in self.parts:
            for name, df in stored.served.items():
                write_version(df, self.path(f"served_{name}"), 0)

    # ----- per batch ----------------------------------------------------
    def _retain(self, events: DataFrame, batch_id: int) -> None:
        """Keep the batch's events in folders by event day and batch id; a retry
        of the batch replaces exactly its own folders."""
        rows = events.select(*EVENT_COLUMNS).withColumns(
            {"event_day": F.substring("created_time", 1, 10), "batch": F.lit(int(batch_id))}
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_day", "batch")
            .parquet(self.path("retained"))
        )

    def _update_history(self, batch: DataFrame) -> None:
        """Merge the batch's edge changes into the change table and recompute the
        validity intervals of the touched buckets only."""
        changes = edge_changes(batch)
        touched = merge_touched_buckets(
            self.spark, self.path("changes"), changes, ["followed_username"], ["followed_username"], self.buckets,
            lambda old, new: old.unionByName(new.select(*old.columns)).groupBy(*EDGE, "tick").agg(
                F.bool_and("present").alias("present")),
            SCHEMAS["changes"], **self._edge_buckets(),
        )
        if touched:
            part = read_bucketed(self.spark, self.path("changes"), SCHEMAS["changes"], touched).drop("bucket")
            hist = history_from_changes(part).withColumn(
                "bucket", bucket_of(["followed_username"], self.buckets, **self._edge_buckets()))
            rewrite_buckets(self.spark, self.path("history"), hist, touched)

    def history_for(self, users: DataFrame) -> DataFrame:
        """Graph history of the edges whose target is one of ``users``, read from
        those users' buckets only."""
        targets = users.select(F.col(users.columns[0]).alias("followed_username")).where(
            F.col("followed_username").isNotNull()).distinct()
        wanted = key_buckets(targets, ["followed_username"], self.buckets, self.spread)
        hist = read_bucketed(self.spark, self.path("history"), SCHEMAS["history"], wanted)
        return hist.drop("bucket").join(targets, "followed_username", "left_semi")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*EVENT_COLUMNS).persist()
        self._retain(batch, batch_id)
        if self.parts & {"graph", "timelines", "reach"}:
            self._update_history(batch)
        if "graph" in self.parts:
            changes = edge_changes(batch)
            merge_touched_buckets(
                self.spark, self.path("graph"), changes, ["followed_username"], ["followed_username"], self.buckets,
                lambda old, new: merge_edge_state(old, new), SCHEMAS["graph"],
                **self._edge_buckets(),
            )
        if "users" in self.parts:
            signups = batch.where((F.col("event") == CREATE_USER) & F.col("username").isNotNull())
            merge_touched_buckets(
                self.spark, self.path("users"), signups, ["username"], ["username"], self.buckets,
                _merge_live_users, SCHEMAS["users"],
            )
        if "posts" in self.parts:
            photo = batch.where(F.col("event").isin(PHOTO_UPLOAD, LIKE, COMMENT))
            merge_touched_buckets(
                self.spark, self.path("posts"), _photo_keys(photo), PHOTO_KEY, PHOTO_KEY, self.buckets,
                lambda old, ev: TL.user_posts(old, photo), SCHEMAS["posts"],
            )
        if "timelines" in self.parts:
            self._update_feeds(batch, batch_id)
        if "metrics" in self.parts or "reach" in self.parts:
            self._refresh_windows(batch)
        if "served" in self.parts:
            self._advance_newest(batch)
            self.publish(batch_id)
        batch.unpersist()

    def _retain_photos(self, events: DataFrame, batch_id: int) -> None:
        """Keep uploads and reactions in folders by bucket of the photo's owner and by batch."""
        photo = events.select(*EVENT_COLUMNS).where(F.col("event").isin(PHOTO_UPLOAD, LIKE, COMMENT))
        rows = photo.withColumn("owner", _photo_owner()).where(F.col("owner").isNotNull()).withColumns(
            {"bucket": bucket_of(["owner"], self.buckets), "batch": F.lit(int(batch_id))})
        (
            rows.drop("owner").hint("rebalance", "bucket").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(self.path("photo_events"))
        )

    def _update_feeds(self, batch: DataFrame, batch_id: int) -> None:
        """Deliver the batch's photo events, and correct what earlier ones delivered.

        A follow or unfollow may arrive after events that it should have decided. For every
        viewer and owner between whom the batch changed anything, the viewer's rows of the
        owner's photos are therefore built anew from the stored feeds and all retained events,
        under the graph as it is known now.
        """
        self._retain_photos(batch, batch_id)
        photo = batch.where(F.col("event").isin(PHOTO_UPLOAD, LIKE, COMMENT))
        pair = {"follower_username": "timeline_username", "followed_username": "photo_username"}
        edges = edge_changes(batch).select(*pair).distinct().persist()
        changed = edges.withColumnsRenamed(pair)
        followers = self.history_for(_photo_keys(photo).select("username")).join(edges, [*pair], "left_anti")
        owners = edges.select(F.col("followed_username").alias("owner")).distinct()
        wanted = touched_buckets(owners, ["owner"], self.buckets)
        schema = T.StructType.fromDDL(_event_schema() + ", bucket int, batch int")
        kept = self.spark.read.schema(schema).parquet(self.path("photo_events")).where(F.col("bucket").isin(wanted))
        kept = kept.withColumn("owner", _photo_owner()).join(owners, "owner", "left_semi")
        history = self.history_for(owners).join(edges, [*pair], "left_semi")
        pairs = followers.select(*pair).distinct().withColumnsRenamed(pair).unionByName(changed)
        touched = touched_buckets(pairs, FEED_BUCKET, self.buckets)
        if touched:
            read = lambda name: read_bucketed(self.spark, self.path(name), SCHEMAS["timelines"], touched).drop("bucket")
            stored = read("stored_feeds").join(changed, FEED_BUCKET, "left_semi").select(*TIMELINE_COLUMNS)
            corrected = TL.home_timelines(stored, kept.withColumn("live", F.col("batch") != ARCHIVED), history)
            others = read("timelines").join(changed, FEED_BUCKET, "left_anti").select(*TIMELINE_COLUMNS)
            feeds = TL.home_timelines(others, photo, followers).unionByName(corrected)
            rewrite_buckets(self.spark, self.path("timelines"), feeds.withColumn("bucket", bucket_of(FEED_BUCKET, self.buckets)), touched)
        edges.unpersist()

    def _refresh_windows(self, batch: DataFrame) -> None:
        photo_types = (PHOTO_UPLOAD, LIKE, COMMENT)
        photo = batch.where(F.col("event").isin(*photo_types))
        touched = photo.select(_window_start()).distinct().persist()
        span = _span(touched)
        if span is not None and "metrics" in self.parts:
            events = self._retained_span(span, photo_types)
            for name, counts in (("brands", TR.brand_frequency(events)), ("influencers", TR.influencer_frequency(events))):
                fresh = counts.join(touched, "window_start", "left_semi")
                self._replace_windows(name, touched, fresh)
        if "reach" in self.parts:
            # A change of an edge into user u at tick k can change the reach of
            # windows whose last tick is k or later and whose seeds include u;
            # a window's seeds are among the users of its photo events.
            changes = edge_changes(batch)
            first_change = changes.agg(F.min("tick").alias("k")).first()["k"]
            touched_reach = touched
            if first_change is not None:
                since = int(first_change) * TICK_SECONDS
                targets = changes.select(F.col("followed_username").alias("_u")).distinct()
                retained_photo = self.retained(_day(since - WINDOW_SECONDS)).where(F.col("event").isin(*photo_types))
                users = F.explode(F.array("username", "followed_username", "follower_username")).alias("_u")
                later = (
                    retained_photo.select(_window_start(), F.unix_seconds(_window_end()).alias("_end"), users)
                    .where(F.col("_end") > F.lit(since))
                    .join(targets, "_u", "left_semi")
                    .select("window_start")
                )
                touched_reach = touched.unionByName(later).distinct()
            touched_reach = touched_reach.persist()
            span = _span(touched_reach)
            if span is not None:
                events = self._retained_span(span, photo_types)
                pairs = R.photo_reactions(events).join(touched_reach, "window_start", "left_semi")
                fresh = R.brand_reach(pairs, self.history_for(_seed_users(pairs)))
                self._replace_windows("reach", touched_reach, fresh)
            touched_reach.unpersist()
        touched.unpersist()

    def _retained_span(self, span: tuple[int, int], types) -> DataFrame:
        """Retained events whose time can fall in windows starting in the span
        (epoch seconds); the day test prunes the retained folders read."""
        lo, hi = span
        hi_end = hi + WINDOW_SECONDS
        days = (_day(lo), _day(hi_end))
        ev = self.spark.read.schema(_retained_schema()).parquet(self.path("retained")).where(
            (F.col("event_day") >= F.lit(days[0])) & (F.col("event_day") <= F.lit(days[1]))
        ).drop("event_day", "batch")
        secs = F.unix_seconds("event_time")
        return ev.where(F.col("event").isin(*types) & (secs >= F.lit(lo)) & (secs < F.lit(hi_end)))

    def _replace_windows(self, name: str, windows: DataFrame, fresh: DataFrame) -> None:
        merge_touched_buckets(
            self.spark, self.path(name), windows, ["window_start"], ["window_start"], self.buckets,
            lambda old, _w: old.join(windows, "window_start", "left_anti").unionByName(fresh.select(*old.columns)),
            SCHEMAS[name],
        )
        # Remembered for publishing: only these windows and newly closed ones can
        # change a key's latest closed value.
        self._touched = {**getattr(self, "_touched", {}), name: windows}

    def publish(self, version: int, close_all: bool = False) -> None:
        """Served tables: each key's value from its last closed window.

        A window is closed once the newest event time has reached its end (or
        always, with ``close_all``). Each metric keeps a per-key table of its
        latest closed row; a batch reads only the metric rows of windows it
        refreshed or that closed since the last publish, merges them into that
        table (a newer window wins; on the same window the fresh row wins), and
        recomputes from the full metric table only keys whose latest row has
        vanished. Reads version ``version`` of every output and writes
        ``version + 1``, so a retried batch rewrites the same versions.
        """
        newest = self._newest_time()
        cur = None if close_all or newest is None else (int(newest) // TICK_SECONDS) * TICK_SECONDS
        prev = None
        if version > 0:
            prev = read_version(self.spark, self.path("closed_end"), version).first()["closed_end"]
        for name, key, values in _SERVED:
            served = read_version(self.spark, self.path(f"served_{name}"), version)
            latest = self._read_latest(name, key, values, version)
            needs = "reach" if name == "reach" else "metrics"
            if needs in self.parts and newest is not None:
                latest = self._merge_latest(name, key, values, latest, cur, prev, close_all)
                served = replace_rows(served, latest.select(key, *values), [key])
            write_version(latest, self.path(f"latest_{name}"), version + 1)
            write_version(served, self.path(f"served_{name}"), version + 1)
        closed = prev if newest is None else (cur if cur is not None else int(newest))
        write_version(self.spark.createDataFrame([(closed,)], "closed_end bigint"), self.path("closed_end"), version + 1)
        self.served_version = version + 1
        self._touched = {}

    def _read_latest(self, name: str, key: str, values, version: int) -> DataFrame:
        schema = T.StructType(
            [T.StructField(key, T.StringType()), T.StructField("window_start", T.TimestampType()),
             T.StructField("window_end", T.TimestampType())]
            + [T.StructField(v, T.LongType()) for v in values]
        )
        if version == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(version_path(self.path(f"latest_{name}"), version))

    def _merge_latest(self, name, key, values, latest, cur, prev, close_all) -> DataFrame:
        rows = self.read(name).where(F.col(key).isNotNull())
        closed = rows if cur is None else rows.where(F.unix_seconds("window_end") <= F.lit(cur))
        touched = getattr(self, "_touched", {}).get(name)
        if close_all or prev is None:
            candidates = closed
            touched = None
        else:
            # Windows closed since the last publish: ends in (prev, cur].
            starts = list(range((int(prev) - WINDOW_SECONDS) // SLIDE_SECONDS * SLIDE_SECONDS + SLIDE_SECONDS,
                                int(cur) - WINDOW_SECONDS + 1, SLIDE_SECONDS))
            wanted = self.spark.createDataFrame([(x,) for x in starts], "s bigint").select(
                F.timestamp_seconds("s").alias("window_start"))
            if touched is not None:
                wanted = wanted.unionByName(touched.select("window_start"))
            wanted = wanted.distinct()
            ids = key_buckets(wanted, ["window_start"], self.buckets)
            part = read_bucketed(self.spark, self.path(name), SCHEMAS[name], ids)
            candidates = (
                part.drop("bucket").join(wanted, "window_start", "left_semi")
                .where(F.col(key).isNotNull() & (F.unix_seconds("window_end") <= F.lit(cur)))
            )
        cols = [key, "window_start", "window_end", *values]
        candidates = candidates.select(*cols)
        pool = candidates.withColumn("_prio", F.lit(1))
        # Without a previous publish (or when closing everything) the candidates
        # are all closed rows and decide alone.
        kept = latest if touched is not None or not (close_all or prev is None) else latest.limit(0)
        if touched is not None:
            # A key whose latest row sat in a refreshed window and is gone from it
            # is recomputed from every closed window.
            stale = (
                latest.join(touched, "window_start", "left_semi")
                .join(candidates.select(key, "window_start"), [key, "window_start"], "left_anti")
                .select(key)
            )
            kept = latest.join(stale, key, "left_anti")
            pool = pool.unionByName(closed.join(stale, key, "left_semi").select(*cols).withColumn("_prio", F.lit(1)))
        pool = pool.unionByName(kept.select(*cols).withColumn("_prio", F.lit(0)))
        best = pool.groupBy(key).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols[1:]]), F.struct("window_end", "_prio")).alias("_b")
        )
        return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in cols[1:]])

    def _newest_time(self):
        """Newest event time seen (epoch seconds): read from the retained events
        once per job instance, then advanced batch by batch."""
        if getattr(self, "_newest", None) is None:
            self._newest = self.retained().agg(F.max(F.unix_seconds("event_time"))).first()[0]
        return self._newest

    def _advance_newest(self, batch: DataFrame) -> None:
        latest = batch.agg(F.max(F.unix_seconds("event_time"))).first()[0]
        current = self._newest_time()
        if latest is not None and (current is None or latest > current):
            self._newest = latest

    def flush(self, last_batch_id: int) -> None:
        """Close every window: recompute all windows from the retained events and
        publish them after the last batch."""
        self._refresh_all(self.retained())
        if "served" in self.parts:
            self.publish(last_batch_id + 1, close_all=True)

    def _refresh_all(self, events: DataFrame) -> None:
        photo = events.where(F.col("event").isin(PHOTO_UPLOAD, LIKE, COMMENT))
        touched = photo.select(_window_start()).distinct().persist()
        if "metrics" in self.parts:
            for name, counts in (("brands", TR.brand_frequency(photo)), ("influencers", TR.influencer_frequency(photo))):
                self._replace_windows(name, touched, counts)
        if "reach" in self.parts:
            pairs = R.photo_reactions(photo)
            fresh = R.brand_reach(pairs, self.history_for(_seed_users(pairs)))
            self._replace_windows("reach", touched, fresh)
        touched.unpersist()

    # ----- running ------------------------------------------------------
    def start(self, events: DataFrame, checkpoint: str, available_now: bool = False, interval: str | None = "90 seconds") -> StreamingQuery:
        writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return _trigger(writer, available_now, interval).start()


def _retained_schema() -> T.StructType:
    return T.StructType.fromDDL(_event_schema() + ", event_day string, batch int")


def _event_schema() -> str:
    cols = ", ".join(
        f"{c} {'int' if c == 'msg_partition' else 'bigint' if c == 'msg_offset' else 'timestamp' if c in ('arrival_time', 'event_time') else 'string'}"
        for c in EVENT_COLUMNS
    )
    return cols


def _window_start():
    return F.window("event_time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds").start.alias("window_start")


def _window_end():
    return F.window("event_time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds").end


def _span(windows: DataFrame):
    """(first, last) window start in epoch seconds, or None when empty."""
    row = windows.agg(
        F.min(F.unix_seconds("window_start")).alias("lo"), F.max(F.unix_seconds("window_start")).alias("hi")
    ).first()
    return None if row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def _day(epoch_seconds: int) -> str:
    return datetime.datetime.fromtimestamp(epoch_seconds, datetime.timezone.utc).strftime("%Y-%m-%d")


def _seed_users(pairs: DataFrame) -> DataFrame:
    users = pairs.select("username").unionByName(pairs.select(F.col("reactor").alias("username")))
    return users.where(F.col("username").isNotNull())


def _photo_owner():
    return F.when(F.col("event") == PHOTO_UPLOAD, F.col("username")).otherwise(F.col("followed_username"))


def _photo_keys(photo: DataFrame) -> DataFrame:
    is_upload = F.col("event") == PHOTO_UPLOAD
    return photo.select(
        F.when(is_upload, F.col("username")).otherwise(F.col("followed_username")).alias("username"),
        F.when(is_upload, F.col("created_time")).otherwise(F.col("photo_id")).alias("photo_id"),
    ).where(F.col("username").isNotNull() & F.col("photo_id").isNotNull())


def _merge_live_users(old: DataFrame, signups: DataFrame) -> DataFrame:
    """Live sign-ups replace archived rows; among live sign-ups of one name the
    greatest (created_time, full_name) wins, across batches too."""
    new = signups.groupBy("username").agg(F.max(F.struct("created_time", "full_name")).alias("_n"))
    joined = old.join(new, "username", "full_outer")
    best = F.when(
        F.col("live") & F.col("_n").isNotNull(),
        F.greatest(F.struct("created_time", "full_name"), F.col("_n")),
    ).when(F.col("_n").isNotNull(), F.col("_n")).otherwise(F.struct("created_time", "full_name"))
    return joined.select(
        "username",
        best["created_time"].alias("created_time"),
        best["full_name"].alias("full_name"),
        (F.coalesce(F.col("live"), F.lit(False)) | F.col("_n").isNotNull()).alias("live"),
    )
