"""Streaming aggregations: hourly play counts, listening sessions and daily data quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from playmart.concurrency import run_concurrently
from playmart.functions import clock
from playmart.operators.intervals import merge_intervals
from playmart.operators.joins import union_all
from playmart.operators.repeats import unseen_rows
from playmart.schemas import Table, inputs
from playmart.sinks import SettlingFolder, VersionedFolder
from playmart.star.events import filter_not_null, filter_plays
from playmart.streaming.job import StreamJob
from playmart.workspace import cached

LATE_AFTER_DAYS = 2

_LATE_PLAY_FIELDS = (
    "ts",
    "userid",
    "level",
    "sessionid",
    "iteminsession",
    "artist",
    "song",
    "log_date",
)
LATE_PLAYS = Table(
    "late_plays",
    {name: inputs.STAGING_EVENTS.columns[name] for name in _LATE_PLAY_FIELDS},
)
HOURLY_PLAYS = Table(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "listeners": "bigint",
        "late_plays": "bigint",
    },
)
COUNTED_LISTENERS = Table(
    "counted_listeners",
    {"hour": "bigint", "level": "string", "userid": "bigint"},
    sort_by=("hour",),
)
LISTENING_SESSIONS = Table(
    "spells",
    {
        "user_id": "bigint",
        "started": "bigint",
        "ended": "bigint",
        "plays": "bigint",
        "log_date": "date",
    },
)
KEY_COUNTS = Table(
    "key_counts",
    {
        "log_date": "date",
        "sessionid": "bigint",
        "iteminsession": "int",
        "row_count": "bigint",
        "with_user": "bigint",
        "free": "bigint",
        "paid": "bigint",
    },
    sort_by=("log_date",),
)
QUALITY_CHECK_RESULTS = Table(
    "delivery_checks",
    {
        "log_date": "date",
        "row_count": "bigint",
        "rows_with_user": "bigint",
        "repeated_keys": "bigint",
        "bad_levels": "bigint",
        "passed": "boolean",
    },
)


def _late_event(delivery_date: Column | str = "log_date") -> Column:
    """Return the play as a struct if ``delivery_date`` is over ``LATE_AFTER_DAYS`` past its UTC date, else null."""
    is_late = unix_date(delivery_date) - clock.slot("ts", clock.DAY) > LATE_AFTER_DAYS
    return when(is_late, struct(*LATE_PLAYS.names)).alias("late")


class HourlyPlaysAggregator(StreamJob):
    """Counts plays and exact distinct listeners per event hour and account type; late plays go to a side output.

    Each batch adds to the running totals. A listener is counted only once per hour and account type across batches.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.hours = VersionedFolder(spark, output, HOURLY_PLAYS)
        self.listeners = self._history(COUNTED_LISTENERS)
        self.late = self._by_batch(LATE_PLAYS)

    def select(self, events: DataFrame) -> DataFrame:
        hour = clock.slot("ts", clock.HOUR).alias("hour")
        return filter_plays(events, "ts").select(hour, "level", "userid", _late_event())

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*COUNTED_LISTENERS.names).agg(
            count_if(isnull("late")).alias("plays"), count("late").alias("late_plays")
        )
        with cached(counts):
            run_concurrently(
                self.spark,
                [
                    lambda: self._add_up(
                        counts, self._new_listeners(counts, batch_id), batch_id
                    ),
                    lambda: self.late.load(
                        filter_not_null(batch, "late").select("late.*"),
                        partition={"batch": batch_id},
                    ),
                ],
            )

    def read(self) -> DataFrame:
        return self.hours.read()

    def _new_listeners(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the (hour, level, userid) keys not seen in any earlier batch."""
        batch_listeners = (
            filter_not_null(counts, "userid")
            .filter("plays > 0")
            .select(*COUNTED_LISTENERS.names)
        )
        event_date = clock.utc_date(col("hour") * clock.HOUR)
        min_date, max_date = batch_listeners.agg(
            F.min(event_date), F.max(event_date)
        ).first()
        if min_date is None:
            return batch_listeners
        seen_listeners = self.listeners.read_since(min_date).filter(
            col("batch") < batch_id
        )
        seen_listeners = seen_listeners.filter(
            col("hour") >= clock.date_to_epoch_millis(min_date) // clock.HOUR
        )
        self.listeners.load(
            unseen_rows(batch_listeners, seen_listeners),
            partition={"last_day": max_date, "batch": batch_id},
        )
        return self.listeners.read_since(max_date).filter(col("batch") == batch_id)

    def _add_up(
        self, counts: DataFrame, new_listeners: DataFrame, batch_id: int
    ) -> None:
        increments = union_all([counts, new_listeners.withColumn("listeners", lit(1))])
        increments = increments.withColumn(
            "hour_start", clock.utc_time(col("hour") * clock.HOUR)
        )
        agg_exprs = [
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("plays", "listeners", "late_plays")
        ]
        self.hours.publish(
            union_all([self.hours.read(), increments])
            .groupBy("hour_start", "level")
            .agg(*agg_exprs),
            batch_id,
        )


class PlaySessionizer(StreamJob):
    """Groups each user's plays into sessions that end after more than ``gap_ms`` milliseconds of inactivity.

    Late plays go to a side output, so a session is final once no on-time play could extend it. Until then it can
    grow or merge with another session. For out-of-order deliveries, lateness is measured against the latest
    ``log_date`` the job has processed.
    """

    def __init__(
        self, spark: SparkSession, output: str, gap_ms: int = 30 * clock.MINUTE
    ):
        super().__init__(spark, output)
        self.gap = gap_ms
        self.spells = SettlingFolder(spark, output, LISTENING_SESSIONS)
        self.late = self._by_batch(LATE_PLAYS)

    def select(self, events: DataFrame) -> DataFrame:
        return filter_plays(events, "userid", "ts").select(*LATE_PLAYS.names)

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Sessions are written last, so their version acts as the commit marker for the whole batch.
        if self.spells.version() >= batch_id:
            return
        open_sessions = self.spells.read_open()
        max_log_date = lit(open_sessions.agg(F.max("log_date")).first()[0]).cast("date")
        flagged_plays = batch.select(
            "userid", "ts", "log_date", _late_event(greatest("log_date", max_log_date))
        )
        self.late.load(
            filter_not_null(flagged_plays, "late").select("late.*"),
            partition={"batch": batch_id},
        )
        self._extend_spells(
            open_sessions, flagged_plays.filter("late IS NULL"), batch_id
        )

    def read(self) -> DataFrame:
        timestamp_columns = {
            name: clock.utc_time(name) for name in ("started", "ended")
        }
        return self.spells.read().withColumns(timestamp_columns).drop("log_date")

    def _extend_spells(
        self, open_sessions: DataFrame, plays: DataFrame, batch_id: int
    ) -> None:
        intervals = open_sessions.union(
            plays.selectExpr("userid", "ts", "ts", "1L", "log_date")
        )
        # The latest log_date may continue in the next batch, but all earlier dates are complete.
        max_log_date = lit(intervals.agg(F.max("log_date")).first()[0]).cast("date")
        agg_exprs = (F.sum("plays").alias("plays"), F.max("log_date").alias("log_date"))
        sessions = merge_intervals(intervals, "user_id", self.gap, *agg_exprs)
        watermark_ms = (unix_date(max_log_date) - LATE_AFTER_DAYS).cast(
            "bigint"
        ) * clock.DAY
        self.spells.publish(
            sessions.withColumn("settled", col("ended") < watermark_ms - self.gap),
            batch_id,
        )


class DailyQualityChecker(StreamJob):
    """Checks each streamed ``log_date`` for rows with a user, duplicate (session, item) keys and valid account types.

    Failures are recorded without stopping the stream. Each batch stores its counts per key and re-evaluates the dates
    it contains.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.results = VersionedFolder(spark, output, QUALITY_CHECK_RESULTS)
        self.keys = self._history(KEY_COUNTS)

    def select(self, events: DataFrame) -> DataFrame:
        return events.selectExpr(
            "log_date",
            "sessionid",
            "iteminsession",
            "1 AS row_count",
            "int(userid IS NOT NULL) AS with_user",
            "int(level <=> 'free') AS free",
            "int(level <=> 'paid') AS paid",
        )

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_dates = batch.agg(collect_set("log_date")).first()[0]
        if not batch_dates:
            return
        self.keys.load(
            self._per_key(batch),
            partition={"last_day": max(batch_dates), "batch": batch_id},
        )
        is_batch_date = col("log_date").isin(batch_dates)
        duplicate_condition = (
            "row_count > 1 AND sessionid IS NOT NULL AND iteminsession IS NOT NULL"
        )
        check_results = (
            self._per_key(self.keys.read_since(min(batch_dates)).filter(is_batch_date))
            .groupBy("log_date")
            .agg(
                expr("sum(row_count) AS row_count"),
                expr("sum(with_user) AS rows_with_user"),
                expr(f"count_if({duplicate_condition}) AS repeated_keys"),
                expr("sum(row_count - free - paid) AS bad_levels"),
                expr("sum(free) > 0 AND sum(paid) > 0 AS both_levels"),
            )
            .withColumn(
                "passed",
                expr(
                    "rows_with_user > 0 AND repeated_keys = 0 AND bad_levels = 0 AND both_levels"
                ),
            )
        )
        self.results.publish(
            union_all([self.results.read().filter(~is_batch_date), check_results]),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.results.read()

    @staticmethod
    def _per_key(counts: DataFrame) -> DataFrame:
        key_columns = KEY_COUNTS.names[:3]
        measure_columns = KEY_COUNTS.names[3:]
        return counts.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )
