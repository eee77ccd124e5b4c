"""Listener demographics, engagement and retention.

Shared accounts can heavily skew plays by user. Plays are therefore pre-aggregated to user-days or user-weeks before
grouping by user, which bounds each group's size by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    size,
    struct,
    when,
)

from playmart.functions import clock
from playmart.functions.text import parse_user_agent
from playmart.operators.joins import lookup, union_all
from playmart.operators.ranking import greatest_row
from playmart.star.events import (
    IS_PLAY,
    deduplicate_events,
    filter_not_null,
    filter_plays,
)
from playmart.workspace import materialize


def aggregate_by_gender_and_level(events: DataFrame) -> DataFrame:
    """Count users and plays, grouped by the gender and account type of each user's latest play."""
    users = greatest_row(
        deduplicate_events(
            filter_plays(events, "userid"), "userid", "ts", "level", "gender"
        ),
        ["userid"],
        ["ts", "level", "gender"],
        expr("count(*) AS plays"),
        expr("count_if(level = 'paid') AS paid_plays"),
    )
    return users.groupBy("gender", "level").agg(
        count("*").alias("users"),
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
    )


def aggregate_by_client(events: DataFrame) -> DataFrame:
    """Count plays and listeners by client, OS and device. Each user agent is parsed once per user, not per play."""
    agent_counts = (
        deduplicate_events(filter_plays(events), "useragent", "userid")
        .groupBy("useragent", "userid")
        .count()
    )
    agent_columns = parse_user_agent("useragent")
    by_client = agent_counts.withColumns(agent_columns).groupBy(*agent_columns)
    return by_client.agg(
        F.sum("count").alias("plays"), count_distinct("userid").alias("listeners")
    )


def profiles(events: DataFrame) -> DataFrame:
    """Return each user's play count, distinct artist count, active days, longest daily streak and top artist."""
    plays = deduplicate_events(
        filter_plays(events, "userid", "ts"), "userid", "ts", "artist"
    )
    plays = plays.withColumn("day", clock.slot("ts", clock.DAY))
    # Aggregate both grains in one pass: (user, artist), where day is null, and (user, day).
    counts = plays.groupingSets(
        [["userid", "artist"], ["userid", "day"]], "userid", "artist", "day"
    ).count()
    users = counts.groupBy("userid").agg(
        expr("sum(count) FILTER (WHERE day IS NOT NULL) AS plays"),
        expr("count(artist) AS artists"),
        expr("sort_array(collect_list(day)) AS days"),
        expr(
            "min(struct(-count AS negated_plays, artist)) FILTER (WHERE artist IS NOT NULL) AS top"
        ),
    )
    return users.select(
        col("userid").alias("user_id"),
        "plays",
        "artists",
        size("days").alias("active_days"),
        _longest_streak("days").alias("longest_streak"),
        expr("top.artist AS top_artist"),
        expr("coalesce(-top.negated_plays, 0) AS top_artist_plays"),
    )


def count_active_users_by_day(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Return exact trailing-window listener counts and new listeners for each day from the first play to the last.

    Each active day starts an interval that ends no later than the user's next active day. A user's intervals never
    overlap, so distinct counts reduce to sums and only daily aggregates need to be exploded over the following days.
    """
    user_days = filter_plays(events, "userid", "ts").select(
        "userid", clock.utc_date("ts").alias("day")
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    intervals = (
        filter_not_null(user_days, "day")
        .distinct()
        .select(
            "day",
            least(
                datediff(lead("day").over(user_window), "day"), lit(max(window_days))
            ).alias("lasts"),
            isnull(lag("day").over(user_window)).alias("is_first"),
        )
    )
    exploded = (
        intervals.groupBy(*intervals.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, lasts - 1)) AS age")
        .withColumn("play_date", date_add("day", col("age")))
    )
    date_spine = user_days.selectExpr(
        "sequence(min(day), max(day)) AS days"
    ).selectExpr("explode(days) AS play_date")
    conditions = {
        **{f"listeners_{n}d": f"age < {n}" for n in window_days},
        "new_listeners": "is_first AND age = 0",
    }
    totals = [
        expr(f"sum(IF({condition}, count, 0)) AS {name}")
        for name, condition in conditions.items()
    ]
    by_day = (
        union_all([exploded, date_spine])
        .groupBy("play_date")
        .agg(*totals, expr("any(age IS NULL) AS in_range"))
    )
    return by_day.filter("in_range").drop("in_range")


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each first-play cohort, from the cohort week through the last week of data."""
    user_weeks = filter_plays(events, "userid", "ts").select(
        "userid", clock.week_start("ts").alias("week")
    )
    cohorts = (
        filter_not_null(user_weeks, "week")
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(expr("map_from_entries(collect_list(struct(week, count))) AS active"))
    )
    return (
        cohorts.withColumn("last_week", user_weeks.agg(F.max("week")).scalar())
        .selectExpr(
            "*",
            "posexplode(sequence(unix_date(cohort_week), unix_date(last_week), 7)) AS (weeks_later, day)",
        )
        .selectExpr(
            "cohort_week",
            "weeks_later",
            "active[cohort_week] AS cohort_size",
            "coalesce(active[date_from_unix_date(day)], 0) AS active_users",
        )
        .withColumn("retention", expr("active_users / cohort_size"))
    )


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users who go on to view the upgrade page and then confirm, by month of their first free play."""
    # Collect each user's first free play and all their visits to the two upgrade pages in a single scan.
    visits = (
        filter_not_null(events, "userid", "ts")
        .filter(
            f"{IS_PLAY} AND level = 'free' OR page IN ('Upgrade', 'ConfirmUpgrade')"
        )
        .groupBy("userid", "page", expr(f"IF({IS_PLAY}, NULL, ts) AS visit"))
        .agg(F.min("ts").alias("ts"))
    )
    visits = materialize(visits.drop("visit"), "funnel")
    users = filter_plays(visits).selectExpr("userid", "ts AS started")
    users = _with_first_visit(
        users, visits.filter("page = 'Upgrade'"), after="started", name="viewed"
    )
    users = _with_first_visit(
        users, visits.filter("page = 'ConfirmUpgrade'"), after="viewed", name="upgraded"
    )
    return users.groupBy(clock.month_start("started").alias("cohort_month")).agg(
        count("*").alias("free_listeners"),
        count("viewed").alias("viewed"),
        count("upgraded").alias("upgraded"),
        (avg(col("upgraded") - col("started")) / clock.HOUR).alias("mean_hours"),
    )


def _with_first_visit(
    users: DataFrame, visits: DataFrame, after: str, name: str
) -> DataFrame:
    later_visits = lookup(visits, users, ["userid"]).filter(col("ts") > col(after))
    return users.join(
        later_visits.groupBy("userid").agg(F.min("ts").alias(name)), "userid", "left"
    )


def _longest_streak(days_col: str) -> Column:
    """Return the length of the longest run of consecutive integers in a sorted array."""

    def update_streak(acc: Column, day: Column) -> Column:
        streak = when(day == acc.day + 1, acc.run + 1).otherwise(1)
        return struct(
            day.alias("day"),
            streak.alias("run"),
            greatest(acc.best, streak).alias("best"),
        )

    return aggregate(
        days_col,
        expr("struct(bigint(NULL) AS day, 0 AS run, 0 AS best)"),
        update_streak,
    ).best
