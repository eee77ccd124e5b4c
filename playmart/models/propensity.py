"""Predict the probability that a listener churns or upgrades in the four weeks after a cutoff.

Features come from the four weeks before a cutoff and labels from the four weeks after it. To prevent data leakage,
the model is trained on earlier cutoffs whose label windows end by the scoring cutoff.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, explode, expr, lit

from playmart.functions import clock
from playmart.star.events import IS_PLAY, filter_not_null
from playmart.workspace import materialize

WINDOW_DAYS = 28
# Offsets of the training cutoffs, in days before the scoring cutoff.
TRAINING_LEADS = (28, 42, 56)

# Sets of days are bitmasks, where bit 0 is the day before the cutoff. Duplicate events don't affect the features.
_FEATURES = {
    "activity": "ln(bit_count(active))",
    "last_week": "ln(1 + bit_count(active & 127))",
    "absence": "ln(1 + bit_count((active & -active) - 1))",
    "hours": "ln(bit_count(hours_of_day))",
    "saw_upgrade": "double(upgrade_days != 0)",
    "paying": "double(coalesce(last_paid = last_seen, false))",
}


@dataclass(frozen=True)
class PredictionTarget:
    """The population to score and the outcome to predict; ``activity`` and ``signal`` are SQL predicates on events.

    Users with ``activity`` before the cutoff are scored. The label is positive if ``signal`` occurs after the cutoff;
    ``by_absence`` inverts the label.
    """

    activity: str
    signal: str
    by_absence: bool = False


CHURN = PredictionTarget(activity=IS_PLAY, signal=IS_PLAY, by_absence=True)
UPGRADE = PredictionTarget(
    activity=f"{IS_PLAY} AND level = 'free'", signal="page = 'ConfirmUpgrade'"
)


def score_users(events: DataFrame, target: PredictionTarget, cutoff: date) -> DataFrame:
    """Return (user_id, days, outcome, score): active days, observed post-cutoff outcome and predicted probability."""
    snapshots = materialize(
        _build_feature_snapshots(events, target, cutoff), "snapshots"
    )
    score = _fit(snapshots.filter("lead > 0"))
    return snapshots.filter("lead = 0").select(
        "user_id", "days", "outcome", score.alias("score")
    )


def _build_feature_snapshots(
    events: DataFrame, target: PredictionTarget, cutoff: date
) -> DataFrame:
    """Compute each user's features and outcome at the scoring cutoff (``lead`` 0) and at each training cutoff."""
    cutoff_ms = clock.date_to_epoch_millis(cutoff)
    window_ms = WINDOW_DAYS * clock.DAY
    in_range = col("ts").between(
        cutoff_ms - max(TRAINING_LEADS) * clock.DAY - window_ms,
        cutoff_ms + window_ms - 1,
    )
    windowed_events = (
        filter_not_null(events.filter(in_range), "userid")
        .withColumn("lead", explode(lit([0, *TRAINING_LEADS])))
        .withColumn(
            "age",
            (
                cutoff_ms // clock.DAY - 1 - col("lead") - clock.slot("ts", clock.DAY)
            ).cast("int"),
        )
        .filter(col("age").between(-WINDOW_DAYS, WINDOW_DAYS - 1))
        .withColumns(
            {
                "day": expr("IF(age >= 0, shiftleft(1L, age), 0)"),
                "hour": clock.hour_of_day("ts"),
            }
        )
    )
    user_stats = windowed_events.groupBy("lead", col("userid").alias("user_id")).agg(
        expr(f"bit_or(IF({target.activity}, day, 0)) AS active"),
        expr(
            f"bit_or(IF(age >= 0 AND ({target.activity}), shiftleft(1, hour), 0)) AS hours_of_day"
        ),
        expr("bit_or(IF(page = 'Upgrade', day, 0)) AS upgrade_days"),
        expr("max(IF(age >= 0 AND level = 'paid', ts, NULL)) AS last_paid"),
        expr("max(IF(age >= 0 AND level IN ('free', 'paid'), ts, NULL)) AS last_seen"),
        expr(f"count_if(age < 0 AND ({target.signal})) > 0 AS signalled"),
    )
    return user_stats.filter("active != 0").selectExpr(
        "lead",
        "user_id",
        "bit_count(active) AS days",
        f"signalled != {target.by_absence} AS outcome",
        *(f"{formula} AS {name}" for name, formula in _FEATURES.items()),
    )


def _fit(training_data: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression, or the smoothed base rate if a class is absent."""
    total, positives = training_data.selectExpr("count(*)", "count_if(outcome)").first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    labelled = training_data.withColumn("label", col("outcome").cast("double"))
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(assembled)
    terms = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
