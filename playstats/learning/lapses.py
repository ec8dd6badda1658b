"""Predict which users are about to lapse (churn).

Training labels come from the history before the cutoff: features are computed as of several earlier snapshot
dates and labeled by each user's activity in the following period. A logistic regression is fit on these snapshots.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.functions.numbers import dot
from playstats.functions.times import day_of, in_date_range, moment
from playstats.operators.frames import summary_frame
from playstats.operators.keys import flag_present
from playstats.scratch import materialize

LAPSE_DAYS = 14


def predict_lapses(
    listens: DataFrame,
    cutoff: date,
    lapse_days: int = LAPSE_DAYS,
    num_snapshots: int = 3,
) -> DataFrame:
    """Predict each user's probability of having no listens in the ``lapse_days`` days starting at ``cutoff``.

    Only listens before ``cutoff`` are used. ``num_snapshots`` is the number of earlier periods to train on.
    """
    examples = materialize(
        _build_examples(
            listens.filter(F.col("listened_at") < moment(cutoff)),
            cutoff,
            lapse_days,
            num_snapshots,
        )
    )
    training_set = examples.filter("view > 0")
    scoring_set = examples.filter("view = 0")
    total_count, lapsed_count = training_set.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < lapsed_count < total_count:
        estimator = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
        model = estimator.fit(
            training_set.select("label", array_to_vector("features").alias("features"))
        )
        log_odds = (
            dot(F.col("features"), F.lit(model.coefficients.tolist())) + model.intercept
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        # With fewer than two classes in the training set, use the Laplace-smoothed lapse rate for all users.
        probability = F.lit((lapsed_count + 1) / (total_count + 2))
    return scoring_set.select(
        "user_name", "last_listen", probability.alias("lapse_probability")
    )


def lapse_quality(
    predictions: DataFrame,
    listens: DataFrame,
    cutoff: date,
    lapse_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Return one row with the actual lapsed and retained user counts after ``cutoff`` and the ROC AUC."""
    holdout = listens.filter(
        in_date_range("listened_at", cutoff, cutoff + timedelta(days=lapse_days - 1))
    )
    outcomes = flag_present(
        predictions, holdout.select("user_name").distinct(), ["user_name"], "stayed"
    )
    outcomes = materialize(
        outcomes.select(
            "lapse_probability", (~F.col("stayed")).cast("double").alias("label")
        )
    )
    total_count, lapsed_count = outcomes.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability")
    auc = evaluator.evaluate(outcomes) if 0 < lapsed_count < total_count else None
    schema = "lapsed_users bigint, staying_users bigint, area_under_roc double"
    return summary_frame(
        listens.sparkSession, [(lapsed_count, total_count - lapsed_count, auc)], schema
    )


def _build_examples(
    listens: DataFrame, cutoff: date, lapse_days: int, num_snapshots: int
) -> DataFrame:
    """Build features and a label per user and ``view``. View ``n`` is the snapshot ``n`` periods before the cutoff."""
    age = F.col("age")
    is_past = age > 0

    def count_active_days(lookback_days: int) -> Column:
        return F.count_if(is_past & (age <= lookback_days))

    recency_days = F.min(F.when(is_past, age))
    tenure_days = F.max(age)
    total_active_days = F.count_if(is_past)
    features = [
        recency_days,
        tenure_days,
        total_active_days,
        F.sum(F.when(is_past, F.col("listens"))),
        *map(count_active_days, (7, 14, 28)),
        # Days since the last listen, relative to the user's typical gap between active days.
        recency_days * total_active_days / (tenure_days - recency_days + 1),
    ]
    return (
        listens.groupBy("user_name", day_of("listened_at").alias("date"))
        .agg(F.count("*").alias("listens"), F.max("listened_at").alias("last_listen"))
        .withColumn("view", F.explode(F.sequence(F.lit(0), F.lit(num_snapshots))))
        .withColumn(
            "age",
            F.datediff(day_of(moment(cutoff)), "date") - F.col("view") * lapse_days,
        )
        .filter(age > -lapse_days)
        .groupBy("user_name", "view")
        .agg(
            F.max(F.when(is_past, F.col("last_listen"))).alias("last_listen"),
            F.array(*map(F.log1p, features)).alias("features"),
            F.every(is_past).cast("double").alias("label"),
        )
        .dropna(subset="last_listen")
    )
