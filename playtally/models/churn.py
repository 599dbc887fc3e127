"""Predict listener churn with logistic regression on recency and frequency features."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.cleaning import clean_plays
from playtally.sources.tables import read_table
from playtally.storage.scratch import materialize

# Use rates and recent counts rather than totals, which grow between training and inference.
FEATURES = (
    "ln(days_since_last)",
    "ln(days_since_first)",
    "ln(active_days / days_since_first)",
    "ln(1 + days_since_last * active_days / (days_since_first - days_since_last + 7))",
    "ln(1 + last_week)",
    "ln(1 + last_four_weeks)",
)


def _build_listener_snapshot(
    active_days: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Return prior activity and the churn label for listeners active before ``as_of_date``."""
    return (
        active_days.withColumn("age", F.datediff(F.lit(as_of_date), "date"))
        .where(F.col("age") > -horizon_days)
        .groupBy("user_id")
        .agg(
            F.expr("count_if(age > 0) AS active_days"),
            F.expr("min(age) FILTER (WHERE age > 0) AS days_since_last"),
            F.expr("max(age) AS days_since_first"),
            F.expr("count_if(age BETWEEN 1 AND 7) AS last_week"),
            F.expr("count_if(age BETWEEN 1 AND 28) AS last_four_weeks"),
            F.expr("min(age) > 0 AS churned"),
        )
        .where("active_days > 0")
    )


def _fit_churn_model(listeners: DataFrame) -> Column:
    """Return the fitted model as an expression, or a smoothed base rate for single-class data."""
    features = [F.expr(feature) for feature in FEATURES]
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    training_df = materialize(
        listeners.select(feature_vector, F.expr("double(churned) AS label"))
    )
    total_count, churned_count = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if churned_count in (0, total_count):
        return F.lit((churned_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(training_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def churn_risk(plays: DataFrame, cutoff: date, horizon_days: int = 14) -> DataFrame:
    """Predict the churn probability of each listener active before ``cutoff``.

    Churn means no plays in the ``horizon_days`` starting at the cutoff. The model is trained on a
    snapshot from one horizon earlier, so all training labels are known before the cutoff.
    ``churned`` is the actual outcome and does not affect the prediction.
    """
    active_days = materialize(clean_plays(plays).select("user_id", "date").distinct())
    training_snapshot = _build_listener_snapshot(
        active_days, cutoff - timedelta(days=horizon_days), horizon_days
    )
    output_cols = ["user_id", "active_days", "days_since_last", "churned"]
    risk = _fit_churn_model(training_snapshot).alias("churn_risk")
    return _build_listener_snapshot(active_days, cutoff, horizon_days).select(
        *output_cols, risk
    )


def listener_churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict each listener's churn risk for the two weeks starting at ``cutoff``."""
    return churn_risk(read_table(spark, data_dir, "plays"), cutoff)
