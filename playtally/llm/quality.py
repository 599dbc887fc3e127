"""Quality and toxicity scoring for selecting training documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.co_training import CoTrainingSettings, classify, co_train


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Co-train from a subset with 0/1 ``quality`` and ``toxic`` labels, then score all documents.

    Returns every row with the scores from ``classify`` and a ``kept`` flag. Duplicate rows get the
    same result. If there are no labels, all documents are kept.
    """
    scored = classify(docs, co_train(docs, labels, ("quality", "toxic"), settings))
    meets_thresholds = (F.col("quality_score") >= min_quality) & (
        F.col("toxic_score") <= max_toxic
    )
    return scored.withColumn("kept", meets_thresholds)
