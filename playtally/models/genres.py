"""Predict a track's genre from its audio features with naive Bayes.

Training is a single aggregation, and missing features are omitted from the likelihood. Medians,
quartiles and a heavy-tailed distribution make the model robust to rows with shifted columns.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.parsing import to_number
from playtally.schemas import SONG_FIELDS
from playtally.sources.tables import read_table

AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)
# Features are modelled with a Student's t distribution with this many degrees of freedom.
DEGREES_OF_FREEDOM = 4
# Interquartile range of that distribution at unit scale.
QUARTILE_DISTANCE = 1.48
# Pseudo-count for shrinking each genre's scale towards that of the whole catalog.
PRIOR_ROWS = 5
MIN_SCALE = 1e-3


@dataclass(frozen=True)
class GenreModel:
    """Model parameters per genre: training row count and each feature's location and scale."""

    genres: np.ndarray
    rows: np.ndarray
    centres: np.ndarray
    scales: np.ndarray

    def classify(self, features: np.ndarray) -> pd.DataFrame:
        """Return each row's most likely genre and its probability. NaN is treated as missing."""
        scores = np.tile(np.log(self.rows), (len(features), 1))
        for values, centres, scales in zip(features.T, self.centres.T, self.scales.T):
            z_scores = np.clip((values[:, None] - centres) / scales, -1e6, 1e6)
            neg_log_kernel = (
                (DEGREES_OF_FREEDOM + 1)
                / 2
                * np.log1p(z_scores**2 / DEGREES_OF_FREEDOM)
            )
            scores -= np.nan_to_num(neg_log_kernel + np.log(scales), posinf=0.0)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        predicted_genres = self.genres[scores.argmax(axis=1)]
        return pd.DataFrame(
            {
                "predicted_genre": predicted_genres,
                "confidence": 1 / exp_scores.sum(axis=1),
            }
        )

    def prediction(self) -> Column:
        """Return a (``predicted_genre``, ``confidence``) struct from numeric feature columns."""

        @F.pandas_udf("predicted_genre string, confidence double")
        def predict(features: pd.DataFrame) -> pd.DataFrame:
            return self.classify(features.to_numpy(dtype=float))

        return predict(F.struct(*AUDIO_FEATURES))


def train(training_df: DataFrame) -> GenreModel | None:
    """Fit the model on rows with a genre and numeric features. Return None if there are no rows."""
    quartile_exprs = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in AUDIO_FEATURES
    )
    summaries = (
        training_df.rollup("track_genre")
        .agg(F.count("*"), F.array(*quartile_exprs))
        .collect()
    )
    if not summaries:
        return None
    # The rollup's grand total row has a null genre and sorts first.
    genres, row_counts, raw_quartiles = zip(
        *sorted(summaries, key=lambda row: (row[0] is not None, row[0]))
    )
    quartiles = np.array(
        [
            [values or [np.nan] * 3 for values in genre_quartiles]
            for genre_quartiles in raw_quartiles
        ]
    )
    quartiles = np.where(np.isnan(quartiles), quartiles[0], quartiles)
    raw_scales = (quartiles[..., 2] - quartiles[..., 0]) / QUARTILE_DISTANCE
    genre_counts = np.array(row_counts[1:])
    weights = (genre_counts / (genre_counts + PRIOR_ROWS))[:, None]
    scales = np.maximum(
        weights * raw_scales[1:] + (1 - weights) * raw_scales[0], MIN_SCALE
    )
    return GenreModel(
        np.array(genres[1:], dtype=object), genre_counts, quartiles[1:, :, 1], scales
    )


def predict_genres(songs: DataFrame, held_out: Column) -> DataFrame:
    """Predict every track's genre, training on the listings of tracks that are not ``held_out``."""
    string_features = [name for name in AUDIO_FEATURES if SONG_FIELDS[name] == "string"]
    listings = (
        songs.dropna(subset="track_id")
        .withColumns({name: to_number(name) for name in string_features})
        .withColumn("held_out", held_out)
    )
    model = train(listings.where("NOT held_out AND track_genre IS NOT NULL"))
    default_prediction = F.expr(
        "struct(string(NULL) AS predicted_genre, 0D AS confidence)"
    )
    return (
        listings.groupBy("track_id", "held_out")
        .agg(
            F.expr("count(track_genre) > 0 AS has_genre"),
            *(F.avg(name).alias(name) for name in AUDIO_FEATURES),
        )
        .withColumn("prediction", model.prediction() if model else default_prediction)
        .select("track_id", "held_out", "has_genre", "prediction.*")
    )


def genre_from_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every track's genre, holding out ids that start with a digit as the test set."""
    return predict_genres(
        read_table(spark, data_dir, "songs"), F.col("track_id").rlike("^[0-9]")
    )
