"""Tests for the co-trained quality classifier, including evaluation on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm.co_training import CoTrainingSettings, classify, co_train
from playtally.llm.logistic import fit_logistic, sigmoid
from playtally.llm.quality import score_quality
from playtally.llm.tables import read_corpus_table
from tests.compare import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.samples import create_dataframe

LABEL_FIELDS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}


def test_logistic_regression_recovers_the_true_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    labels = (rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5)).astype(int)
    fitted_params = fit_logistic(features, labels, 0.1)
    assert np.append(*fitted_params) == pytest.approx([2, -1, 0, 0.5], abs=0.1)


def test_predictions_match_held_out_labels(spark, medium_tables):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    scored_df = score_quality(
        docs_df, labels_df.where(~is_held_out), settings=CoTrainingSettings(exchanges=1)
    )
    eval_pdf = scored_df.join(labels_df.where(is_held_out), "doc_id").toPandas()
    assert ((eval_pdf.quality_score >= 0.5) == eval_pdf.quality).mean() >= 0.97
    assert np.square(eval_pdf.quality_score - eval_pdf.quality).mean() < 0.03
    assert eval_pdf.kept[(eval_pdf.quality == 1) & (eval_pdf.toxic == 0)].mean() >= 0.97
    assert eval_pdf.kept[eval_pdf.quality == 0].mean() < 0.1
    # The threshold is loose because about 40 toxic examples in four languages cannot cover every toxic term.
    assert eval_pdf.kept[eval_pdf.toxic == 1].mean() < 0.5


def test_co_training_learns_unlabelled_features_across_views(spark):
    # Synthetic spam: the only labelled spam is "cheap" from one source, which also has unlabelled "pills" pages.
    words = ["plain", "plain", "cheap", "pills", "cheap"]
    sources = ["library", "school", "mill", "mill", "farm"]
    rng = random.Random(1)
    train_rows = [
        (i, f"{generate_text(rng, 30, 50)} {words[i % 5]}", sources[i % 5])
        for i in range(1500)
    ]
    schema = {"doc_id": "bigint", "text": "string", "source": "string"}
    labels_df = create_dataframe(
        spark, [(i, int(i % 5 < 2), 0) for i in range(500) if i % 5 < 3], **LABEL_FIELDS
    )
    test_rows = [
        (1, f"{generate_text(rng, 30, 50)} pills", "library"),
        (2, train_rows[0][1], "farm"),
    ]

    def scores(exchanges: int) -> tuple[float, float]:
        settings = CoTrainingSettings(exchanges=exchanges, categories=("source",))
        classifiers = co_train(
            create_dataframe(spark, train_rows, **schema),
            labels_df,
            ["quality"],
            settings,
        )
        assert set(map(bool, classifiers["quality"].pseudo_labels.values())) == {
            bool(exchanges)
        }
        new_word_row, new_source_row = classify(
            create_dataframe(spark, test_rows, **schema), classifiers
        ).collect()
        return new_word_row.quality_content_score, new_source_row.quality_metadata_score

    assert min(scores(exchanges=0)) > 0.3
    assert max(scores(exchanges=2)) < 0.05


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [
            (1, 1, 0),
            (1, 1, 0),
            (2, 1, None),
            (2, 0, None),
            (None, 0, 1),
            (3, 1, 0),
            (9999, 0, 1),
        ],
    ],
)
def test_keeps_edge_case_rows_without_valid_low_quality_or_toxic_labels(spark, labels):
    source_col = F.when(F.col("doc_id") > 9, "web")
    docs_df = documents(spark, make_edge_case_documents()).withColumns(
        {"source": source_col, "lang": source_col}
    )
    docs_df = corpora.with_conflicting_columns(
        docs_df, "kept", "quality_score", "label", "terms"
    )
    labels_df = create_dataframe(spark, labels, **LABEL_FIELDS)
    result = score_quality(
        docs_df, labels_df, settings=CoTrainingSettings(exchanges=1)
    ).toArrow()
    assert to_sorted_tuples(result, "doc_id", "text") == sort_rows(
        make_edge_case_documents()
    )
    assert all(result["kept"].to_pylist()) and corpora.conflicting_columns_preserved(
        result
    )
