"""Pairwise intersection sizes for a small number of large sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of the co-occurrence matrix for each batch of label lists."""
    for batch in batches:
        label_lists = batch.column(0)
        labels = pc.list_flatten(label_lists).dictionary_encode()
        membership = np.zeros((len(label_lists), len(labels.dictionary)))
        membership[
            pc.list_parent_indices(label_lists).to_numpy(), labels.indices.to_numpy()
        ] = 1
        gram_matrix = (membership.T @ membership).astype(np.int64)
        a, b = np.nonzero(gram_matrix)
        columns = [
            labels.dictionary.take(a),
            labels.dictionary.take(b),
            pa.array(gram_matrix[a, b]),
        ]
        yield pa.record_batch(columns, names=["a", "b", "shared"])


def compute_label_overlap(df: DataFrame, member_col: str, label_col: str) -> DataFrame:
    """Return ``size_a``, ``size_b`` and ``shared`` for overlapping string labels ``a`` < ``b``.

    Scales to many members, but at most a few thousand labels (such as genres). To avoid generating
    pairs per member, each task computes the Gram matrix of its membership matrix, and the results
    are summed.
    """
    label_lists = (
        df.select(member_col, label_col)
        .distinct()
        .groupBy(member_col)
        .agg(F.collect_list(label_col))
    )
    pair_counts = (
        label_lists.drop(member_col)
        .mapInArrow(_compute_gram_matrices, "a string, b string, shared bigint")
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    # A label's size is its diagonal entry, which is always the maximum of its row.
    sizes = {
        f"size_{side}": F.max("shared").over(Window.partitionBy(side)) for side in "ab"
    }
    return pair_counts.withColumns(sizes).where("a < b")
