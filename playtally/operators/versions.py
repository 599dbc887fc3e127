"""Compact successive exports of a dimension by deduplicating rows shared across versions."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.sizing import SizedJoinSide, measure_join_sides
from playtally.operators.values import distinct_values
from playtally.session import default_settings
from playtally.storage.scratch import materialize

# Compaction needs one counter per export, so long histories are split into spans of this size.
EXPORTS_PER_SPAN = 16


def _get_bitmask_position(version_col: str, dates: list[date]) -> tuple[Column, Column]:
    """Return the span and bit index of a row's version, or nulls if it is not in ``dates``."""
    position = F.array_position(F.lit(dates).cast("array<date>"), F.col(version_col))
    index = F.when(position > 0, position - 1).cast("int")
    return F.floor(index / EXPORTS_PER_SPAN), index % EXPORTS_PER_SPAN


class FoldedExports(NamedTuple):
    """Compacted rows, each with a ``_listed`` bitmask of the exports in ``_span`` containing it."""

    side: SizedJoinSide
    version: str
    dates: list[date]

    @classmethod
    def of(cls, exports: DataFrame, version_col: str) -> "FoldedExports":
        """Compact exports identified by ``version_col``, preserving duplicates within an export."""
        exports = exports.dropna(subset=version_col)
        dates = distinct_values(exports, version_col)
        span, bit = _get_bitmask_position(version_col, dates)
        data_cols = [name for name in exports.columns if name != version_col]
        counts = F.array(*(F.count_if(bit == n) for n in range(EXPORTS_PER_SPAN)))
        bit_exprs = (
            f"if(_counts[{n}] >= _copy, {1 << n}, 0)" for n in range(EXPORTS_PER_SPAN)
        )
        compacted = (
            exports.groupBy(*data_cols, span.alias("_span"))
            .agg(counts.alias("_counts"))
            .withColumn("_copy", F.expr("explode(sequence(1, array_max(_counts)))"))
            .select(*data_cols, "_span", F.expr(" + ".join(bit_exprs)).alias("_listed"))
        )
        with default_settings(
            compacted.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            return cls(
                measure_join_sides([materialize(compacted)])[0], version_col, dates
            )

    def join(self, facts: DataFrame, join_key: str, how: str) -> DataFrame:
        """Join ``facts`` on ``join_key`` and version, as if joining the uncompacted exports."""
        span, bit = _get_bitmask_position(self.version, self.dates)
        dimension = self.side.hinted().withColumnRenamed(join_key, "_key")
        conditions = [
            F.col(join_key) == F.col("_key"),
            span == F.col("_span"),
            F.getbit("_listed", bit) == 1,
        ]
        return facts.join(dimension, conditions, how).drop("_key", "_span", "_listed")
