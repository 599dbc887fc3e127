"""Joins from a large, skewed fact table to dimensions that grow with it.

A dimension is broadcast only after its size has been checked. Larger ones use a shuffle join,
with the fact table's hot keys (e.g. a hit track or a shared account) salted across many tasks.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators import sizing
from playtally.operators.sizing import (
    JoinSide,
    SizedJoinSide,
    measure_join_sides,
    with_merge_hint,
)
from playtally.operators.versions import FoldedExports
from playtally.session import get_shuffle_partitions
from playtally.storage.parquet import cluster_for_write
from playtally.storage.scratch import materialize

# Sampling only affects how rows are distributed across tasks; every row is processed.
SKEW_SAMPLE_FRACTION = 0.01
# A key with fewer rows than this is too small to cause a straggler task.
MIN_HOT_ROWS = 20_000
# Splits can hash to the same partition, so each is kept well below the average partition size.
SPLITS_PER_PARTITION = 16
# The export date that a dimension row comes from, or that a fact row should be joined to.
VERSION_COLUMNS = ("users_export", "songs_export")


def hot_keys(facts: DataFrame, keys: Sequence[str]) -> dict[str, dict]:
    """Find the values in each key column that would fill over half an average shuffle partition.

    Returns ``{column: {value: number of splits}}``, where each split count is a power of two. By
    definition, a column has at most twice as many hot values as there are partitions. All columns
    are profiled in a single pass.
    """
    hot_by_column = {key: {} for key in keys}
    if not keys:
        return hot_by_column
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    grouping_column = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys))
    total_and_top_counts = (
        facts.select(*keys)
        .sample(SKEW_SAMPLE_FRACTION, seed=1)
        .groupingSets([[], *([key] for key in keys)], *keys)
        .agg(F.count("*").alias("rows"), grouping_column.alias("column"))
        .where(F.col("rows") >= MIN_HOT_ROWS * SKEW_SAMPLE_FRACTION)
        .orderBy(F.isnotnull("column"), F.desc("rows"))
        .take(2 * num_partitions * len(keys) + 1)
    )
    for row in total_and_top_counts[1:]:
        partitions_filled = num_partitions * row.rows / total_and_top_counts[0].rows
        if partitions_filled > 0.5:
            num_splits = 2 ** math.ceil(
                math.log2(partitions_filled * SPLITS_PER_PARTITION)
            )
            hot_by_column[row.column][row[row.column]] = num_splits
    return hot_by_column


def _is_in(key: str, values: Iterable) -> Column:
    return F.col(key).isin([value for value in values if value is not None])


def _pieces(key: str, hot: Mapping) -> Column:
    """Return the split count for each row's key, using one set lookup per distinct count."""
    values_by_split_count = defaultdict(list)
    for value, count in hot.items():
        values_by_split_count[count].append(value)
    num_splits = F.when(F.isnull(key), hot.get(None, 1))
    for count, values in values_by_split_count.items():
        num_splits = num_splits.when(_is_in(key, values), count)
    return num_splits.otherwise(1)


def split_by_hot_keys(
    rows: DataFrame, key: str, profile: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows with a non-null ``key`` into (regular, hot) by key frequency in ``profile``.

    Hot rows are materialized because distributing them across tasks takes several passes.
    """
    hot = hot_keys(profile, [key])[key]
    is_hot = _is_in(key, hot)
    return rows.where(~is_hot), (
        materialize(rows.where(is_hot)) if hot else rows.limit(0)
    )


def _get_join_keys(key: str, dimension: DataFrame) -> list[str]:
    return [key, *(name for name in dimension.columns if name in VERSION_COLUMNS)]


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, key: str, hot: Mapping
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, adding a ``_salt`` column if any key is hot."""
    join_keys = _get_join_keys(key, dimension)
    if not hot:
        return facts, dimension, join_keys
    num_splits = _pieces(key, hot)
    hashable_cols = (f"`{name}`" for name, dtype in facts.dtypes if "map<" not in dtype)
    # The partition id separates exact duplicates and, unlike rand(), is stable across retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_splits)
    all_salts = F.explode(F.sequence(F.lit(0), num_splits - 1))
    replicated_dimension = dimension.dropna(subset=key).withColumn("_salt", all_salts)
    return facts.withColumn("_salt", salt), replicated_dimension, [*join_keys, "_salt"]


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, hot: Mapping
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates only their dimension rows."""
    facts, dimension, join_keys = _salt_hot_keys(
        facts, with_merge_hint(dimension), key, hot
    )
    return facts.join(dimension, join_keys, how).drop("_salt")


def ordered_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    hot: Mapping,
    order: Sequence[str],
    fact_row_count: int,
) -> DataFrame:
    """Run a salted join with each output partition sorted by ``order`` and ``key`` for writing.

    The narrow facts are sorted before a shuffled hash join, which preserves their order. Sorting
    the wide joined rows would take many times the memory, and spill. A hash table cannot spill, so
    tasks are sized from the measured dimension, and a heavily skewed dimension falls back to a
    sort-merge join.
    """
    spark = facts.sparkSession
    dimension = dimension.where(F.isnotnull(key))
    dimension_bytes, skew_bytes = sizing.measure_size_and_skew(dimension, key)
    if skew_bytes > sizing.get_target_task_bytes(spark) / 2:
        return salted_join(facts, dimension, key, how, hot).sortWithinPartitions(
            *order, key
        )
    num_tasks = sizing.tasks_for(
        spark, dimension_bytes + sizing.estimate_memory_bytes(facts, fact_row_count)
    )
    facts, dimension, join_keys = _salt_hot_keys(facts, dimension, key, hot)
    # Co-locate all versions of a key so the shuffle can compress their repeated values.
    partition_keys = [name for name in join_keys if name not in VERSION_COLUMNS]
    sorted_facts = facts.repartition(num_tasks, *partition_keys).sortWithinPartitions(
        *order, key
    )
    # Spark eliminates a sort before a join unless a filter it cannot push down separates them.
    sorted_facts = sorted_facts.where(F.spark_partition_id() >= 0)
    key_aliases = {name: f"_their_{name}" for name in join_keys}
    lookup = (
        dimension.repartition(num_tasks, *partition_keys)
        .withColumnsRenamed(key_aliases)
        .hint("shuffle_hash")
    )
    # Plain equality on the version columns would make Spark reshuffle both sides by those too.
    join_conditions = [
        (
            F.col(fact_key) == F.col(dim_key)
            if fact_key in partition_keys
            else F.datediff(fact_key, dim_key) == 0
        )
        for fact_key, dim_key in key_aliases.items()
    ]
    return sorted_facts.join(lookup, join_conditions, how).drop(
        "_salt", *key_aliases.values()
    )


def _broadcastable_after_dedup(
    sides: Mapping[str, SizedJoinSide],
) -> dict[str, FoldedExports]:
    """Return the versioned dimensions that can be broadcast only once deduplicated across exports."""
    deduplicated = {
        key: FoldedExports.of(side.rows, version_col)
        for key, side in sides.items()
        for version_col in VERSION_COLUMNS
        if version_col in side.rows.columns and not side.fits
    }
    return {key: exports for key, exports in deduplicated.items() if exports.side.fits}


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, JoinSide],
    how: str = "left",
    profile: DataFrame | None = None,
    arrange_by: Sequence[str] = (),
    read_once: bool = False,
) -> DataFrame:
    """Join ``facts`` to each of ``dimensions``, a mapping from join key to dimension.

    ``how`` is left, inner, left_semi or left_anti, with standard SQL semantics. Any of the
    ``VERSION_COLUMNS`` present in a dimension is added to its join keys.

    Hot keys are detected in ``profile``, a cheaper table with the same keys, which defaults to the
    facts. With ``read_once``, the facts are materialized first to avoid parsing them twice.

    ``arrange_by`` clusters the rows for a partitioned write before the broadcast joins widen them.
    If the last dimension needs a shuffle join, that join already distributes the rows evenly and
    widens them, so they are sorted within it and written without another shuffle.
    """
    sides = dict(zip(dimensions, measure_join_sides(list(dimensions.values()))))
    ordered_join_key = list(sides)[-1] if arrange_by else None
    # Clustering shuffles the facts once anyway, so deduplicating the last dimension would not help.
    deduplicated = _broadcastable_after_dedup(
        {key: side for key, side in sides.items() if key != ordered_join_key}
    )
    broadcast_keys = [
        key for key, side in sides.items() if side.fits or key in deduplicated
    ]
    shuffle_keys = [key for key in dimensions if key not in broadcast_keys]
    if shuffle_keys and read_once:
        facts = materialize(facts)
    profile = facts if profile is None else profile
    for key, hot in hot_keys(profile, shuffle_keys).items():
        if key == ordered_join_key:
            facts = ordered_join(
                facts, sides[key].rows, key, how, hot, arrange_by, profile.count()
            )
        else:
            facts = salted_join(facts, sides[key].rows, key, how, hot)
    if ordered_join_key in broadcast_keys:
        facts = cluster_for_write(facts, *arrange_by)
    for key in broadcast_keys:
        if key in deduplicated:
            facts = deduplicated[key].join(facts, key, how)
        else:
            facts = facts.join(
                sides[key].hinted(), _get_join_keys(key, sides[key].rows), how
            )
    return facts


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, tables)
