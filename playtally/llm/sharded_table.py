"""Sharded tables of integer records that are too large to broadcast, with batched lookups.

Tables are bucketed by shard, so a lookup shuffles only the distinct keys and their values.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.packets import (
    SELF_SENDER_ID,
    KeySet,
    ReceivedPackets,
    repartition_by_part,
    make_self_packet,
    apply_per_part,
    cogroup_per_part,
)
from playtally.operators.joins import union_all


class Table(NamedTuple):
    """A sharded table with one packet per shard and records sorted by key hash.

    Each record has ``width`` key fields followed by ``values`` value fields.
    """

    rows: DataFrame
    width: int
    values: int
    shards: int


def append_sums_by_key(
    shard: np.ndarray, records: np.ndarray, key_width: int
) -> list[np.ndarray]:
    """Sum the values of ``records`` by key and append the sums to the shard's fields.

    The shard is already in hash order, so it is not re-sorted. Missing keys are inserted with zeros.
    """
    shard_hashes = arrays.hash_columns(*shard[:key_width])
    record_hashes = arrays.hash_columns(*records[:key_width])
    positions = pd.Index(shard_hashes).get_indexer(record_hashes)
    if len(missing := np.flatnonzero(positions < 0)):
        new_hashes, first_indices = np.unique(record_hashes[missing], return_index=True)
        new_records = np.pad(
            records[:key_width, missing[first_indices]],
            [(0, len(shard) - key_width), (0, 0)],
        )
        return append_sums_by_key(
            np.insert(
                shard, shard_hashes.searchsorted(new_hashes), new_records, axis=1
            ),
            records,
            key_width,
        )
    sums = np.zeros((len(records) - key_width, len(shard_hashes)), np.int64)
    for total, values in zip(sums, records[key_width:]):
        np.add.at(total, positions, values)
    return [*shard, *sums]


def sum_counts_by_key(packets: DataFrame, key_width: int, num_shards: int) -> DataFrame:
    """Sum the packets' counts by key. Store the result, then call ``split_sums_and_replies``."""

    def aggregate_shard(part: int, shard_packets: pa.Table) -> pa.Table:
        received = ReceivedPackets(shard_packets, key_width + 1)
        keys = KeySet(received.records[:key_width])
        sums = keys.reduce(received.records[key_width:])
        positive = np.flatnonzero(sums[0] > 0)
        shard = make_self_packet(
            [field[positive] for field in (*keys.keys, *sums)], part
        )
        # Replies are stored with their shard, so "sender" and "part" are swapped until read back.
        replies = received.replies(keys.spread(sums), part).select(
            ["sender", "part", "payload"]
        )
        return pa.concat_tables([shard, replies.rename_columns(shard.column_names)])

    return apply_per_part(repartition_by_part(packets, num_shards), aggregate_shard)


def split_sums_and_replies(
    df: DataFrame, key_width: int, num_shards: int
) -> tuple[Table, DataFrame]:
    """Split ``df`` into the table of positive sums and the lookup replies for each sender's keys."""
    is_shard = F.col("sender") == SELF_SENDER_ID
    replies = df.where(~is_shard).selectExpr(
        "sender AS part", "part AS sender", "payload"
    )
    return Table(df.where(is_shard), key_width, 1, num_shards), replies


def request_lookup(
    source: DataFrame, table: Table, extract_keys: Callable
) -> DataFrame:
    """Return lookup replies for the distinct keys in each ``source`` part, with zeros for misses."""
    _, key_width, num_values, num_shards = table

    def look_up_keys(part: int, shard: pa.Table, shard_requests: pa.Table) -> pa.Table:
        requests = ReceivedPackets(shard_requests, key_width)
        records = ReceivedPackets(shard, key_width + num_values).records
        shard_hashes = arrays.hash_columns(*records[:key_width])
        request_hashes = arrays.hash_columns(*requests.records)
        if not len(shard_hashes):
            return requests.replies(
                np.zeros((num_values, len(request_hashes)), np.int64), part
            )
        positions = np.searchsorted(shard_hashes[:-1], request_hashes)
        values = records[key_width:].take(positions, axis=1)
        values[:, np.flatnonzero(shard_hashes[positions] != request_hashes)] = 0
        return requests.replies(values, part)

    request_packets = apply_per_part(
        source, lambda part, rows: KeySet(extract_keys(rows)).packets(part, num_shards)
    )
    return cogroup_per_part(table.rows, request_packets, look_up_keys)


def union_replies(replies: Iterable[DataFrame]) -> DataFrame:
    """Union the replies to several lookups, tagged by lookup index for ``get_lookup_values``."""
    return union_all(
        df.withColumn("question", F.lit(i)) for i, df in enumerate(replies)
    )


def get_lookup_values(
    replies: pa.Table, lookup_index: int, keys: np.ndarray, num_values: int
) -> np.ndarray:
    """Return the values for the ``keys`` that a block or shard requested in the given lookup."""
    lookup_replies = replies.filter(pc.equal(replies["question"], lookup_index))
    return KeySet(keys).spread(ReceivedPackets(lookup_replies, num_values).records)
