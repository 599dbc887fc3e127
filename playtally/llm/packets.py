"""Batched shuffles for high-cardinality keys, on the order of one per word in the corpus.

One Spark row per n-gram costs many times the size of the source text. Instead, documents are
grouped into *blocks*, each block pre-aggregates its keys, and all its keys for one *shard* of the
hash range are serialised into a single row, a *packet*. Spark shuffles packets by ``part``, the
destination block or shard. A block emits each key once, regardless of its frequency.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.steps import tasks_for

PACKET_SCHEMA = "part int, sender int, payload binary"
# Sender id for records that stay in their own block or shard.
SELF_SENDER_ID = -1
# More shards mean smaller packets. Compression has per-packet overhead, so below this average
# record count packets are left uncompressed and never cost more than one Spark row per record.
MIN_COMPRESSED_RECORDS = 256
# First byte of an uncompressed record. Compressed packets start with a field width in bytes.
UNCOMPRESSED_MARKER = 0xFF

# Integer records in columnar layout: one array per field.
Records = np.ndarray | Sequence[np.ndarray]


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one per document so empty texts also count."""
    return docs.selectExpr("nvl(sum(nvl(octet_length(text), 0) + 1L), 0)").first()[0]


def get_num_partitions(size: int, partition_size: int) -> int:
    return max(math.ceil(size / partition_size), 1)


def repartition_by_part(rows: DataFrame, parts: int) -> DataFrame:
    """Repartition to match a stored step with ``parts`` parts, so each task writes one file."""
    return rows.repartition(tasks_for(rows.sparkSession, parts), "part")


def assign_blocks(docs: DataFrame, num_blocks: int, *extra_cols: Column) -> DataFrame:
    """Hash-partition ``doc_id`` and ``text`` (null as empty) into blocks identified by ``part``."""
    part = F.pmod(F.xxhash64("doc_id", "text"), num_blocks).cast("int").alias("part")
    text = F.coalesce("text", F.lit("")).alias("text")
    return repartition_by_part(
        docs.select(part, F.col("doc_id").cast("bigint"), text, *extra_cols), num_blocks
    )


def apply_per_part(
    rows: DataFrame, func: Callable, schema: str = PACKET_SCHEMA
) -> DataFrame:
    """Apply ``func(part, rows)`` to each block or shard."""
    return rows.groupBy("part").applyInArrow(
        lambda key, group: func(key[0].as_py(), group), schema
    )


def cogroup_per_part(
    rows: DataFrame, other: DataFrame, func: Callable, schema: str = PACKET_SCHEMA
) -> DataFrame:
    """Cogroup by ``part`` and apply ``func(part, rows, other)`` to each block or shard."""
    cogrouped = rows.groupBy("part").cogroup(other.groupBy("part"))
    return cogrouped.applyInArrow(
        lambda key, left, right: func(key[0].as_py(), left, right), schema
    )


def _uncompressed_record_dtype(num_fields: int) -> np.dtype:
    return np.dtype([("mark", np.uint8), ("fields", np.int64, (num_fields,))])


def _pack(records: Records, offsets: np.ndarray) -> pa.BinaryArray:
    if offsets[-1] == 0 or offsets[-1] >= MIN_COMPRESSED_RECORDS * (len(offsets) - 1):
        return pa.array(_compress(records, offsets), pa.binary())
    raw = np.empty(offsets[-1], _uncompressed_record_dtype(len(records)))
    raw["mark"], raw["fields"] = UNCOMPRESSED_MARKER, np.column_stack(records)
    return arrays.from_bytes(raw.view(np.uint8), offsets * raw.itemsize)


def _compress(records: Records, offsets: np.ndarray) -> list[bytes]:
    """Compress each range of records by byte plane, omitting all-zero high-order planes."""
    unsigned = [
        np.ascontiguousarray(field, np.int64).view(np.uint64) for field in records
    ]
    widths = [(int(field.max(initial=1)).bit_length() + 7) // 8 for field in unsigned]
    byte_views = (field.view(np.uint8).reshape(-1, 8) for field in unsigned)
    planes = [
        view[:, i].copy()
        for view, width in zip(byte_views, widths)
        for i in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        frame = compressor.compressobj(size=(end - start) * len(planes))
        chunks = [bytes(widths)]
        for plane in planes:
            chunks.append(frame.compress(plane[start:end]))
            chunks.append(frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        payloads.append(b"".join([*chunks, frame.flush()]))
    return payloads


def make_packets(
    records: Records, offsets: np.ndarray, parts: Sequence[int], sender: int
) -> pa.Table:
    """Build one packet for each range of ``records`` delimited by ``offsets``."""
    return pa.table(
        {
            "part": pa.array(parts, pa.int32()),
            "sender": np.full(len(parts), sender, np.int32),
            "payload": _pack(records, offsets),
        }
    )


def make_self_packet(records: Records, part: int) -> pa.Table:
    return make_packets(records, np.array([0, len(records[0])]), [part], SELF_SENDER_ID)


class ReceivedPackets:
    """Deserialises packets into ``records``, ordered by sender."""

    def __init__(self, packets: pa.Table, num_fields: int, column: str = "payload"):
        ordered = packets.select(["sender", column]).sort_by("sender")
        data, bounds = arrays.to_byte_buffer(ordered[column])
        is_raw = data[bounds[:-1]] == UNCOMPRESSED_MARKER
        dtype = _uncompressed_record_dtype(num_fields)
        sizes = np.diff(bounds) // dtype.itemsize
        decompressed = []
        decompressor = zstandard.ZstdDecompressor()
        for packet_idx in np.flatnonzero(~is_raw).tolist():
            payload = data[bounds[packet_idx] : bounds[packet_idx + 1]]
            widths, content = payload[:num_fields].tolist(), decompressor.decompress(
                payload[num_fields:]
            )
            planes = np.frombuffer(content, np.uint8).reshape(sum(widths), -1)
            sizes[packet_idx] = planes.shape[1]
            decompressed.append((packet_idx, widths, planes))
        self._senders = ordered["sender"].to_numpy()
        self._offsets = arrays.lengths_to_offsets(sizes)
        self.records = np.zeros((num_fields, self._offsets[-1]), np.int64)
        raw = arrays.to_byte_buffer(ordered[column].filter(is_raw))[0].view(dtype)[
            "fields"
        ]
        self.records[
            :, arrays.concat_ranges(self._offsets[:-1][is_raw], sizes[is_raw])
        ] = raw.T
        byte_view = self.records.view(np.uint8).reshape(*self.records.shape, 8)
        for packet_idx, widths, planes in decompressed:
            start, end = self._offsets[packet_idx : packet_idx + 2].tolist()
            plane_indices = (
                (field, i) for field, width in enumerate(widths) for i in range(width)
            )
            for (field, i), plane in zip(plane_indices, planes):
                byte_view[field, start:end, i] = plane

    def replies(self, results: np.ndarray, shard: int) -> pa.Table:
        """Build reply packets that return each record's result to its sender."""
        return make_packets(results, self._offsets, self._senders, shard)


class KeySet:
    """Groups the columns of ``keys`` by a 63-bit hash. The distinct ``keys`` are sorted by hash."""

    def __init__(self, keys: np.ndarray):
        self._occurrences = keys
        self._hashes, self._order = arrays.sort_with_order(arrays.hash_columns(*keys))
        self._heads = arrays.find_run_starts(self._hashes)

    @property
    def keys(self) -> list[np.ndarray]:
        first_indices = self._order[self._heads]
        return [field.take(first_indices) for field in self._occurrences]

    def reduce(self, values: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-occurrence values into one value per distinct key."""
        ordered = values.take(self._order, axis=-1)
        if operation is not np.add or ordered.dtype != np.int64 or not ordered.size:
            return operation.reduceat(ordered, self._heads, axis=-1)
        # Most keys occur only once or twice, so use a cumulative sum to avoid per-key overhead.
        reversed_view = ordered[..., ::-1]
        np.cumsum(reversed_view, axis=-1, out=reversed_view)
        sums = ordered.take(self._heads, axis=-1)
        sums[..., :-1] -= sums[..., 1:]
        return sums

    def counts(self) -> np.ndarray:
        return np.diff(self._heads, append=len(self._order))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Map each distinct key's value back to all occurrences of that key."""
        sorted_group_ids = np.zeros(len(self._order), np.int32)
        group_ids = np.empty_like(self._order)
        sorted_group_ids[self._heads[1:]] = 1
        group_ids[self._order] = np.cumsum(sorted_group_ids, out=sorted_group_ids)
        return values.take(group_ids, axis=-1)

    def packets(self, sender: int, num_shards: int, *values: np.ndarray) -> pa.Table:
        """Batch the distinct keys and their values by shard. Replies arrive in key order."""
        shard_ids = self._hashes.take(self._heads)
        shard_ids >>= 31
        shard_ids *= num_shards
        shard_ids >>= 32
        starts = arrays.find_run_starts(shard_ids)
        offsets = np.append(starts, len(shard_ids))
        return make_packets([*self.keys, *values], offsets, shard_ids[starts], sender)
