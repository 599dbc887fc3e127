"""Distributed reads and rate-limited writes for external key-value stores."""

import math
import time
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.errors import LoadError

ITEMS_PER_REQUEST = 25
# A writer fails after this many consecutive requests in which no item was accepted.
MAX_STALLED_REQUESTS = 8
INITIAL_BACKOFF_SECONDS = 0.05


class KeyValueClient(Protocol):
    """Interface to a key-value store. Items are JSON objects, addressed by table and key."""

    def write_capacity(self, table: str) -> float:
        """Return the table's write capacity in items per second."""

    def put(self, table: str, items: Mapping[str, str]) -> Collection[str]:
        """Upsert items by key and return the unprocessed keys to retry."""

    def get(self, table: str, keys: Sequence[str]) -> list[str]:
        """Return the items for ``keys``, skipping any that do not exist."""


# Called once per task, so that connections are never serialised.
ClientFactory = Callable[[], KeyValueClient]


class RateLimitedWriter:
    """Writes one task's items at up to ``rate`` per second, retrying unprocessed items."""

    def __init__(self, client: KeyValueClient, table: str, rate: float) -> None:
        self._client = client
        self._table = table
        self._rate = rate
        self._last_request = time.monotonic()

    def write(self, items: Sequence[tuple[str, str]]) -> None:
        batch_size = min(ITEMS_PER_REQUEST, max(int(self._rate), 1))
        for start in range(0, len(items), batch_size):
            self._send(dict(items[start : start + batch_size]))

    def _send(self, pending: dict[str, str]) -> None:
        stalled_requests = 0
        while pending:
            next_request_time = self._last_request + len(pending) / self._rate
            time.sleep(max(next_request_time - time.monotonic(), 0))
            self._last_request = time.monotonic()
            unprocessed = self._client.put(self._table, pending)
            stalled_requests = (
                stalled_requests + 1 if len(unprocessed) == len(pending) else 0
            )
            if stalled_requests == MAX_STALLED_REQUESTS:
                raise LoadError(
                    f"{self._table} keeps refusing {len(unprocessed)} items"
                )
            if unprocessed:
                time.sleep(INITIAL_BACKOFF_SECONDS * 2**stalled_requests)
            pending = {key: pending[key] for key in unprocessed}


def put_items(
    items: DataFrame,
    table: str,
    key: str,
    client_factory: ClientFactory,
    share: float = 1.0,
) -> int:
    """Write rows with unique, non-null keys, using at most ``share`` of the table's capacity.

    The rate limit is split evenly across a fixed number of tasks. Puts replace whole items, so
    task retries and repeated loads are idempotent. Returns the number of items written.
    """
    rate_limit = client_factory().write_capacity(table) * share
    if not 0 < rate_limit < math.inf:
        raise ValueError(
            f"share and write capacity of {table} must be positive and finite"
        )
    full_requests_per_second = math.ceil(rate_limit / ITEMS_PER_REQUEST)
    num_writers = min(
        items.sparkSession.sparkContext.defaultParallelism, full_requests_per_second
    )

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = RateLimitedWriter(client_factory(), table, rate_limit / num_writers)
        for batch in batches:
            writer.write(list(zip(batch["key"], batch["item"])))
            yield pd.DataFrame({"items": [len(batch)]})

    encoded = items.select(
        F.col(key).alias("key"), F.to_json(F.struct("*")).alias("item")
    )
    # Use the key's hash, since Spark skips a repartition on a key the rows are already grouped by.
    counts = encoded.repartition(num_writers, F.xxhash64("key")).mapInPandas(
        write_partition, "items bigint"
    )
    return counts.agg(F.sum("items")).first()[0] or 0


def get_items(
    keys: DataFrame, table: str, client_factory: ClientFactory, schema: StructType
) -> DataFrame:
    """Fetch the stored items for a single-column DataFrame of keys in parallel."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            items = client.get(table, list(batch.iloc[:, 0]))
            yield pd.DataFrame({"item": items}, dtype=object)

    fetched = keys.mapInPandas(fetch_partition, "item string")
    return fetched.select(F.from_json("item", schema).alias("item")).select("item.*")
