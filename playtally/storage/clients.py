"""Clients for the external key-value stores that ``remote.put_items`` can write to."""

import hashlib
import json
import time
from collections.abc import Collection, Mapping, Sequence

from playtally.storage.objects import open_root

# Service limits: writes per second per object prefix or on-demand table, and keys per batch read.
OBJECT_WRITES_PER_SECOND = 3_500
ON_DEMAND_WRITES_PER_SECOND = 40_000
KEYS_PER_READ = 100
READ_PAUSE_SECONDS = 0.1


class ObjectStoreClient:
    """Key-value client for a bucket or shared directory: one object per item, named by key hash.

    Each table's write capacity is ``items_per_second`` unless overridden in ``capacities``.
    """

    def __init__(
        self,
        uri: str,
        items_per_second: float = OBJECT_WRITES_PER_SECOND,
        capacities: Mapping[str, float] | None = None,
    ) -> None:
        self._root = open_root(uri)
        self._items_per_second = items_per_second
        self._capacities = capacities or {}
        self._tables: set[str] = set()

    def write_capacity(self, table: str) -> float:
        return self._capacities.get(table, self._items_per_second)

    def put(self, table: str, items: Mapping[str, str]) -> Collection[str]:
        if table not in self._tables:
            self._root.create_dir(table)
            self._tables.add(table)
        for key, item in items.items():
            with self._root.open_output_stream(self._path(table, key)) as stream:
                stream.write(item.encode())
        return ()

    def get(self, table: str, keys: Sequence[str]) -> list[str]:
        items = []
        for info in self._root.get_file_info([self._path(table, key) for key in keys]):
            if info.is_file:
                with self._root.open_input_file(info.path) as stream:
                    items.append(stream.read().decode())
        return items

    @staticmethod
    def _path(table: str, key: str) -> str:
        return f"{table}/{hashlib.sha256(key.encode()).hexdigest()}.json"


class DynamoDbClient:
    """Client for existing DynamoDB tables named ``<prefix><table>`` with string partition keys.

    ``client`` is a boto3 client. KPI items are assumed to be under 1 KB and cost one write unit.
    """

    def __init__(self, client, prefix: str = "") -> None:
        self._api, self._prefix = client, prefix
        self._descriptions: dict[str, dict] = {}

    @classmethod
    def connect(cls, prefix: str = "", region: str | None = None) -> "DynamoDbClient":
        """Connect using the current host's default AWS credentials."""
        try:
            import boto3
        except ImportError as error:
            raise ImportError(
                "loading DynamoDB needs boto3 on every machine"
            ) from error
        return cls(boto3.Session(region_name=region).client("dynamodb"), prefix)

    def write_capacity(self, table: str) -> float:
        description = self._describe(table)
        provisioned = description.get("ProvisionedThroughput", {}).get(
            "WriteCapacityUnits", 0
        )
        on_demand_max = description.get("OnDemandThroughput", {}).get(
            "MaxWriteRequestUnits", 0
        )
        return provisioned or (
            on_demand_max if on_demand_max > 0 else ON_DEMAND_WRITES_PER_SECOND
        )

    def put(self, table: str, items: Mapping[str, str]) -> Collection[str]:
        table_name = self._prefix + table
        requests = [
            {"PutRequest": {"Item": self._encode(item)}} for item in items.values()
        ]
        response = self._api.batch_write_item(RequestItems={table_name: requests})
        unprocessed = response.get("UnprocessedItems", {}).get(table_name, [])
        return [
            request["PutRequest"]["Item"][self._key(table)]["S"]
            for request in unprocessed
        ]

    def get(self, table: str, keys: Sequence[str]) -> list[str]:
        table_name, items = self._prefix + table, []
        pending_keys = [{self._key(table): {"S": key}} for key in keys]
        while pending_keys:
            request = {"Keys": pending_keys[:KEYS_PER_READ], "ConsistentRead": True}
            response = self._api.batch_get_item(RequestItems={table_name: request})
            items += map(self._decode, response["Responses"].get(table_name, []))
            if (
                unprocessed := response.get("UnprocessedKeys", {})
                .get(table_name, {})
                .get("Keys", [])
            ):
                time.sleep(READ_PAUSE_SECONDS)
            pending_keys = pending_keys[KEYS_PER_READ:] + unprocessed
        return items

    def _describe(self, table: str) -> dict:
        if table not in self._descriptions:
            response = self._api.describe_table(TableName=self._prefix + table)
            self._descriptions[table] = response["Table"]
        return self._descriptions[table]

    def _key(self, table: str) -> str:
        return self._describe(table)["KeySchema"][0]["AttributeName"]

    @staticmethod
    def _encode(item: str) -> dict:
        return {
            name: {"S": value} if isinstance(value, str) else {"N": str(value)}
            for name, value in json.loads(item).items()
        }

    @staticmethod
    def _decode(attributes: dict) -> str:
        return json.dumps(
            {
                name: value["S"] if "S" in value else json.loads(value["N"])
                for name, value in attributes.items()
            }
        )
