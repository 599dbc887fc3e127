"""Test rate-limited writes to external key-value stores using fake services."""

import json
import time
from functools import partial

import pytest

from playtally.errors import LoadError
from playtally.storage import clients, remote
from playtally.storage.clients import DynamoDbClient, ObjectStoreClient
from tests.compare import assert_same_rows
from tests.samples import create_dataframe, june_date


class FakeClock:
    """Clock that advances only when ``sleep`` is called."""

    def __init__(self) -> None:
        self.now = 0.0

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


class FakeThrottledDynamoDb:
    """Fake DynamoDB API that processes only the first ``quota`` items of each request."""

    def __init__(self, quota: int, **description) -> None:
        self.quota = quota
        self.description = description
        self.items = {}

    def describe_table(self, **request) -> dict:
        assert request == {"TableName": "kpi_charts"}
        return {"Table": {"KeySchema": [{"AttributeName": "key"}], **self.description}}

    def batch_write_item(self, **request) -> dict:
        put_requests = request["RequestItems"]["kpi_charts"]
        assert len(put_requests) <= 25
        for item in (put["PutRequest"]["Item"] for put in put_requests[: self.quota]):
            self.items[item["key"]["S"]] = item
        return {"UnprocessedItems": {"kpi_charts": put_requests[self.quota :]}}

    def batch_get_item(self, **request) -> dict:
        keys = request["RequestItems"]["kpi_charts"]["Keys"]
        assert len(keys) <= 100
        items = [self.items.get(key["key"]["S"]) for key in keys[: self.quota]]
        return {
            "Responses": {"kpi_charts": list(filter(None, items))},
            "UnprocessedKeys": {"kpi_charts": {"Keys": keys[self.quota :]}},
        }


ITEMS = {
    f"k{n}": json.dumps({"key": f"k{n}", "plays": n, "mean": n / 7}) for n in range(150)
}


@pytest.fixture
def clock(monkeypatch) -> FakeClock:
    clock = FakeClock()
    for module in (remote, clients):
        monkeypatch.setattr(module, "time", clock)
    return clock


def write_all_items(service: FakeThrottledDynamoDb, rate: float) -> DynamoDbClient:
    client = DynamoDbClient(service, "kpi_")
    remote.RateLimitedWriter(client, "charts", rate).write(list(ITEMS.items()))
    return client


@pytest.mark.parametrize("rate", [0.5, 10, 1000])
def test_writer_respects_rate_limit(clock, rate):
    write_all_items(FakeThrottledDynamoDb(quota=25), rate)
    assert clock.now == pytest.approx(len(ITEMS) / rate)


def test_unprocessed_items_are_retried_until_all_are_stored(clock):
    client = write_all_items(FakeThrottledDynamoDb(quota=7), rate=100)
    assert sorted(client.get("charts", [*ITEMS, "absent"])) == sorted(ITEMS.values())


def test_persistent_throttling_raises_load_error(clock):
    with pytest.raises(LoadError, match="keeps refusing"):
        write_all_items(FakeThrottledDynamoDb(quota=0), rate=100)


@pytest.mark.parametrize(
    ("description", "capacity"),
    [
        ({"ProvisionedThroughput": {"WriteCapacityUnits": 50}}, 50),
        ({"OnDemandThroughput": {"MaxWriteRequestUnits": 900}}, 900),
        ({"OnDemandThroughput": {"MaxWriteRequestUnits": -1}}, 40_000),
        ({"ProvisionedThroughput": {"WriteCapacityUnits": 0}}, 40_000),
    ],
)
def test_write_capacity_depends_on_billing_mode(description, capacity):
    assert (
        DynamoDbClient(FakeThrottledDynamoDb(1, **description), "kpi_").write_capacity(
            "charts"
        )
        == capacity
    )


def test_combined_write_rate_stays_within_capacity_share(spark, tmp_path):
    rows = [
        (f"r#b/../ジャズ {n}", june_date(25), n / 7 if n else None) for n in range(40)
    ]
    items = create_dataframe(spark, rows, key="string", date="date", mean="double")
    client_factory = partial(ObjectStoreClient, tmp_path.as_uri(), items_per_second=40)
    start = time.monotonic()
    assert remote.put_items(items, "charts", "key", client_factory, share=0.25) == 40
    assert time.monotonic() - start >= 4
    assert_same_rows(
        remote.get_items(items.select("key"), "charts", client_factory, items.schema),
        items,
    )
    with pytest.raises(ValueError, match="positive"):
        remote.put_items(items, "charts", "key", client_factory, share=0)
