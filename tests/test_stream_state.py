"""Tests that streaming queries keep unbounded state off-heap, even in a SparkSession not created by the library."""

import gc

import pandas as pd
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.streaming import StreamingQuery

from cartlake.streaming.batches import read_stream
from cartlake.streaming.funnel import funnel_table, maintain_hourly_funnel
from cartlake.streaming.locations import location_table, maintain_locations
from cartlake.streaming.orders import maintain_daily_revenue, read_daily_revenue
from tests.shop import SALT, TABLES, make_checkout_event, make_cart_item
from tests.support import table, collect_sorted_tuples

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    assert session.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    return session


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def catch_up(plain, target, tmp_path):
    """Return a function that appends input events and runs a job from its checkpoint until they are processed."""

    def run_stream(events: list[dict], job, *args) -> StreamingQuery:
        table(plain, "raw_events", events).coalesce(1).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        query = job(
            read_stream(plain, f"{tmp_path}/in", "raw_events"),
            *args,
            target,
            f"{tmp_path}/checkpoint",
        )
        query.awaitTermination()
        return query

    return run_stream


def uses_rocksdb_state_store(query: StreamingQuery) -> bool:
    (state_operator,) = query.lastProgress.stateOperators
    return "rocksdbSstFileSize" in state_operator.customMetrics


def test_event_deduplication_state_uses_rocksdb(plain, catch_up, target):
    for event_ids in ("ab", "bc"):
        assert uses_rocksdb_state_store(
            catch_up(
                [make_checkout_event(event_id, "1", []) for event_id in event_ids],
                maintain_hourly_funnel,
            )
        )
    assert collect_sorted_tuples(
        funnel_table(plain, target).read().select("successes")
    ) == [(3,)]


def test_configured_state_store_is_used_and_restored_from_checkpoint(
    plain, catch_up, target
):
    plain.conf.set(STATE_STORE_PROVIDER_KEY, HDFS_STATE_STORE_PROVIDER)
    for event_ids in ("ab", "bc"):
        assert not uses_rocksdb_state_store(
            catch_up(
                [make_checkout_event(event_id, "1", []) for event_id in event_ids],
                maintain_hourly_funnel,
            )
        )
        plain.conf.unset(STATE_STORE_PROVIDER_KEY)
    assert collect_sorted_tuples(
        funnel_table(plain, target).read().select("successes")
    ) == [(3,)]


def test_ip_count_state_uses_rocksdb(plain, catch_up, target):
    ip_ranges = table(plain, "ip_ranges", [])
    assert uses_rocksdb_state_store(
        catch_up([{"ip": "11.0.0.1"}] * 2, maintain_locations, ip_ranges)
    )
    assert collect_sorted_tuples(
        location_table(plain, target).read().select("ip", "event_count")
    ) == [("11.0.0.1", 2)]


def test_order_total_state_uses_rocksdb(plain, catch_up, target):
    lookups = [
        table(plain, name, TABLES[name])
        for name in ("store_currency", "exchange_rates")
    ]
    for event in (
        make_checkout_event("b", "1", [make_cart_item(1, 1, "9.00")], after=1),
        make_checkout_event("a", "1", [make_cart_item(1, 1, "5.00")]),
    ):
        assert uses_rocksdb_state_store(
            catch_up([event], maintain_daily_revenue, *lookups, SALT)
        )
    assert collect_sorted_tuples(
        read_daily_revenue(plain, target).select("revenue_usd", "order_count")
    ) == [(5, 1)]


def test_unchanged_orders_do_not_accumulate_in_worker_memory(
    plain, catch_up, target, monkeypatch
):
    order_ids = [str(i) for i in range(100, 400)]
    rows_per_batch = 10
    plain.conf.set("spark.sql.shuffle.partitions", 1)
    plain.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    lookups = [
        table(plain, name, TABLES[name])
        for name in ("store_currency", "exchange_rates")
    ]
    events = [
        make_checkout_event(order_id, order_id, [make_cart_item(1, 1, "5.00")])
        for order_id in order_ids
    ]
    live_dataframe_count = plain.sparkContext.accumulator(0)
    original_apply = GroupedData.applyInPandasWithState

    def apply_with_dataframe_count(grouped, update_state, *args):
        def count_dataframes_and_update_state(key, chunks, state):
            if key == (order_ids[-1],):
                gc.collect()
                live_dataframe_count.add(
                    sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
                )
            return update_state(key, chunks, state)

        return original_apply(grouped, count_dataframes_and_update_state, *args)

    catch_up(events, maintain_daily_revenue, *lookups, SALT)
    monkeypatch.setattr(
        GroupedData, "applyInPandasWithState", apply_with_dataframe_count
    )
    catch_up(events, maintain_daily_revenue, *lookups, SALT)
    assert collect_sorted_tuples(
        read_daily_revenue(plain, target).select("revenue_usd", "order_count")
    ) == [(1500, 300)]
    assert 0 < live_dataframe_count.value < 5 * rows_per_batch
