"""Drop files taken back out of the model, on small feeds made up for the tests."""

import pytest

import feedrows
from relform.operators.constraints import ConstraintViolation
from relform.plans.model import normalize, refresh
from relform.plans.withdrawal import _with_keys_of, withdraw
from relform.schema import TABLE_NAMES
from relform.sources.feed import scan_feed
from relform.sources.snapshot import SnapshotStore

F0, F1, F2, F3 = (f"export_2026010{i}_0000_z00.parquet" for i in range(1, 5))


def contents(store):
    return {n: sorted(map(tuple, df.collect()), key=str) for n, df in store.read(store.latest(), TABLE_NAMES).items()}


def refreshed(spark, tmp_path, files):
    store = SnapshotStore(spark, str(tmp_path / "model"))
    normalize(scan_feed(spark, feedrows.drop_files(str(tmp_path / "first"), {F0: [{}]})), store)
    base = store.latest()
    feed = scan_feed(spark, feedrows.drop_files(str(tmp_path / "more"), files))
    refresh(feed, store)
    return store, base, feed


def test_a_withdrawn_file_leaves_no_trace_and_stays_out(spark, tmp_path):
    waiting = {"driver_id": None, "delivery_started_at": None, "delivered_at": None}
    store, base, feed = refreshed(spark, tmp_path, {
        F1: [{"order_id": 2, "address_text": "Home 2", **waiting}],
        F2: [
            {"user_phone": "wrong", "address_text": "Home 3"},
            {"order_id": 2, "user_phone": "wrong", "address_text": "Home 2", "store_address": None, **waiting},
            {"order_id": 3, "user_phone": "wrong", "address_text": "Home 4"},
        ],
        F3: [{"order_id": 4, "address_text": "Home 4", "store_address": None, "user_phone": None, "user_id": 2}],
    })
    changes = sorted(map(tuple, withdraw(store, base, feed, F2).collect()))
    # Ids in order of arrival: Home 1, Store 1, Home 2, Home 3, Home 4, and a missing text in two files.
    assert changes == [
        ("addresses", 4, "removed"), ("addresses", 6, "removed"), ("deliveries", 3, "removed"), ("deliveries", 4, "removed"),
        ("order_items", 3, "removed"), ("orders", 1, "restored"), ("orders", 3, "removed"), ("users", 1, "restored"),
    ]
    after = contents(store)
    assert after["users"] == [(1, "+70000000001"), (2, None)]
    assert after["addresses"] == [(1, "Home 1"), (2, "Store 1"), (3, "Home 2"), (5, "Home 4"), (7, None)]
    refresh(feed.where(f"source_file = '{F2}'"), store)
    assert contents(store) == after
    with pytest.raises(ValueError, match="withdrawn already"):
        withdraw(store, base, feed, F2)


def test_a_file_that_others_need_stays(spark, tmp_path):
    store, base, feed = refreshed(spark, tmp_path, {
        F1: [{"order_id": 2, "item_id": 9, "item_title": "Oat milk"}],
        F2: [{"order_id": 3, "item_replaced_id": 9.0}],
    })
    before = store.latest()["snapshot_id"]
    with pytest.raises(ConstraintViolation, match="item_replaced_id"):
        withdraw(store, base, feed, F1)
    assert store.latest()["snapshot_id"] == before


def test_the_few_keys_of_a_file_travel_instead_of_all_rows(spark):
    rows = spark.range(5_000_000).selectExpr("id div 2 AS order_id")
    found = _with_keys_of(rows.where("order_id < 3"), ["order_id"])(rows)
    assert found.count() == 6
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
