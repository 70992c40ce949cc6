"""Loads that must fail, and what they leave behind.  The feeds are made up for the tests."""

import os

import pytest

from feedrows import combined
from relform.operators.constraints import ConstraintViolation
from relform.plans import loads, tables
from relform.plans.model import audit
from relform.sources.catalog import read_feed
from relform.sources.snapshot import SnapshotStore


def folder(tmp_path, *rows):
    return combined(str(tmp_path / "feed"), {"export_1.parquet": list(rows)})


@pytest.mark.parametrize(
    "job,row,broken",
    [
        (loads.load_order_items, {"order_id": 2, "address_text": None}, "order_items.order_id"),
        (loads.load_order_items, {"item_id": 2, "item_category": None}, "order_items.item_id"),
        (loads.load_order_items, {"item_id": 1, "item_replaced_id": 77.0}, "order_items.item_replaced_id"),
        (loads.load_deliveries, {"order_id": 2, "address_text": None}, "deliveries.order_id"),
        (loads.load_orders, {"order_id": 2, "store_id": 2, "store_address": None}, "orders.store_id"),
    ],
    ids=["line-order", "line-item", "line-replacement", "delivery-order", "order-store"],
)
def test_missing_parents_fail_the_load(spark, tmp_path, job, row, broken):
    with pytest.raises(ConstraintViolation, match=broken):
        job(spark, folder(tmp_path, {}, row))


def test_discounts_that_differ_beyond_rounding_are_two_headers(spark, tmp_path):
    rows = {"order_discount": 1.0000001}, {"order_discount": 1.0000002}
    with pytest.raises(Exception, match="two different rows"):
        loads.load_orders(spark, folder(tmp_path, *rows))


def test_a_rejected_table_leaves_no_files_and_no_snapshot(spark, tmp_path):
    feed = read_feed(spark, folder(tmp_path, {}, {"order_id": 2, "address_text": None}))
    store = SnapshotStore(spark, str(tmp_path / "store"))
    parents = {"orders": tables.loaded_ids(feed, "orders")}
    with pytest.raises(ConstraintViolation):
        store.publish({"deliveries": tables.deliveries_table(feed)}, audit=lambda written: audit(written, parents))
    assert store.latest() is None
    assert [name for name in os.listdir(tmp_path / "store") if name != "_log"] == []
