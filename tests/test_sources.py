"""Reading drop-file folders, publishing snapshots, and JDBC statements."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import feedrows
from relform.operators.constraints import ConstraintViolation
from relform.plans.model import audit, normalize
from relform.plans import tables as t
from relform.sources import jdbc
from relform.sources.feed import MissingColumnError, scan_feed
from relform.sources.snapshot import SnapshotStore

F0, F1 = "export_20260101_0000_z00.parquet", "export_20260102_0000_z00.parquet"


def test_folder_scan_ranks_files_keeps_rows_and_skips_markers(spark, tmp_path):
    d = feedrows.drop_files(str(tmp_path / "drops"), {F1: [{"user_phone": "late"}], F0: [{"user_phone": "a"}, {"user_phone": "b"}]})
    open(os.path.join(d, "_SUCCESS"), "w").close()
    feed = scan_feed(spark, d)
    got = sorted((r["src_batch"], r["src_row"], r["user_phone"]) for r in feed.collect())
    assert got == [(0, 0, "a"), (0, 1, "b"), (1, 0, "late")]


def test_folder_scan_accepts_an_id_stored_as_long_in_one_file_and_double_in_another(spark, tmp_path):
    d = feedrows.drop_files(
        str(tmp_path / "drops"),
        {F0: [{"item_replaced_id": 5}], F1: [{"item_replaced_id": 7.0}]},
        types={F0: {"item_replaced_id": pa.int64()}},
    )
    got = sorted(r["item_replaced_id"] for r in scan_feed(spark, d).collect())
    assert got == [5, 7]


def test_folder_scan_reads_nanosecond_timestamps(spark, tmp_path):
    d = feedrows.drop_files(str(tmp_path / "drops"), {F0: [{}]}, types={F0: {"created_at": pa.timestamp("ns")}})
    got = [r["created_at"] for r in scan_feed(spark, d).collect()]
    assert got == [feedrows.T0]


def test_folder_scan_reads_utc_adjusted_timestamps_as_their_utc_wall_clock(spark, tmp_path):
    d = feedrows.drop_files(str(tmp_path / "drops"), {F0: [{}]}, types={F0: {"created_at": pa.timestamp("us", tz="UTC")}})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r["created_at"] for r in scan_feed(spark, d).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [feedrows.T0]


def test_empty_folder_is_an_empty_feed(spark, tmp_path):
    d = tmp_path / "empty"
    d.mkdir()
    assert scan_feed(spark, str(d)).count() == 0


def test_missing_column_fails(spark, tmp_path):
    d = tmp_path / "drops"
    d.mkdir()
    pq.write_table(feedrows.table([{}]).drop(["driver_phone"]), str(d / F0))
    with pytest.raises(MissingColumnError, match="driver_phone"):
        scan_feed(spark, str(d))


def test_failed_audit_publishes_nothing_and_keeps_the_previous_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "model"))
    good = scan_feed(spark, feedrows.drop_files(str(tmp_path / "good"), {F0: [{}]}))
    normalize(good, store)
    before = store.latest()
    # The only row names a replacement item that never becomes an item.
    bad = scan_feed(spark, feedrows.drop_files(str(tmp_path / "bad"), {F0: [{"item_replaced_id": 999.0}]}))
    with pytest.raises(ConstraintViolation, match="order_items.item_replaced_id"):
        normalize(bad, store)
    assert store.latest()["snapshot_id"] == before["snapshot_id"]
    assert store.read(store.latest())["order_items"].count() == 1


def test_audit_names_a_null_primary_key(spark, tmp_path):
    feed = scan_feed(spark, feedrows.drop_files(str(tmp_path / "d"), {F0: [{"user_id": None}]}))
    tables = {"users": t.users_table(feed)}
    with pytest.raises(ConstraintViolation, match="users.user_id"):
        audit(tables)


def test_stopped_run_is_detected_and_never_read(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "model"))
    first = store.publish({"x": spark.range(3)})
    stopped = store.begin()
    store.write(stopped, "x", spark.range(10))
    restarted = SnapshotStore(spark, str(tmp_path / "model"))
    assert restarted.incomplete() == [stopped]
    assert restarted.abandon_incomplete() == [stopped]
    assert restarted.latest()["counts"] == first
    assert restarted.read(restarted.latest())["x"].count() == 3


def test_merge_statement_leaves_null_keys_unmatched_unless_asked():
    s = jdbc.merge_statement("deliveries", "stage", ["order_id", "driver_id"], ["order_id", "driver_id", "finished_at"])
    assert 't."order_id" = s."order_id" AND t."driver_id" = s."driver_id"' in s
    assert 'WHEN MATCHED THEN UPDATE SET "finished_at" = s."finished_at"' in s
    assert "IS NULL" not in s
    n = jdbc.merge_statement("d", "s", ["k"], ["k", "v"], nulls_distinct=False)
    assert 't."k" IS NULL AND s."k" IS NULL' in n


def test_on_conflict_statement_updates_every_non_key_column():
    s = jdbc.on_conflict_statement("users", "stage", ["user_id"], ["user_id", "user_phone"])
    assert s.endswith('ON CONFLICT ("user_id") DO UPDATE SET "user_phone" = EXCLUDED."user_phone"')
    o = jdbc.orders_per_file_statements("stage_orders")
    assert 'JOIN "addresses" a ON a.address = s.address_text' in o


def test_model_is_delivered_parents_first():
    order = [n for layer in jdbc.DELIVERY_ORDER for n in layer]
    for child, parent in [("stores", "addresses"), ("items", "categories"), ("orders", "stores"), ("orders", "users"),
                          ("order_items", "orders"), ("order_items", "items"), ("deliveries", "orders"), ("deliveries", "drivers")]:
        assert order.index(parent) < order.index(child)


def test_each_publish_writes_a_new_snapshot_and_keeps_the_earlier_one(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "model"))
    store.publish({"a": spark.range(2), "b": spark.range(5)})
    first = store.latest()
    store.publish({"a": spark.range(7), "b": spark.range(1)})
    second = store.latest()
    assert first["snapshot_id"] != second["snapshot_id"]
    assert second["counts"] == {"a": 7, "b": 1}
    old = store.read(first)
    assert old["a"].count() == 2 and old["b"].count() == 5
