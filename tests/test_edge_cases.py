"""Small feeds built here, one rule each: which duplicate wins, what fails the job,
how NULLs and NaN behave, how money is truncated."""

import datetime as dt
import decimal

import pytest

import feedrows
from relform.plans import loads, reports
from relform.sources.catalog import read_feed
from relform.plans import tables as t

F0, F1 = "export_20260101_0000_z00.parquet", "export_20260102_0000_z00.parquet"


def folder(tmp_path, files):
    return feedrows.combined(str(tmp_path / "feed"), files)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_occurrence_in_a_file_decides_the_phone(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"user_phone": p} for p in ("A", "B", "A")]})
    assert rows(loads.load_users(spark, root), "user_id", "user_phone") == [(1, "B")]


def test_later_file_wins_the_phone(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"user_phone": "A"}, {"user_phone": "B"}], F1: [{"user_phone": "A"}]})
    assert rows(loads.load_users(spark, root), "user_id", "user_phone") == [(1, "A")]


def test_null_phone_wins_like_any_value(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"user_phone": "A"}, {"user_phone": None}]})
    assert rows(loads.load_users(spark, root), "user_id", "user_phone") == [(1, None)]


def test_order_lines_are_not_deduplicated_so_the_last_row_wins(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"item_price": p} for p in (10.0, 20.0, 10.0)]})
    got = rows(loads.load_order_items(spark, root), "order_item_id", "item_price")
    assert got == [(1, decimal.Decimal("10"))]


def test_two_addresses_for_one_store_in_one_file_fail(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"store_address": "X"}, {"store_address": "Y"}]})
    with pytest.raises(Exception, match="store 1 has two different rows"):
        loads.load_stores(spark, root).collect()


def test_store_address_changing_between_files_takes_the_later(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"store_address": "X"}], F1: [{"store_address": "Y"}]})
    got = dict(rows(reports.store_current_address(spark, root), "store_id", "store_address"))
    assert got == {1: "Y"}


def test_null_store_address_is_no_conflict_and_adds_a_null_dictionary_row(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"store_address": "X"}, {"store_address": None}]})
    assert rows(reports.store_current_address(spark, root), "store_id", "store_address") == [(1, "X")]
    addresses = rows(loads.load_addresses(spark, root), "address_id", "address")
    assert [a for _, a in addresses].count(None) == 1


def test_order_whose_only_address_is_null_is_dropped(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"order_id": 1, "address_text": None}, {"order_id": 2}]})
    assert rows(loads.load_orders(spark, root), "order_id") == [(2,)]
    assert rows(reports.orders_without_address(spark, root), "order_id", "feed_rows") == [(1, 1)]


def test_unstarted_deliveries_multiply_per_file_and_per_run(spark, tmp_path):
    unstarted = {"delivery_started_at": None, "delivered_at": None}
    root = folder(tmp_path, {F0: [unstarted, unstarted], F1: [unstarted]})
    assert len(loads.load_deliveries(spark, root).collect()) == 2
    assert len(loads.rerun_deliveries_twice(spark, root).collect()) == 4
    assert len(loads.load_deliveries_nulls_equal(spark, root).collect()) == 1


def test_money_is_truncated_toward_zero_but_the_order_discount_keeps_its_fraction(spark, tmp_path):
    root = folder(
        tmp_path,
        {F0: [{"item_id": i, "item_price": p, "order_discount": 7.5} for i, p in enumerate((99.99, -1.7, 0.5))]},
    )
    prices = sorted(r["item_price"] for r in loads.load_order_items(spark, root).collect())
    assert prices == [decimal.Decimal("-1"), decimal.Decimal("0"), decimal.Decimal("99")]
    exact = sorted(r["item_price"] for r in loads.load_order_items_exact_money(spark, root).collect())
    assert exact == [decimal.Decimal("-1.7"), decimal.Decimal("0.5"), decimal.Decimal("99.99")]
    assert [r["order_discount"] for r in loads.load_orders(spark, root).collect()] == [decimal.Decimal("7.5")]


def test_replacement_ids_are_whole_numbers_nan_is_null_and_fractions_fail(spark, tmp_path):
    ok = folder(tmp_path, {F0: [{"item_id": 5}, {"item_id": 2, "item_replaced_id": 5.0}, {"item_id": 3, "item_replaced_id": float("nan")}]})
    got = sorted(r["item_replaced_id"] for r in loads.load_order_items(spark, ok).collect() if r["item_replaced_id"] is not None)
    assert got == [5]
    bad = feedrows.combined(str(tmp_path / "bad"), {F0: [{"item_replaced_id": 5.5}]})
    with pytest.raises(Exception, match="not a whole number"):
        loads.load_order_items(spark, bad).collect()


def test_rows_without_a_driver_skip_the_driver_table_but_load_the_delivery(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"driver_id": None}]})
    assert loads.load_drivers(spark, root).collect() == []
    got = rows(loads.load_deliveries(spark, root), "delivery_id", "driver_id")
    assert got == [(1, None)]


def test_dictionary_ids_follow_first_arrival_delivery_addresses_first(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"address_text": "X", "store_address": "S"}, {"address_text": "Y", "store_address": "X"}]})
    got = dict((a, i) for i, a in rows(loads.load_addresses(spark, root), "address_id", "address"))
    assert got == {"X": 1, "Y": 2, "S": 3}


def test_texts_compare_exactly(spark, tmp_path):
    # Made-up addresses differing only in case, a trailing space and a no-break space.
    texts = ["x", "X", "X ", "X "]
    root = folder(tmp_path, {F0: [{"address_text": a, "store_address": "S"} for a in texts]})
    got = [a for _, a in rows(loads.load_addresses(spark, root), "address_id", "address")]
    assert sorted(got) == sorted(texts + ["S"])


def test_nan_discount_becomes_null(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"order_discount": float("nan")}]})
    assert [r["order_discount"] for r in loads.load_orders(spark, root).collect()] == [None]


def test_quantity_overflow_fails(spark, tmp_path):
    root = folder(tmp_path, {F0: [{"item_quantity": 3_000_000_000}]})
    with pytest.raises(Exception, match="32-bit"):
        loads.load_order_items(spark, root).collect()


def test_refresh_keeps_unmentioned_rows_and_ids_and_numbers_new_texts_next(spark, tmp_path):
    first = folder(tmp_path, {F0: [{"user_id": 1, "address_text": "A"}, {"user_id": 2, "address_text": "B"}]})
    feed = read_feed(spark, first)
    users = t.users_table(feed)
    addresses = t.addresses_table(feed)
    second = feedrows.combined(str(tmp_path / "second"), {F1: [{"user_id": 2, "user_phone": "new", "address_text": "Z"}]})
    feed2 = read_feed(spark, second)
    users2 = dict(rows(t.users_table(feed2, users), "user_id", "user_phone"))
    assert users2 == {1: feedrows.DEFAULTS["user_phone"], 2: "new"}
    before = dict(rows(addresses, "address", "address_id"))
    after = dict(rows(t.addresses_table(feed2, addresses), "address", "address_id"))
    assert {k: after[k] for k in before} == before
    assert after["Z"] == max(before.values()) + 1


def test_loading_in_two_steps_equals_loading_at_once(spark, tmp_path):
    files = {
        F0: [{"user_phone": "A", "order_id": 1, "item_id": 1}, {"user_phone": "B", "order_id": 2, "item_id": 2}],
        F1: [{"user_phone": "C", "order_id": 1, "item_id": 1, "item_price": 3.0}, {"order_id": 3, "item_id": 2}],
    }
    whole = read_feed(spark, folder(tmp_path, files))
    step1 = read_feed(spark, feedrows.combined(str(tmp_path / "s1"), {F0: files[F0]}))
    step2 = read_feed(spark, feedrows.combined(str(tmp_path / "s2"), {F1: files[F1]}))
    cols = ["order_item_id", "order_id", "item_id", "item_price"]
    at_once = rows(t.order_items_table(whole), *cols)
    stepwise = rows(t.order_items_table(step2, t.order_items_table(step1)), *cols)
    assert at_once == stepwise
    d_once = rows(t.deliveries_table(whole), "delivery_id", "order_id", "finished_at")
    d_steps = rows(t.deliveries_table(step2, t.deliveries_table(step1)), "delivery_id", "order_id", "finished_at")
    assert d_once == d_steps


def test_delivery_update_changes_only_finish_and_cancel(spark, tmp_path):
    later = feedrows.T0 + dt.timedelta(hours=1)
    root = folder(tmp_path, {F0: [{}], F1: [{"delivered_at": later}]})
    got = rows(loads.load_deliveries(spark, root), "delivery_id", "finished_at")
    assert got == [(1, later)]


def test_late_orders_use_the_first_file_and_its_export_stamp(spark, tmp_path):
    created = feedrows.T0 - dt.timedelta(days=3)
    root = folder(
        tmp_path,
        {
            F0: [{"order_id": 1, "created_at": created}, {"order_id": 2}],
            F1: [{"order_id": 1, "created_at": created}, {"order_id": 3, "created_at": created}],
            # Made-up name without an export stamp.
            "zz_manual_upload.parquet": [{"order_id": 4, "created_at": created}],
        },
    )
    got = {r["order_id"]: (r["first_file"], round(r["delay_hours"], 6)) for r in reports.late_orders(spark, root).collect()}
    # F0 was exported 2026-01-01 00:00, F1 on 2026-01-02; the orders were created on 2025-12-29 10:00.
    assert got == {1: (F0, 62.0), 3: (F1, 86.0)}
