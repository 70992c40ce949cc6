"""Households, courier load, stale deliveries and renamed streets, on small rows made up for the tests."""

import datetime as dt
import re

import pytest

import feedrows
import oracle
from relform.plans import attempts, customers, erasure, loads, street_names
from relform.plans.model import normalize, refresh
from relform.schema import TABLE_NAMES
from relform.sources.catalog import read_feed, read_feed_values
from relform.sources.feed import scan_feed, typed_feed
from relform.sources.snapshot import SnapshotStore

F0, F1, F2 = (f"export_2026010{i}_0000_z00.parquet" for i in range(1, 4))


def joined(contacts):
    """Each user's smallest connected user, by merging sets."""
    group = {}
    by_value = {}
    for user, *value in contacts:
        group.setdefault(user, {user})
        other = group[by_value.setdefault(tuple(value), user)]
        if other is not group[user]:
            other |= group[user]
            for member in group[user]:
                group[member] = other
    return {user: (min(members), len(members)) for user, members in group.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_households_equal_merged_sets(spark, data_root, scale):
    con = oracle.connect(f"{data_root}/{scale}")
    phones = con.execute("SELECT user_id, user_phone FROM known_users UNION SELECT user_id, user_phone FROM delivery_feed").fetchall()
    places = con.execute(
        "SELECT user_id, address_text FROM delivery_feed UNION "
        "SELECT user_id, address FROM known_orders LEFT JOIN known_addresses USING (address_id)"
    ).fetchall()
    contacts = [(u, "phone", re.sub("[^0-9]", "", p or "") or u) for u, p in phones if u is not None]
    contacts += [(u, "address", " ".join((a or "").lower().split()) or u) for u, a in places if u is not None]
    got = {r["user_id"]: (r["household_id"], r["members"]) for r in customers.customer_households(spark, f"{data_root}/{scale}").collect()}
    assert got == joined(contacts)
    assert max(members for _, members in got.values()) > 2


def test_households_follow_long_chains_and_common_values(spark):
    chain = [(i, "phone", str(i // 2)) for i in range(1, 60)] + [(i, "address", str((i + 1) // 2)) for i in range(1, 60)]
    common = [(i, "address", "depot") for i in range(100, 400)]
    contacts = spark.createDataFrame(chain + common, "user_id long, kind string, value string")
    users = spark.range(1, 500).withColumnRenamed("id", "user_id")
    got = {r["user_id"]: (r["household_id"], r["members"]) for r in customers.households(users, contacts).collect()}
    assert got == {i: (1, 59) if i < 60 else (100, 300) if 100 <= i < 400 else (i, 1) for i in range(1, 500)}


def test_courier_load_by_hour(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-01-01 {text}") if text else None
    rows = [
        (1, 7, "10:00", "10:30", None),
        (1, 7, "10:30", None, "11:15"),  # starts as the first ends
        (1, 8, "10:50", "13:00", "12:00"),  # the finish counts, and 13:00 is not part of it
        (1, None, "10:55", "11:00", None),
        (None, 9, "10:00", "10:01", None),
        (1, 9, "10:00", "10:00", None), (1, 9, "10:00", None, None), (1, 9, None, "10:00", None),
    ]
    deliveries = spark.createDataFrame(
        [(s, d, at(b), at(e), at(c)) for s, d, b, e, c in rows],
        "store_id long, driver_id long, started_at timestamp_ntz, finished_at timestamp_ntz, cancelled_at timestamp_ntz",
    )
    got = {(r["store_id"], r["hour"].hour): tuple(r)[2:] for r in attempts.hourly_load(deliveries).collect()}
    assert got == {
        (1, 10): (4, 2, 3, 75.0), (1, 11): (2, 2, 2, 75.0), (1, 12): (1, 1, 1, 60.0), (None, 10): (1, 1, 1, 1.0),
    }


def test_purging_again_after_the_same_feed_changes_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    feed = read_feed_values(spark, folder)

    def purged(deliveries):
        stale = attempts.stale_deliveries(deliveries, feed).select("delivery_id")
        return deliveries.join(stale, "delivery_id", "left_anti").select(deliveries.columns)

    once = purged(loads.refresh_deliveries(spark, folder))
    again = purged(loads.t.deliveries_table(read_feed(spark, folder), once))
    assert oracle.rows_of_spark(again) == oracle.rows_of_spark(once)


def test_a_renaming_holds_for_later_drop_files(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "model"))
    files = lambda name, rows: scan_feed(spark, feedrows.drop_files(str(tmp_path / name), rows))
    normalize(files("first", {F0: [
        {"address_text": "1 Oak Street, A"},
        {"order_id": 2, "address_text": "1 Oak Lane, A"},
        {"order_id": 3, "store_id": 2, "address_text": "1 oak lane, A", "store_address": "9 Elm Lane, B"},
    ]}), store)
    listed = street_names.rename_addresses(store, " Lane,", " Street,").collect()
    ids = {r["old_address"]: (r["new_address"], r["address_id"]) for r in listed}
    assert ids == {"1 Oak Lane, A": ("1 Oak Street, A", 1), "9 Elm Lane, B": ("9 Elm Street, B", ids["9 Elm Lane, B"][1])}
    refresh(files("more", {F1: [{"order_id": 4, "address_text": "1 Oak Lane, A"}], F2: [{"order_id": 5, "address_text": "7 New Lane, C"}]}), store)
    model = store.read(store.latest(), TABLE_NAMES)
    texts = {r["address_id"]: r["address"] for r in model["addresses"].collect()}
    assert sorted(texts.values()) == ["1 Oak Street, A", "1 oak lane, A", "7 New Street, C", "9 Elm Street, B", "Store 1"]
    orders = {r["order_id"]: texts[r["address_id"]] for r in model["orders"].collect()}
    assert orders == {1: "1 Oak Street, A", 2: "1 Oak Street, A", 3: "1 oak lane, A", 4: "1 Oak Street, A", 5: "7 New Street, C"}
    street_names.rename_addresses(store, " Street,", " Road,")
    refresh(files("last", {F2: [{"order_id": 6, "address_text": "1 Oak Lane, A"}]}), store)
    assert store.read(store.latest(), ["addresses"])["addresses"].where("address = '1 Oak Road, A'").count() == 1
    with pytest.raises(ValueError):
        street_names.rename_addresses(store, "Road", "Road East")


def test_erased_contacts_do_not_come_back_with_the_redacted_feed(spark, data_root, tmp_path, monkeypatch):
    folder = f"{data_root}/sf0.001"
    store = SnapshotStore(spark, str(tmp_path / "model"))
    monkeypatch.setattr(erasure, "model_store", lambda _: store)
    oracle.assert_same(erasure.erase_inactive_customers(spark, folder), oracle.connect(folder), erasure.ERASED_CONTACTS_SQL)
    clean = store.read(store.latest())
    feed = typed_feed(clean["delivery_feed"])
    assert clean["delivery_feed"].count() == read_feed_values(spark, folder).count()
    users = loads.t.users_table(feed, clean["users"])
    assert oracle.rows_of_spark(users) == oracle.rows_of_spark(clean["users"])
    texts = lambda table: {r["address"] for r in table.collect()}
    addresses = loads.t.addresses_table(feed, clean["addresses"])
    assert texts(addresses) == texts(clean["addresses"])
    assert any(text.startswith("erased ") for text in texts(addresses) if text)


def test_pairs_of_items_are_spread_over_more_tasks_as_they_grow(spark):
    lines = [(order, item) for order in (1, 2, 3) for item in range(order + 2)] + [(4, 9), (4, None), (None, 1), (1, 0)]
    rows = spark.createDataFrame(lines, "order_id long, item_id long")
    few, many = customers.pairs_in_orders(rows), customers.pairs_in_orders(rows, pairs_per_task=2)
    assert (few.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (1, (3 + 6 + 10) // 2 + 1)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in many.collect()}
    assert got == {tuple(r)[:2]: tuple(r)[2:] for r in few.collect()} and len(got) == 10
    assert got[0, 1] == (3, 3 * 4 / (3 * 3)) and got[3, 4] == (1, 1 * 4 / (2 * 1))
