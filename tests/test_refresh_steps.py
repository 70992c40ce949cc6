"""Refreshes in steps: late replacement items, untouched pieces, the log by file, and loads
that set bad rows aside or merge spelling variants, on small feeds made up for the tests."""

import pytest
from pyspark.sql import functions as F

import feedrows
from relform.operators.constraints import ConstraintViolation
from relform.plans import quarantine, refresh_log, spelling_merge
from relform.plans.jobs import change_counts, changed_values
from relform.plans.model import check_all, normalize, refresh
from relform.schema import MODEL, TABLE_NAMES, USERS
from relform.sources.feed import scan_feed
from relform.sources.snapshot import SnapshotStore

F0, F1, F2, F3 = (f"export_2026010{i}_0000_z00.parquet" for i in range(1, 5))
REPLACED = {"item_id": 1, "item_replaced_id": 9.0}
BRINGS_9 = {"order_id": 2, "item_id": 9, "item_title": "Oat milk"}


def loaded(spark, tmp_path, rows):
    store = SnapshotStore(spark, str(tmp_path / "model"))
    normalize(scan_feed(spark, feedrows.drop_files(str(tmp_path / "first"), {F0: rows})), store)
    return store


def test_a_later_file_may_bring_a_replacement_item(spark, tmp_path):
    store = loaded(spark, tmp_path, [{}])
    folder = feedrows.drop_files(str(tmp_path / "more"), {F1: [REPLACED], F2: [{"order_id": 3}], F3: [BRINGS_9]})
    refresh(scan_feed(spark, folder), store, files_per_step=1)
    lines = store.read(store.latest(), ["order_items"])["order_items"]
    assert sorted(r["item_replaced_id"] or 0 for r in lines.collect()) == [0, 0, 9]


def test_a_replacement_item_that_never_comes_stops_the_run(spark, tmp_path):
    store = loaded(spark, tmp_path, [{}])
    before = store.latest()["snapshot_id"]
    folder = feedrows.drop_files(str(tmp_path / "more"), {F1: [REPLACED], F2: [{"order_id": 3}]})
    with pytest.raises(ConstraintViolation, match="names item 9"):
        refresh(scan_feed(spark, folder), store, files_per_step=1)
    assert store.latest()["snapshot_id"] == before


def test_a_refresh_writes_only_the_ranges_it_touches(spark, tmp_path):
    store = loaded(spark, tmp_path, [{"order_id": i, "user_id": i, "delivery_started_at": None if i % 5 else feedrows.T0} for i in range(1, 401)])
    touch = lambda name, i: refresh(
        scan_feed(spark, feedrows.drop_files(str(tmp_path / name), {F1: [{"order_id": i, "user_id": i, "user_phone": name}]})), store, rows_per_piece=100
    )
    touch("one", 5)
    before = {n: store.layout(store.latest(), n) for n in TABLE_NAMES}
    touch("two", 6)
    after = {n: store.layout(store.latest(), n) for n in TABLE_NAMES}
    for name in ("users", "orders", "order_items", "deliveries"):
        new = set(after[name].pieces) - set(before[name].pieces)
        assert len(after[name].pieces) >= 4 and len(new) == 1, name
        assert sum(p.rows for p in new) <= 102, name
    assert set(before["addresses"].pieces) < set(after["addresses"].pieces)
    broken, counts = check_all(store.read(store.latest(), TABLE_NAMES))
    assert not broken and counts["orders"] == counts["order_items"] == counts["users"] == 400 and counts["deliveries"] == 402
    phones = store.read(store.latest(), ["users"])["users"].where("user_id in (5, 6)").orderBy("user_id").collect()
    assert [r["user_phone"] for r in phones] == ["one", "two"]


def test_log_by_file_equals_applying_the_files_one_by_one(spark, tmp_path):
    files = {
        F1: [{"user_phone": "A"}, {"user_phone": "B"}, {"order_id": 2, "item_id": 2, "driver_id": None, "item_price": 1.5}],
        F2: [{"user_phone": "+70000000001", "store_address": "Moved", "paid_at": None}, {"order_id": 2, "item_id": 2, "store_address": "Moved", "address_text": None, "item_price": 1.9}],
        F3: [{"user_phone": "+70000000001", "item_category": None, "canceled_at": feedrows.T0}, {"order_id": 3, "user_id": 3, "item_title": "New", "driver_phone": None}],
    }
    store = loaded(spark, tmp_path, [{}])
    known = store.read(store.latest(), TABLE_NAMES)
    feed, want = scan_feed(spark, feedrows.drop_files(str(tmp_path / "all"), files)), {}
    for name, rows in files.items():
        old = store.read(store.latest(), TABLE_NAMES)
        refresh(scan_feed(spark, feedrows.drop_files(str(tmp_path / name[:15]), {name: rows})), store)
        new = store.read(store.latest(), TABLE_NAMES)
        for table in MODEL:
            row = change_counts(old[table.name], new[table.name], table.primary_key, table.name).first()
            want[name, table.name] = (row["inserted"], row["updated"])
    log = refresh_log.refresh_log(feed, known)(new).collect()
    assert {(r["source_file"], r["table_name"]): (r["inserted"], r["updated"]) for r in log} == want


def test_the_log_shuffles_the_rows_of_a_table_once(spark, tmp_path):
    store = loaded(spark, tmp_path, [{}])
    known = store.read(store.latest(), TABLE_NAMES)
    feed = scan_feed(spark, feedrows.drop_files(str(tmp_path / "more"), {F1: [{}], F2: [{"order_id": 2}]}))
    parts = refresh_log._log_parts(feed, known, known)
    for name, key in {"orders": "order_id", "items": "item_id", "order_items": "order_id"}.items():
        plan = parts[name]._jdf.queryExecution().executedPlan().toString()
        # The other shuffle brings the counts of each file together.
        assert plan.count(f"Exchange hashpartitioning({key}#") == 1 and plan.count("Exchange hashpartitioning(") == 2, name


def test_rows_without_parents_are_set_aside_in_turn(spark, tmp_path):
    good = [{"order_id": i, "item_id": 1} for i in range(1, 4)]
    bad = [
        {"order_id": 10, "item_id": 50, "item_price": 1e23},  # Only this row gives item 50 a category,
        {"order_id": 11, "item_id": 50, "item_category": None},  # only this one gives order 11 an address,
        {"order_id": 11, "item_id": 51, "address_text": None},  # only this one gives item 51 a category,
        {"order_id": 12, "item_id": 1, "item_replaced_id": 51.0},  # and this one names item 51.
        {"order_id": 13, "item_id": 60, "item_title": "Tea"}, {"order_id": 13, "item_id": 60, "item_title": "Coffee"},
        {"order_id": 14, "store_id": None}, {"order_id": 15, "item_replaced_id": 1.5}, {"order_id": 16, "item_quantity": 2**40},
    ]
    fine = [{"order_id": 17, "address_text": ""}, {"order_id": 17, "address_text": "", "item_id": 2, "item_replaced_id": float("nan")}]
    root = feedrows.combined(str(tmp_path / "dirty"), {F0: good[:2] + bad + fine, F1: good[2:]})
    counts = dict(map(tuple, quarantine.first_load_with_quarantine(spark, root).collect()))
    clean = loaded(spark, tmp_path, good + fine).latest()["counts"]
    assert counts.pop("quarantine") == len(bad)
    assert counts == {n: clean[n] for n in TABLE_NAMES}


def test_entries_that_read_the_same_are_variants(spark):
    texts = ["High Street 1", None, "high  street 1 ", "HIGH STREET  1", "High Street 11", None, "", "　", "École", "école"]
    entries = spark.createDataFrame([(i, x) for i, x in enumerate(texts, 1)], "address_id long, address string")
    found = spelling_merge.spelling_variants(entries, "address_id", "address").select("merged_id", "kept_id").collect()
    assert sorted(map(tuple, found)) == [(3, 1), (4, 1), (8, 7), (10, 9)]


def test_references_move_to_the_kept_entry(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = {
        "addresses": frame([(1, "A b"), (2, "a B"), (3, "c")], "address_id long, address string"),
        "categories": frame([(1, "x"), (2, "X ")], "category_id long, category_name string"),
        "stores": frame([(1, 2), (2, 3)], "store_id long, store_address_id long"),
        "items": frame([(1, 2), (2, None)], "item_id long, category_id long"),
        "orders": frame([(1, 2), (2, 1), (3, None)], "order_id long, address_id long"),
    }
    out, merged = spelling_merge.merge_variants(tables)
    read = lambda name: sorted(map(tuple, out[name].select([F.coalesce(c, F.lit("-")) if c == "address" else c for c in out[name].columns]).collect()))
    assert read("addresses") == [(1, "A b"), (3, "c")]
    assert read("stores") == [(1, 1), (2, 3)] and read("orders") == [(1, 1), (2, 1), (3, None)] and read("items") == [(1, 1), (2, None)]
    assert sorted(map(tuple, merged.select("dictionary", "merged_id", "kept_id", "moved_rows").collect())) == [("addresses", 2, 1, 2), ("categories", 2, 1, 1)]


def test_only_keys_that_the_stored_table_may_hold_are_joined_to_find_changes(spark):
    table = lambda rows: spark.createDataFrame(rows, "user_id long, user_phone string")
    old = table([(1, "A"), (3, "B"), (5, None)])
    new = table([(1, "A"), (2, "C"), (3, "D"), (5, None), (6, "E"), (7, None)])
    counts, values = change_counts(old, new, "user_id", "users"), changed_values(old, new, USERS)
    assert tuple(counts.first()) == ("users", 3, 1, 2, 0)
    assert sorted(map(tuple, values.collect())) == [
        ("users", 2, "user_phone", "insert", None, "C"),
        ("users", 3, "user_phone", "update", "B", "D"),
        ("users", 6, "user_phone", "insert", None, "E"),
        ("users", 7, "user_phone", "insert", None, None),
    ]
    for df in (counts, values):
        assert "user_id#" in (plan := df._jdf.queryExecution().optimizedPlan().toString()) and "> 5)" in plan


def test_changes_against_an_empty_table_are_all_insertions(spark):
    table = lambda rows: spark.createDataFrame(rows, "user_id long, user_phone string")
    old, new = table([]), table([(-1, "A"), (2, "B")])
    assert tuple(change_counts(old, new, "user_id", "users").first()) == ("users", 2, 0, 0, 0)
    assert {r["change"] for r in changed_values(old, new, USERS).collect()} == {"insert"}
