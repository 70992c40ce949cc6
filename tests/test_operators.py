"""Generic operators against brute-force versions, and the shape of their plans."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from relform.operators.dedup import distinct_per_batch, first_arrivals
from relform.operators.keys import arrival_ids, dense_ids
from relform.operators.merge import latest_per_key, latest_strict, single_per_batch, upsert_rows
from relform.plans import tables
from relform.sources.catalog import read_feed


@pytest.fixture(scope="module")
def many_ranges(spark):
    """Keep small shuffle partitions apart, so that ids run across several ranges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=60, unique=True))
def test_dense_ids_equal_a_global_row_number(spark, many_ranges, positions):
    df = spark.createDataFrame(positions, "src_batch int, src_row long")
    got = dense_ids(df, ["src_batch", "src_row"], "id", start=100)
    want = df.withColumn("id", 100 + F.row_number().over(Window.orderBy("src_batch", "src_row")))
    assert sorted(map(tuple, got.select("src_batch", "src_row", "id").collect())) == sorted(
        map(tuple, want.collect())
    )


def test_dense_ids_do_not_depend_on_partitioning(spark, many_ranges):
    rows = [(b, r) for b in range(3) for r in range(200)]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "src_batch int, src_row long")
    a = dense_ids(df.repartition(1), ["src_batch", "src_row"], "id")
    b = dense_ids(df.repartition(13), ["src_batch", "src_row"], "id")
    want = sorted((b, r, b * 200 + r + 1) for b, r in rows)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())) == want


def test_arrival_ids_count_the_positions_before_without_moving_rows(spark):
    # File 1 has no new rows, and the rows of file 2 need several bitmaps.
    positions = [(0, r) for r in (0, 3, 7, 8, 9, 32767, 32768)] + [(2, r) for r in range(5, 100_000, 37)]
    random.Random(3).shuffle(positions)
    df = spark.createDataFrame(positions, "src_batch int, src_row long")
    numbered = arrival_ids(df, "id", start=100)
    assert sorted(map(tuple, numbered.collect())) == [(b, r, 101 + i) for i, (b, r) in enumerate(sorted(positions))]
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange rangepartitioning" not in plan


def test_rows_that_share_a_position_get_ids_of_their_own(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (0, 0), (1, 0)], "src_batch int, src_row long")
    assert sorted(r["id"] for r in arrival_ids(df, "id").collect()) == [1, 2, 3, 4]


def test_clustered_updates_replace_the_same_rows_in_one_shuffle(spark):
    known = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, "e"), (3, "f")], "k int, v string")
    updates = spark.createDataFrame([(2, "new"), (4, "new"), (None, "new")], "k int, v string")
    clustered = upsert_rows(known, updates, ["k"], cluster="k")
    plan = clustered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    assert sorted(map(str, clustered.collect())) == sorted(map(str, upsert_rows(known, updates, ["k"]).collect()))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.sampled_from(["A", "B", None])), min_size=1, max_size=40))
def test_last_remaining_pair_wins(spark, cells):
    # Rows in file order; the brute force walks them one by one.
    rows = [(b, i, k, v) for i, (b, k, v) in enumerate(sorted(cells, key=lambda c: c[0]))]
    df = spark.createDataFrame(rows, "src_batch int, src_row long, k int, v string")
    got = dict(map(tuple, latest_per_key(distinct_per_batch(df, ["k", "v"]), ["k"], ["v"]).collect()))
    want = {}
    for b in sorted({r[0] for r in rows}):
        seen = []
        for _, _, k, v in [r for r in rows if r[0] == b]:
            if (k, v) not in seen:
                seen.append((k, v))
        for k, v in seen:
            want[k] = v
    assert got == want


def test_first_arrivals_keep_one_null_per_batch(spark):
    df = spark.createDataFrame(
        [(0, 0, "a"), (0, 1, None), (0, 2, None), (1, 0, None), (1, 1, "a"), (1, 2, "b")],
        "src_batch int, src_row long, v string",
    )
    got = sorted(map(tuple, first_arrivals(df, "v").collect()), key=str)
    assert got == sorted([("a", 0, 0), (None, 0, 1), (None, 1, 0), ("b", 1, 2)], key=str)


def test_latest_strict_takes_the_last_batch_and_stops_at_two_tuples_in_one(spark):
    schema = "src_batch int, src_row long, source_file string, k int, a string, b string"
    once = [(0, 0, "f0", 1, "x", None), (0, 1, "f0", 1, "x", None), (1, 0, "f1", 1, None, "x"), (1, 1, "f1", 2, "y", "z")]
    df = spark.createDataFrame(once, schema)
    assert sorted(map(tuple, latest_strict(df, ["k"], ["a", "b"], "thing").collect())) == [(1, None, "x"), (2, "y", "z")]
    # The same text in another column is another tuple, also in a file that a later one replaces.
    twice = spark.createDataFrame([*once, (0, 2, "f0", 1, None, "x")], schema)
    with pytest.raises(Exception, match="thing 1 has two different rows in file f0"):
        latest_strict(twice, ["k"], ["a", "b"], "thing").count()


def test_latest_strict_moves_rows_once(spark):
    df = spark.createDataFrame([(0, 0, 1, "x")], "src_batch int, src_row long, k int, a string")
    plan = latest_strict(df, ["k"], ["a"], "thing")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_single_per_batch_passes_equal_tuples_with_nulls(spark):
    df = spark.createDataFrame([(0, 1, None, "x"), (0, 1, None, "x")], "src_batch int, k int, a string, b string")
    assert single_per_batch(df, ["k"], ["a", "b"], "thing").count() == 1


def _explain(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_tables_use_no_python_and_prune_the_scan(spark, data_root, capsys):
    feed = read_feed(spark, f"{data_root}/sf0.001")
    for build in (tables.users_table, tables.order_headers, tables.delivery_tuples, tables.store_addresses):
        text = _explain(build(feed), capsys)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "ReadSchema" in text and "SinglePartition" not in text
    for build in (tables.address_entries, tables.category_entries):
        assert "SortAggregate" not in _explain(build(feed), capsys)
    for rows, keys, values in (
        (tables.line_rows(feed), ["order_id", "item_id"], tables.LINE_VALUES),
        (tables.delivery_tuples(feed), tables.DELIVERY_KEY, ["finished_at", "cancelled_at"]),
    ):
        assert "SortAggregate" not in _explain(latest_per_key(rows, keys, values, keep_first=True), capsys)
    users = _explain(tables.users_table(feed), capsys)
    schemas = [line for line in users.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and not any("item_title" in line or "address_text" in line for line in schemas)
