"""The delivery and order-line loads against a row-at-a-time model of the database
upserts they replace: files in name order, each file's rows one statement at a time."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from relform.plans import tables as t

T1 = dt.datetime(2026, 1, 1, 10, 0)
TIMES = [None, T1, T1 + dt.timedelta(minutes=5)]

attempt = st.tuples(
    st.integers(1, 3),  # order
    st.sampled_from([None, 7, 8]),  # driver
    st.sampled_from(TIMES),  # started
    st.sampled_from(TIMES),  # delivered
    st.sampled_from(TIMES),  # canceled
)
feeds = st.lists(st.lists(attempt, min_size=1, max_size=6), min_size=1, max_size=3)


def feed_frame(spark, files, extra=None):
    rows = []
    for b, file_rows in enumerate(files):
        for r, row in enumerate(file_rows):
            rows.append((b, r, *row))
    schema = (
        "src_batch int, src_row long, order_id long, driver_id long, delivery_started_at timestamp_ntz, "
        "delivered_at timestamp_ntz, canceled_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def database_deliveries(files, nulls_distinct=True):
    table = []  # [id, order, driver, started, finished, cancelled]
    for file_rows in files:
        seen = []
        for row in file_rows:
            if row in seen:
                continue
            seen.append(row)
            order, driver, started, finished, cancelled = row
            key = (order, driver, started)
            match = None
            if nulls_distinct:
                if None not in key:
                    match = next((x for x in table if (x[1], x[2], x[3]) == key), None)
            else:
                match = next((x for x in table if (x[1], x[2], x[3]) == key), None)
            if match:
                match[4], match[5] = finished, cancelled
            else:
                table.append([len(table) + 1, order, driver, started, finished, cancelled])
    return sorted(map(tuple, table), key=str)


@settings(max_examples=10, deadline=None)
@given(feeds)
def test_deliveries_match_row_by_row_upserts(spark, files):
    got = t.deliveries_table(feed_frame(spark, files))
    assert sorted(map(tuple, got.collect()), key=str) == database_deliveries(files)


@settings(max_examples=6, deadline=None)
@given(feeds)
def test_deliveries_with_equal_nulls_match_one_row_per_key(spark, files):
    got = t.deliveries_table(feed_frame(spark, files), nulls_distinct=False)
    assert sorted(map(tuple, got.collect()), key=str) == database_deliveries(files, nulls_distinct=False)


line = st.tuples(st.integers(1, 2), st.integers(1, 3), st.integers(0, 3), st.sampled_from([None, 1.5, 2.0]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(line, min_size=1, max_size=5), min_size=1, max_size=3))
def test_order_lines_match_row_by_row_upserts(spark, files):
    rows, table = [], []
    for b, file_rows in enumerate(files):
        for r, (order, item, qty, price) in enumerate(file_rows):
            rows.append((b, r, order, item, qty, price, price, 0, None, 0.0, 0.0))
            match = next((x for x in table if (x[1], x[2]) == (order, item)), None)
            whole = None if price is None else int(price)
            if match:
                match[3], match[4] = qty, whole
            else:
                table.append([len(table) + 1, order, item, qty, whole])
    schema = (
        "src_batch int, src_row long, order_id long, item_id long, item_quantity int, item_price double, "
        "item_price_units double, item_canceled_quantity int, item_replaced_id long, item_discount double, "
        "item_discount_units double"
    )
    feed = spark.createDataFrame(rows, schema)
    got = t.order_items_table(feed).select("order_item_id", "order_id", "item_id", "item_quantity", "item_price")
    got_rows = sorted((a, b, c, d, None if e is None else int(e)) for a, b, c, d, e in got.collect())
    assert got_rows == sorted(map(tuple, table))
