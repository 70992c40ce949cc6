"""Every job compared with the DuckDB statement that states its result, on the
smallest feed, plus the core loads on the next scale."""

import pytest

import oracle
from relform.operators.constraints import ConstraintViolation
from relform.plans import attempts, audits, customers, daily, feed_views, jobs, loads, reports, spelling_merge, street_names, withdrawal

PAIRS = [
    (withdrawal.withdraw_drop_file, withdrawal.WITHDRAWN_FILE_SQL),
    (customers.items_ordered_together, customers.ITEMS_ORDERED_TOGETHER_SQL),
    (attempts.store_courier_load, attempts.STORE_COURIER_LOAD_SQL),
    (attempts.purge_stale_deliveries, attempts.STALE_DELIVERIES_SQL),
    (street_names.rename_streets, street_names.RENAMED_STREETS_SQL),
    (daily.store_daily_sales, daily.STORE_DAILY_SALES_SQL),
    (daily.driver_daily_deliveries, daily.DRIVER_DAILY_DELIVERIES_SQL),
    (reports.order_history, reports.ORDER_HISTORY_SQL),
    (spelling_merge.merge_spelling_variants, spelling_merge.MERGED_VARIANTS_SQL),
    (jobs.refresh_change_rows, jobs.REFRESH_CHANGE_ROWS_SQL),
    (loads.load_users, loads.USERS_LOADED_SQL),
    (loads.load_drivers, loads.DRIVERS_LOADED_SQL),
    (loads.load_addresses, loads.ADDRESSES_LOADED_SQL),
    (loads.load_categories, loads.CATEGORIES_LOADED_SQL),
    (loads.load_stores, loads.STORES_LOADED_SQL),
    (loads.load_items, loads.ITEMS_LOADED_SQL),
    (loads.load_orders, loads.ORDERS_LOADED_SQL),
    (loads.load_order_items, loads.ORDER_ITEMS_LOADED_SQL),
    (loads.load_order_items_exact_money, loads.ORDER_ITEMS_EXACT_MONEY_SQL),
    (loads.load_deliveries, loads.DELIVERIES_LOADED_SQL),
    (loads.load_deliveries_nulls_equal, loads.DELIVERIES_NULLS_EQUAL_LOADED_SQL),
    (loads.rerun_deliveries_twice, loads.DELIVERIES_RERUN_TWICE_SQL),
    (loads.refresh_users, loads.USERS_REFRESHED_SQL),
    (loads.refresh_drivers, loads.DRIVERS_REFRESHED_SQL),
    (loads.refresh_addresses, loads.ADDRESSES_REFRESHED_SQL),
    (loads.refresh_categories, loads.CATEGORIES_REFRESHED_SQL),
    (loads.refresh_stores, loads.STORES_REFRESHED_SQL),
    (loads.refresh_items, loads.ITEMS_REFRESHED_SQL),
    (loads.refresh_orders, loads.ORDERS_REFRESHED_SQL),
    (loads.refresh_order_items, loads.ORDER_ITEMS_REFRESHED_SQL),
    (loads.refresh_deliveries, loads.DELIVERIES_REFRESHED_SQL),
    (loads.refresh_deliveries_nulls_equal, loads.DELIVERIES_NULLS_EQUAL_REFRESHED_SQL),
    (feed_views.scan_feed_batches, feed_views.SCAN_FEED_BATCHES_SQL),
    (feed_views.conform_feed, feed_views.CONFORMED_FEED_SQL),
    (feed_views.normalize_missing_values, feed_views.MISSING_AS_NULL_SQL),
    (feed_views.replacement_ids_as_long, feed_views.REPLACEMENT_IDS_SQL),
    (feed_views.distinct_user_tuples_per_file, feed_views.USER_TUPLES_PER_FILE_SQL),
    (feed_views.validate_feed, feed_views.FEED_PROBLEMS_SQL),
    (reports.store_current_address, reports.STORE_CURRENT_ADDRESS_SQL),
    (reports.store_address_changes, reports.STORE_ADDRESS_CHANGES_SQL),
    (reports.user_phone_changes, reports.USER_PHONE_CHANGES_SQL),
    (reports.repeated_order_lines, reports.REPEATED_ORDER_LINES_SQL),
    (reports.resolve_order_address_ids, reports.RESOLVED_ADDRESS_IDS_SQL),
    (reports.feed_within_file_conflicts, reports.WITHIN_FILE_CONFLICTS_SQL),
    (reports.orders_without_address, reports.ORDERS_WITHOUT_ADDRESS_SQL),
    (reports.orphan_replacements, reports.ORPHAN_REPLACEMENTS_SQL),
    (reports.late_orders, reports.LATE_ORDERS_SQL),
    (audits.audit_primary_keys, audits.PRIMARY_KEY_AUDIT_SQL),
    (audits.audit_unique_keys, audits.UNIQUE_KEY_AUDIT_SQL),
    (audits.audit_foreign_keys, audits.FOREIGN_KEY_AUDIT_SQL),
    (audits.rebuild_wide_order_lines, audits.WIDE_ORDER_LINES_SQL),
    (audits.audit_first_load, audits.FIRST_LOAD_AUDIT_SQL),
    (jobs.first_load_model, jobs.FIRST_LOAD_COUNTS_SQL),
    (jobs.refresh_model, jobs.REFRESH_COUNTS_SQL),
    (jobs.publish_snapshot, jobs.SNAPSHOT_COUNTS_SQL),
    (jobs.refresh_changes, jobs.REFRESH_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_smallest_feed(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.001"
    oracle.assert_same(job(spark, folder), oracle.connect(folder), sql)


CORE = [p for p in PAIRS if p[0] in (loads.load_users, loads.load_addresses, loads.load_order_items, loads.refresh_deliveries)]


@pytest.mark.parametrize("job,sql", CORE, ids=[p[0].__name__ for p in CORE])
def test_next_scale(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.01"
    oracle.assert_same(job(spark, folder), oracle.connect(folder), sql)


ODD = [
    p
    for p in PAIRS
    if p[0]
    in (
        loads.load_users,
        loads.load_addresses,
        loads.load_deliveries_nulls_equal,
        loads.load_order_items_exact_money,
        reports.feed_within_file_conflicts,
        reports.orders_without_address,
        audits.audit_primary_keys,
        audits.audit_unique_keys,
        audits.audit_foreign_keys,
        feed_views.validate_feed,
    )
]


@pytest.mark.parametrize("job,sql", ODD, ids=[p[0].__name__ for p in ODD])
def test_odd_tables(spark, data_root, job, sql):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = f"{data_root}/odd"
    oracle.assert_same(job(spark, folder), oracle.connect(folder), sql)


@pytest.mark.parametrize("job", [loads.load_order_items, loads.load_deliveries], ids=lambda job: job.__name__)
def test_rows_of_orders_that_never_had_an_address_fail_the_load(spark, data_root, job):
    with pytest.raises(ConstraintViolation, match="order_id"):
        job(spark, f"{data_root}/odd")


def test_odd_conflicts_fail_the_item_load(spark, data_root):
    with pytest.raises(Exception, match="two different rows"):
        loads.load_items(spark, f"{data_root}/odd").collect()
