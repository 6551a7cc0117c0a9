"""Order reports compared with their SQL statement run on DuckDB at sf0.01."""

import os

import pytest

from ledgerflow.plans import cleaning_jobs as C
from ledgerflow.plans import customer_reports as K
from ledgerflow.plans import late_orders as L
from ledgerflow.plans import monthly_report as M
from ledgerflow.plans import order_reports as R
from ledgerflow.plans import quality_jobs as Q
from tests.compare import assert_same_rows

CASES = [
    (R.region_sales_sum_job, R.REGION_SALES_SUM_SQL),
    (R.region_mean_profit_job, R.REGION_MEAN_PROFIT_SQL),
    (R.category_count_sales_job, R.CATEGORY_COUNT_SALES_SQL),
    (R.customer_region_totals_job, R.CUSTOMER_REGION_TOTALS_SQL),
    (R.group_aggregate_named_job, R.GROUP_AGGREGATE_NAMED_SQL),
    (R.category_margin_job, R.CATEGORY_MARGIN_SQL),
    (R.orders_with_category_margin_job, R.ORDERS_WITH_CATEGORY_MARGIN_SQL),
    (R.orders_with_targets_job, R.ORDERS_WITH_TARGETS_SQL),
    (R.region_target_attainment_job, R.REGION_TARGET_ATTAINMENT_SQL),
    (R.region_median_sales_job, R.REGION_MEDIAN_SALES_SQL),
    (R.region_distinct_customers_job, R.REGION_DISTINCT_CUSTOMERS_SQL),
    (R.region_sales_spread_job, R.REGION_SALES_SPREAD_SQL),
    (R.top_customer_per_region_job, R.TOP_CUSTOMER_PER_REGION_SQL),
    (R.top_order_per_region_job, R.TOP_ORDER_PER_REGION_SQL),
    (R.customer_sales_rank_job, R.CUSTOMER_SALES_RANK_SQL),
    (R.best_order_in_best_category_job, R.BEST_ORDER_IN_BEST_CATEGORY_SQL),
    (R.orders_above_region_avg_job, R.ORDERS_ABOVE_REGION_AVG_SQL),
    (R.region_sales_share_job, R.REGION_SALES_SHARE_SQL),
    (R.order_share_of_total_job, R.ORDER_SHARE_OF_TOTAL_SQL),
    (R.customer_prev_sales_job, R.CUSTOMER_PREV_SALES_SQL),
    (R.customer_next_order_job, R.CUSTOMER_NEXT_ORDER_SQL),
    (R.customer_order_sequence_job, R.CUSTOMER_ORDER_SEQUENCE_SQL),
    (R.customer_sales_trend_job, R.CUSTOMER_SALES_TREND_SQL),
    (R.orders_sorted_job, R.ORDERS_SORTED_SQL),
    (R.top_orders_overall_job, R.TOP_ORDERS_OVERALL_SQL),
    (R.positive_sales_orders_job, R.POSITIVE_SALES_ORDERS_SQL),
    (R.missing_profit_orders_job, R.MISSING_PROFIT_ORDERS_SQL),
    (R.distinct_order_rows_job, R.DISTINCT_ORDER_ROWS_SQL),
    (R.region_category_pivot_job, R.REGION_CATEGORY_PIVOT_SQL),
    (R.customer_region_share_job, R.CUSTOMER_REGION_SHARE_SQL),
    (L.late_order_report_job, L.LATE_ORDER_REPORT_SQL),
    (K.customer_rfm_scores_job, K.CUSTOMER_RFM_SCORES_SQL),
    (K.customer_account_merge_job, K.CUSTOMER_ACCOUNT_MERGE_SQL),
    (M.monthly_region_report_job, M.MONTHLY_REGION_REPORT_SQL),
    (C.rename_columns_map_job, C.RENAME_COLUMNS_MAP_SQL),
    (C.drop_columns_strict_job, C.DROP_COLUMNS_STRICT_SQL),
    (C.fill_missing_values_job, C.FILL_MISSING_VALUES_SQL),
    (C.clean_fill_drop_job, C.CLEAN_FILL_DROP_SQL),
    (C.mask_values_job, C.MASK_VALUES_SQL),
    (Q.column_null_counts_job, Q.COLUMN_NULL_COUNTS_SQL),
    (Q.total_missing_cells_job, Q.TOTAL_MISSING_CELLS_SQL),
]

ORDERED = {R.orders_sorted_job, R.category_margin_job, R.region_sales_share_job, R.top_orders_overall_job,
           R.group_aggregate_named_job}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered=job in ORDERED)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, job, sql):
    """The small tables with nulls, repeated rows and repeated keys."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, folder), sql, folder, ordered=job in ORDERED)
