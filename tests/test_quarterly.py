"""Quarterly sheet reshapes compared with SQL on DuckDB."""

import pytest

from ledgerflow.plans import quarterly_jobs as Q
from tests.compare import assert_same_rows

CASES = [
    (Q.quarterly_flatten_headers_job, Q.QUARTERLY_FLATTEN_HEADERS_SQL),
    (Q.quarterly_unpivot_job, Q.QUARTERLY_UNPIVOT_SQL),
    (Q.quarter_month_split_job, Q.QUARTER_MONTH_SPLIT_SQL),
    (Q.city_quarter_totals_job, Q.CITY_QUARTER_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
