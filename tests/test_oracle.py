"""Each query at sf0.01 against its DuckDB reference SQL."""

import os

import pytest

from orderlake.plans import (
    changes, customers, orders,
    reports, silver,
)
from orderlake.streaming import current_orders
from tests.oracle import assert_same_rows, duckdb_result, spark_result


@pytest.mark.parametrize("job,sql", [
    (orders.order_grain_table_job, orders.ORDER_GRAIN_SQL),
    (customers.customer_region_job, customers.CUSTOMER_REGION_SQL),
    (silver.silver_orders_build_job, silver.SILVER_ORDERS_SQL),
    (reports.order_details_job, reports.ORDER_DETAILS_SQL),
], ids=["grain", "customers", "silver", "details"])
def test_matches_on_odd_rows(spark, job, sql):
    """The small copy with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy next to the test data")
    assert_same_rows(spark_result(job(spark, odd)), duckdb_result(odd, sql))
