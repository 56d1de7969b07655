"""Pipeline jobs against reference SQL over the sample and odd-row tables."""

import pytest

from tests.frames import assert_same_rows, duck, duck_rows, spark_rows
from tillflow.plans import medallion as m
from tillflow.plans.sql import reference_sql

CASES = [
    (m.silver_dim_customer, "customer_dimension"),
    (m.silver_dim_product, "product_dimension"),
    (m.silver_order_split, "order_split"),
    (m.silver_customer_scd2, "customer_history"),
    (m.silver_scd2_close_parity, "customer_close_parity"),
    (m.silver_click_sessions, "click_sessions"),
    (m.gold_daily_sales, "daily_sales_by_category"),
    (m.gold_customer_360, "customer_rfm"),
    (m.reconcile_orders, "order_reconciliation"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), reference_sql(sql))
    assert_same_rows(got, want)
