"""Physical-plan properties of the core jobs, read from ``explain()``."""

import contextlib
import io
import re

from tillflow.operators.history import scd2_apply
from tillflow.operators.sessions import click_sessions
from tillflow.plans import analytics, medallion, quality
from tillflow.sources.raw import RawSource

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_daily_sales_prunes_and_pushes_down(spark, sf0001):
    text = plan(medallion.daily_sales_frame(RawSource(spark, sf0001)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    purchases = [s for s in schemas if "line_id" in s or ("event_date" in s and "total" in s)]
    assert purchases and all("quantity" not in s and "currency" not in s for s in purchases)
    assert "IsNotNull(customer_id)" in text
    assert "WindowGroupLimit" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_core_jobs_stay_in_the_jvm(spark, sf0001):
    raw = RawSource(spark, sf0001)
    for df in (
        medallion.customer_360_frame(raw),
        medallion.order_split_frame(raw),
        click_sessions(raw.clickstream),
        scd2_apply(medallion.dim_customer(raw.customers, medallion.LOAD_TS), raw.customer_updates),
    ):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_sessions_shuffle_events_once(spark, sf0001):
    text = plan(click_sessions(RawSource(spark, sf0001).clickstream))
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text)
    # Whole events, known by their page, move once; the rest are times per bucket.
    assert exchanges and sum("page_url" in columns for columns in exchanges) == 1


def test_funnel_and_quality_report_share_reads(spark, sf0001):
    # One read for the whole funnel; per table one read for all rules on single rows.
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan(analytics.purchase_funnel(spark, sf0001)), re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan(quality.dq_report(spark, sf0001)), re.M)) <= 16


def test_cohorts_read_order_lines_once(spark, sf0001):
    text = plan(analytics.cohort_retention(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 2  # lines and customers
    # Lines are combined by customer and year before they move.
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert exchanges and not any("event_date" in columns for columns in exchanges)
