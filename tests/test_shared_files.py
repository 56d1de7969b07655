"""Files that other tools read by wildcard, and columns that some of them lack."""

import os
import uuid

from tillflow.plans.reporting import dashboard_rows
from tillflow.sources.shared_files import ensure_columns, live_files, publish_files, read_files


def test_wildcard_shows_the_latest_publication_only(spark, scratch):
    folder = os.path.join(scratch, "shared", uuid.uuid4().hex)
    assert publish_files(folder, [spark.range(5)]) == live_files(folder)
    publish_files(folder, [spark.range(5, 7), spark.range(7, 9).selectExpr("id", "'x' AS name")])
    rows = read_files(spark, live_files(folder)).collect()
    assert sorted((r["id"], r["name"]) for r in rows if r["name"]) == [(7, "x"), (8, "x")]
    assert sorted(r["id"] for r in rows) == [5, 6, 7, 8]
    assert sorted(r["id"] for r in spark.read.parquet(f"{folder}/*/*.parquet").collect()) == [5, 6, 7, 8]


def test_absent_columns_and_nulls_read_as_defaults(spark):
    df = spark.sql("SELECT 1 AS id, CAST(NULL AS INT) AS n, 7S AS m")
    row = ensure_columns(df, {"n": ("long", 4), "m": ("long", 0), "p": ("double", 0.5), "s": ("string", None)}).first()
    assert row.asDict() == {"id": 1, "n": 4, "m": 7, "p": 0.5, "s": None}


def test_dashboard_rows_from_files_without_scores(spark, scratch):
    folder = os.path.join(scratch, "shared", uuid.uuid4().hex)
    mart = spark.sql("SELECT * FROM VALUES (1L, 5, 0L, 2.5D), (2L, NULL, NULL, NULL) AS t(customer_id, recency_days, frequency, monetary)")
    rows = sorted(tuple(r) for r in dashboard_rows(spark, publish_files(folder, [mart])).collect())
    assert rows == [(1, 5, 1, 2.5, 0.0, 0), (2, 0, 1, 0.0, 0.0, 0)]
