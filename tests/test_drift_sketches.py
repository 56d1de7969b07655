"""Drift from stored sketches next to drift from the values."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tillflow.operators import drift as D
from tillflow.operators import drift_sketches as S
from tillflow.plans import drift
from tillflow.sources.lake import lake_for
from tillflow.sources.raw import RawSource


def test_scores_equal_those_of_the_values_while_sketches_are_exact(spark):
    rows = [("old", "a", float(i)) for i in range(200)] + [("old", "a", None)] * 20
    rows += [("new", "a", float(i * 2)) for i in range(100)] + [("new", "a", None)] * 30
    rows += [("old", "ties", 1.0)] * 50 + [("new", "ties", 2.0)] * 50
    rows += [("old", "empty", None)] * 5 + [("new", "empty", None)] * 5 + [("new", "unknown", 1.0)]
    values = spark.createDataFrame(rows, "side string, feature string, value double")
    parts = values.where("side = 'old'").withColumn("part", F.monotonically_increasing_id() % 3)
    old = S.value_sketches(parts, ["feature", "part"]).drop("part")
    new = S.value_sketches(values.where("side = 'new'"), ["feature"])
    got = {r.feature: r for r in S.sketched_psi(old, new, ["feature"]).collect()}
    want = {r.feature: r for r in D.psi(values, ["feature"], "old", ["new"]).collect()}
    assert got["unknown"].psi is None and want["unknown"].psi is None
    for feature in ("a", "ties", "empty"):
        assert got[feature].edges == want[feature].edges
        assert got[feature].psi == pytest.approx(want[feature].psi, abs=1e-9)


def test_a_month_is_added_without_touching_the_others(spark, sf001):
    lake = lake_for(spark, sf001, f"sketches-{uuid.uuid4().hex}")
    raw = RawSource(spark, sf001)
    drift.sketch_amounts(lake, raw, dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    before = lake.read("monitoring", "amount_sketches").inputFiles()
    for _ in range(2):
        assert drift.sketch_amounts(lake, raw, dt.date(2025, 1, 1), dt.date(2025, 2, 1)) == 3
    after = lake.read("monitoring", "amount_sketches").inputFiles()
    assert set(before) < set(after) and all("month=2025-01" in f for f in set(after) - set(before))
    assert drift.score_months(lake, ("2024-01", "2024-12"), ("2025-01", "2025-12")).count() == 3


def test_monthly_scores_are_near_the_exact_ones(spark, sf001):
    exact = {
        (r.job, r.feature, (r.run_ts - dt.timedelta(days=1)).strftime("%Y-%m")): r.psi
        for r in drift.monthly_drift(RawSource(spark, sf001)).collect()
    }
    got = {(r.job, r.feature, r.month): r.psi for r in drift.drift_from_sketches(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, psi in exact.items():
        assert got[key] == pytest.approx(psi, abs=0.01), key
