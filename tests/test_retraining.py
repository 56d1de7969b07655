"""The retraining job compares two models and records the better one."""

import os
import uuid

from tillflow.operators import churn as C
from tillflow.plans import retraining
from tillflow.plans.medallion import valid_order_lines
from tillflow.sources.lake import Lake
from tillflow.sources.raw import RawSource


def test_promotes_one_model_and_keeps_every_run(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(C, "GBT_ROUNDS", 3)
    lake = Lake(spark, os.path.join(scratch, "retraining", uuid.uuid4().hex))
    valid = valid_order_lines(RawSource(spark, sf0001)).cache()
    rows_at = lambda cutoff: C.cutoff_features(valid, cutoff)
    cutoffs = retraining.CURRENT_CUTOFF, retraining.NEW_CUTOFF, retraining.TEST_CUTOFF
    drifted = retraining.retrain(lake, rows_at, *cutoffs, limit=-1.0).collect()
    assert [r["model"] for r in drifted] == ["current", "retrained"]
    assert [r["promoted"] for r in drifted].count(True) == 1
    best = max(drifted, key=lambda r: r["average_precision"])
    assert best["promoted"] and {r["test_customers"] for r in drifted} == {rows_at(cutoffs[2]).count()}
    assert lake.current("models", retraining.IN_USE)["params"]["cutoff"] == str(best["training_cutoff"])
    scores = lake.read("gold", "churn_current_scores")
    assert scores.count() == best["test_customers"] and scores.where("churn_probability between 0 and 1").count() == scores.count()

    same = retraining.retrain(lake, rows_at, *cutoffs, limit=1e9).collect()
    assert [(r["model"], r["promoted"]) for r in same] == [("current", True)]
    log = spark.read.parquet(lake.batch_dir("monitoring", "churn_retraining"))
    assert log.select("run_id").distinct().count() == 2 and log.count() == 3


def test_drift_without_rows_asks_for_a_new_model(spark):
    rows = spark.sql("SELECT 1L AS customer_id, 5 AS recency_days, 2L AS frequency, 3.0D AS monetary, 0 AS churned")
    assert retraining.largest_drift(rows, rows) == 0
    assert retraining.largest_drift(rows.where("false"), rows) is None
