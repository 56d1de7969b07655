"""Retraining the churn model when customers have drifted.

The model in use is compared with one trained on newer rows, on customers later
than both, and the better one is recorded as the model to score with.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import churn as C
from tillflow.operators import drift as D
from tillflow.operators.ranking import ranking_metrics
from tillflow.plans.churn import fit_or_load, new_run_id
from tillflow.plans.medallion import valid_order_lines
from tillflow.sources.lake import Lake, lake_for
from tillflow.sources.raw import RawSource

CURRENT_CUTOFF = dt.date(2025, 1, 1)
NEW_CUTOFF = dt.date(2025, 7, 1)
TEST_CUTOFF = dt.date(2025, 11, 2)
IN_USE = "churn_in_use"


def largest_drift(baseline: DataFrame, current: DataFrame) -> float | None:
    """Largest stability index of the churn features; None when one has no value."""
    sides = baseline.withColumn("side", F.lit("baseline")).unionByName(current.withColumn("side", F.lit("current")))
    long = sides.select("side", *[F.col(f).cast("double") for f in C.FEATURES]).unpivot(["side"], list(C.FEATURES), "feature", "value")
    scores = [row["psi"] for row in D.psi(long, ["feature"], "baseline", ["current"]).collect()]
    return None if None in scores or not scores else max(scores)


def retrain(
    lake: Lake, rows_at: Callable[[dt.date], DataFrame], current: dt.date, new: dt.date, test: dt.date,
    limit: float = D.ALERT_LEVEL,
) -> DataFrame:
    """Retrain on the rows of cutoff ``new`` when those of ``test`` have drifted from
    those of ``current``; compare the models on the latter and promote the better.

    One row per model with its metrics and whether it is ``promoted``.  Each fitted
    model, with parameters and metrics, and every run stay in the lake.  All customers
    of the test cutoff are scored with the promoted model into
    ``gold.churn_current_scores``.
    """
    def stored(cutoff: dt.date) -> DataFrame:
        name = f"churn_rows_{cutoff:%Y%m%d}"
        lake.publish(rows_at(cutoff), "gold", name)
        return lake.read("gold", name)

    baseline, later = stored(current), stored(test)
    drift = largest_drift(baseline, later)
    training = {"current": (current, baseline)}
    if drift is None or drift > limit:
        training["retrained"] = (new, stored(new))
    found, models = [], {}
    for name, (cutoff, rows) in training.items():
        params = {"cutoff": str(cutoff), "rounds": C.GBT_ROUNDS, "seed": C.SPLIT_SEED}
        model, path = fit_or_load(lake, "churn_retraining", C.feature_frame(rows), params, C.GBT_ROUNDS, C.SPLIT_SEED)
        metrics = ranking_metrics(C.score(model, later), "churn_probability", "churned").first()
        models[name] = (path, params)
        found.append((name, cutoff, drift, later.count(), metrics["roc_auc"], metrics["average_precision"]))
    # The current model comes first and keeps its place on ties and without a measure.
    best = max(found, key=lambda row: -1.0 if row[5] is None else row[5])[0] if found[0][5] is not None else "current"
    schema = (
        "model string, training_cutoff date, max_psi double, test_customers bigint, roc_auc double, "
        "average_precision double, promoted boolean"
    )
    out = lake.spark.createDataFrame([(*row, row[0] == best) for row in found], schema)
    described = F.create_map(*[F.lit(x) for name, (path, params) in models.items() for x in (name, json.dumps({"path": path, **params}))])
    log = out.withColumns({"run_id": F.lit(new_run_id("churn-retraining")), "saved": described[F.col("model")]})
    lake.write_batch(log, "monitoring", "churn_retraining", ["run_id"])

    path, params = models[best]
    lake.point("models", IN_USE, path.removeprefix(f"{lake.root}/"), extra={"params": params})
    scores = C.score(model_in_use(lake), later).select("customer_id", "churn_probability")
    lake.publish(scores, "gold", "churn_current_scores")
    return out


def model_in_use(lake: Lake) -> PipelineModel:
    """The model that was promoted last."""
    return PipelineModel.load(lake.current_path("models", IN_USE))


def churn_retraining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole retraining job on the raw orders; one row per model compared."""
    valid = valid_order_lines(RawSource(spark, data_dir))
    lake = lake_for(spark, data_dir, "churn_retraining")
    return retrain(lake, lambda cutoff: C.cutoff_features(valid, cutoff), CURRENT_CUTOFF, NEW_CUTOFF, TEST_CUTOFF)
