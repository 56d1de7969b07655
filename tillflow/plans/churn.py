"""Churn jobs: label, split, train, evaluate, explain, score and log.

The customer 360 mart is published to the lake first, so the many passes of
model training read a short, materialized lineage.  A fitted model is saved
under a fingerprint of its training rows and parameters; jobs that need the
same model (scoring, attributions, drivers) load it instead of refitting.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import stand_in_score
from tillflow.operators import churn as C
from tillflow.operators import drift as D
from tillflow.operators.ranking import ranking_metrics
from tillflow.operators.shapley import attributions, read_trees
from tillflow.plans.medallion import AS_OF, customer_360_frame, valid_order_lines
from tillflow.sources.lake import Lake, lake_for
from tillflow.sources.raw import RawSource

CUTOFF = dt.date(2025, 7, 1)
EVAL_CUTOFF = dt.date(2025, 9, 1)
SCORE_CUTOFF = dt.date(2026, 1, 1)


class ChurnJob:
    """Everything the churn queries share for one raw folder and as-of date."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date = AS_OF,
        seed: int = C.SPLIT_SEED,
        test: float = C.TEST_SHARE,
        rounds: int = C.GBT_ROUNDS,
        lake: Lake | None = None,
    ):
        self.spark = spark
        self.raw = RawSource(spark, data_dir)
        self.lake = lake or lake_for(spark, data_dir, "churn")
        self.as_of = as_of
        self.seed = seed
        self.test = test
        self.rounds = rounds
        self._c360 = None
        self._model = None

    # ------------------------------------------------------------ inputs
    @property
    def c360(self) -> DataFrame:
        if self._c360 is None:
            self.lake.publish(customer_360_frame(self.raw, self.as_of), "gold", "customer_360")
            self._c360 = self.lake.read("gold", "customer_360")
        return self._c360

    def labels(self) -> DataFrame:
        return C.churn_label(self.c360)

    def sides(self) -> DataFrame:
        return C.split_sides(self.c360.select("customer_id"), test=self.test, seed=self.seed)

    def rows(self) -> DataFrame:
        """Features (NULL as 0), label and side per customer."""
        labeled = self.c360.join(self.labels().select("customer_id", "churned"), "customer_id")
        return C.split_sides(C.feature_frame(labeled), test=self.test, seed=self.seed)

    def params(self) -> dict:
        return {
            "max_depth": C.GBT_DEPTH,
            "learning_rate": C.GBT_RATE,
            "rounds": self.rounds,
            "seed": self.seed,
            "test_share": self.test,
            "churn_days": C.CHURN_DAYS,
            "as_of": str(self.as_of),
        }

    # ------------------------------------------------------------- model
    def model(self) -> tuple[PipelineModel, str]:
        if self._model is None:
            train = self.rows().where(F.col("side") == "train")
            self._model = fit_or_load(self.lake, "churn", train, self.params(), self.rounds, self.seed)
        return self._model

    def scored(self, df: DataFrame) -> DataFrame:
        return C.score(self.model()[0], df)

    def trees(self):
        model, path = self.model()
        return read_trees(self.spark, model.stages[-1], gbt_stage_path(self.lake, path))

    def test_attributions(self) -> DataFrame:
        test = self.rows().where(F.col("side") == "test")
        return attributions(test, self.trees(), C.FEATURES)


ROWS_PER_TRAINING_TASK = 50_000


def _fingerprint(train: DataFrame, params: dict, label: str = "churned") -> tuple[str, int]:
    """Digest of the training rows and parameters, and the row count."""
    cols = [c for c in train.columns if c not in ("side",)]
    digest = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(F.xxhash64(*cols), F.lit(2_147_483_647))).alias("h"),
    ).collect()[0]
    text = json.dumps({"n": digest["n"], "h": digest["h"], "label": label, **params}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:16], int(digest["n"])


def fit_or_load(
    lake: Lake, name: str, train: DataFrame, params: dict, rounds: int, seed: int
) -> tuple[PipelineModel, str]:
    """Load the model saved for these training rows and parameters, or fit
    and save one.  The saved folder is published only after the save ends."""
    fp, n = _fingerprint(train, params)
    table = f"{name}-{fp}"
    marker = lake.current("models", table)
    if marker is not None:
        path = f"{lake.root}/{marker['path']}"
        return PipelineModel.load(path), path
    # Boosting runs several jobs per round; size tasks to the data so a
    # small training set does not pay for many near-empty tasks each time.
    tasks = max(1, -(-n // ROWS_PER_TRAINING_TASK))
    model = C.churn_pipeline(rounds=rounds, seed=seed).fit(train.repartition(tasks))
    rel = f"models/{table}/m-{lake._token()}"
    path = f"{lake.root}/{rel}"
    model.write().save(path)
    lake.point("models", table, rel, extra={"params": params})
    return model, path


def gbt_stage_path(lake: Lake, pipeline_path: str) -> str:
    stages = f"{pipeline_path}/stages"
    names = sorted(n for n, is_dir in lake._list(stages) if is_dir)
    return f"{stages}/{names[-1]}"


# ------------------------------------------------------------ query entry points
def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnJob(spark, data_dir).labels()


def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnJob(spark, data_dir).sides()


def label_balance_of(labels: DataFrame) -> DataFrame:
    return labels.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churned") == 1).alias("churned"),
    ).withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("customers")))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_balance_of(ChurnJob(spark, data_dir).labels())


def churn_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ChurnJob(spark, data_dir)
    test = job.rows().where(F.col("side") == "test")
    return job.scored(test).select("customer_id", "churned", "churn_probability")


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ChurnJob(spark, data_dir)
    scores = job.scored(job.rows()).select("customer_id", "churn_probability")
    job.lake.publish(scores, "gold", "customer_churn_scores")
    return job.lake.read("gold", "customer_churn_scores")


def stand_in_scores(c360: DataFrame) -> DataFrame:
    """Model-free score per customer, used to check score consumers exactly."""
    return c360.select("customer_id", stand_in_score("recency_days", "customer_id").alias("score"))


def churn_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ChurnJob(spark, data_dir)
    scored = job.labels().join(stand_in_scores(job.c360), "customer_id")
    return ranking_metrics(scored, "score", "churned")


def churn_feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnJob(spark, data_dir).test_attributions()


def importance_of(attr: DataFrame) -> DataFrame:
    return attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return importance_of(ChurnJob(spark, data_dir).test_attributions())


def customer_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, churn probability and the feature that moves the churn log-odds
    most, up or down, for every customer of the mart."""
    job = ChurnJob(spark, data_dir)
    rows = job.rows()
    attr = attributions(rows, job.trees(), C.FEATURES)
    top = attr.groupBy("customer_id").agg(
        F.max_by("feature", F.abs("attribution")).alias("top_driver"),
        F.max_by("attribution", F.abs("attribution")).alias("top_driver_log_odds"),
    )
    scored = job.scored(rows).select("customer_id", "churn_probability")
    return (
        job.c360.join(scored, "customer_id", "left")
        .join(top, "customer_id", "left")
        .select(
            "customer_id",
            "name",
            "country",
            "recency_days",
            "frequency",
            "monetary",
            "churn_probability",
            "top_driver",
            "top_driver_log_odds",
        )
    )


def churn_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole churn job; one row per logged metric of the run."""
    job = ChurnJob(spark, data_dir)
    run_id = new_run_id(f"churn-{job.as_of.isoformat()}-seed{job.seed}")
    rows = job.rows()
    counts = rows.agg(
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "test").alias("test_rows"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    ).collect()[0]
    model, model_path = job.model()
    test_scored = job.scored(rows.where(F.col("side") == "test"))
    ranking = ranking_metrics(test_scored, "churn_probability", "churned").collect()[0]
    importance = {r["feature"]: r["mean_abs_attribution"] for r in importance_of(job.test_attributions()).collect()}

    scores = job.scored(rows).select("customer_id", "churn_probability")
    job.lake.publish(scores, "gold", "customer_churn_scores", batch=run_id)

    metrics = [
        ("train_rows", float(counts["train_rows"])),
        ("test_rows", float(counts["test_rows"])),
        ("churn_rate", float(counts["churn_rate"]) if counts["churn_rate"] is not None else None),
        ("roc_auc", ranking["roc_auc"]),
        ("average_precision", ranking["average_precision"]),
    ] + [(f"importance_{f}", importance.get(f)) for f in C.FEATURES]
    out = spark.createDataFrame(
        [(run_id, m, v) for m, v in metrics], "run_id string, metric string, value double"
    )
    run_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    log = out.withColumns(
        {
            "params": F.lit(json.dumps(job.params(), sort_keys=True)),
            "model_path": F.lit(model_path),
            "logged_at": F.lit(run_ts).cast("timestamp"),
        }
    )
    job.lake.write_batch(log, "monitoring", "churn_runs", ["run_id"])

    long = rows.unpivot(["side"], list(C.FEATURES), "feature", "value")
    train_vs_test = D.psi(long, ["feature"], "train", ["test"]).select("feature", "psi")
    append_drift(job.lake, train_vs_test, "churn_train_test", run_ts)
    return out


def new_run_id(job: str) -> str:
    """An id that no other run has, so that every run stays in the run table."""
    return f"{job}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def append_drift(lake: Lake, psi_rows: DataFrame, job: str, run_ts: dt.datetime) -> None:
    """Append (run_ts, job, feature, psi) to the drift history; a rerun of the
    same job and run time replaces its rows."""
    tag = run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    rows = psi_rows.select(
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        "feature",
        "psi",
        F.lit(job).alias("job"),
        F.lit(tag).alias("run_tag"),
    )
    lake.write_batch(rows, "monitoring", "drift_history", ["job", "run_tag"])


# ------------------------------------------------------------- cutoff model
def churn_cutoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cutoff_features(valid_order_lines(RawSource(spark, data_dir)), CUTOFF)


def churn_cutoff_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free model: train on rows at one cutoff, evaluate on a later one,
    score customers at the latest cutoff.

    Returns customers scored at the latest cutoff with their features; the
    evaluation metrics go to the run table.
    """
    raw = RawSource(spark, data_dir)
    lake = lake_for(spark, data_dir, "churn_cutoff")
    valid = valid_order_lines(raw)
    train = C.feature_frame(C.cutoff_features(valid, CUTOFF))
    lake.publish(train, "gold", "churn_cutoff_train")
    train = lake.read("gold", "churn_cutoff_train")
    params = {"cutoff": str(CUTOFF), "eval_cutoff": str(EVAL_CUTOFF), "rounds": C.GBT_ROUNDS}
    model, model_path = fit_or_load(lake, "churn_cutoff", train, params, C.GBT_ROUNDS, C.SPLIT_SEED)
    evaluation = C.score(model, C.cutoff_features(valid, EVAL_CUTOFF))
    ranking = ranking_metrics(evaluation, "churn_probability", "churned").collect()[0]
    run_id = new_run_id(f"churn-cutoff-{CUTOFF.isoformat()}")
    log = spark.createDataFrame(
        [
            (run_id, "roc_auc", ranking["roc_auc"]),
            (run_id, "average_precision", ranking["average_precision"]),
            (run_id, "eval_rows", float(ranking["customers"])),
        ],
        "run_id string, metric string, value double",
    ).withColumns({"params": F.lit(json.dumps(params, sort_keys=True)), "model_path": F.lit(model_path)})
    lake.write_batch(log, "monitoring", "churn_runs", ["run_id"])
    latest = C.cutoff_features(valid, SCORE_CUTOFF).drop("churned")
    return C.score(model, latest).select(
        "customer_id",
        F.lit(SCORE_CUTOFF).cast("date").alias("cutoff"),
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
        "churn_probability",
    )

