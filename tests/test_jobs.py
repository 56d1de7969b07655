"""Whole jobs on the sample tables: quality laws, restarts, idempotent reruns,
approximation bounds and stream-equals-batch."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from tests.frames import assert_same_rows, duck, duck_rows, spark_rows
from tillflow.operators import churn as C
from tillflow.operators import drift as D
from tillflow.plans import analytics, churn, daily_run, drift, medallion, quality
from tillflow.plans.sql import reference_sql
from tillflow.sources.lake import Lake, lake_for
from tillflow.sources.raw import RAW_TABLES, RawSource
from tillflow.streaming import jobs

UTC = dt.timezone.utc


def fresh_lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


# ------------------------------------------------------------------ bronze
def test_bronze_rerun_replaces_batch_and_keeps_rows(spark, sf0001):
    raw = RawSource(spark, sf0001)
    lake = fresh_lake(spark)
    first = dict(medallion.ingest_bronze(raw, lake, "b1", dt.datetime(2026, 1, 5, tzinfo=UTC)))
    again = dict(medallion.ingest_bronze(raw, lake, "b1", dt.datetime(2026, 1, 5, tzinfo=UTC)))
    assert first == again
    for name in RAW_TABLES:
        bronze = lake.read("bronze", name)
        assert bronze.count() == first[name]
        plain = medallion.read_bronze(lake, name)
        assert plain.exceptAll(raw.table(name).select(*plain.columns)).count() == 0
        assert raw.table(name).select(*plain.columns).exceptAll(plain).count() == 0
    medallion.ingest_bronze(raw, lake, "b2", dt.datetime(2026, 1, 6, tzinfo=UTC), ("customers",))
    hist = {(r.table_name, r.ingest_batch): r.rows for r in medallion.load_history(lake, ("customers",)).collect()}
    assert hist == {("customers", "b1"): first["customers"], ("customers", "b2"): first["customers"]}
    stats = medallion.partition_stats(lake).collect()
    assert sum(r.records for r in stats) == first["clickstream"] and all(r.files >= 1 and r.bytes > 0 for r in stats)


def test_daily_run_restarts_without_doubling(spark, sf0001):
    raw = RawSource(spark, sf0001)
    ts, as_of = dt.datetime(2026, 1, 5, tzinfo=UTC), dt.date(2026, 1, 1)
    whole = {(r.layer, r.table_name): r.rows for r in daily_run.run_daily(raw, fresh_lake(spark), "b1", ts, as_of).collect()}
    lake = fresh_lake(spark)
    daily_run.run_daily(raw, lake, "b1", ts, as_of, stop_after="order_split")
    resumed = {(r.layer, r.table_name): r.rows for r in daily_run.run_daily(raw, lake, "b1", ts, as_of).collect()}
    assert resumed == whole
    for (layer, table), n in whole.items():
        assert lake.read(layer, table).count() == n
    again = {(r.layer, r.table_name): r.rows for r in daily_run.run_daily(raw, lake, "b1", ts, as_of).collect()}
    assert again == whole
    silver = {r.table_name: r.rows for r in medallion.layer_inventory(lake, "silver").collect()}
    assert silver == {t: n for (layer, t), n in whole.items() if layer == "silver"}
    assert medallion.layer_inventory(lake, "platinum").count() == 0


def test_compaction_keeps_rows_and_partitions(spark, sf0001):
    raw = RawSource(spark, sf0001)
    lake = fresh_lake(spark)
    daily = medallion.daily_sales_frame(raw).withColumn("event_month", F.trunc("event_date", "month"))
    lake.publish(daily.repartition(6), "gold", "daily_sales", partition_by=["event_month"])
    before = lake.read("gold", "daily_sales")
    rep = medallion.compact_table(lake, "gold", "daily_sales", ["event_month"])
    after = lake.read("gold", "daily_sales")
    assert rep["rewritten_files"] > 0 and 0 < rep["added_files"] <= rep["rewritten_files"]
    assert rep["rows_before"] == rep["rows_after"] == before.count()
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    per_month = medallion.file_stats(after, ["event_month"]).collect()
    assert all(r.files == 1 for r in per_month)
    second = medallion.compact_table(lake, "gold", "daily_sales", ["event_month"])
    assert (second["rewritten_files"], second["added_files"], second["rewritten_bytes"]) == (0, 0, 0)


def test_attributions_add_up_to_log_odds(spark, sf0001):
    job = churn.ChurnJob(spark, sf0001)
    attr = job.test_attributions()
    wide = attr.groupBy("customer_id").agg(
        F.sum("attribution").alias("s"), F.first("base_log_odds").alias("b"), F.first("log_odds").alias("lo")
    )
    scored = job.scored(job.rows().where("side = 'test'")).select("customer_id", "churn_probability")
    for r in wide.join(scored, "customer_id").collect():
        assert math.isclose(r.b + r.s, r.lo, rel_tol=1e-9, abs_tol=1e-9)
        p = min(max(r.churn_probability, 1e-15), 1 - 1e-15)
        assert math.isclose(r.lo, math.log(p / (1 - p)), rel_tol=1e-6, abs_tol=1e-6)
    imp = {r.feature: r.mean_abs_attribution for r in churn.importance_of(attr).collect()}
    assert all(v >= 0 for v in imp.values()) and max(imp, key=imp.get) == "recency_days"


# ----------------------------------------------------------------- approx
def test_approximate_results_within_bounds(spark, sf001):
    con = duck(sf001)
    approx = {r.event_date: (r.lines, r.buyers_approx) for r in analytics.approx_daily_buyers(spark, sf001).collect()}
    exact = {
        r[0]: (r[1], r[2])
        for r in con.execute(
            reference_sql("daily_sales_by_category").replace(
                "SELECT v.event_date, d.category,", "SELECT v.event_date, NULL AS category,"
            ).split("SELECT v.event_date")[0]
            + "SELECT event_date, count(*), count(DISTINCT customer_id) FROM valid GROUP BY event_date"
        ).fetchall()
    }
    assert approx.keys() == exact.keys()
    for d, (lines, est) in approx.items():
        assert lines == exact[d][0]
        true = exact[d][1]
        assert est == true if true <= 100 else abs(est - true) <= 0.05 * true

    lags = con.execute(
        "SELECT lower(trim(event_type, ' ')), (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 "
        "FROM (SELECT DISTINCT ON (event_id, received_ts) * FROM clickstream)"
    ).fetchall()
    by_type = {}
    for t, v in lags:
        by_type.setdefault(t, []).append(v)
    for r in analytics.approx_lateness_quantiles(spark, sf001).collect():
        vals = sorted(by_type[r.event_type])
        assert r.events == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want_rank = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * len(vals)

    top = analytics.approx_top_products(spark, sf001).collect()
    views = dict(
        con.execute(
            "SELECT product_id, count(*) FROM (SELECT DISTINCT ON (event_id) * FROM clickstream "
            "WHERE is_bot = false AND lower(trim(event_type, ' ')) = 'product_view') GROUP BY 1"
        ).fetchall()
    )
    total = sum(views.values())
    assert len(top) == min(20, len(views))
    for r in top:
        assert abs(r.views_approx - views[r.product_id]) <= 0.001 * total
    twentieth = sorted(views.values(), reverse=True)[min(20, len(views)) - 1]
    listed = {r.product_id for r in top}
    assert all(p in listed for p, c in views.items() if c > twentieth + 0.002 * total)


def test_approximate_psi_edges(spark, sf001):
    raw = RawSource(spark, sf001)
    values = drift.feature_values(raw)
    approx = {r.feature: r for r in drift.feature_psi_approx(spark, sf001).collect()}
    base = {}
    for r in values.where("side = 'baseline' and value is not null").collect():
        base.setdefault(r.feature, []).append(r.value)
    for feature, vals in base.items():
        vals.sort()
        n = len(vals)
        row = approx[feature]
        for edge in row.edges:
            ranks = [i + 1 for i, v in enumerate(vals) if v == edge]
            assert ranks
            wanted = [-(-i * n // 10) for i in range(1, 10)]
            assert any(abs(k - w) <= 0.01 * n for k in ranks for w in wanted)
    exact_with_edges = D.psi(values, ["feature"], "baseline", ["current"], exact=False).collect()
    for r in exact_with_edges:
        assert math.isclose(r.psi, approx[r.feature].psi, rel_tol=1e-9)


# --------------------------------------------------------------- streaming
def _landing(spark, sf0001, parts=3):
    """Split the sample clickstream into arrival-ordered files (a landing folder)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clicks = RawSource(spark, sf0001).clickstream
    bounds = clicks.selectExpr("percentile_approx(unix_micros(received_ts), array(0.33, 0.66))").collect()[0][0]
    cuts = [None, *bounds, None]
    for i in range(parts):
        lo, hi = cuts[i], cuts[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("received_ts") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("received_ts") <= hi)
        clicks.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    return folder


def _stage(folder, i):
    import glob
    import shutil

    target = os.path.join(folder, "arrived")
    os.makedirs(target, exist_ok=True)
    for f in glob.glob(os.path.join(folder, f"part-{i}", "*.parquet")):
        shutil.copy(f, os.path.join(target, f"{i}-{os.path.basename(f)}"))
    return target


def test_streams_resume_and_equal_batch(spark, sf0001):
    folder = _landing(spark, sf0001)
    lake = fresh_lake(spark)
    for i in range(3):
        arrived = _stage(folder, i)
        jobs.dedup_late(spark, arrived, lake, files_per_batch=1)
        jobs.hourly_traffic(spark, arrived, lake, files_per_batch=1)
        jobs.sessions(spark, arrived, lake, files_per_batch=1)
        jobs.closed_sessions(spark, arrived, lake, files_per_batch=1)
        jobs.click_ingest(spark, arrived, lake, files_per_batch=1)
    jobs.dedup_late(spark, arrived, lake)  # a rerun with nothing new changes nothing
    con = duck(sf0001)
    assert_same_rows(spark_rows(jobs.read_dedup(lake)), duck_rows(con, reference_sql("on_time_unique_clicks")))
    assert_same_rows(spark_rows(jobs.read_hourly_traffic(lake)), duck_rows(con, reference_sql("hourly_event_counts")))
    done = jobs.read_finished_hours(lake)
    last = jobs.read_hourly_traffic(lake).agg(F.max("window_start")).first()[0]
    finished = jobs.read_hourly_traffic(lake).where(F.col("window_start") < F.lit(last - dt.timedelta(hours=1)))
    assert done.exceptAll(finished).count() == 0 and finished.exceptAll(done).count() == 0
    assert_same_rows(spark_rows(jobs.read_sessions(lake)), duck_rows(con, reference_sql("on_time_sessions")))
    assert_same_rows(spark_rows(jobs.read_closed_sessions(lake)), duck_rows(con, reference_sql("closed_sessions")))
    ingested = jobs.read_click_ingest(lake).drop("_ingest_ts", "_source_file")
    raw = RawSource(spark, sf0001).clickstream.select(*ingested.columns)
    assert ingested.exceptAll(raw).count() == 0 and raw.exceptAll(ingested).count() == 0


def test_payment_upserts_replay_safely(spark, sf0001):
    lake = fresh_lake(spark)
    src = RawSource(spark, sf0001).stream_path("payments")
    jobs.payment_upsert(spark, src, lake)
    first = jobs.read_payments(lake)
    jobs.payment_upsert(spark, src, lake)
    again = jobs.read_payments(lake)
    assert first.select("payment_id").distinct().count() == first.count()
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_payment_merge_rewrites_touched_months_and_survives_a_stop(spark, sf0001):
    lake = fresh_lake(spark)
    payments = RawSource(spark, sf0001).payments
    merge = jobs.payment_merge(lake)
    ids = payments.select("payment_id").distinct().count()
    late = F.col("payment_id") % 2 == 0
    merge(payments.where(~late), 0)
    files = set(lake.read("silver", "payments").inputFiles())
    first = payments.where(late).orderBy("payment_id").limit(1)
    merge(first, 1)
    changed = files - set(lake.read("silver", "payments").inputFiles())
    assert len({os.path.dirname(f) for f in changed}) == 1
    # A stop after the old months were removed, before the new ones were in place.
    merge(payments.where(late), 2)
    table = lake.batch_dir("silver", "payments")
    lake.read("silver", "payments").limit(0).write.mode("overwrite").parquet(table)
    merge(payments.where(late), 2)
    touched = payments.where(late).select(F.date_format("paid_at_local", "yyyy-MM")).distinct().count()
    assert touched == payments.select(F.date_format("paid_at_local", "yyyy-MM")).distinct().count()
    assert jobs.read_payments(lake).count() == jobs.read_payments(lake).select("payment_id").distinct().count() == ids


def test_cutoff_features_ignore_later_lines(spark, sf0001):
    valid = medallion.valid_order_lines(RawSource(spark, sf0001))
    cutoff = dt.date(2025, 7, 1)
    full = C.cutoff_features(valid, cutoff)
    # Later lines are duplicated and given odd totals: features must not move.
    later = valid.where(F.col("event_date") >= F.lit(cutoff)).withColumn("total", F.lit(1e9))
    noisy = C.cutoff_features(valid.unionByName(later), cutoff)
    a = full.drop("churned")
    b = noisy.drop("churned")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_change_audit_counts_opened_versions(spark, sf0001):
    audit = {}
    for r in analytics.customer_change_audit(spark, sf0001).collect():
        audit[r.kind] = audit.get(r.kind, 0) + r.changes
    raw = RawSource(spark, sf0001)
    base = medallion.dim_customer(raw.customers, medallion.LOAD_TS)
    hist = medallion.scd2_apply(base, raw.customer_updates)
    opened = hist.count() - base.count()
    assert sum(audit.get(k, 0) for k in ("new_key", "email", "name", "email_and_name")) == opened


def test_stream_daily_sales_resumes_and_equals_batch(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = RawSource(spark, sf0001).purchases
    for i in range(3):
        lines.where(F.pmod(F.col("order_id"), F.lit(3)) == i).coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    landing = os.path.join(folder, "arrived")
    lake = fresh_lake(spark)
    import glob
    import shutil

    os.makedirs(landing)
    for i in range(3):
        for f in glob.glob(os.path.join(folder, f"part-{i}", "*.parquet")):
            shutil.copy(f, os.path.join(landing, f"{i}-{os.path.basename(f)}"))
        jobs.daily_sales_stream(spark, landing, lake, files_per_batch=1)
    got = spark_rows(jobs.read_daily_sales_stream(lake))
    want = duck_rows(duck(sf0001), reference_sql("daily_currency_sales"))
    assert_same_rows(got, want)


def test_churn_run_logs_metrics_and_drift_once(spark, sf0001):
    churn.churn_training_run(spark, sf0001)
    churn.churn_training_run(spark, sf0001)
    lake = churn.ChurnJob(spark, sf0001).lake
    runs = lake.spark.read.parquet(lake.batch_dir("monitoring", "churn_runs"))
    per_metric = runs.groupBy("run_id", "metric").count().where("count > 1").count()
    assert per_metric == 0 and runs.select("metric").distinct().count() == 8
    history = lake.read("monitoring", "drift_history").where("job = 'churn_train_test'")
    assert set(r.feature for r in history.collect()) == set(C.FEATURES)
    assert history.where("psi is null").count() == 0


def test_load_history_rerun_and_preview(spark, sf0001):
    first = spark_rows(medallion.bronze_load_history(spark, sf0001))
    again = spark_rows(medallion.bronze_load_history(spark, sf0001))
    assert_same_rows(again, first)
    assert {(r[0], r[1]) for r in first} == {(t, b) for t in ("customers", "purchases", "clickstream") for b in ("b1", "b2")}

    from tillflow.plans import daily_run, reporting

    preview = reporting.data_preview(spark, sf0001).collect()
    dim = medallion.dim_customer(RawSource(spark, sf0001).customers, medallion.LOAD_TS)
    keys = {(r.customer_id, r.name, r.email, r.is_current, r.valid_from) for r in dim.collect()}
    assert len(preview) == min(10, len(keys)) and len(set(preview)) == len(preview)
    assert all(tuple(r) in keys for r in preview)


def test_layer_inventory_matches_daily_run(spark, sf0001):
    counts = {(r.layer, r.table_name): r.rows for r in daily_run.medallion_daily_run(spark, sf0001).collect()}
    lake = medallion.lake_for(spark, sf0001, "medallion")
    for layer in ("bronze", "silver", "gold"):
        listed = {r.table_name: r.rows for r in medallion.layer_inventory(lake, layer).collect()}
        assert listed == {t: n for (l, t), n in counts.items() if l == layer}


def test_quality_gate_keeps_tables_of_failing_sources(spark, sf0001):
    shares = {}
    for _, table, _, checked, failed, _ in duck_rows(duck(sf0001), reference_sql("quality_scorecard")):
        shares.setdefault(table, []).append(failed / checked if checked else failed)
    lake = lake_for(spark, sf0001, "dq_gate")
    names = {"customers": "dim_customer", "products": "dim_product", "purchases": "fact_orders",
             "payments": "payments", "clickstream": "fact_clickstream_sessions"}
    published = set()
    for limit in (1.0, 0.05, 0.0):
        before = {t: lake.current_path("silver", n) for t, n in names.items()}
        got = {r.table_name: r for r in quality.dq_gated_publish(spark, sf0001, limit).collect()}
        assert got.keys() == shares.keys()
        for table, row in got.items():
            over = sum(s > limit for s in shares[table])
            assert (row.rules, row.rules_over_limit, row.published) == (len(shares[table]), over, over == 0)
            assert abs(row.worst_share - max(shares[table])) < 1e-12
            assert (lake.current_path("silver", names[table]) != before[table]) == row.published
        passed = {t for t, r in got.items() if r.published}
        assert not published or passed <= published  # a lower limit publishes nothing more
        published = passed


def test_quality_gate_withholds_an_empty_source(spark):
    report = spark.createDataFrame(
        [("non_empty", "products", 0, 1), ("unique", "products", 0, 0)],
        "rule string, table_name string, checked long, failed long",
    )
    row = quality.quality_gate(report, 0.99).collect()[0]
    assert (row.rules_over_limit, row.worst_share, row.published) == (1, 1.0, False)


def test_first_start_leaves_only_the_last_hours_to_the_stream(spark, sf0001):
    source = RawSource(spark, sf0001).stream_path("clickstream")
    lake = fresh_lake(spark)
    query = jobs.dedup_late(spark, source, lake)
    kept = jobs.read_dedup(lake)
    state = max(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"])
    latest = kept.agg(F.max("event_ts")).first()[0]
    recent = kept.where(F.col("event_ts") > F.lit(latest - dt.timedelta(minutes=91))).count()
    assert 0 < state <= recent < kept.count() / 100
    by_batch = jobs.read_batches(lake, "silver", "clickstream_dedup").groupBy("_batch").count()
    assert by_batch.where(f"_batch = {jobs.BACKLOG_BATCH}").first()["count"] == kept.count() - state
