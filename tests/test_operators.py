"""Operators on small rows built by the tests, checked against hand results,
brute-force versions and the laws the jobs promise."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from tillflow.functions import band, normalize_name
from tillflow.operators import drift as D
from tillflow.operators.churn import churn_label, split_sides
from tillflow.operators.cleaning import dim_customer
from tillflow.operators.history import scd2_apply, scd2_close_parity
from tillflow.operators.orders import split_orders
from tillflow.operators.quality import conform_lines, normalize_currency, normalize_timezone
from tillflow.operators.running import prior_totals
from tillflow.operators.sessions import sessionize
from tillflow.operators.shapley import Tree, leaves_of, shapley_matrix
from tillflow.operators.forecast import forecast_errors
from tillflow.plans.analytics import FUNNEL_STEPS, calibration, demand_forecast_of, funnel, steps_reached
from tillflow.plans.reporting import churn_kpis_of, score_histogram_of

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)


def test_name_normalization(spark):
    df = spark.createDataFrame([(" o'NEIL mary-ann ",), (None,), ("\tjürgen COLDWATER",)], "n string")
    got = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert got == ["O'neil Mary-ann", None, "\tjürgen Coldwater"]


# ---------------------------------------------------------------- split
def test_split_keeps_every_line_once(spark):
    lines = spark.createDataFrame([(1, 1), (2, 1), (3, 9), (4, None), (4, None)], "line_id long, customer_id long")
    dim = spark.createDataFrame([(1,), (1,)], "customer_id long")
    split = split_orders(lines, dim)
    got = sorted((r.line_id, r.status, r.reason) for r in split.collect())
    assert got == [
        (1, "valid", None),
        (2, "valid", None),
        (3, "quarantined", "orphan_customer_id"),
        (4, "quarantined", "orphan_customer_id"),
        (4, "quarantined", "orphan_customer_id"),
    ]
    assert split.drop("status", "reason").exceptAll(lines.select(*split.drop("status", "reason").columns)).count() == 0


# ------------------------------------------------------------- sessions
def _brute_sessions(rows, gap=1800):
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r[2], r[0]))
        n = 0
        prev = None
        for r in evs:
            g = None if prev is None else (int(r[2].timestamp() // 1) - int(prev.timestamp() // 1)) / 60
            if g is None or g > gap / 60:
                n += 1
            out[(r[0], user)] = (g, n)
            prev = r[2]
    return out


def test_session_boundaries(spark):
    secs = [0, 1800, 3601, 3601.2, 3700]
    rows = [(i, 1, T0 + dt.timedelta(seconds=s), T0) for i, s in enumerate(secs)]
    rows += [(10, 2, T0, T0), (11, 2, T0 + dt.timedelta(seconds=1800.5), T0)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, event_ts timestamp, received_ts timestamp")
    got = {r.event_id: r.session_no for r in sessionize(df).collect()}
    assert [got[i] for i in range(5)] == [1, 1, 2, 2, 2]
    assert got[10] == got[11] == 1


def test_sessions_match_brute_force_for_any_gap(spark):
    rng = random.Random(7)
    rows = []
    eid = 0
    for user in range(6):
        t = T0
        for _ in range(300 if user == 0 else 40):  # user 0 plays a very active account
            t = t + dt.timedelta(seconds=rng.choice([0, 1, 30, 600, 1799, 1800, 1801, 4000, 90000]) + rng.random())
            rows.append((eid, user, t, t))
            eid += 1
    df = spark.createDataFrame(rows, "event_id long, user_id long, event_ts timestamp, received_ts timestamp")
    for gap in (5, 30, 60, 1440):
        want = _brute_sessions(rows, gap * 60)
        got = sessionize(df, gap_minutes=gap).collect()
        assert len(got) == len(rows)
        for r in got:
            g, n = want[(r.event_id, r.user_id)]
            assert r.session_no == n
            assert (r.gap_min is None and g is None) or math.isclose(r.gap_min, g)
            assert r.new_session == (1 if g is None or g > gap else 0)


# ------------------------------------------------------------- history
def _dim(spark, rows):
    df = spark.createDataFrame(
        rows, "customer_id long, name string, email string, country string, signup_date date, export_ts timestamp"
    )
    return dim_customer(df, dt.datetime(2026, 1, 5, tzinfo=UTC))


def _feed(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, name string, email string, country string, changed_at timestamp")


def test_scd2_hand_cases_and_rerun(spark):
    d = dt.date(2020, 1, 1)
    e = dt.datetime(2026, 1, 1, tzinfo=UTC)
    dim = _dim(spark, [(1, "A", "a@x", "FR", d, e), (2, "B", None, "FR", d, e), (3, "C", "c@x", "FR", d, e)])
    t1 = dt.datetime(2026, 2, 1, tzinfo=UTC)
    feed = _feed(spark, [(1, "A", "b@x", "FR", t1), (2, "B", "b@x", "FR", t1), (3, "C", "c@x", "DE", t1), (9, "N", "n@x", "IT", t1)])
    hist = scd2_apply(dim, feed)
    rows = {(r.customer_id, r.valid_from): r for r in hist.collect()}
    assert len(rows) == 6
    assert rows[(1, dt.datetime(2026, 1, 5))].valid_to == dt.datetime(2026, 2, 1)
    assert rows[(2, dt.datetime(2026, 2, 1))].email == "b@x"
    assert rows[(3, dt.datetime(2026, 1, 5))].is_current and rows[(3, dt.datetime(2026, 1, 5))].country == "FR"
    assert rows[(9, dt.datetime(2026, 2, 1))].signup_date is None
    open_per_key = hist.where("is_current").groupBy("customer_id").count().where("count <> 1").count()
    assert open_per_key == 0
    again = scd2_apply(hist, feed)
    assert again.exceptAll(hist).count() == 0 and hist.exceptAll(again).count() == 0

    parity = {r.customer_id: r for r in scd2_close_parity(dim, feed, dt.datetime(2026, 6, 1, tzinfo=UTC)).collect()}
    assert not parity[1].is_current and parity[1].valid_to == dt.datetime(2026, 6, 1)
    assert parity[2].is_current and parity[3].is_current and 9 not in parity


def test_scd2_intervals_do_not_overlap_on_sample(spark, sf0001):
    from tillflow.sources.raw import RawSource

    raw = RawSource(spark, sf0001)
    hist = scd2_apply(dim_customer(raw.customers, dt.datetime(2026, 1, 5, tzinfo=UTC)), raw.customer_updates)
    rows = sorted((r.customer_id or -1, r.valid_from, r.valid_to) for r in hist.collect())
    for (k1, f1, t1), (k2, f2, _) in zip(rows, rows[1:]):
        if k1 == k2:
            assert t1 is not None and t1 <= f2


# ------------------------------------------------------------- ranking
def _brute_ranking(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None, None
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap = 0.0
    for s in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for q, y in pairs if q >= s and y == 1)
        fp = sum(1 for q, y in pairs if q >= s and y == 0)
        p_at = sum(1 for q, y in pairs if q == s and y == 1)
        ap += p_at / len(pos) * tp / (tp + fp)
    return auc, ap


# ------------------------------------------------------------ churn basics
def test_churn_label_boundary(spark):
    df = spark.createDataFrame([(1, 60), (2, 61), (3, None)], "customer_id long, recency_days int")
    assert {r.customer_id: r.churned for r in churn_label(df).collect()} == {1: 0, 2: 1, 3: 0}


def test_split_is_stable_and_near_share(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "customer_id")
    a = {r.customer_id: r.side for r in split_sides(ids).collect()}
    b = {r.customer_id: r.side for r in split_sides(ids.repartition(13)).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert abs(share - 0.2) <= 0.01
    c = {r.customer_id: r.side for r in split_sides(ids.where("customer_id % 2 = 0")).collect()}
    assert all(a[k] == v for k, v in c.items())
    other = {r.customer_id: r.side for r in split_sides(ids, seed=7).collect()}
    assert other != a


# ------------------------------------------------------------------ drift
def test_psi_example_and_self(spark):
    rows = [("f", "baseline", 1.0), ("f", "baseline", 2.0)] + [("f", "current", 1.0)] + [("f", "current", 2.0)] * 3
    vals = spark.createDataFrame(rows, "feature string, side string, value double")
    # Edges of {1, 2}: every decile is 1 or 2, so the distinct edges are 1 and 2 and bins are 0 and 1.
    got = D.psi(vals, ["feature"], "baseline", ["current"]).collect()[0].psi
    assert math.isclose(got, 0.274653, abs_tol=1e-6)
    same = spark.createDataFrame([("f", s, float(v)) for s in ("baseline", "current") for v in range(50)] + [("f", "current", None), ("f", "baseline", None)], "feature string, side string, value double")
    assert D.psi(same, ["feature"], "baseline", ["current"]).collect()[0].psi == 0.0
    empty = D.psi(vals, ["feature"], "baseline", ["missing"]).collect()[0].psi
    assert empty is None


def test_exact_deciles_match_rank_rule(spark):
    rng = random.Random(11)
    values = [float(rng.randint(0, 60)) for _ in range(997)]
    df = spark.createDataFrame([("k", v) for v in values], "key string, value double")
    got = D.exact_quantiles(df, ["key"])[("k",)]
    s = sorted(values)
    want = [s[-(-i * len(s) // 10) - 1] for i in range(1, 10)]
    assert got == want


def test_bands_and_alerts(spark):
    df = spark.createDataFrame([(0.09,), (0.1,), (0.2,), (0.21,), (None,)], "psi double")
    assert [r[0] for r in df.select(band("psi")).collect()] == ["green", "yellow", "red", "red", None]
    def ts(month):
        return dt.datetime(2025, month, 1, tzinfo=UTC)

    hist = spark.createDataFrame(
        [
            (ts(1), "a", "x", 0.5), (ts(2), "a", "x", 0.1),  # latest is 0.1
            (ts(2), "b", "x", 0.2),  # exactly 0.2 does not alert
            (ts(2), "a", "y", None), (ts(2), "b", "y", 0.3),  # alerting wins over error
            (ts(2), "a", "z", None),
            (ts(12), "a", "w", 0.9),  # after the evaluation time
        ],
        "run_ts timestamp, job string, feature string, psi double",
    )
    got = {r.feature: (r.latest_psi, r.state) for r in D.drift_alerts(hist, dt.datetime(2025, 6, 1, tzinfo=UTC)).collect()}
    assert got == {"x": (0.2, "ok"), "y": (0.3, "alerting"), "z": (None, "error"), "w": (None, "ok")}


# -------------------------------------------------------------- reporting
def test_kpis_and_histogram(spark):
    rows = [(i, 100.0 if i < 3 else 5.0, 0.9 if i < 3 else 0.1, 1 if i < 3 else 0) for i in range(10)]
    rows[0] = (0, 30.0, 1.0, 1)
    feed = spark.createDataFrame(rows, "customer_id long, monetary double, churn_probability double, churn_prediction int")
    k = churn_kpis_of(feed).collect()[0]
    assert (k.customers, k.at_risk, k.churn_rate_pct, k.revenue_at_risk) == (10, 3, 30.0, 230.0)
    empty = churn_kpis_of(feed.where("false")).collect()[0]
    assert (empty.customers, empty.churn_rate_pct, empty.revenue_at_risk) == (0, 0.0, 0.0)
    probs = spark.createDataFrame([(0.0, "s"), (1.0, "s"), (0.05, "s")], "churn_probability double, churn_status string")
    assert sorted(r.bin for r in score_histogram_of(probs).collect()) == [1, 2, 20]


# ---------------------------------------------------------------- quality
def test_conform_is_idempotent_and_tags_reasons(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, 1, dt.date(2025, 1, 1), 2, 10.005, " usd"), (2, 1, 2, 1, 1, dt.date(2025, 1, 1), 0, None, "EUR"),
         (3, 1, 3, 1, 1, dt.date(2025, 1, 1), 1, 1.0, "E1R"), (4, 1, 4, 1, 1, dt.date(2025, 1, 1), None, 1.0, None)],
        "line_id long, order_id long, line_no int, customer_id long, product_id long, event_date date, quantity int, total double, currency string",
    )
    once = conform_lines(lines)
    got = {r.line_id: (r.currency, r.reason) for r in once.collect()}
    assert got == {1: ("USD", None), 2: ("EUR", "bad_quantity"), 3: ("E1R", "bad_currency"), 4: (None, "bad_currency")}
    twice = conform_lines(once.drop("reason"))
    assert twice.exceptAll(once).count() == 0


def test_timezone_examples(spark):
    rows = [
        (1, dt.datetime(2025, 7, 1, 12, 0), "Europe/Berlin"),
        (2, dt.datetime(2025, 3, 30, 2, 30), "Europe/Berlin"),  # skipped hour
        (3, dt.datetime(2025, 10, 26, 2, 30), "Europe/Berlin"),  # repeated hour
        (4, dt.datetime(2025, 7, 1, 12, 0), None),
        (5, dt.datetime(2025, 7, 1, 12, 0), "Mars/Olympus"),
    ]
    df = spark.createDataFrame(rows, "payment_id long, paid_at_local timestamp_ntz, time_zone string")
    got = {r.payment_id: (r.paid_at_utc, r.reason) for r in normalize_timezone(df).collect()}
    assert got[1] == (dt.datetime(2025, 7, 1, 10, 0), None)
    assert got[2] == (dt.datetime(2025, 3, 30, 1, 30), None)
    assert got[3] == (dt.datetime(2025, 10, 26, 0, 30), None)
    assert got[4] == (None, "missing_time_zone") and got[5] == (None, "unknown_time_zone")


def test_currency_as_of_lookup(spark):
    rates = spark.createDataFrame(
        [(dt.date(2025, 1, 2), "EUR", 1.1), (dt.date(2025, 1, 6), "EUR", 1.2), (dt.date(2025, 1, 6), "EUR", 1.2),
         (dt.date(2025, 1, 2), "USD", 1.0)],
        "rate_date date, currency string, usd_per_unit double",
    )
    lines = spark.createDataFrame(
        [(1, 1, dt.date(2025, 1, 1), 5.0, "EUR"), (2, 1, dt.date(2025, 1, 5), 10.0, "eur "), (3, 1, dt.date(2025, 3, 1), 10.0, "EUR"),
         (4, 1, dt.date(2025, 3, 1), 7.0, "USD"), (5, 1, dt.date(2025, 3, 1), 7.0, "BRL")],
        "line_id long, order_id long, event_date date, total double, currency string",
    )
    got = {r.line_id: (r.usd_per_unit, r.reason) for r in normalize_currency(lines, rates).collect()}
    assert got == {1: (None, "unknown_currency"), 2: (1.1, None), 3: (1.2, None), 4: (1.0, None), 5: (None, "unknown_currency")}


# -------------------------------------------------------------- analytics
def test_funnel_in_time_order(spark):
    def e(user, minute, kind):
        return (user, T0 + dt.timedelta(minutes=minute), kind)

    rows = [
        e(1, 0, "product_view"), e(1, 1, "add_to_cart"), e(1, 2, "checkout"), e(1, 3, "purchase"),
        e(2, 5, "product_view"), e(2, 1, "add_to_cart"),  # cart before view does not count
        e(3, 0, " Product_View "), e(3, 2, "ADD_TO_CART"), e(3, 9, "purchase"),  # no checkout
    ]
    df = spark.createDataFrame(rows, "user_id long, event_ts timestamp, event_type string")
    got = [(r.step_no, r.users) for r in funnel(df).orderBy("step_no").collect()]
    assert got == [(1, 3), (2, 2), (3, 1), (4, 1)]


def test_forecast_matches_numpy_least_squares(spark):
    start = dt.date(2025, 10, 1)
    days = [start + dt.timedelta(days=i) for i in range((dt.date(2025, 12, 31) - start).days + 1)]
    rng = random.Random(5)
    lines = []
    for d in days:
        for _ in range(rng.randint(0, 6) + d.weekday()):
            lines.append((len(lines), 1, d))
    valid = spark.createDataFrame(lines, "line_id long, product_id long, event_date date")
    products = spark.createDataFrame([(1, "Toys"), (2, None)], "product_id long, category string")
    got = {r.forecast_date: r.forecast for r in demand_forecast_of(valid, products).collect()}
    y = np.array([sum(1 for l in lines if l[2] == d) for d in days], dtype=float)
    def design(ds):
        t = np.array([(d - dt.date(2024, 1, 1)).days for d in ds], dtype=float)
        return np.column_stack([np.ones_like(t), t] + [np.array([d.weekday() == k for d in ds], dtype=float) for k in range(1, 7)])
    beta = np.linalg.lstsq(design(days), y, rcond=None)[0]
    future = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(28)]
    for d, f in zip(future, design(future) @ beta):
        assert math.isclose(got[d], f, rel_tol=1e-9, abs_tol=1e-9)


def test_forecast_errors_use_only_earlier_days(spark):
    origin, rng = dt.date(2025, 9, 1), random.Random(8)
    first = {1: dt.date(2025, 7, 3), 2: dt.date(2025, 8, 29), 3: dt.date(2025, 9, 2)}
    counts = {}
    for product, start in first.items():
        for i in range(90):
            counts[product, start + dt.timedelta(days=i)] = rng.randint(0, 5) if i else 2
    lines = [(p, d) for (p, d), n in counts.items() for _ in range(n)]
    valid = spark.createDataFrame(lines, "product_id long, event_date date")
    products = spark.createDataFrame([(1, "Toys"), (2, "Games"), (3, "Late")], "product_id long, category string")
    got = {r.category: r for r in forecast_errors(valid, products, [origin]).collect()}
    assert set(got) == {"Toys", "Games"}  # nothing was sold of the third before the origin

    def row(d):
        return [1, (d - dt.date(2024, 1, 1)).days] + [float(d.weekday() == k) for k in range(1, 7)]

    horizon = [origin + dt.timedelta(days=i) for i in range(28)]
    for product, name in ((1, "Toys"), (2, "Games")):
        y = [counts.get((product, d), 0) for d in horizon]
        naive = [counts.get((product, origin - dt.timedelta(days=7 - i % 7)), 0) for i in range(28)]
        assert got[name].actual_lines == sum(y)
        assert math.isclose(got[name].naive_mae, np.abs(np.subtract(naive, y)).mean())
    past = [first[1] + dt.timedelta(days=i) for i in range((origin - first[1]).days)]
    beta = np.linalg.lstsq(np.array([row(d) for d in past]), np.array([counts[1, d] for d in past]), rcond=None)[0]
    forecast = np.array([row(d) for d in horizon]) @ beta
    assert math.isclose(got["Toys"].forecast_lines, forecast.sum(), rel_tol=1e-6)
    assert math.isclose(got["Toys"].mae, np.abs(forecast - [counts[1, d] for d in horizon]).mean(), rel_tol=1e-6)
    assert got["Games"].forecast_lines is None and got["Games"].mae is None  # three days do not fix eight terms


def test_calibration_deciles_with_ties(spark):
    rng = random.Random(4)
    rows = [(rng.choice([0.1, 0.1, 0.1, 0.25, rng.random()]), rng.random() < 0.3) for _ in range(203)]
    got = {r.decile: r for r in calibration(spark.createDataFrame(rows, "fraud_score double, is_fraud boolean")).collect()}
    scores = sorted(s for s, _ in rows)
    edges = [scores[-(-i * len(scores) // 10) - 1] for i in range(1, 10)]
    want = {}
    for score, fraud in rows:
        want.setdefault(1 + sum(e < score for e in edges), []).append((score, fraud))
    assert got.keys() == want.keys()
    for decile, members in want.items():
        assert (got[decile].payments, got[decile].frauds) == (len(members), sum(f for _, f in members))
        assert math.isclose(got[decile].mean_score, sum(s for s, _ in members) / len(members))
        assert math.isclose(got[decile].gap, got[decile].fraud_rate - got[decile].mean_score, abs_tol=1e-12)


def test_prior_totals_against_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        cust = 0 if i % 2 == 0 else rng.choice([1, 2, None])
        rows.append((i, cust, dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 2000)), float(rng.randint(1, 9))))
    df = spark.createDataFrame(rows, "payment_id long, customer_id long, paid_at_local timestamp_ntz, amount double")
    got = {r.payment_id: (r.prior_count, r.prior_amount, r.prior_ts) for r in prior_totals(df, "customer_id", "paid_at_local", ["amount"], bucket_seconds=86400 * 3).collect()}
    for pid, cust, ts, amt in rows:
        earlier = [r for r in rows if cust is not None and r[1] == cust and r[2] < ts]
        want = (len(earlier), sum(r[3] for r in earlier) if earlier else None, max((r[2] for r in earlier), default=None))
        assert got[pid] == want


def test_history_takes_changes_before_the_load_and_ignores_repeats(spark):
    # Made-up customer 1 is loaded on 5 January with address b; customer 2 is only in the feed.
    day = lambda n: dt.datetime(2026, 1, n)
    exports = spark.createDataFrame(
        [(1, "Ann", "b@x", "FR", dt.date(2020, 1, 1), day(4))],
        "customer_id long, name string, email string, country string, signup_date date, export_ts timestamp",
    )
    feed = [
        (1, "Ann", "a@x", "FR", day(2)), (1, "Ann", "a@x", "DE", day(3)), (1, "Ann", "z@x", "FR", day(5)),
        (1, "Ann", "z@x", "FR", day(6)), (1, "Ann", "b@x", "FR", day(8)), (2, "Bo", None, "FR", day(1)),
    ]
    updates = spark.createDataFrame(feed, "customer_id long, name string, email string, country string, changed_at timestamp")
    dim = dim_customer(exports, day(5))
    want = [
        (1, "a@x", day(2), day(5), False), (1, "b@x", day(5), day(6), False), (1, "z@x", day(6), day(8), False),
        (1, "b@x", day(8), None, True), (2, None, day(1), None, True),
    ]
    rows = lambda df: sorted(tuple(r) for r in df.select("customer_id", "email", "valid_from", "valid_to", "is_current").collect())
    once = scd2_apply(dim, updates)
    assert rows(once) == sorted(want)
    assert rows(scd2_apply(once, updates)) == sorted(want)
    in_days = dim
    for n in (1, 2, 3, 5, 6, 8, 6, 2):
        in_days = scd2_apply(in_days, updates.where(f"day(changed_at) = {n}"))
    assert rows(in_days) == sorted(want)


def test_funnel_of_a_busy_user_is_summed_up_by_hour(spark):
    # Made-up clicks: user 0 has most of them, all users click at random.
    rng = random.Random(8)
    start = dt.datetime(2025, 1, 1)
    rows = [
        (0 if rng.random() < 0.8 else rng.randint(1, 60), start + dt.timedelta(minutes=15 * rng.randint(0, 4000)), rng.choice(FUNNEL_STEPS + ("search",)))
        for _ in range(3000)
    ]
    clicks = spark.createDataFrame(rows, "user_id long, event_ts timestamp, event_type string")
    got = {r["user_id"]: r["reached"] for r in steps_reached(clicks).collect()}
    want = {}
    for user in {r[0] for r in rows}:
        at, reached = start, 0
        for step in FUNNEL_STEPS:
            times = [t for u, t, kind in rows if u == user and kind == step and t >= at]
            if not times:
                break
            at, reached = min(times), reached + 1
        want[user] = reached
    assert got == {user: n for user, n in want.items() if user in got}
    assert all(n == 0 for user, n in want.items() if user not in got)


def random_tree(rng, features, depth=5):
    """A tree made up for the test, with the row counts of random training data."""
    data = rng.random((500, features))
    columns = {name: [] for name in ("feature", "threshold", "left", "right", "value", "count")}

    def grow(rows, level):
        node = len(columns["value"])
        for name, value in zip(columns, (-1, 0.0, -1, -1, rng.normal(), float(len(rows)))):
            columns[name].append(value)
        if level and len(rows) > 3:
            f = int(rng.integers(features))
            at = float(rng.random())
            columns["feature"][node], columns["threshold"][node] = f, at
            columns["left"][node] = grow(rows[rows[:, f] <= at], level - 1)
            columns["right"][node] = grow(rows[rows[:, f] > at], level - 1)
        return node

    grow(data, depth)
    return Tree(*[np.array(c) for c in columns.values()], weight=float(rng.random()))


def value_with_known(tree, row, known, node=0):
    f = tree.feature[node]
    if f < 0:
        return tree.value[node]
    l, r = tree.left[node], tree.right[node]
    if f in known:
        return value_with_known(tree, row, known, l if row[f] <= tree.threshold[node] else r)
    return sum(tree.count[c] * value_with_known(tree, row, known, c) for c in (l, r)) / (tree.count[l] + tree.count[r])


def test_shapley_values_equal_the_sum_over_all_feature_sets():
    rng, m = np.random.default_rng(6), 4
    trees, x = [random_tree(rng, m) for _ in range(5)], rng.random((6, m))
    phi, base = shapley_matrix([leaf for t in trees for leaf in leaves_of(t)], x, scale=1.0)
    for n, row in enumerate(x):
        v = lambda known: sum(t.weight * value_with_known(t, row, known) for t in trees)
        assert math.isclose(base[n], v(()), rel_tol=1e-9)
        for i in range(m):
            rest = [j for j in range(m) if j != i]
            want = sum(
                math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) * (v((*known, i)) - v(known))
                for k in range(m) for known in itertools.combinations(rest, k)
            )
            assert math.isclose(phi[n, i], want, rel_tol=1e-9, abs_tol=1e-12)


def test_shapley_values_of_many_features_add_up():
    rng, m = np.random.default_rng(7), 60
    trees, x = [random_tree(rng, m, depth=8) for _ in range(20)], rng.random((30, m))
    phi, base = shapley_matrix([leaf for t in trees for leaf in leaves_of(t)], x, scale=1.0)
    full = [sum(t.weight * value_with_known(t, row, range(m)) for t in trees) for row in x]
    assert np.allclose(base + phi.sum(1), full)
