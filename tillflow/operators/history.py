"""Type-2 history of the customer dimension.

Versions carry ``is_current``, ``valid_from`` and ``valid_to``; an open version
has ``valid_to`` NULL and intervals are ``[valid_from, valid_to)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.cleaning import CUSTOMER_DIM_COLUMNS, latest_export, latest_per_key, normalize_customers

TRACKED = ("email", "name")


def _value_order():
    return [
        F.col("email").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    ]


def change_rows(updates: DataFrame, key: str = "customer_id") -> DataFrame:
    """Normalized change feed, one row per key and ``changed_at``.

    Of rows sharing key and time, the smallest normalized (email, name,
    country), NULLs last, is the one that counts.
    """
    norm = normalize_customers(updates)
    return latest_per_key(norm, [key, "changed_at"], _value_order())


def staged_latest(updates: DataFrame, key: str = "customer_id") -> DataFrame:
    """One staged row per key: its latest change (ties as in :func:`change_rows`)."""
    norm = normalize_customers(updates)
    return latest_per_key(norm, key, [F.col("changed_at").desc(), *_value_order()])


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def scd2_apply(dim: DataFrame, updates: DataFrame, key: str = "customer_id") -> DataFrame:
    """Apply a change feed as type-2 history.

    Versions and changes of a key are put in time order.  A change opens a version
    when the key has none before it, or when email or name differ null-safely from
    the one before; so a change dated before the first load opens an earlier
    version.  Versions of ``dim`` always stay, and a change at the start of one is
    already applied, which makes a rerun with the same feed a no-op.  Signup date
    and export time carry over.  Feeds that are applied one by one come in time order;
    :func:`customer_history` takes rows that arrive in any order.
    """
    return apply_changes(dim, change_rows(updates, key), key)


def _in_time_order(dim: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Versions (``_version`` true) and changes by key and time ``_ts``, with the
    email and name before each, and whether it counts as a version.

    A change that does not count leaves email and name as they were, so comparing
    each row with its predecessor is the same as comparing it with the version open
    at that moment.
    """
    versions = dim.select(*CUSTOMER_DIM_COLUMNS, F.col("valid_from").alias("_ts"), F.lit(True).alias("_version"))
    fresh = changes.select(
        key, "name", "email", "country", F.col("changed_at").alias("_ts"), F.lit(False).alias("_version")
    )
    time = Window.partitionBy(key).orderBy("_ts", F.desc("_version"))
    return (
        versions.unionByName(fresh, allowMissingColumns=True)
        .withColumn("_before_ts", F.lag("_ts").over(time))
        .where(F.col("_version") | F.col("_before_ts").isNull() | (F.col("_before_ts") != F.col("_ts")))
        .withColumns(
            {
                "_prev_email": F.lag("email").over(time),
                "_prev_name": F.lag("name").over(time),
                "_has_prev": F.lag("_ts").over(time).isNotNull(),
            }
        )
        .withColumn(
            "_counts",
            F.col("_version") | ~F.col("_has_prev") | _differs("email", "_prev_email") | _differs("name", "_prev_name"),
        )
    )


def apply_changes(dim: DataFrame, changes: DataFrame, key: str = "customer_id") -> DataFrame:
    """:func:`scd2_apply` for a feed already normalized and reduced to one
    row per key and ``changed_at`` (see :func:`change_rows`)."""
    whole = Window.partitionBy(key)
    following = F.lead("_ts").over(Window.partitionBy(key).orderBy("_ts"))
    return (
        _in_time_order(dim, changes, key)
        .where("_counts")
        .withColumns(
            {
                "signup_date": F.max("signup_date").over(whole),
                "export_ts": F.max("export_ts").over(whole),
                "_next": following,
            }
        )
        .select(
            key, "name", "email", "country", "signup_date", "export_ts",
            (F.col("_next").isNull() & F.coalesce("is_current", F.lit(True))).alias("is_current"),
            F.col("_ts").alias("valid_from"),
            F.coalesce("_next", "valid_to").alias("valid_to"),
        )
    )


def apply_changes_to_touched(dim: DataFrame, changes: DataFrame, key: str = "customer_id") -> DataFrame:
    """:func:`apply_changes` for a small feed (a daily merge): only versions
    of keys in the feed are re-sequenced; all other rows pass through
    without a shuffle (the feed's keys are joined, and broadcast by the
    planner when small)."""
    keys = changes.select(key).distinct()
    touched = dim.join(keys, key, "left_semi")
    rest = dim.join(keys, key, "left_anti")
    return rest.select(*CUSTOMER_DIM_COLUMNS).unionByName(apply_changes(touched, changes, key))


def scd2_close_parity(
    dim: DataFrame, updates: DataFrame, at: dt.datetime, key: str = "customer_id"
) -> DataFrame:
    """Close open versions whose email or name changed; insert nothing.

    Comparisons are plain SQL ``<>``: a comparison involving NULL is not a
    change.  Country is not tracked and keys missing from the dimension add
    nothing.  This keeps the behavior of the original merge step.
    """
    staged = staged_latest(updates, key).select(
        key, F.col("email").alias("_s_email"), F.col("name").alias("_s_name")
    )
    joined = dim.join(staged, key, "left")
    changed = F.coalesce(
        F.col("is_current")
        & ((F.col("email") != F.col("_s_email")) | (F.col("name") != F.col("_s_name"))),
        F.lit(False),
    )
    return joined.select(
        key,
        "name",
        "email",
        "country",
        "signup_date",
        "export_ts",
        F.when(changed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "valid_from",
        F.when(changed, F.lit(at).cast("timestamp")).otherwise(F.col("valid_to")).alias("valid_to"),
    )


def change_audit(dim: DataFrame, updates: DataFrame, key: str = "customer_id") -> DataFrame:
    """Classify each counted feed row against the key's open version before it.

    Uses the same ordering as :func:`scd2_apply`; a row's predecessor holds
    the open version's email and name, and its country is the open version's
    country only when the predecessor was counted, so the open country is
    carried forward from the last counted row.
    """
    time = Window.partitionBy(key).orderBy("_ts")
    open_country = F.last(F.when(F.col("_counts"), F.struct(F.col("country").alias("c"))), ignorenulls=True)
    marked = _in_time_order(dim, change_rows(updates, key), key).withColumn(
        "_open_country", open_country.over(time.rowsBetween(Window.unboundedPreceding, -1))
    )
    email_diff, name_diff = _differs("email", "_prev_email"), _differs("name", "_prev_name")
    kind = (
        F.when(~F.col("_has_prev"), "new_key")
        .when(email_diff & name_diff, "email_and_name")
        .when(email_diff, "email")
        .when(name_diff, "name")
        .when(~F.col("country").eqNullSafe(F.col("_open_country.c")), "country_only")
        .otherwise("no_change")
    )
    return marked.where(~F.col("_version")).select(key, "_ts", kind.alias("kind"))


def customer_history(exports: DataFrame, updates: DataFrame, key: str = "customer_id") -> DataFrame:
    """The customer dimension with history, from all exports and changes so far.

    ``exports`` has the load time of each row in ``_ingest_ts``.  A customer's first
    load gives one version, from the latest exported row, valid from the load time.
    Later loads add a change, as of its export time, for every row exported after
    that one.  Rows that are delivered again therefore change nothing.
    """
    loaded = exports.groupBy(key).agg(F.min("_ingest_ts").alias("_first_load"))
    rows = exports.join(loaded, exports[key].eqNullSafe(loaded[key])).drop(loaded[key])
    first = latest_export(rows.where(F.col("_ingest_ts") == F.col("_first_load")))
    dim = first.select(
        *CUSTOMER_DIM_COLUMNS[:6], F.lit(True).alias("is_current"), F.col("_first_load").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    known = first.select(F.col(key).alias("_key"), F.col("export_ts").alias("_known_ts"))
    later = (
        rows.where(F.col("_ingest_ts") > F.col("_first_load"))
        .join(known, F.col(key).eqNullSafe(F.col("_key")))
        .where(F.col("export_ts") > F.col("_known_ts"))
        # A row exported before the first load but delivered after it counts from its delivery.
        .withColumn("changed_at", F.when(F.col("export_ts") > F.col("_first_load"), F.col("export_ts")).otherwise(F.col("_ingest_ts")))
    )
    columns = [key, "name", "email", "country", "changed_at"]
    return scd2_apply(dim, later.select(*columns).unionByName(updates.select(*columns)), key)


def statement_history(statements: DataFrame, key: str = "customer_id") -> DataFrame:
    """Versions from rows that each state a customer's name, email and country at
    one time ``stated_at``.  ``statements`` has one row per key and time."""
    time = Window.partitionBy(key).orderBy("stated_at")
    opens = F.lag("stated_at").over(time).isNull() | ~F.lag("email").over(time).eqNullSafe(F.col("email")) | (
        ~F.lag("name").over(time).eqNullSafe(F.col("name"))
    )
    following = F.lead("stated_at").over(time)
    return (
        statements.withColumn("_opens", opens).where("_opens").withColumn("valid_to", following)
        .select(
            key, "name", "email", "country", F.col("stated_at").alias("valid_from"), "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def merged_statements(known: DataFrame | None, delivered: DataFrame, key: str = "customer_id") -> DataFrame:
    """``known`` statements extended by ``delivered`` raw rows (``stated_at`` and the
    customer's values).  Of rows with equal key and time the one with the smallest
    email, name and country stays, whatever order they come in."""
    fresh = normalize_customers(delivered.where(F.col(key).isNotNull())).select(key, "stated_at", "name", "email", "country")
    rows = fresh if known is None else known.unionByName(fresh)
    return latest_per_key(rows, [key, "stated_at"], _value_order())
