"""Tables whose Parquet files other tools read by a path with a wildcard.

``<folder>/live/*.parquet`` always names the files of the latest publication and no
others: a new one is written elsewhere and takes the place of ``live`` by a rename.
Earlier publications stay under ``<folder>/_earlier``, too deep for the wildcard.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def live_files(folder: str) -> str:
    """The wildcard path of a table's current files."""
    return f"{folder.rstrip('/')}/live/*.parquet"


def publish_files(folder: str, parts: Sequence[DataFrame]) -> str:
    """Publish ``parts``, whose columns may differ, as the table's files; returns the
    path to read them by.

    Between the two renames the wildcard finds no file for a moment, never a mixture.
    A job stopped there leaves the new files under ``_next``; publish again.
    """
    spark, token, folder = parts[0].sparkSession, uuid.uuid4().hex, folder.rstrip("/")
    for part in parts:
        part.write.mode("append").parquet(f"{folder}/_next/{token}")
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    live = path(f"{folder}/live")
    if system.exists(live):
        system.mkdirs(path(f"{folder}/_earlier"))
        system.rename(live, path(f"{folder}/_earlier/{token}"))
    if not system.rename(path(f"{folder}/_next/{token}"), live):
        raise OSError(f"could not publish {folder}")
    return live_files(folder)


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """All files that match ``pattern``, with the columns that any of them has."""
    return spark.read.option("mergeSchema", "true").parquet(pattern)


def ensure_columns(df: DataFrame, defaults: dict[str, tuple[str, object]]) -> DataFrame:
    """``df`` with every column of ``defaults`` in the given type, where an absent
    column or a NULL reads as the default.  Other columns stay."""
    filled = {
        name: F.coalesce(F.col(name).cast(kind) if name in df.columns else F.lit(None).cast(kind), F.lit(value).cast(kind))
        for name, (kind, value) in defaults.items()
    }
    return df.withColumns(filled)
