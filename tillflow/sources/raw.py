"""Raw source exports: one Parquet dataset per source table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# The seven raw exports the ingest job receives, in load order.
RAW_TABLES = (
    "customers",
    "customer_updates",
    "products",
    "purchases",
    "payments",
    "clickstream",
    "fx_rates",
)


class RawSource:
    """A folder holding ``<name>.parquet`` datasets, one per raw table.

    Schemas come from the Parquet footers; nothing is cleaned or cast, so bad
    rows reach bronze exactly as exported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """Path a file stream can watch for this table.

        A landing folder is watched as is; a single exported file is matched
        by a glob naming exactly that file (stream sources need a folder or a
        pattern).
        """
        path = self.path(name)
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if fs.exists(p) and fs.getFileStatus(p).isDirectory():
            return path
        return f"{path[:-1]}[{path[-1]}]"

    def signature(self) -> str:
        """A short digest that changes when a raw file is added, removed or
        rewritten (by path, length and modification time)."""
        conf = self.spark._jsc.hadoopConfiguration()
        files = []
        for name in RAW_TABLES:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            found = path.getFileSystem(conf).listFiles(path, True)
            while found.hasNext():
                file = found.next()
                files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:16]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
