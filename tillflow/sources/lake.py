"""Lake tables on a shared file system, published atomically.

A lake is a root folder holding one folder per layer (bronze, silver, gold)
and one folder per table.  Two kinds of table live there:

* **Batch tables** (bronze, facts, run logs and histories) keep rows in partitions
  by batch, run or day and are written with Spark's partition overwrite.
* **Published tables** (dimensions and marts) are rebuilt as a whole.  Each build is
  written to a fresh version folder; only after the write has committed does a
  small marker file under ``_published/`` name it.  Readers take the newest
  marker, so a reader never sees a half-written build and a stopped job leaves
  the previous version in place.  Markers are created under a temporary name
  and renamed, which is atomic on HDFS-like and local file systems.

File system calls go through Hadoop's ``FileSystem`` so any URI Spark can
write (hdfs://, s3a://, file:) works.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition columns whose type must not be guessed from folder names.
PARTITION_TYPES = {
    "_ingest_batch": T.StringType(),
    "load_batch": T.StringType(),
    "event_day": T.DateType(),
    "event_month": T.DateType(),
}

LAKE_ROOT_CONF = "spark.tillflow.lake.root"


def lake_for(spark: SparkSession, data_dir: str, scope: str | None = None) -> "Lake":
    """The lake that jobs over the raw folder ``data_dir`` write to.

    The root comes from ``spark.tillflow.lake.root`` when the session sets it,
    else from the session's warehouse folder; one sub-folder per library
    version and full path of the raw folder (and optional scope) keeps lakes
    built from different inputs, or by different releases, apart.  Restart state (run
    logs, stream checkpoints, saved models) therefore never outlives the
    code that wrote it.
    """
    from tillflow import __version__

    base = spark.conf.get(LAKE_ROOT_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tillflow"
    source = data_dir.rstrip("/")
    leaf = f"{os.path.basename(source) or 'lake'}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    root = f"{base.rstrip('/')}/v{__version__}/{leaf}"
    if scope:
        root = f"{root}/{scope}"
    return Lake(spark, root)


class Lake:
    """Tables under ``root/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----------------------------------------------------------------- paths
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def child(self, scope: str) -> "Lake":
        return Lake(self.spark, f"{self.root}/{scope}")

    def _jpath(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._jpath(path).getFileSystem(conf)

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._jpath(path)))

    def _list(self, path: str) -> list[tuple[str, bool]]:
        if not self._exists(path):
            return []
        statuses = self._fs(path).listStatus(self._jpath(path))
        return [(s.getPath().getName(), bool(s.isDirectory())) for s in statuses]

    def _write_text(self, path: str, text: str) -> None:
        fs = self._fs(path)
        parent = path.rsplit("/", 1)[0]
        tmp = self._jpath(f"{parent}/.tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, self._jpath(path)):
            raise OSError(f"could not publish marker {path}")

    def _read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._jpath(path))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # ------------------------------------------------------ published tables
    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Iterable[str] = (),
        batch: str | None = None,
        files: int | None = None,
    ) -> dict:
        """Write ``df`` as a new version of ``layer.name`` and switch to it.

        Returns the marker: relative path, row count (observed while writing,
        so no second pass) and batch tag.  ``files`` optionally repartitions to
        that many output files per partition value.
        """
        token = self._token()
        rel = f"v-{token}"
        obs = Observation(f"rows_{layer}_{name}_{token[-8:]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        parts = list(partition_by)
        if files is not None:
            observed = (
                observed.repartition(files, *parts) if parts else observed.repartition(files)
            )
        writer = observed.write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{self.table_dir(layer, name)}/{rel}")
        rows = int(obs.get["rows"])
        return self.point(layer, name, f"{layer}/{name}/{rel}", rows=rows, batch=batch, token=token)

    def point(
        self,
        layer: str,
        name: str,
        rel: str,
        rows: int | None = None,
        batch: str | None = None,
        token: str | None = None,
        extra: dict | None = None,
    ) -> dict:
        """Publish a marker naming ``rel`` (a folder relative to the lake root)."""
        token = token or self._token()
        marker = {"path": rel, "rows": rows, "batch": batch, "token": token}
        if extra:
            marker.update(extra)
        self._write_text(
            f"{self.table_dir(layer, name)}/_published/{token}.json", json.dumps(marker)
        )
        return marker

    def current(self, layer: str, name: str, before_batch: str | None = None) -> dict | None:
        """The newest marker of a published table, or None.  With
        ``before_batch``, the newest that other batches published before it."""
        folder = f"{self.table_dir(layer, name)}/_published"
        names = sorted(n for n, is_dir in self._list(folder) if n.endswith(".json"))
        if before_batch is None:
            return json.loads(self._read_text(f"{folder}/{names[-1]}")) if names else None
        found = None
        for marker in (json.loads(self._read_text(f"{folder}/{n}")) for n in names):
            if marker["batch"] == before_batch:
                break
            found = marker
        return found

    def current_path(self, layer: str, name: str) -> str | None:
        marker = self.current(layer, name)
        if marker is None:
            return None
        return f"{self.root}/{marker['path']}"

    @staticmethod
    def _token() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    # ---------------------------------------------------------- batch tables
    def batch_dir(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/data"

    def write_batch(
        self, df: DataFrame, layer: str, name: str, partition_by: Iterable[str], whole: bool = False
    ) -> int:
        """Replace the batch partitions present in ``df``; keep all others, or with
        ``whole`` none.

        Returns the number of rows written, observed during the write.
        """
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        (
            df.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole else "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.batch_dir(layer, name))
        )
        self._keep_schema(df, self.batch_dir(layer, name), partition_by)
        return int(obs.get["rows"])

    def _keep_schema(self, df: DataFrame, folder: str, partition_by: Iterable[str]) -> None:
        """Give a partitioned table without rows a file that states its columns."""
        parts = list(partition_by)
        if parts and not any(is_dir for _, is_dir in self._list(folder)):
            unknown = "/".join(f"{p}=__HIVE_DEFAULT_PARTITION__" for p in parts)
            df.limit(0).drop(*parts).write.parquet(f"{folder}/{unknown}")

    def replace_batch(
        self, df: DataFrame, layer: str, name: str, column: str, batch: str, partition_by: Iterable[str] = ()
    ) -> int:
        """Make ``df`` the whole partition ``column = batch`` of a batch table; returns
        its rows, observed during the write."""
        folder = f"{self.batch_dir(layer, name)}/{column}={batch}"
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:8]}")
        rows = df.drop(column).observe(obs, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(folder)
        self._keep_schema(df.drop(column), folder, partition_by)
        return int(obs.get["rows"])

    def has_batch(self, layer: str, name: str, column: str, batch: str) -> bool:
        return self._exists(f"{self.batch_dir(layer, name)}/{column}={batch}")

    # --------------------------------------------------------------- reading
    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None or self._exists(self.batch_dir(layer, name))

    def path(self, layer: str, name: str) -> str:
        published = self.current_path(layer, name)
        if published is not None:
            return published
        batch = self.batch_dir(layer, name)
        if self._exists(batch):
            return batch
        raise FileNotFoundError(f"no table {layer}.{name} under {self.root}")

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table; partition columns keep their declared types."""
        marker = self.current(layer, name)
        if marker is not None:
            return self.read_marker(layer, name, marker)
        return self._read_path(self.path(layer, name))

    def read_marker(self, layer: str, name: str, marker: dict) -> DataFrame:
        """Read the version a marker names (a marker may name one partition
        of a larger write, with ``base`` keeping its partition column)."""
        base = marker.get("base")
        paths = marker.get("paths") or [marker["path"]]
        return self._read_path(
            *[f"{self.root}/{p}" for p in paths], base=f"{self.root}/{base}" if base else None
        )

    def _read_path(self, *paths: str, base: str | None = None) -> DataFrame:
        reader = self.spark.read
        if base:
            reader = reader.option("basePath", base)
        df = reader.parquet(*paths)
        fixed = []
        changed = False
        for field in df.schema.fields:
            want = PARTITION_TYPES.get(field.name)
            if want is not None and field.dataType != want:
                fixed.append(T.StructField(field.name, want, True))
                changed = True
            else:
                fixed.append(field)
        if changed:
            reader = self.spark.read.schema(T.StructType(fixed))
            if base:
                reader = reader.option("basePath", base)
            df = reader.parquet(*paths)
        return df

    def tables(self, layer: str) -> list[str]:
        """Names of the tables of a layer, sorted."""
        return sorted(
            name
            for name, is_dir in self._list(f"{self.root}/{layer}")
            if is_dir and self.exists(layer, name)
        )

    def register_views(self, layers: Iterable[str] = ("bronze", "silver", "gold")) -> list[str]:
        """Make the published tables readable in SQL as ``<layer>_<table>``.

        The names belong to the session and show the versions current now;
        registering again, also for another lake, replaces them.
        """
        names = []
        for layer in layers:
            for name in self.tables(layer):
                self.read(layer, name).createOrReplaceTempView(f"{layer}_{name}")
                names.append(f"{layer}_{name}")
        return names
