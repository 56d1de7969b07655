"""Lineage columns added at ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp_lineage(df: DataFrame, batch: str, ingest_ts: dt.datetime | None = None) -> DataFrame:
    """Add ``_ingest_ts``, ``_source_file`` and ``_ingest_batch``.

    ``_ingest_ts`` is one literal for the whole load (the caller's time, or the
    query clock when none is given) so a load is reproducible.  ``_source_file``
    is the path of the file each row was read from, taken from the hidden
    ``_metadata`` column of the file source.
    """
    ts = F.lit(ingest_ts).cast("timestamp") if ingest_ts is not None else F.current_timestamp()
    return df.withColumns(
        {
            "_ingest_ts": ts,
            "_source_file": F.col("_metadata.file_path"),
            "_ingest_batch": F.lit(batch),
        }
    )
