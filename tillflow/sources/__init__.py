"""Reading raw exports, stamping lineage and publishing lake tables."""

from tillflow.sources.lake import Lake, lake_for
from tillflow.sources.lineage import stamp_lineage
from tillflow.sources.raw import RAW_TABLES, RawSource

__all__ = ["Lake", "lake_for", "stamp_lineage", "RAW_TABLES", "RawSource"]
