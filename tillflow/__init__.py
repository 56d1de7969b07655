"""tillflow: a retail lakehouse on Spark.

Raw customer, product, order-line, payment and clickstream exports go through
lineage-stamped ingest (bronze), cleaning, deduplication, quarantine and
dimension history (silver) to sales and customer marts (gold), and on to churn
modelling, feature attribution and drift monitoring.  Every step is a Spark
DataFrame transformation; nothing runs on import and every function takes the
caller's SparkSession or DataFrames.
"""

__version__ = "0.2.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming", "__version__"]
