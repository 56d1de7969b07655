"""Where lakes lie, and what churn jobs read from them."""

from pyspark.sql import functions as F

from tillflow.plans import churn
from tillflow.sources.lake import lake_for


def test_folders_of_one_name_have_lakes_of_their_own(spark):
    assert lake_for(spark, "/a/raw").root != lake_for(spark, "/b/raw").root == lake_for(spark, "/b/raw/").root


def test_driver_is_the_strongest_attribution(spark, sf0001):
    found = churn.customer_drivers(spark, sf0001)
    job = churn.ChurnJob(spark, sf0001)
    attributions = churn.attributions(job.rows(), job.trees(), churn.C.FEATURES)
    strongest = attributions.groupBy("customer_id").agg(F.max(F.abs("attribution")).alias("most"))
    both = found.join(strongest, "customer_id")
    assert both.count() == found.count() > 0
    assert both.where(F.abs(F.abs("top_driver_log_odds") - F.col("most")) > 1e-9).count() == 0
