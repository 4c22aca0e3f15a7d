"""Reports read off the marts: funnel, retention matrix head, leading categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.marts import build_mart_cohorts, build_mart_funnel, build_mart_top_products
from marketlens.plans.staging import StagingModels
from marketlens.sources.tables import SourceTables


def build_funnel_report(funnel: DataFrame) -> DataFrame:
    """The funnel's four rows in stage order."""
    return funnel.orderBy("stage_order").select("stage", "users", "conversion_pct")


def build_retention_report(cohorts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` cells of the retention matrix: earliest cohorts and offsets first."""
    return (cohorts.orderBy("cohort_month", "months_since_first").limit(n)
            .select("cohort_month", "months_since_first", "users"))


def build_category_report(top: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories by item revenue, in rank order."""
    return (top.where(F.col("rank") <= n).orderBy("rank")
            .select("category", "revenue", "revenue_share_pct"))


def funnel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order funnel in stage order with counts and conversion percentages."""
    orders = StagingModels(SourceTables(spark, source_dir)).orders
    return build_funnel_report(build_mart_funnel(orders))


def retention_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """First 20 cells of the retention matrix in long form."""
    orders = StagingModels(SourceTables(spark, source_dir)).orders
    return build_retention_report(build_mart_cohorts(orders))


def category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten leading categories by item revenue with their share."""
    m = StagingModels(SourceTables(spark, source_dir))
    return build_category_report(build_mart_top_products(m.items, m.products))
