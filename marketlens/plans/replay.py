"""Replay invariance: the marts must not change when landed messages are replayed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.marts import build_marts
from marketlens.plans.staging import StagingModels


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows as multisets."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def compare_marts(spark: SparkSession, original: Mapping[str, DataFrame],
                  replayed: Mapping[str, DataFrame]) -> DataFrame:
    """Build the five marts from two sets of source tables and compare them.

    One row per mart: model, rows_original, rows_replayed, equal.
    """
    before = build_marts(StagingModels(original))
    after = build_marts(StagingModels(replayed))
    rows = []
    for name in before:
        # Each mart is small and read by four actions: compute it once.
        a, b = before[name].persist(), after[name].persist()
        try:
            rows.append((name, a.count(), b.count(), same_rows(a, b)))
        finally:
            a.unpersist()
            b.unpersist()
    return spark.createDataFrame(
        rows, "model string, rows_original long, rows_replayed long, equal boolean")
