"""Declarative data rules evaluated as Spark aggregates.

A rule names a model, a column and a kind. Rules of one model that need
only counts (not-null, accepted values, conditional not-null) are fused into
one aggregate, so each model is scanned once for them; a uniqueness rule is a
grouped count of its own, combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED_STATUSES = ["delivered", "shipped", "processing", "invoiced", "approved", "created"]


@dataclass(frozen=True)
class Rule:
    """One declared rule: a model, a column and a kind (with values or a condition)."""

    model: str
    column: str
    kind: str  # unique | not_null | accepted_values | not_null_where
    values: tuple[str, ...] = ()
    where: str | None = field(default=None)  # SQL predicate for not_null_where

    def condition(self) -> Column | None:
        return F.expr(self.where) if self.where else None


def _rules(model: str, unique=(), not_null=(), accepted=None, not_null_where=()) -> list[Rule]:
    out = [Rule(model, c, "unique") for c in unique]
    out += [Rule(model, c, "not_null") for c in not_null]
    if accepted:
        out.append(Rule(model, accepted[0], "accepted_values", tuple(accepted[1])))
    out += [Rule(model, c, "not_null_where", where=w) for c, w in not_null_where]
    return out


# The 31 declared rules on staging models and marts.
DECLARED_RULES: list[Rule] = [
    *_rules("stg_orders", unique=["order_id"],
            not_null=["order_id", "customer_id", "order_status", "ordered_at"],
            accepted=("order_status", ACCEPTED_STATUSES),
            not_null_where=[("delivery_days", "delivered_at IS NOT NULL")]),
    *_rules("stg_payments", not_null=["order_id", "payment_value"]),
    *_rules("stg_order_items",
            not_null=["order_id", "product_id", "price", "freight_value", "total_price"]),
    *_rules("stg_customers", unique=["customer_id"], not_null=["customer_id"]),
    *_rules("stg_products", unique=["product_id"], not_null=["product_id", "category"]),
    *_rules("mart_revenue", unique=["month"], not_null=["month", "revenue"]),
    *_rules("mart_dau", unique=["day"], not_null=["day"]),
    *_rules("mart_cohorts", not_null=["cohort_month", "order_month", "months_since_first"]),
    *_rules("mart_funnel", unique=["stage"], not_null=["stage"]),
    *_rules("mart_top_products", unique=["category"], not_null=["category"]),
]


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in two or more rows, with their row count ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).cast("long").alias("n")).where(F.col("n") > 1))


def _count_expr(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return F.count_if(c.isNull())
    if rule.kind == "not_null_where":
        return F.count_if(rule.condition() & c.isNull())
    if rule.kind == "accepted_values":
        return F.count_distinct(F.when(~c.isin(list(rule.values)), c))
    raise ValueError(rule.kind)


def _one_row(rule: Rule, failures: Column | DataFrame) -> DataFrame:
    return failures.select(F.lit(rule.model).alias("model"),
                           F.lit(rule.column).alias("column_name"),
                           F.lit(rule.kind).alias("rule"),
                           F.col("failures").cast("long").alias("failures"))


def rule_failures(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: model, column_name, rule, failures."""
    parts: list[DataFrame] = []
    counted = [r for r in rules if r.kind != "unique"]
    for model in dict.fromkeys(r.model for r in counted):
        mine = [r for r in counted if r.model == model]
        agg = models[model].agg(*[_count_expr(r).alias(f"f{i}") for i, r in enumerate(mine)])
        stack = ", ".join(f"'{r.column}', '{r.kind}', f{i}" for i, r in enumerate(mine))
        parts.append(agg.selectExpr(
            f"'{model}' AS model",
            f"stack({len(mine)}, {stack}) AS (column_name, rule, failures)"))
    for r in (r for r in rules if r.kind == "unique"):
        counts = repeated_values(models[r.model], r.column).agg(
            F.count(F.lit(1)).alias("failures"))
        parts.append(_one_row(r, counts))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("model", "column_name", "rule", F.col("failures").cast("long"))


def unique_violations(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Every value breaking a uniqueness rule: model, column_name, value (as text), n."""
    parts = [repeated_values(models[r.model], r.column).select(
        F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"),
        F.col(r.column).cast("string").alias("value"), "n")
        for r in rules if r.kind == "unique"]
    return reduce(DataFrame.unionByName, parts)


def null_counts(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """NULL count of every not-null rule: model, column_name, failures."""
    return rule_failures(models, [r for r in rules if r.kind == "not_null"]).select(
        "model", "column_name", "failures")
