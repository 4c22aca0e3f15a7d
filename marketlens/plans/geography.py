"""Cities under one spelling each, and what shipping between states takes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.plans.analytics import build_zip_centroids
from marketlens.plans.staging import StagingModels
from marketlens.sources.tables import SourceTables

EARTH_RADIUS_KM = 6371.0


def plain_name(name: str) -> str:
    """A name without case, accents and needless white space."""
    letters = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in letters if not unicodedata.combining(c)).split())


@F.pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    """``plain_name`` of each name; NULL stays NULL."""
    return names.map(plain_name, na_action="ignore")


def build_standard_cities(buyers: DataFrame, sellers: DataFrame, zip_points: DataFrame) -> DataFrame:
    """For each spelling of a city among buyers and sellers, its rows there and the city's standard spelling.

    The standard is the spelling that most distinct location points have, or else most buyers and
    sellers; ties go to the smallest text. Only distinct spellings are compared, not rows.
    """
    def spellings(table: DataFrame, prefix: str, name: str) -> DataFrame:
        return table.groupBy(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("city")).agg(
            F.count(F.lit(1)).alias(name))

    counts = (spellings(buyers, "customer", "buyers").withColumn("sellers", F.lit(0).cast("long")).unionByName(
        spellings(sellers, "seller", "sellers").withColumn("buyers", F.lit(0).cast("long")))
        .groupBy("state", "city").agg(F.sum("buyers").alias("buyers"), F.sum("sellers").alias("sellers")))
    points = spellings(zip_points.distinct(), "geolocation", "votes").withColumn("source", F.lit(0))
    own = counts.select("state", "city", (F.col("buyers") + F.col("sellers")).alias("votes"), F.lit(1).alias("source"))
    standard = (points.unionByName(own).withColumn("name", plain_names("city")).groupBy("state", "name")
                .agg(F.min(F.struct("source", (-F.col("votes")).alias("votes"), "city")).alias("best")))
    named = counts.withColumn("name", plain_names("city")).alias("c")
    same = F.col("c.state").eqNullSafe(F.col("s.state")) & F.col("c.name").eqNullSafe(F.col("s.name"))
    return named.join(standard.alias("s"), same).select(
        "c.state", "c.city", "c.buyers", "c.sellers", F.col("s.best.city").alias("standard_city"))


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    half_lat, half_lng = F.radians(other_lat - lat) / 2, F.radians(other_lng - lng) / 2
    square = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lng), 2)
    # Rounding may take the square above 1 for opposite points.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(square > 1, 1.0).otherwise(square)))


def build_shipping_lanes(items: DataFrame, orders: DataFrame, sellers: DataFrame, buyers: DataFrame,
                         centroids: DataFrame) -> DataFrame:
    """Per seller and buyer state: order lines, mean distance, freight and delivery days, and late lines.

    Lines are first reduced to one row per order and seller, so that only these meet orders and places.
    """
    def placed(people: DataFrame, key: str, prefix: str) -> DataFrame:
        place = centroids.select(F.col("geolocation_zip_code_prefix").alias(f"{prefix}_zip_code_prefix"),
                                 F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng"))
        return people.join(place, f"{prefix}_zip_code_prefix", "left").select(
            key, f"{prefix}_state", f"{prefix}_lat", f"{prefix}_lng")

    per_seller = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("freight_value").alias("freight"), F.count("freight_value").alias("priced"))
    dated = orders.select("order_id", "customer_id", "delivery_days",
                          (F.to_date("delivered_at") > F.to_date("estimated_at")).alias("late"))
    pairs = (per_seller.join(dated, "order_id").join(placed(sellers, "seller_id", "seller"), "seller_id")
             .join(placed(buyers, "customer_id", "customer"), "customer_id"))
    km = distance_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")])

    def mean(value: Column) -> Column:
        weight = F.when(value.isNotNull(), F.col("n"))
        return F.sum(value * F.col("n")) / F.sum(weight)

    return pairs.withColumn("km", km).groupBy("seller_state", "customer_state").agg(
        F.sum("n").alias("lines"), mean(F.col("km")).alias("avg_distance_km"),
        (F.sum("freight").cast("double") / F.nullif(F.sum("priced"), F.lit(0))).alias("avg_freight"),
        mean(F.col("delivery_days")).alias("avg_delivery_days"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late_lines"))


def standardize_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a buyer's or seller's city, with its standard spelling."""
    src = SourceTables(spark, source_dir)
    return build_standard_cities(src["buyers"], src["sellers"], src["zip_points"])


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance, freight, delivery time and lateness between seller and buyer states."""
    src = SourceTables(spark, source_dir)
    m = StagingModels(src)
    return build_shipping_lanes(m.items, m.orders, src["sellers"], src["buyers"], build_zip_centroids(src["zip_points"]))
