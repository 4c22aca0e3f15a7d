"""Loading the history CSV exports into typed raw tables.

Every file is read with an all-text schema of the table's columns and then
converted column by column to the declared types, so a bad value becomes
NULL instead of failing the file: timestamps must be ISO date and time,
integers may arrive as float text (``40.0`` gives 40), ``nan`` and empty
fields are NULL in numeric and category columns, and codes such as zip
prefixes stay text with their leading zeros. Free text is kept byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marketlens.functions import parse_event_time
from marketlens.sources.schemas import HISTORY_TABLES, RAW_TABLES
from marketlens.sources.tables import RAW_NAMES, Warehouse

# Tables whose text fields may hold line breaks. Their files are read line by line in
# many tasks, and the lines then put together to records.
MULTILINE_TABLES = frozenset({"order_reviews"})
# An unquoted empty field is NULL and a quoted empty field ("") is empty text:
# the parser reports the former as this mark, which is then read as NULL.
NULL_MARK = "\u0000"
# Text columns where the exporter writes a missing value as "nan".
NAN_TEXT_COLUMNS = frozenset({"product_category_name"})

# Raw table of each history export.
RAW_TABLE_OF = {name: RAW_NAMES[name] for name in HISTORY_TABLES}


def _text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _number(text: Column) -> Column:
    d = text.try_cast("double")
    return F.when(~F.isnan(d), d)


def coerce(text: Column, dtype, name: str) -> Column:
    """Convert one text column to its declared type; unreadable values become NULL."""
    if isinstance(dtype, StringType):
        if name in NAN_TEXT_COLUMNS:
            return F.when(text != "nan", text)
        return text
    if isinstance(dtype, TimestampNTZType):
        return parse_event_time(text)
    if isinstance(dtype, IntegerType):
        return _number(text).try_cast("int")
    if isinstance(dtype, DecimalType):
        return text.try_cast(dtype.simpleString())
    if isinstance(dtype, DoubleType):
        return _number(text)
    raise TypeError(f"no conversion for {dtype}")


def read_history_csv(spark: SparkSession, path: str, table: str,
                     multiline: bool | None = None) -> DataFrame:
    """Read one history export (CSV with a header row) as its typed raw table."""
    schema = RAW_TABLES[table]
    multi = table in MULTILINE_TABLES if multiline is None else multiline
    options = {"quote": '"', "escape": '"', "multiLine": multi, "mode": "PERMISSIVE", "nullValue": NULL_MARK,
               "emptyValue": ""}
    if multi:
        text = _parsed(multiline_records(spark, path), _text_schema(schema), options)
    else:
        text = (spark.read.schema(_text_schema(schema)).options(header=True, enforceSchema=False, **options)
                .csv(path))
    return text.select(*[coerce(F.col(f.name), f.dataType, f.name).alias(f.name)
                         for f in schema.fields])


def multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files whose quoted fields may hold line breaks: ``text``, and whether it is the ``header``.

    Every task takes a block of a file. A line continues a record if an odd number of quotes comes before it
    in the file, for which the blocks' own numbers are enough. Records that run on into another
    block are put together at the end.
    """
    block = ["file", "block"]
    # A single quote amid an unquoted field is text; in a quoted field it would be doubled.
    quotes = F.length(F.regexp_replace("value", r'[^"]|(?<=[^",])"(?=[^",])', ""))
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"), quotes.cast("long").alias("quotes")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(block).agg(F.sum("quotes").alias("quotes"))
              .select(*block, F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before")))
    in_block = Window.partitionBy(block).orderBy("line")
    before = (F.coalesce("before", F.raise_error(F.lit("the file was split anew while it was read")).cast("long"))
              + F.sum("quotes").over(in_block) - F.col("quotes"))
    numbered = (lines.join(blocks, block, "left").withColumn("starts", (before % 2 == 0).cast("int"))
                .withColumn("record", F.sum("starts").over(in_block)))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "value"))), lambda x: x["value"]), "\n")
    pieces = (numbered.groupBy(*block, "record").agg(whole.alias("text"), F.sum("quotes").alias("quotes")))
    # Number 0 goes on from an earlier block; with an odd number of quotes, a record goes on in a later one.
    runs_on = (F.col("record") == 0) | (F.col("quotes") % 2 == 1)
    in_file = Window.partitionBy("file").orderBy("block", "record")
    joined = (pieces.where(runs_on).withColumn("start", F.sum((F.col("record") > 0).cast("int")).over(in_file))
              .groupBy("file", "start")
              .agg(F.array_sort(F.collect_list(F.struct("block", "record", "text"))).alias("parts"))
              .select(F.array_join("parts.text", "\n").alias("text"),
                      ((F.col("parts")[0]["block"] == 0) & (F.col("parts")[0]["record"] == 1)).alias("header")))
    records = pieces.where(~runs_on).select("text", ((F.col("block") == 0) & (F.col("record") == 1)).alias("header"))
    return (records.unionByName(joined).withColumn("text", F.regexp_replace("text", r"\r\z", ""))
            .where("header OR text != ''"))


def _parsed(records: DataFrame, schema: StructType, options: dict) -> DataFrame:
    """The columns of CSV records; fails where a header doesn't name them."""
    names = ",".join(schema.fieldNames())
    header = F.lower(F.regexp_replace("text", '"', ""))
    wrong = F.raise_error(F.concat(F.lit(f"CSV header does not conform to the schema: expected {names}, found "), "text"))
    row = F.from_csv("text", ", ".join(f"{name} string" for name in schema.fieldNames()),
                     {key: str(value) for key, value in options.items()})
    return (records.where(F.when(~F.col("header"), True).when(header == names.lower(), False).otherwise(wrong.cast("boolean")))
            .select(row.alias("row")).select("row.*"))


def load_history_files(wh: Warehouse, csv_dir: str,
                       tables: Iterable[str] = HISTORY_TABLES,
                       concurrency: int = 4) -> DataFrame:
    """Load each ``<csv_dir>/<table>.csv`` into its raw table, replacing it whole.

    The files load as concurrent jobs. A file that fails keeps its table's
    previous contents and is reported with its error; the other files still
    load. Returns one row per dataset: dataset, rows (as read back from the
    new table), error.
    """
    spark = wh.spark
    folder = csv_dir.rstrip("/")

    def load(table: str) -> tuple[str, int, str | None]:
        try:
            loaded = wh.replace("raw", RAW_TABLE_OF[table],
                                read_history_csv(spark, f"{folder}/{table}.csv", table))
            return table, loaded.count(), None
        except Exception as exc:  # reported as data; the old table stays in place
            return table, 0, f"{type(exc).__name__}: {str(exc).splitlines()[0]}"

    names = list(tables)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database('raw')}` LOCATION '{wh.root}/raw'")
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        report = list(pool.map(load, names))
    return spark.createDataFrame(report, "dataset string, rows long, error string")
