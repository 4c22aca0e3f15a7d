"""Reading source tables and storing layered warehouse tables.

Source tables are Parquet files ``<folder>/<name>.parquet`` read with their
declared schema. Warehouse tables live in three catalog namespaces
(``raw``, ``staging``, ``marts``); every replacement writes a complete new
version directory and only then repoints the catalog entry, so readers see
the old or the new contents, never a mix, and a failed write leaves the
previous contents in place.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketlens.functions.ids import compact_id, id_text, text_ids
from marketlens.sources.schemas import RAW_TABLES

def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet files under ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SourceTables:
    """The raw history and landing tables of one source folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def work_dir(spark: SparkSession) -> str:
    """The application's shared work folder, taken from ``spark.checkpoint.dir``.

    Tables, stream checkpoints and lineage cuts of every job go below it. On a
    cluster this must be a shared file system; set it with
    ``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir`` setting.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote session has no SparkContext
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set: name a shared folder for job output")
        # A single-machine session may keep its work in a private temporary folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any file system; only for folders that the caller wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_version() -> str:
    """A unique, time-ordered version name."""
    return f"v{time.time_ns() // 1_000_000:013d}-{uuid.uuid4().hex[:8]}"


# Session setting: bucket count for tables stored with ``bucket_by``. Unset or 0, tables aren't
# bucketed, and Spark sizes their files by the data.
BUCKETS_SETTING = "spark.marketlens.warehouse.buckets"
# Session setting: folder of a warehouse that outlives the application.
ROOT_SETTING = "spark.marketlens.warehouse.dir"
# Ids fill most of a table, and this codec halves them, which Spark's default can't.
COMPRESSION = {"compression": "zstd"}
# One row for each written part of a table. ``replaces`` lists the parts that it stands for from then on;
# NULL means all older ones, and an empty list none, which is how streams append.
VERSIONS = "layer string, name string, path string, version string, replaces array<string>"


def session_buckets(spark: SparkSession) -> int | None:
    """Bucket count set for the session's warehouse, or None when bucketing is off."""
    return int(spark.conf.get(BUCKETS_SETTING, "0")) or None


@dataclass(frozen=True)
class Part:
    """One written folder of a table, and the bucketed catalog table over it, if there is one."""

    path: str
    version: str
    bucketed: str | None = None


class _Contents:
    """What one warehouse folder holds now, shared by all ``Warehouse`` objects of an application on it."""

    def __init__(self) -> None:
        self.lock = RLock()
        self.opened = False  # whether the folder's own record was read
        self.parts: dict[tuple[str, str], list[Part]] = {}
        self.written: dict[tuple[str, str], list[str]] = {}  # folders made by this application

    def commit(self, layer: str, name: str, part: Part, replaces: list[str] | None) -> None:
        old = [] if replaces is None else [p for p in self.parts.get((layer, name), []) if p.path not in replaces]
        self.parts[layer, name] = [*old, part]
        self.written.setdefault((layer, name), []).append(part.path)


_contents: dict[tuple[str, str], _Contents] = {}


class Warehouse:
    """Layered tables under one root folder, addressed as ``layer.name``.

    A table is a list of parts, each a folder that never changes once it is written. Replacing a
    table, appending to it and merging its parts each write a new part and then change the list.

    Tables are also shown in the session catalog, in databases whose names begin with ``namespace``.
    Two warehouses with one namespace keep their own tables, but the catalog shows the one stored
    or opened last; with None, none are shown. With ``buckets`` set, tables stored with a
    ``bucket_by`` key are hash-bucketed on it, so joins and aggregations on
    that key between such tables read co-located buckets and need no shuffle.

    A ``durable`` warehouse also records its parts in its root folder, and a later application finds
    the tables there.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = "",
                 buckets: int | None = None, durable: bool = False):
        self.spark = spark
        self.durable = durable
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.buckets = buckets
        self.contents = _contents.setdefault((spark.sparkContext.applicationId, self.root), _Contents())

    @classmethod
    def for_session(cls, spark: SparkSession) -> Warehouse:
        """The warehouse in the folder set for it, or else in the session's shared work folder."""
        root = spark.conf.get(ROOT_SETTING, None)
        if root:
            return cls.stored(spark, root)
        return cls(spark, f"{work_dir(spark)}/warehouse", buckets=session_buckets(spark))

    @classmethod
    def stored(cls, spark: SparkSession, root: str, namespace: str | None = "") -> Warehouse:
        """A durable warehouse, with the tables that earlier applications left in ``root``."""
        wh = cls(spark, root, namespace, buckets=session_buckets(spark), durable=True)
        with wh.contents.lock:
            log = read_if_present(spark, f"{wh.root}/versions", VERSIONS)
            whole = log.filter("replaces IS NULL").groupBy("layer", "name").agg(F.max("version").alias("since"))
            gone = log.select(F.explode("replaces").alias("path"))
            # As many rows as there are parts in use, however many were replaced.
            live = (log.join(whole, ["layer", "name"], "left").filter("since IS NULL OR version >= since")
                    .join(gone, "path", "left_anti").orderBy("version").collect())
            bucketed = {p.path: p for parts in wh.contents.parts.values() for p in parts}
            wh.contents.parts = {}
            for row in live:
                wh.contents.parts.setdefault((row.layer, row.name), []).append(
                    bucketed.get(row.path, Part(row.path, row.version)))
            wh.contents.opened = True
            for layer, name in wh.contents.parts:
                wh._show(layer, name)
        return wh

    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}" if self.namespace else layer

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def exists(self, layer: str, name: str) -> bool:
        return (layer, name) in self.contents.parts

    def names(self, layer: str) -> list[str]:
        """The tables of a layer."""
        return sorted(name for at, name in self.contents.parts if at == layer)

    def parts(self, layer: str, name: str) -> list[Part]:
        """The parts that make up a table now."""
        return list(self.contents.parts[layer, name])

    def table(self, layer: str, name: str) -> DataFrame:
        """A table as it is now; what is stored later doesn't change the result."""
        return self.read(self.parts(layer, name))

    def read(self, parts: Sequence[Part]) -> DataFrame:
        """The rows of some parts of one table."""
        if len(parts) == 1 and parts[0].bucketed:
            return self.spark.table(parts[0].bucketed)
        return self.spark.read.parquet(*[p.path for p in parts])

    def replace(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        sort_within: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Store ``df`` as the new contents of ``layer.name`` and return it read back.

        With ``partition_by`` the table is split into one folder per value;
        rows are range-partitioned on the partition column and sort keys, so a
        large partition value is spread over many tasks instead of one. With
        ``bucket_by`` and a bucket count on the warehouse, rows are hash-bucketed
        on that key instead (one file per bucket and partition value).
        """
        part = self._write_version(layer, name, df, partition_by=partition_by,
                                   sort_within=sort_within, bucket_by=bucket_by)
        self._publish(layer, {name: (part, None)})
        return self.table(layer, name)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Add rows to a table, which need not exist yet."""
        self._publish(layer, {name: (self._write_version(layer, name, df), [])})

    def rewrite(self, layer: str, name: str, parts: Sequence[Part], df: DataFrame) -> None:
        """Let ``df`` stand for some parts of a table; rows appended meanwhile stay as well."""
        written = self._write_version(layer, name, df)
        # As old as what it stands for, so that a table replaced meanwhile stays replaced.
        part = Part(written.path, max(p.version for p in parts))
        with self.contents.lock:
            if {p.path for p in parts} <= {p.path for p in self.parts(layer, name)}:
                self._publish(layer, {name: (part, [p.path for p in parts])})

    def ensure_layer(self, layer: str) -> None:
        """Create a layer's database in the catalog if it's absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                       f"LOCATION '{self.root}/{layer}'")

    def _write_version(self, layer: str, name: str, df: DataFrame, *,
                       partition_by: str | None = None, sort_within: Sequence[str] = (),
                       bucket_by: str | None = None) -> Part:
        """Write a complete new part, which no reader sees yet."""
        version = new_version()
        path = f"{self.root}/{layer}/{name}/{version}"
        if bucket_by and self.buckets:
            return Part(path, version, self._write_bucketed(layer, name, version, path, df, bucket_by,
                                                            partition_by, sort_within))
        if partition_by:
            keys: list[str | Column] = [partition_by, *sort_within]
            # Rebalancing keeps a partition value in one task where it fits the advisory
            # size and splits it where it doesn't, so more data gives more tasks.
            ids = text_ids(df)  # short while they are shuffled
            (df.withColumns({c: compact_id(c) for c in ids}).hint("rebalance", F.col(partition_by))
             .withColumns({c: id_text(c) for c in ids}).sortWithinPartitions(*keys)
             .write.mode("errorifexists").options(**COMPRESSION).partitionBy(partition_by).parquet(path))
            try:
                self.spark.read.parquet(path)
            except AnalysisException:
                # No rows, so no partition folder: one empty file keeps the schema.
                (self.spark.createDataFrame([], df.schema).coalesce(1)
                 .write.mode("append").parquet(path))
        else:
            out = df.sortWithinPartitions(*sort_within) if sort_within else df
            out.write.mode("errorifexists").options(**COMPRESSION).parquet(path)
        return Part(path, version)

    def _publish(self, layer: str, written: dict[str, tuple[Part, list[str] | None]]) -> None:
        """Make written parts belong to their tables, on disk in one step."""
        with self.contents.lock:
            if self.durable:
                rows = [(layer, name, part.path, part.version, replaces)
                        for name, (part, replaces) in written.items()]
                (self.spark.createDataFrame(rows, VERSIONS).coalesce(1)
                 .write.mode("append").parquet(f"{self.root}/versions"))
            for name, (part, replaces) in written.items():
                self.contents.commit(layer, name, part, replaces)
                self._show(layer, name)

    def _show(self, layer: str, name: str) -> None:
        """Point the catalog's ``layer.name`` at the table's parts (one catalog change)."""
        if self.namespace is None:
            return
        parts = self.parts(layer, name)
        paths = ",".join(p.path for p in parts)
        source = parts[0].bucketed if len(parts) == 1 and parts[0].bucketed else (
            f"parquet.`{paths}`" if len(parts) == 1 else f"parquet.`{{{paths}}}`")
        self.ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS SELECT * FROM {source}")

    def _write_bucketed(self, layer: str, name: str, version: str, path: str, df: DataFrame,
                        bucket_by: str, partition_by: str | None,
                        sort_within: Sequence[str]) -> str:
        """Write a bucketed version as a catalog table of its own; return its name."""
        self.ensure_layer(layer)
        stored = f"`{self.database(layer)}`.`{name}__{version.replace('-', '_')}`"
        sort = [bucket_by, *[c for c in sort_within if c != bucket_by]]
        writer = (df.repartition(self.buckets, bucket_by).write.mode("errorifexists")
                  .format("parquet").options(path=path, **COMPRESSION))
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.bucketBy(self.buckets, bucket_by).sortBy(*sort).saveAsTable(stored)
        return stored

    def replace_all(self, layer: str, tables: dict[str, tuple[DataFrame, dict]],
                    concurrency: int = 4) -> dict[str, DataFrame]:
        """Replace several tables together: all new versions first, then all switches.

        ``tables`` maps a name to (DataFrame, keyword arguments of ``replace``).
        The writes are submitted as concurrent jobs, which keeps the executors
        busy while one job waits on its slowest task. Tables are repointed only
        after every write has succeeded, so a failed write leaves the whole
        set on its previous versions rather than a mix. Returns the tables as
        read back, in the given order.
        """
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            futures = {name: pool.submit(self._write_version, layer, name, df, **kwargs)
                       for name, (df, kwargs) in tables.items()}
            written = {name: (future.result(), None) for name, future in futures.items()}
        self._publish(layer, written)
        return {name: self.table(layer, name) for name in tables}

    def location(self, layer: str, name: str) -> str:
        """Folder of the latest part of a table."""
        return self.parts(layer, name)[-1].path

    def remove_replaced(self, layer: str, name: str) -> None:
        """Delete the folders of a table that this application wrote and that no longer belong to it.

        Folders left by other applications stay: only their writer knows that nobody needs them.
        """
        with self.contents.lock:
            live = {p.path for p in self.contents.parts[layer, name]}
            old = [path for path in self.contents.written.get((layer, name), []) if path not in live]
            self.contents.written[layer, name] = [p for p in self.contents.written.get((layer, name), []) if p in live]
        for path in old:
            remove_folder(self.spark, path)

    def stored_files(self, layer: str, name: str) -> dict[str, list[int]]:
        """The sizes of all data files that storage holds for a table, by version folder, replaced ones included."""
        top = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{name}")
        listing = top.getFileSystem(self.spark._jsc.hadoopConfiguration()).listFiles(top, True)
        found: dict[str, list[int]] = {}
        while listing.hasNext():
            file = listing.next()
            inside = file.getPath().toString().split(f"/{layer}/{name}/", 1)[1].split("/")
            if not any(x.startswith(("_", ".")) for x in inside):
                found.setdefault(inside[0], []).append(file.getLen())
        return found


# Raw-layer table of each source table: the eight history tables and the
# three landing tables, under their warehouse names.
RAW_NAMES = {
    "order_history": "orders", "payment_history": "payments", "order_reviews": "order_reviews",
    "buyers": "customers", "zip_points": "geolocations", "order_lines": "order_items",
    "products": "products", "sellers": "sellers", "order_landing": "orders_stream",
    "line_landing": "order_items_stream", "payment_landing": "payments_stream",
}


def bootstrap_layers(wh: Warehouse) -> list[str]:
    """Create the layers, and the raw tables that do not exist yet, typed and empty.

    Models can then be built before the first load or the first event; an
    existing table is left as it is. Returns the tables created.
    """
    created = []
    for layer in ("raw", "staging", "marts"):
        wh.ensure_layer(layer)
    for source, raw in RAW_NAMES.items():
        if not wh.exists("raw", raw):
            wh.replace("raw", raw, wh.spark.createDataFrame([], RAW_TABLES[source]))
            created.append(raw)
    return created


class RawLayer:
    """The warehouse's raw layer addressed by source table names, for building models.

    It shows one state of the layer: rows that land later don't appear.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        with wh.contents.lock:
            self.parts = {name: wh.parts("raw", name) for name in wh.names("raw")}

    def __getitem__(self, name: str) -> DataFrame:
        return self.wh.read(self.parts[RAW_NAMES[name]]).select(*RAW_TABLES[name].fieldNames())
