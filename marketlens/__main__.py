"""Command line: run a warehouse job with spark-submit or python -m marketlens.

    python -m marketlens refresh SOURCE_DIR        rebuild models, print rule failures
    python -m marketlens load-history CSV_DIR      load the eight CSV exports into raw tables
    python -m marketlens refresh-raw               rebuild models from the raw layer
    python -m marketlens ingest SOURCE_DIR         land the three topics of a message log
    python -m marketlens ingest --bootstrap-servers HOST:PORT
                                                   land the three topics from a broker,
                                                   every 30 seconds, until stopped

Tables, landed messages and checkpoints are kept in the folder that the setting
``spark.marketlens.warehouse.dir`` names, or else below Spark's warehouse folder, and later
commands go on from there: ``refresh-raw`` sees what was loaded and what was ingested.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketlens.plans.warehouse import refresh
from marketlens.sources.csv import load_history_files
from marketlens.sources.tables import ROOT_SETTING, RawLayer, SourceTables, Warehouse, bootstrap_layers
from marketlens.sources.topics import kafka_message_stream
from marketlens.streaming.landing import (
    ALL_TOPICS,
    LandingStore,
    StreamedTables,
    batch_log,
    ingest,
    run_landings,
)


def main(argv: list[str] | None = None) -> None:
    """Run one command (see the module docstring)."""
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("refresh").add_argument("source_dir")
    sub.add_parser("load-history").add_argument("csv_dir")
    sub.add_parser("refresh-raw")
    ingest_cmd = sub.add_parser("ingest")
    ingest_cmd.add_argument("source_dir", nargs="?", help="folder of the message log")
    ingest_cmd.add_argument("--bootstrap-servers", default=None)
    args = parser.parse_args(argv)
    if args.command == "ingest" and not (args.source_dir or args.bootstrap_servers):
        parser.error("ingest needs the folder of a message log or a broker")

    spark = SparkSession.builder.appName(f"marketlens {args.command}").getOrCreate()
    default = f"{spark.conf.get('spark.sql.warehouse.dir')}/marketlens"
    wh = Warehouse.stored(spark, spark.conf.get(ROOT_SETTING, default))
    store = LandingStore.of(wh)
    if args.command == "refresh":
        refresh(wh, StreamedTables(SourceTables(spark, args.source_dir), store)).show(31, truncate=False)
    elif args.command == "load-history":
        bootstrap_layers(wh)
        load_history_files(wh, args.csv_dir).show(truncate=False)
    elif args.command == "refresh-raw":
        bootstrap_layers(wh)
        refresh(wh, RawLayer(wh)).show(31, truncate=False)
    elif args.command == "ingest" and args.bootstrap_servers:
        streams = {t: kafka_message_stream(spark, args.bootstrap_servers, [t]) for t in ALL_TOPICS}
        run_landings(spark, streams, store)
    elif args.command == "ingest":
        ingest(spark, args.source_dir, ALL_TOPICS, "cli", store=store)
        batch_log(spark, store, ALL_TOPICS).orderBy("topic", "batch_id").show(truncate=False)


if __name__ == "__main__":
    main()
