"""Helpers shared by the training-data operators: words, table access, lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import remove_folder, work_dir

# Words are runs of anything but the space and the ASCII controls from tab to return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def apart(*needed: str) -> Callable:
    """Show an operator only the columns of its table that it needs, and pass all others by.

    These may then have any name, also one that the operator uses itself. A column that the
    operator adds replaces one of its name.
    """
    def decorate(operator: Callable) -> Callable:
        @wraps(operator)
        def run(table: DataFrame, *args, **kwargs) -> DataFrame:
            others = [c for c in table.columns if c not in needed]
            if not others:
                return operator(table, *args, **kwargs)
            seen = table.select(*needed, F.struct(*[F.col(f"`{c}`") for c in others]).alias("passed_by"))
            result = operator(seen, *args, **kwargs)
            added = [c for c in result.columns if c not in (*needed, "passed_by")]
            return result.select(*[c if c in needed else F.col(f"passed_by.`{c}`") for c in table.columns
                                   if c not in added], *added)

        return run

    return decorate


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage at files that every executor can read, so that losing
    an executor never repeats the work behind them. The files stay until the
    work folder is cleared, since lazily evaluated results may still read them.
    """
    return _written(df, _new_folder(df.sparkSession))


@contextmanager
def interim() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """``stored`` for results that are read within this block only: its end removes their files.

    Whatever outlives the block has to be stored by then, not just planned. A remote session
    can't remove files, so there they stay like others.
    """
    made = []

    def keep(df: DataFrame) -> DataFrame:
        made.append((df.sparkSession, _new_folder(df.sparkSession)))
        return _written(df, made[-1][1])

    try:
        yield keep
    finally:
        for spark, path in made:
            if getattr(spark, "_jvm", None) is not None:
                remove_folder(spark, path)


def _new_folder(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/llm/{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITESPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WORD_GAP))


def rows_of(lists: pa.ListArray) -> list[np.ndarray]:
    """An Arrow column of number arrays as one NumPy array for each row; empty for NULL."""
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
