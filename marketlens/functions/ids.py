"""Identifiers as short keys for grouping, joining, counting and shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact_id(name: str) -> Column:
    """A binary key that is equal exactly where the text of column ``name`` is, NULL for NULL.

    Lower-case hexadecimal digits, as in the shop's ids, take half their bytes. Any other text
    keeps its own; the last byte tells the two apart.
    """
    text = F.col(name)
    digits = F.unhex(text)
    return (F.when(F.lower(F.hex(digits)) == text, F.concat(digits, F.lit(b"\x00")))
            .otherwise(F.concat(text.cast("binary"), F.lit(b"\x01"))))


def id_text(name: str) -> Column:
    """The text that ``compact_id`` made the key in column ``name`` from."""
    key = F.col(name)
    content = F.substring(key, F.lit(1), F.length(key) - 1)
    return F.when(F.substring(key, -1, 1) == F.lit(b"\x00"), F.lower(F.hex(content))).otherwise(content.cast("string"))


def text_ids(df: DataFrame) -> list[str]:
    """The columns of ``df`` that hold ids as text, by their names."""
    return [name for name, kind in df.dtypes if kind == "string" and name.endswith("_id")]
