"""JSON encoding and decoding of event messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def is_one_json_value(value: Column | str) -> Column:
    """Whether text is one JSON value with nothing after it."""
    v = F.col(value) if isinstance(value, str) else value
    # A parser stops at the end of the first value, so the text must also be the one element of an
    # array; a text with a closing bracket of its own passes that test, but not the one with a second element.
    return ((F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1)
            & (F.json_array_length(F.concat(F.lit("["), v, F.lit(",0]"))) == 2))


def decode_json(value: Column | str, schema: StructType) -> Column:
    """Decode message text into a struct with a declared schema.

    Unknown fields are ignored and missing or null fields give NULL. Text
    that is not one JSON object (cut off, an array, a scalar, empty, in single
    quotes, or with anything after the object) yields NULL or a struct whose
    fields are all NULL, so a NULL key marks an undecodable message. A field
    of the wrong type is NULL while the others are kept.
    """
    v = F.col(value) if isinstance(value, str) else value
    decoded = F.from_json(v, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(is_one_json_value(v), decoded)


def encode_json(*cols: Column | str) -> Column:
    """Encode columns as one JSON object, writing NULL as an explicit null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
