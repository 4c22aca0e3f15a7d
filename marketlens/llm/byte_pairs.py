"""Byte-level pair encoding of texts, and decoding back to bytes.

Texts are cut before encoding without regular expressions. A table gives each code
point's class, and a finite automaton over these classes knows where pieces start. Its
state at every position comes from a parallel scan: the effect of one character is a
function from state to state, composing functions is associative, and all
compositions that can occur are numbered beforehand, so that the scan is a series of table
lookups over whole arrays. The pieces are then merged once each and remembered.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.tables import read_table, rows_of

# The vocabulary's split rule, for pieces given to the merging library.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Code points with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Characters cut at a time, and distinct pieces remembered (about 100 MB).
SCANNED_CHARACTERS = 1_000_000
REMEMBERED_PIECES = 400_000

# Classes. The first four come from the code point; the others also look ahead:
# apostrophes before s, t, m, d or before re, ve, ll; a space that joins the next piece;
# the last white space of a run that can't join; the gap between two texts.
LETTER, NUMBER, OTHER, SPACE, SHORT_ENDING, LONG_ENDING, JOINING, LAST_SPACE, GAP = range(9)
# States after a character: a piece has just ended; in a run of letters, numbers, other
# characters or spaces; after a joining space; one or two letters of an ending to come.
FREE, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, JOINED, ONE_LEFT, TWO_LEFT = range(8)


def _next_state(state: int, kind: int) -> int:
    if state == TWO_LEFT:
        return ONE_LEFT
    if state == ONE_LEFT or kind in (LAST_SPACE, GAP):
        return FREE
    if kind in (SHORT_ENDING, LONG_ENDING):
        if state in (IN_OTHER, JOINED):
            return IN_OTHER
        return ONE_LEFT if kind == SHORT_ENDING else TWO_LEFT
    return {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE: IN_SPACES,
            JOINING: JOINED}[kind]


def _continues(state: int, kind: int) -> bool:
    """Whether a character belongs to the piece before it."""
    return kind != GAP and (state in (JOINED, ONE_LEFT, TWO_LEFT) or (state, kind) in {
        (IN_LETTERS, LETTER), (IN_NUMBERS, NUMBER), (IN_SPACES, SPACE), (IN_OTHER, OTHER),
        (IN_OTHER, SHORT_ENDING), (IN_OTHER, LONG_ENDING)})


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Number every composition of transition functions.

    Returns each function's next states, the number of each pair's composition, where
    pieces start by state and class, and the number of functions. Function ``k`` below 9 is
    the effect of class ``k``.
    """
    functions = [tuple(_next_state(s, kind) for s in range(8)) for kind in range(9)]
    number = {f: k for k, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while it is read, until nothing new comes up
        for g in functions[:9]:
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
    pairs = [[number[tuple(g[s] for s in f)] for g in functions] for f in functions]
    starts = [[not _continues(s, kind) for kind in range(9)] for s in range(8)]
    return (np.array(functions, np.uint8), np.array(pairs, np.uint16).ravel(), np.array(starts),
            len(functions))


def scan(kinds: np.ndarray, width: int = 512) -> np.ndarray:
    """The composition of all transition functions up to each position, itself included.

    Positions are laid out in rows of ``width``. All rows advance together; the totals of the
    rows are scanned in the same way and put before each row.
    """
    _, pairs, _, n = _automaton()
    if len(kinds) <= width:
        out = kinds.astype(np.intp)
        for i in range(1, len(out)):
            out[i] = pairs[out[i - 1] * n + out[i]]
        return out
    rows = -(-len(kinds) // width)
    table = np.full(rows * width, GAP, np.intp)
    table[:len(kinds)] = kinds
    columns = np.ascontiguousarray(table.reshape(rows, width).T)
    for i in range(1, width):
        columns[i] = pairs[columns[i - 1] * n + columns[i]]
    before = scan(columns[-1])[:-1]
    columns[:, 1:] = pairs[before * n + columns[:, 1:]]
    return columns.T.ravel()[:len(kinds)]


@lru_cache(maxsize=1)
def _class_table() -> np.ndarray:
    major = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((major.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(sys.maxunicode + 1)), np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Positions where pieces start among code points; ``gaps`` are positions between texts."""
    kinds = _class_table()[points]
    kinds[gaps] = GAP
    after = np.r_[kinds[1:], GAP]
    space = (kinds == SPACE) & (after != SPACE) & (after != GAP)
    at = np.flatnonzero((points == ord("'")) & (after == LETTER))
    first, second = points[at + 1], points[at + 2]
    kinds[at[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    for x, y in ("re", "ve", "ll"):
        kinds[at[(first == ord(x)) & (second == ord(y))]] = LONG_ENDING
    kinds[space] = np.where(points[space] == ord(" "), JOINING, LAST_SPACE)
    functions, _, starts, _ = _automaton()
    states = functions[scan(kinds), FREE]
    return np.flatnonzero(starts[np.r_[FREE, states[:-1]], kinds])


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[dict[bytes, int], list[bytes], np.ndarray]:
    """Ranks of a rank file, the bytes of every id, and their lengths."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return ranks, tokens, np.array([len(t) for t in tokens], np.int32)


@lru_cache(maxsize=2)
def _encoder(path: str):
    """A function from texts to their token ids as 32-bit integers in bytes."""
    import tiktoken

    merge = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=_vocabulary(path)[0]).encode_ordinary
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        joined = "\n".join([*texts, ""])
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
        bounds = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = np.array(merge(piece), np.int32).tobytes()
        # The gap after a text starts a piece of its own, which belongs to no text.
        last = np.searchsorted(starts, ends).tolist()
        return [b"".join(map(known.__getitem__, pieces[a + 1:b]))
                for a, b in zip([-1, *last], last, strict=False)]

    return encode


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``offsets``, each token's id and first byte in the text.

    NULL and empty texts have no tokens. Strings of special tokens are ordinary text. All other
    columns stay, but earlier ones named ``ids`` or ``offsets`` are replaced.
    """
    docs = docs.drop("ids", "offsets")
    numbers = T.ArrayType(T.IntegerType())
    fields = [f for f in docs.schema.fields if f.name != "text"]
    schema = T.StructType([*fields, T.StructField("ids", numbers), T.StructField("offsets", numbers)])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, lengths = _encoder(rank_file), _vocabulary(rank_file)[2]
        for batch in batches:
            group, held, first = [], 0, 0
            for i, text in enumerate(batch.column("text")):
                group.append(text.as_py() or "")
                held += len(group[-1])
                if held > SCANNED_CHARACTERS or i == len(batch) - 1:  # small batches go back
                    ids = [np.frombuffer(x, np.int32) for x in encode(group)]
                    sizes = [lengths[x] for x in ids]
                    offsets = [np.cumsum(x, dtype=np.int32) - x for x in sizes]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    others = batch.select([f.name for f in fields]).slice(first, len(group))
                    yield pa.RecordBatch.from_arrays(
                        [*others.columns, *[pa.ListArray.from_arrays(ends, np.concatenate(x))
                                            for x in (ids, offsets)]], schema.names)
                    group, held, first = [], 0, i + 1

    return docs.mapInArrow(encoded, schema)


def decode_ids(ids, rank_file: str):
    """A column with the bytes that an array of token ids stands for; NULL for NULL."""
    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        tokens = _vocabulary(rank_file)[1]
        return pa.array([b"".join(map(tokens.__getitem__, x.tolist())) for x in rows_of(ids)],
                        pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return decoded(ids)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
