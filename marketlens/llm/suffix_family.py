"""Removal of every long passage that occurs more than once, by a family of suffix arrays.

Documents come in batches. Each batch gets a suffix array of its own, which is scanned against
the arrays of earlier batches in one merge; arrays of equal size are then merged, so that there are
never more of them than the logarithm of the number of batches, and each suffix is rewritten as rarely.

The arrays are sparse. A passage of ``window`` bytes starts at every byte, but neighbouring ones are
led by the same suffix: the one whose first ``CORE`` bytes have the smallest fingerprint in the
passage. That choice depends on nothing but the passage, so equal passages are led by equal
suffixes, and only leading suffixes enter an array, in the order of their fingerprints.

A suffix that occurs once leads no repeat. Behind the others, exact work begins: passages in a row
are compared by what they cover together. If that occurs twice, all of them repeat; if even their common
part occurs once, none does; else they are taken in shorter rows, down to single passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import apart, interim, read_table, rows_of, stored
from marketlens.llm.word_arrays import MULTIPLIER, mixed
from marketlens.llm.worker_memory import lean

WINDOW_BYTES = 200
CORE = 64
BATCHES = 4
# Bytes that a task works on at a time; longer texts are cut, with an overlap.
CHUNK_BYTES = 1_500_000
# Passages in a row that are compared together, after those led by one suffix.
ROWS = (8, 1)
# Passages in a row: their common part, what they cover, how often that occurred (2: or more often),
# whose they are, the first one's place, their number, and how far behind it the leading suffix starts.
PASSAGES = ("core long, cover long, n int, doc long, twin long, first long, windows int, lead int")
PLACE = ["doc", "twin", "first", "windows"]


def fingerprints(data: bytes, length: int = CORE) -> np.ndarray:
    """A fingerprint of the ``length`` bytes (a power of two, 8 at least) from each byte on, by doubling."""
    names, known = mixed(np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)).copy()), 8
    while known < length:
        names = mixed(names[:-known] * np.uint64(MULTIPLIER) + names[known:])
        known *= 2
    return names


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each part of ``data``."""
    parts = [blake2b(data[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist())]
    return np.frombuffer(b"".join(parts), np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Texts of about ``CHUNK_BYTES`` at a time, with ``doc``, ``twin`` and each one's place in its text."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc, twin, text in zip(batch["doc"], batch["twin"], batch["text"], strict=True):
            whole = text.as_py().encode()
            for a in range(0, len(whole) - window + 1, CHUNK_BYTES):
                ids.append((doc.as_py(), twin.as_py(), a))
                texts.append(whole[a:a + CHUNK_BYTES + window - 1])
                held += len(texts[-1])
                if held > CHUNK_BYTES:
                    yield np.array(ids, np.int64).T, texts
                    ids, texts, held = [], [], 0
    if ids:
        yield np.array(ids, np.int64).T, texts


def leading_suffixes(docs: DataFrame, window: int) -> DataFrame:
    """The passages of all texts, in rows led by one suffix each (see ``PASSAGES``).

    Rows that a task finds several times are sent on once; the others have NULL as ``core``, since
    it is already known that they repeat.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean():
            for (doc, twin, offset), texts in _chunks(batches, window):
                data, sizes = b"".join(texts), np.array([len(x) for x in texts])
                names = fingerprints(data)
                # The upper half decides; among equals, the first one.
                places = np.arange(len(names), dtype=np.uint64)
                leader = lowest((names >> np.uint64(32) << np.uint64(32)) | places, window - CORE + 1)
                leader = (leader & np.uint64(2**32 - 1)).astype(np.int64)
                text = np.repeat(np.arange(len(texts)), sizes)
                begin = np.cumsum(sizes) - sizes
                start = np.flatnonzero(np.arange(len(leader)) + window <= (begin + sizes)[text[:len(leader)]])
                leader, text = leader[start], text[start]
                new = np.flatnonzero(np.r_[True, (np.diff(leader) != 0) | (np.diff(text) != 0)])
                windows = np.diff(np.r_[new, len(start)])
                start, leader, text = start[new], leader[new], text[new]
                core, cover = names[leader].view(np.int64), digests(data, start, start + windows + window - 1)
                order = np.lexsort((cover, core))
                first = np.r_[True, (np.diff(core[order]) != 0) | (np.diff(cover[order]) != 0)]
                times = np.diff(np.r_[np.flatnonzero(first), len(order)])
                sent, n = np.zeros(len(order), bool), np.zeros(len(order), np.int32)
                sent[order[first]], n[order] = True, np.repeat(np.minimum(times, 2), times)
                columns = {"cover": cover, "n": n, "doc": doc[text], "twin": twin[text],
                           "first": start - begin[text] + offset[text], "windows": windows.astype(np.int32),
                           "lead": (leader - start).astype(np.int32)}
                yield pa.RecordBatch.from_pydict({"core": pa.array(core, mask=~sent), **columns})
                # What is sent on for several stands for itself as well.
                both = sent & (n == 2)
                if both.any():
                    yield pa.RecordBatch.from_pydict({"core": pa.nulls(int(both.sum()), pa.int64()),
                                                      **{k: v[both] for k, v in columns.items()}})

    return docs.mapInArrow(find, PASSAGES)


class SuffixArrays:
    """Sorted arrays of the suffixes seen so far, each over a power of two of batches; ``keep`` stores them."""

    def __init__(self, keep: Callable[[DataFrame], DataFrame] = stored) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.keep = keep

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch; return the suffixes (``core``) that it has twice or shares with earlier ones."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            merged = a.unionByName(b).distinct().sortWithinPartitions("core")
            self.levels.append((2 * size, self.keep(merged)))
        counts = self.keep(suffixes.filter("core is not null").groupBy("core")
                           .agg((F.sum("n") > 1).alias("again")).sortWithinPartitions("core"))
        array = counts.select("core")
        found = [counts.filter("again").select("core"), *(array.join(old, "core") for _, old in self.levels)]
        self.levels.append((1, array))
        return self.keep(reduce(DataFrame.unionByName, found).distinct())


def compare(rows: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split passages in a row into those that all repeat, and those that have to be compared in shorter rows.

    The former are stored for good, the latter planned over what ``keep`` stores.
    """
    covers = keep(rows.groupBy("core", "cover").agg(
        F.least(F.sum("n"), F.lit(2)).cast("int").alias("n"),
        F.min(F.struct(*PLACE, "lead")).alias("one")))
    again = rows.filter("n = 1").join(covers.filter("n = 2").select("core", "cover"), ["core", "cover"])
    # Only a common part that different covers share can hide further repeats.
    several = covers.groupBy("core").agg(F.min("cover").alias("low"), F.max("cover").alias("high"))
    shared = covers.join(several.filter("low < high").select("core"), "core")
    return stored(again.select(*PLACE)), shared.select("core", "n", "one.*")


def _shorter_rows(spans: DataFrame, window: int, count: int) -> DataFrame:
    """Cut passages in a row, given with their ``bytes``, into rows of ``count``.

    Cuts are made at equal distances from the leading suffix, and so alike wherever a passage occurs.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for core, n, doc, twin, first, windows, lead, data in zip(*(batch[x].to_pylist() for x in (
                    "core", "n", "doc", "twin", "first", "windows", "lead", "bytes"))):
                a = 0
                while a < windows:
                    behind = (lead - a) // count * count  # the least distance of such a row, whole or not
                    b = min(windows, lead - behind + 1)
                    common = blake2b(data[lead - behind:lead - behind - count + 1 + window], digest_size=8,
                                     key=core.to_bytes(8, "little", signed=True))
                    cover = blake2b(data[a:b - 1 + window], digest_size=8)
                    out.append((int.from_bytes(common.digest(), "little", signed=True),
                                int.from_bytes(cover.digest(), "little", signed=True),
                                n, doc, twin, first + a, b - a, lead - a))
                    a = b
            names = ["core", "cover", "n", *PLACE, "lead"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 8, types)],
                                             names)

    return spans.mapInArrow(cut, PASSAGES)


def _candidates(batches: list[DataFrame], window: int,
                keep: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Passages that are known to repeat, stored for good, and others whose leading suffix does, by ``keep``."""
    with interim() as own:
        arrays, suffixes, repeated = SuffixArrays(own), [], []
        for batch in batches:
            suffixes.append(own(leading_suffixes(batch, window)))
            repeated.append(arrays.add(suffixes[-1]))
        rows = reduce(DataFrame.unionByName, suffixes)
        cores = reduce(DataFrame.unionByName, repeated).distinct()
        return stored(rows.filter("core is null").select(*PLACE)), keep(rows.join(cores, "core", "left_semi"))


def repeated_passages(batches: list[DataFrame], window: int = WINDOW_BYTES) -> DataFrame:
    """Passages of ``window`` bytes that start more than once, as ``doc, twin, first, windows``.

    Each batch has ``doc``, ``twin`` (which together tell different texts apart) and ``text``, none NULL.
    """
    with interim() as keep:
        with interim() as own:
            known, rows = _candidates(batches, window, own)
            again, left = compare(rows, own)
            found = [known, again]
            spans = keep(_with_bytes(left, reduce(DataFrame.unionByName, batches), window))
        for count in ROWS:
            with interim() as own:
                again, left = compare(own(_shorter_rows(spans, window, count)), own)
                found.append(again)
                if count > 1:
                    spans = keep(_with_part_of_bytes(left, spans, window))
    return reduce(DataFrame.unionByName, found)


def _with_bytes(rows: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Passages in a row with the ``bytes`` that they cover, fetched from the texts once."""
    wanted = rows.groupBy("doc", "twin").agg(F.collect_list(
        F.struct("core", "n", "first", "windows", "lead")).alias("spans"))
    return texts.withColumn("text", F.col("text").cast("binary")).join(wanted, ["doc", "twin"]).select(
        "doc", "twin", F.explode(F.transform("spans", lambda s: F.struct(
            s.alias("s"), _part(F.col("text"), s.first, s.windows, window).alias("bytes")))).alias("x")
    ).select("doc", "twin", "x.s.*", "x.bytes")


def _with_part_of_bytes(rows: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """The same, with ``bytes`` taken from the longer rows that these were cut from.

    Rows of one leading suffix share its place, first + lead.
    """
    place = (F.col("first") + F.col("lead")).alias("place")
    outer = spans.select("doc", "twin", place, F.col("first").alias("begin"),
                         (F.col("first") + F.col("windows")).alias("end"), "bytes")
    inner = rows.select("*", place).join(outer, ["doc", "twin", "place"]).filter(
        (F.col("first") >= F.col("begin")) & (F.col("first") < F.col("end")))
    return inner.select("core", "n", *PLACE, "lead", _part(
        F.col("bytes"), F.col("first") - F.col("begin"), F.col("windows"), window).alias("bytes"))


def _part(data: Column, first: Column, windows: Column, window: int) -> Column:
    """The bytes that passages in a row cover."""
    return F.substring(data, (first + 1).cast("int"), windows + F.lit(window - 1))


def without(data: bytes, first: np.ndarray, windows: np.ndarray, window: int) -> tuple[bytes, list[dict]]:
    """``data`` without the bytes of these passages, and the runs of bytes that went."""
    order = np.argsort(first, kind="stable")
    starts, ends = first[order], np.maximum.accumulate((first + windows + window - 1)[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    runs = list(zip(starts[new].tolist(), ends[np.r_[new[1:] - 1, len(ends) - 1]].tolist()))
    edges = [0, *(x for run in runs for x in run), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, [{"start": a, "end": b} for a, b in runs]


@apart("doc_id", "text")
def remove_repeated_passages(docs: DataFrame, *, window: int = WINDOW_BYTES, batches: int = BATCHES) -> DataFrame:
    """``docs`` with ``kept``, the bytes of ``text`` outside passages that occur elsewhere, and ``removed``.

    A byte goes if ``window`` bytes that cover it also start anywhere else, in the same text or another
    one, so that no copy of a passage stays. ``removed`` lists the runs of bytes that went (``start``,
    ``end`` exclusive). Both columns replace existing ones of that name. A NULL text counts as empty.
    Rows may share a ``doc_id`` or have none. Bytes are cut wherever a passage ends, also inside a character.
    """
    own = docs.select("*", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"),
                      F.xxhash64("text").alias("twin"))
    texts = own.select("doc", "twin", "text").filter(F.octet_length("text") >= window)
    batch = F.pmod(F.xxhash64("doc", "twin"), F.lit(batches))
    found = repeated_passages([texts.filter(batch == i) for i in range(batches)], window)
    lists = found.groupBy("doc", "twin").agg(F.collect_list("first").alias("first"),
                                             F.collect_list("windows").alias("windows"))

    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: int, end: int>>>")
    def cut(text: pa.Array, first: pa.Array, windows: pa.Array) -> pa.Array:
        with lean():
            out = [without(x.as_py().encode(), a.astype(np.int64), b.astype(np.int64), window) if x.is_valid
                   else (None, []) for x, a, b in zip(text, rows_of(first), rows_of(windows), strict=True)]
        runs = pa.array([x[1] for x in out], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays([pa.array([x[0] for x in out], pa.binary()), runs], ["kept", "removed"])

    affected = F.when(F.col("first").isNotNull(), F.col("text"))
    return (own.join(lists, ["doc", "twin"], "left").withColumn("cut", cut(affected, F.col("first"), F.col("windows")))
            .select(*docs.columns, F.coalesce("cut.kept", F.coalesce("text", F.lit("")).cast("binary")).alias("kept"),
                    "cut.removed"))


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once all passages of 200 bytes that occur more than once are gone."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_passages(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
