"""Removal of long passages that repeat across documents, by partitioned suffix trees.

A suffix starts at each word of each document. Only those of passages that may repeat enter a
tree. To find them, neighbouring windows are led by one suffix: the one whose first words (its core)
have the smallest hash in the window. That choice depends on nothing but the window, so equal windows
have equal cores, and windows whose core occurs in one document only can't repeat.

The words of all others are brought together by prefixes of variable length: the core where that leaves
a group that fits into memory, and the whole window where too many passages share a core. Each group
builds the suffix tree of its passages, word by word from the root. Nodes as deep as a window with
leaves of several documents are repeats, and chains of them along a document are its maximal repeats.
Hashes only choose what is compared; words decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.suffix_family import lowest
from marketlens.llm.tables import WHITESPACE, apart, read_table, stored, words
from marketlens.llm.word_arrays import MULTIPLIER, joined_words, mixed, word_bounds, word_hashes
from marketlens.llm.worker_memory import lean

WINDOW_WORDS = 13
# Passages (windows led by one suffix) in one group, up to 500 bytes each while it is worked on.
PASSAGES_PER_GROUP = 300_000
# Characters of text for each passage, at least.
CHARACTERS_PER_PASSAGE = 10
# Bytes of text that a task works on at a time.
CHUNK_BYTES = 1_800_000
# Passages that a task remembers as sent; it forgets them all beyond that and sends them again.
REMEMBERED = 200_000
# Parts of a group's suffix tree, by the first word; only one is in memory at a time.
BRANCHES = 8
NO_ID = 2**63 - 1
SPAN = ["doc", "twin", "first", "windows"]
REPEATS = pa.schema([("doc", pa.int64()), ("twin", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())])


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts in turn, and each text's number of words."""
    data, starts, ends, counts = joined_words(texts)
    return word_hashes(data, starts, ends), counts


def prefix_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on; the last ones reach past the end."""
    out = np.zeros(len(hashes), np.uint64)
    padded = np.r_[hashes, np.zeros(length - 1, np.uint64)]
    for k in range(length):
        out = out * np.uint64(MULTIPLIER) + padded[k:k + len(hashes)]
    return mixed(out)


def leading_suffixes(hashes: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows led by one suffix, for texts of ``counts`` words with these ``hashes``.

    Returns the hash of the suffix's core, the text's number, the first window's place and the number of windows.
    """
    length = min(window, (window + 3) // 2)
    if len(hashes) < window:
        return (np.zeros(0, np.int64),) * 4
    cores = prefix_hashes(hashes, length)
    # The upper half decides; among equals, the first one.
    places = np.arange(len(cores), dtype=np.uint64)
    leader = lowest((cores >> np.uint64(32) << np.uint64(32)) | places, window - length + 1)
    leader = (leader & np.uint64(2**32 - 1)).astype(np.int64)
    text, end = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts)
    start = np.flatnonzero(np.arange(len(leader)) + window <= end[text[:len(leader)]])
    leader, text = leader[start], text[start]
    new = np.flatnonzero(np.r_[len(start) > 0, (np.diff(leader) != 0) | (np.diff(text) != 0)][:len(start)])
    return (cores[leader[new]].view(np.int64), text[new], start[new] - (end - counts)[text[new]],
            np.diff(np.r_[new, len(start)]))


def deep_nodes(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The node at ``depth`` in the suffix tree of ``words`` for each suffix, or -1 if it is alone there.

    The tree grows from its root by one word a level. A suffix that is alone in a node is a leaf, and
    isn't followed any further.
    """
    node, inner = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for level in range(depth):
        branch = node[inner] * (words.max(initial=0) + 1) + words[starts[inner] + level]
        _, child, leaves = np.unique(branch, return_inverse=True, return_counts=True)
        node[inner] = np.where(leaves[child] > 1, child, -1)
        inner = inner[leaves[child] > 1]
    return node


def _chunks(batches: Iterator[pa.RecordBatch], *others: str) -> Iterator[tuple]:
    """``doc`` and ``twin`` (in two rows), texts and ``others`` of about ``CHUNK_BYTES`` of text at a time."""
    rows, held = [], 0

    def columns() -> tuple:
        ids, twins, *rest = zip(*rows)
        return np.array([ids, twins], np.int64), *rest

    with lean():
        for batch in batches:
            for doc, twin, text, *rest in zip(*(batch[x] for x in ("doc", "twin", "text", *others)), strict=True):
                rows.append((doc.as_py(), twin.as_py(), text.as_py(), *rest))
                held += len(rows[-1][2])
                if held > CHUNK_BYTES:
                    yield columns()
                    rows, held = [], 0
        if rows:
            yield columns()


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as their smallest one, a width, and the differences in that width."""
    low = numbers.min()
    rest = (numbers - low).view(np.uint64)
    width = np.min_scalar_type(rest.max())
    return low.tobytes() + bytes([width.itemsize]) + rest.astype(width).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    rest = np.frombuffer(data, f"u{data[8]}", offset=9)
    return rest.astype(np.int64) + np.frombuffer(data, np.int64, 1)


def _parts(group: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Places of the members of each group, for up to 500 groups at a time."""
    order = np.argsort(group, kind="stable")
    bounds = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0, True]) if len(group) else [0]
    for a in range(0, len(bounds) - 1, 500):
        yield [order[x:y] for x, y in zip(bounds[a:a + 500], bounds[a + 1:a + 501])]


def _column(rows: pd.DataFrame, name: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(_unpacked, rows[name])])


def numbered_passages(batches: Iterator[pa.RecordBatch]) -> tuple[list, np.ndarray, list[np.ndarray]]:
    """One group's settled rows, still packed, its passages' words as numbers, and their ``times`` and ``SPAN``.

    Neither the texts nor the words behind the numbers are kept.
    """
    number = defaultdict(count().__next__)
    settled, words, columns = [], [np.zeros(0, np.int32)], [[np.zeros(0, np.int64)] * (1 + len(SPAN))]
    for batch in batches:
        for passed, text, *packed in zip(*(batch[x] for x in ("settled", "words", "times", *SPAN)), strict=True):
            packed = [x.as_py() for x in packed]
            if passed.as_py():
                settled.append(packed[1:])
            else:
                words.append(np.fromiter(map(number.__getitem__, text.as_py().split()), np.int32))
                columns.append([_unpacked(x) for x in packed])
    number.clear()
    return settled, np.concatenate(words), [np.concatenate(x) for x in zip(*columns)]


def repeats_in_tree(words: np.ndarray, times: np.ndarray, doc: np.ndarray, twin: np.ndarray, first: np.ndarray,
                    windows: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``SPAN`` of the repeats among passages: nodes as deep as a window with leaves of several documents."""
    member = np.cumsum(times) - times  # each passage's first place in a document
    sizes = windows[member]
    begin, lengths = np.cumsum(sizes) - sizes, sizes + window - 1
    starts = np.arange(sizes.sum()) + np.repeat(np.cumsum(lengths) - lengths - begin, sizes)
    smallest = np.repeat(np.minimum.reduceat(doc, member), sizes)
    branch = words[starts] % BRANCHES
    for k in range(BRANCHES):  # one after another, since suffixes that begin with different words share no node
        some = np.flatnonzero(branch == k)
        node = deep_nodes(words, starts[some], window)
        low = np.full(node.max(initial=-1) + 2, NO_ID)
        np.minimum.at(low, node, smallest[some])
        smallest[some] = np.where(node < 0, smallest[some], low[node])
    # Back from passages to all their places.
    del starts, branch
    which = np.repeat(np.arange(len(doc), dtype=np.int32), windows)
    place = np.arange(len(which)) - (np.cumsum(windows) - windows)[which]
    later = np.flatnonzero(doc[which] > smallest[np.repeat(begin, times)[which] + place])
    which, place = which[later], place[later]
    doc, twin, first = doc[which], twin[which], first[which] + place
    new = np.flatnonzero(np.r_[len(doc) > 0, (np.diff(doc) != 0) | (np.diff(twin) != 0)
                               | (np.diff(first) != 1)][:len(doc)])
    return doc[new], twin[new], first[new], np.diff(np.r_[new, len(doc)])


def shared_cores(docs: DataFrame, window: int, per_group: int) -> DataFrame:
    """Windows whose core occurs in several documents, as ``doc, twin, first, windows, core``.

    A task that finds a core in several documents sends on one witness of it, whatever the number of
    its documents, so that a passage found everywhere doesn't pile up in one group.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = np.uint64(1 + characters // (CHARACTERS_PER_PASSAGE * per_group))
    names = [*SPAN, "core"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.int64)
        for (ids, twins), texts in _chunks(batches):
            core, text, first, windows = leading_suffixes(*hashed_words(texts), window)
            if not len(core):
                continue
            columns = dict(zip(names, (ids[text], twins[text], first, windows, core)))
            order = np.lexsort((columns["doc"], core))
            begin = np.flatnonzero(np.r_[True, np.diff(core[order]) != 0])
            last = np.r_[begin[1:], len(order)] - 1
            several = order[begin[columns["doc"][order[begin]] < columns["doc"][order[last]]]]
            witnesses = several[~np.isin(core[several], known)]
            known = np.union1d(known, core[witnesses])
            settled = np.isin(core, known)
            if settled.any():  # these rows only pass through a group
                yield pa.RecordBatch.from_pydict({
                    "group": [int(core[0].view(np.uint64) % groups)], "settled": [True],
                    **{k: [_packed(v[settled])] for k, v in columns.items()}})
            sent = np.r_[np.flatnonzero(~settled), witnesses]
            columns = {k: v[sent] for k, v in columns.items()}
            columns["windows"][len(sent) - len(witnesses):] = 0
            group = (columns["core"].view(np.uint64) % groups).astype(np.int64)
            for parts in _parts(group):
                yield pa.RecordBatch.from_pydict({
                    "group": [int(group[p[0]]) for p in parts], "settled": [False] * len(parts),
                    **{k: [_packed(v[p]) for p in parts] for k, v in columns.items()}})

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({k: _column(rows[~rows.settled], k) for k in names})
        _, core = np.unique(found.core, return_inverse=True)
        low, high = np.full(len(found), NO_ID), np.full(len(found), -NO_ID - 1)
        np.minimum.at(low, core, found.doc)
        np.maximum.at(high, core, found.doc)
        several = low < high
        several[core[found.windows == 0]] = True
        return pd.concat([found[several[core] & (found.windows > 0)],
                          pd.DataFrame({k: _column(rows[rows.settled], k) for k in names})])

    return (docs.mapInArrow(search, "group long, settled boolean, " + ", ".join(f"{k} binary" for k in names))
            .groupBy("group").applyInPandas(shared, "doc long, twin long, first int, windows int, core long"))


def repeated_words(docs: DataFrame, *, window: int = WINDOW_WORDS,
                   per_group: int = PASSAGES_PER_GROUP) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id.

    ``docs`` has ``doc``, ``twin`` (both long, never NULL) and ``text``; ``twin`` tells texts with
    the same ``doc`` apart. Returns both, ``first`` (a word's position) and ``windows``, the number
    of repeated windows that start from there on.
    """
    texts = docs.filter("text is not null").select("doc", "twin", "text")
    candidates = stored(shared_cores(texts, window, per_group))
    groups = 1 + candidates.count() // per_group
    # No more than one for each full group.
    crowded = np.array([row.core for row in candidates.groupBy("core").count()
                        .filter(F.col("count") > per_group).select("core").toLocalIterator()], np.int64)
    spans = candidates.groupBy("doc", "twin").agg(
        F.collect_set(F.struct("first", "windows", "core")).alias("spans"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, int] = {}  # the smallest document of passages that several have
        for (ids, twins), texts, found in _chunks(batches, "spans"):
            number = defaultdict(count().__next__)
            members, prefixes = [], []
            for doc, twin, text, span in zip(ids, twins, texts, found):
                first, windows, core = (x.to_numpy().astype(np.int64) for x in span.values.flatten())
                split = np.isin(core, crowded)
                times = np.where(split, windows, 1)
                first = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                windows, core = np.repeat(np.where(split, 1, windows), times), np.repeat(core, times)
                plain = b" ".join(text.encode().split())
                ends = np.r_[np.flatnonzero(np.frombuffer(plain, np.uint8) == 32), len(plain)]
                starts = np.r_[0, ends[:-1] + 1]
                which = np.fromiter((number[plain[a:b]] for a, b in zip(
                    starts[first].tolist(), ends[first + windows + window - 2].tolist())), np.int64, len(first))
                members.append(np.stack([np.full_like(first, doc), np.full_like(first, twin), first, windows, which]))
                prefixes.append(core)
            doc, twin, first, windows, which = np.concatenate(members, axis=1)
            pieces = list(number)
            prefix = np.zeros(len(pieces), np.int64)
            prefix[which] = np.concatenate(prefixes)
            for k in np.flatnonzero(np.isin(prefix, crowded)).tolist():
                prefix[k] = int.from_bytes(blake2b(pieces[k], digest_size=8).digest(), "little", signed=True)
            smallest = np.fromiter((sent.get(x, NO_ID) for x in pieces), np.int64, len(pieces))
            np.minimum.at(smallest, which, doc)
            later = doc > smallest[which]
            if later.any():  # settled; these rows only pass through a group
                yield pa.RecordBatch.from_pydict({
                    "group": [int(prefix[0] % groups)], "settled": [True], "words": [b""], "times": [b""],
                    **{k: [_packed(v[later])] for k, v in zip(SPAN, (doc, twin, first, windows))}})
            if len(sent) > REMEMBERED:
                sent.clear()
            sent.update((pieces[k], int(smallest[k])) for k in np.unique(which[later]).tolist())
            left = np.flatnonzero(~later)
            left = left[np.argsort(which[left], kind="stable")]
            group = prefix[which[left]] % groups
            for parts in _parts(group):
                rows = [left[p] for p in parts]
                own = [np.unique(which[r], return_counts=True) for r in rows]
                yield pa.RecordBatch.from_pydict({
                    "group": [int(group[p[0]]) for p in parts], "settled": [False] * len(parts),
                    "words": [b" ".join([pieces[k] for k in x.tolist()]) for x, _ in own],
                    "times": [_packed(n) for _, n in own],
                    **{k: [_packed(v[r]) for r in rows] for k, v in zip(SPAN, (doc, twin, first, windows))}})

    def tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean():
            settled, words, columns = numbered_passages(batches)
            for row in settled:
                yield pa.RecordBatch.from_pydict(dict(zip(SPAN, map(_unpacked, row))), REPEATS)
            if len(words):
                yield pa.RecordBatch.from_pydict(dict(zip(SPAN, repeats_in_tree(words, *columns, window))), REPEATS)

    # All columns of docs go along, so that a caller who joins it by the same keys shares this shuffle.
    return (docs.join(spans, ["doc", "twin"]).mapInArrow(
                passages, "group long, settled boolean, words binary, times binary, "
                + ", ".join(f"{k} binary" for k in SPAN))
            .groupBy("group").applyInArrow(tree, "doc long, twin long, first int, windows int"))


def without_words(text: str, first: np.ndarray, windows: np.ndarray, window: int) -> tuple[str, int]:
    """``text`` without the words covered by windows, and how many these are.

    White space after the last word of a removed passage stays, and so do other line breaks.
    """
    data = text.encode()
    starts, ends = word_bounds(data)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, np.minimum(first, len(starts)), 1)
    np.add.at(change, np.minimum(first + windows + window - 1, len(starts)), -1)
    gone = np.r_[False, np.cumsum(change[:-1]) > 0, False]
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    kept, at = [], 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        # From the end of the word before, or at the beginning up to the next word.
        kept.append(data[at:ends[a - 1] if a else 0])
        at = ends[b - 1] if a else (starts[b] if b < len(starts) else len(data))
    return b"".join([*kept, data[at:]]).decode(), int(gone.sum())


@apart("doc_id", "text")
def remove_repeats(docs: DataFrame, *, window: int = WINDOW_WORDS,
                   per_group: int = PASSAGES_PER_GROUP) -> DataFrame:
    """``docs`` with passages removed from ``text`` that a document with a smaller id has too.

    A word goes if a window of ``window`` words covers it that also starts in a document with
    a smaller ``doc_id``; windows are judged on the texts as given. Adds ``n_removed``. Texts
    without repeats stay as they are, NULL included. A row without ``doc_id`` comes after
    all others. Texts that share a ``doc_id``, or have none, are neither earlier nor later than
    one another, and each loses only its own repeats.
    """
    # Stored, so that the usual few or none are broadcast and the texts stay where they are.
    shared = stored(docs.filter("doc_id is not null").groupBy("doc_id").count()
                    .filter("count > 1").select("doc_id", F.lit(True).alias("shared")))
    keyed = docs.join(shared, "doc_id", "left").select(
        *docs.columns, F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
        F.when(F.col("doc_id").isNull() | F.col("shared"), F.xxhash64("text"))
        .otherwise(F.lit(0).cast("long")).alias("twin"))
    found = (repeated_words(keyed, window=window, per_group=per_group)
             .groupBy("doc", "twin").agg(F.collect_set(F.struct("first", "windows")).alias("repeats")))

    @F.arrow_udf("struct<text: string, n: long>")
    def removed(text: pa.Array, repeats: pa.Array) -> pa.Array:
        with lean():
            out = [without_words(x.as_py(), *(y.to_numpy().astype(np.int64) for y in found.values.flatten()), window)
                   if x.is_valid else (None, 0) for x, found in zip(text, repeats, strict=True)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in out], pa.string()),
                                           pa.array([x[1] for x in out], pa.int64())], ["text", "n"])

    affected = F.when(F.col("repeats").isNotNull(), F.col("text"))
    return (keyed.join(found, ["doc", "twin"], "left")
            .withColumn("rest", removed(affected, F.col("repeats")))
            .withColumns({"text": F.coalesce("rest.text", "text"), "n_removed": F.col("rest.n")})
            .drop("doc", "twin", "repeats", "rest"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document's words once repeated 13-word passages are gone."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    kept = F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITESPACE))
    return remove_repeats(docs).select(
        "doc_id", (F.size(words(F.col("text"))) + F.col("n_removed")).cast("long").alias("n_words"),
        "n_removed", F.sha2(F.regexp_replace(kept, r"[\x20\x09-\x0D]+", " "), 256)
        .alias("kept_sha256"))
