"""Best-fit packing of tokenised documents into sequences of fixed length.

Pieces are dealt evenly over partitions, and each partition packs its own by
best fit decreasing. Dual feasible functions give a lower bound on the sequences
that any packing of a partition needs. A partition that meets its bound is
certified and gives up only its emptiest sequence; one with a gap gives up every
sequence that has room left. What was given up is dealt anew and packed again, for
as long as that saves sequences.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.tables import read_table, stored
from marketlens.llm.word_arrays import joined_words, word_hashes
from marketlens.llm.worker_memory import remembered, return_freed

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Rows that one task packs: about 100 MB as a pandas frame, without token ids.
PIECES_PER_TASK = 200_000
# Distinct words a worker remembers the ids of, about 120 MB.
REMEMBERED_WORDS = 600_000
# Characters tokenised at a time.
CHUNK_CHARACTERS = 1_000_000

PIECE_FIELDS = [
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
]


# Byte-level vocabularies write each byte as one character: visible ones of Latin-1 as they
# are, the others as those from U+0100 on.
HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = {byte: 0x100 + k for k, byte in enumerate(HIDDEN_BYTES)}


class WordIds(dict):
    """Token ids of single words as little-endian 32-bit integers, worked out when first asked for.

    The tokenizer must drop white space and join no words across it. Where it also lower-cases
    and separates letters from marks, plain words go straight to its merges.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str("ab,;")
        self.simple = (self.tokenizer.normalizer is not None and [x for x, _ in split] == ["ab", ",;"]
                       and self.tokenizer.normalizer.normalize_str("Ab") == "ab")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(".,;:!?") if self.simple else ""
        lower = letters.lower()
        if lower.isalpha() and (lower.isascii() or max(lower) < "\u0180"):  # Latin letters
            if letters == text:
                if not lower.isascii():
                    lower = lower.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                tokens = self.tokenizer.model.tokenize(lower)
                ids = b"".join([token.id.to_bytes(4, "little") for token in tokens])
            else:
                ids = self[letters.encode()] + self[text[len(letters):].encode()]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
        self[word] = ids
        return ids


_word_ids = remembered(2)(WordIds)


def encode_texts(texts: list[str], tokenizer_file: str) -> list[np.ndarray]:
    """The token ids of each text. Each distinct word of all texts is looked up once."""
    known = _word_ids(tokenizer_file)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    data, starts, ends, counts = joined_words(texts)
    if known.simple:
        data = data.lower()
    _, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    found = [known[data[a:b]] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    ids, size = np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found], np.int64)
    # Copy each word's ids to where the word stands.
    sizes = size[which]
    upto = np.cumsum(sizes)
    source = np.repeat((np.cumsum(size) - size)[which] - (upto - sizes), sizes)
    source += np.arange(len(source))
    return np.split(ids[source], np.r_[0, upto][np.cumsum(counts)[:-1]])


def token_pieces(docs: DataFrame, tokenizer_file: str, *, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise documents, end each with id 0, and cut those longer than ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL or
    empty text has the end id alone, and repeated rows are separate documents.
    ``with_ids`` adds the token ids of each piece.
    """
    fields = PIECE_FIELDS + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    schema = pa.schema([(field.name, kind) for field, kind in zip(fields, kinds)])

    def pieces(docs: list, texts: list[str]) -> pa.RecordBatch:
        rows = []
        for doc_id, ids in zip(docs, encode_texts(texts, tokenizer_file), strict=True):
            ids = np.append(ids, np.uint32(END_OF_DOCUMENT))
            for k, at in enumerate(range(0, len(ids), capacity)):
                piece = ids[at:at + capacity]
                row = (doc_id, k, at, len(piece), zlib.crc32(piece))
                rows.append((*row, piece.view("<i4")) if with_ids else row)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types, strict=True)],
            schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                docs.append(doc_id.as_py())
                texts.append(text.as_py())
                held += len(texts[-1])
                if held > CHUNK_CHARACTERS:
                    yield pieces(docs, texts)
                    docs, texts, held = [], [], 0
            if docs:
                yield pieces(docs, texts)
        return_freed()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, T.StructType(fields))


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest bins of ``capacity`` that any packing of ``lengths`` needs, by dual feasible functions.

    One family rounds pieces above ``capacity - e`` up to a whole bin and drops those
    below ``e``; the other rounds ``(k + 1) * length / capacity`` down. Each function
    keeps the sum of what fits into one bin at one or less, so its total over all
    pieces is a bound. All sums are exact integers.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    pieces, tokens = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * size)]
    e = np.arange(capacity // 2 + 1)
    whole = pieces[-1] - pieces[capacity - e + 1]
    middle = tokens[capacity - e + 1] - tokens[e]
    best = int(np.max(-(-(whole * capacity + middle) // capacity)))
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int(count @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's bin, and its offset in that bin; longest first, into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = made = 0  # bit r of rooms is set while a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def _pack_once(pieces: DataFrame, capacity: int, turn: int, per_task: int) -> DataFrame:
    """Deal pieces evenly over tasks and pack each task's own."""
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()),
                           T.StructField("given_up", T.BooleanType())])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [frame for frame in frames if len(frame)]
        if not parts:
            return
        frame = pd.concat(parts, ignore_index=True)
        lengths = frame.length.to_numpy(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths).astype(np.int64)
        if len(filled) > lower_bound(lengths, capacity):
            given_up = filled < capacity
        else:
            given_up = np.arange(len(filled)) == np.argmin(filled)
        # 7 bits for the turn, 24 for the task, 32 for the sequence.
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        yield frame.assign(sequence_id=first + bins, offset=offsets, given_up=given_up[bins])

    tasks = max(1, -(-pieces.count() // per_task))
    return stored(pieces.repartition(tasks).mapInPandas(pack, schema))


def pack_pieces(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS,
                per_task: int = PIECES_PER_TASK, turns: int = 8) -> DataFrame:
    """Place pieces (``length`` from 1 to ``capacity``) into as few sequences as found.

    Adds ``sequence_id`` and ``offset``, gapless from 0 in each sequence. All
    other columns are carried along, so repeated rows are placed one by one.
    """
    pieces = stored(pieces)
    final = []
    packed = _pack_once(pieces, capacity, 0, per_task)
    for turn in range(1, turns):
        loose = packed.filter("given_up")
        before = loose.filter("offset = 0").count()
        if before < 2:
            break
        again = _pack_once(loose.select(pieces.columns), capacity, turn, per_task)
        if again.filter("offset = 0").count() >= before:
            break
        final.append(packed.filter("not given_up"))
        packed = again
    for part in final:
        packed = packed.unionByName(part)
    return packed.drop("given_up")


def pack_documents(docs: DataFrame, tokenizer_file: str, *, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and say where each piece of each document goes."""
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity=capacity, with_ids=with_ids),
                       capacity=capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each whole sequence, from pieces packed ``with_ids``."""
    return (packed.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
            .select("sequence_id", F.flatten("pieces.ids").alias("ids")))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
