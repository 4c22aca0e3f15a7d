"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. What speaks for either is measured on the line itself and on the
lines before and after it, and the chain learns how readily good and bad lines follow each
other. Forward and backward sums give each line's probability of being good; a document's
score is their mean, weighted by the lines' lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table
from marketlens.llm.word_arrays import word_bounds, word_hashes
from marketlens.llm.worker_memory import lean

# The model is fitted on at most this many labelled documents, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 8000
GOOD_FROM = 0.3
# Characters measured at a time.
CHUNK_CHARACTERS = 500_000
# Measures of one line; each line also has those of its two neighbours.
MEASURES = 9
# Shares of characters or words count this much, as they are small next to other measures.
RATIO_SCALE = 8
SYMBOLS = b"#*$%&|<>{}[]\\^~=_@"


@dataclass(frozen=True)
class QualityModel:
    """Weights of a line's features for being good, of a chain's start, and of each succession."""

    weights: np.ndarray
    start: float
    follow: np.ndarray  # from state to state; 0 is bad and 1 is good


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of all texts, the lines' lengths, and each text's number of lines.

    Lines without words have only zeros. Every text has one line at least.
    """
    data = "\n".join([*texts, ""]).encode()
    letters = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(letters == 10)
    starts = np.r_[0, ends[:-1] + 1]

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(kind, dtype=np.int32)]
        return (total[ends] - total[starts]).astype(np.float32)

    upper = (letters >= 65) & (letters <= 90)
    digit = (letters >= 48) & (letters <= 57)
    symbol = np.isin(np.arange(256), list(SYMBOLS))[letters]
    gap = np.r_[True, (letters == 32) | (letters == 10), True]
    lone = symbol & gap[:-2] & gap[2:]
    first, end = word_bounds(data)
    hashes = word_hashes(data, first, end)
    line = np.searchsorted(ends, first)
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])][:len(line)]
    words = np.bincount(line, minlength=len(ends)).astype(np.float32)
    size = np.maximum(ends - starts, 1).astype(np.float32)
    some = (words > 0).astype(np.float32)
    one = np.maximum(words, 1)
    own = np.stack([
        some, RATIO_SCALE * np.minimum(count(upper) / size, 1), RATIO_SCALE * count(digit) / size,
        RATIO_SCALE * np.minimum(count(symbol) / one, 1), RATIO_SCALE * count(lone) / one,
        RATIO_SCALE * np.minimum(count(letters == ord("!")) / one, 1),
        RATIO_SCALE * np.bincount(line, again, len(ends)) / one, np.log1p(words) / 5,
        some * np.minimum(size / one / 10, 3)], axis=1).astype(np.float32)
    lines = np.array([text.count("\n") + 1 for text in texts])
    last = np.cumsum(lines) - 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[last - lines + 1] = 0
    after[last] = 0
    return np.hstack([own, before * some[:, None], after * some[:, None]]), size, lines


def _by_place(values: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Values of all lines as a table: one row for each place in a text, one column for each text."""
    table = np.zeros((lines.max(), len(lines)))
    text = np.repeat(np.arange(len(lines)), lines)
    table[np.arange(len(values)) - np.repeat(np.cumsum(lines) - lines, lines), text] = values
    return table


def chain_probabilities(evidence: np.ndarray, lines: np.ndarray, start: float, follow: np.ndarray):
    """Forward and backward sums over chains of given lengths.

    ``evidence`` is each line's log odds of being good by itself. Returns each line's
    probability of being good, each pair of successive states' expected number, and the log
    of each chain's total weight.
    """
    evidence = _by_place(evidence, lines)
    length = len(evidence)
    there = np.arange(length)[:, None] < lines
    forward = np.zeros((length, 2, len(lines)))
    backward = np.zeros((length, 2, len(lines)))
    forward[0, 1] = evidence[0] + start
    for t in range(1, length):
        came = np.logaddexp(forward[t - 1, 0] + follow[0][:, None], forward[t - 1, 1] + follow[1][:, None])
        came[1] += evidence[t]
        forward[t] = np.where(there[t], came, forward[t - 1])
    for t in range(length - 2, -1, -1):
        good = backward[t + 1, 1] + evidence[t + 1]
        to = np.logaddexp(backward[t + 1, 0] + follow[:, :1], good + follow[:, 1:])
        backward[t] = np.where(there[t + 1], to, 0)
    total = np.logaddexp(forward[-1, 0], forward[-1, 1])
    good = np.exp(forward[:, 1] + backward[:, 1] - total)
    pairs = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            weight = forward[:-1, a] + follow[a, b] + backward[1:, b] + b * evidence[1:] - total
            pairs[a, b] = np.exp(weight[there[1:]]).sum()
    return good.T[there.T], pairs, total


def fit(features: np.ndarray, lines: np.ndarray, labels: np.ndarray, *, turns: int = 200,
        rate: float = 0.2, decay: float = 1e-6) -> QualityModel:
    """Fit the chain by gradient ascent, every line of a document carrying the document's label."""
    groups = np.array_split(np.argsort(lines, kind="stable"), max(1, len(lines) // 1000))
    ends = np.cumsum(lines)
    parts = []
    for texts in groups:  # of similar length, so that tables have few empty places
        rows = np.concatenate([np.arange(ends[i] - lines[i], ends[i]) for i in texts])
        parts.append((features[rows].astype(float), lines[texts], labels[texts].astype(float)))
    d = features.shape[1]
    x = np.zeros(d + 5)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for turn in range(1, turns + 1):
        gradient = -decay * len(lines) * x
        for rows, count, label in parts:
            follow = x[d + 1:].reshape(2, 2)
            good, pairs, _ = chain_probabilities(rows @ x[:d], count, x[d], follow)
            first = np.cumsum(count) - count
            gradient[:d] += (np.repeat(label, count) - good) @ rows
            gradient[d] += (label - good[first]).sum()
            seen = np.array([((1 - label) * (count - 1)).sum(), 0, 0, (label * (count - 1)).sum()])
            gradient[d + 1:] += seen - pairs.ravel()
        gradient /= len(lines)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return QualityModel(x[:d], float(x[d]), x[d + 1:].reshape(2, 2))


def scores(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Each text's length-weighted mean probability that a line is good."""
    features, size, lines = line_features(texts)
    evidence, ends = features @ model.weights, np.cumsum(lines)
    out = np.zeros(len(texts))
    order = np.argsort(lines, kind="stable")
    group: list[int] = []
    for k, text in enumerate(order):
        group.append(text)
        following = lines[order[k + 1]] if k + 1 < len(order) else 0
        if not following or len(group) >= 512 or following > 2 * lines[group[0]]:
            rows = np.concatenate([np.arange(ends[i] - lines[i], ends[i]) for i in group])
            count = lines[group]
            good, _, _ = chain_probabilities(evidence[rows], count, model.start, model.follow)
            first = np.cumsum(count) - count
            out[group] = np.add.reduceat(good * size[rows], first) / np.add.reduceat(size[rows], first)
            group = []
    return np.clip(out, 0, 1)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      sample: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``) that aren't held out.

    With no labelled document of both kinds, the model gives every text the same score.
    """
    chosen = (labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
              .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample).select("doc_id", "quality"))
    measured = F.arrow_udf(_measured, "struct<features: binary, lines: int>")
    rows = (docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
            .withColumn("found", measured("text"))
            .select("doc_id", "quality", "found.*").orderBy("doc_id", "quality").collect())
    if not rows:
        return QualityModel(np.zeros(3 * MEASURES), 0.0, np.zeros((2, 2)))
    return fit(np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(-1, 3 * MEASURES),
               np.array([r.lines for r in rows]), np.array([r.quality for r in rows]))


def _measured(text: pa.Array) -> pa.Array:
    """Each text's line features as bytes, and its number of lines."""
    found = [line_features([x or ""]) for x in text.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([x[0].tobytes() for x in found], pa.binary()),
         pa.array([len(x[0]) for x in found], pa.int32())], ["features", "lines"])


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add a column ``name``, from 0 (bad) to 1 (good), by the text alone; NULL texts are empty ones."""
    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        out, group, held = [np.empty(0)], [], 0
        with lean():
            for one in text:
                group.append(one.as_py() or "")
                held += len(group[-1])
                if held > CHUNK_CHARACTERS:
                    out.append(scores(model, group))
                    group, held = [], 0
            if group:
                out.append(scores(model, group))
        return pa.array(np.concatenate(out), pa.float64())

    return docs.withColumn(name, scored("text"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier takes for bad; no other column changes."""
    name = max(docs.columns, key=len) + "_score"  # longer than any other, so it's new
    scored = score_quality(docs, fit_quality_model(docs, labels), name)
    return scored.filter(F.col(name) >= GOOD_FROM).drop(name)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
