"""Removal of repeated bytes against a plain count of all passages, on small rows that include odd ones."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from marketlens.llm import suffix_family
from marketlens.sources.tables import work_dir

SCHEMA = "doc_id long, text string, doc int, kept int"


def plain(texts: list[str | None], window: int) -> list[tuple[bytes, int]]:
    """What is left of each text, and the number of removed runs."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = True
        out.append((bytes(b for b, g in zip(d, gone) if not g), int((gone[1:] < gone[:-1]).sum())))
    return out


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(8)

    def text(n: int) -> str:
        return "".join(rng.choice(list("abcdefgh éü\n"), n))

    shared, base = text(260), text(1500)
    exact = text(199) + "é"[:1]
    texts = [None, "", "short", text(400), "a" * 900, "ab" * 500, base, base, shared, shared[:205], exact + "x", "y" + exact]
    for i in range(60):  # near copies that differ here and there, and a passage in many surroundings
        changed = list(base)
        for at in rng.integers(0, len(base), i % 9):
            changed[at] = "Z"
        texts += ["".join(changed), text(int(rng.integers(0, 150))) + shared + text(int(rng.integers(0, 150)))]
    for length in (198, 199, 200, 201, 207, 208, 209):
        passage = text(length)
        texts += ["L" + passage + "R", "l" + passage + "r"]
    return texts


@pytest.mark.parametrize("chunk", [700, 1_500_000])
def test_passages_go_as_by_a_plain_count(spark, scratch, monkeypatch, chunk):
    """Small chunks cut long texts into overlapping parts."""
    monkeypatch.setattr(suffix_family, "CHUNK_BYTES", chunk)
    texts = made_up_texts()
    rows = [(i if i % 10 else None, t, 1, 2) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = suffix_family.documents_without_repeated_bytes(spark, scratch).collect()
    expected = Counter(
        (i, len((t or "").encode()), len((t or "").encode()) - len(kept), spans, sha256(kept).hexdigest())
        for (i, t, _, _), (kept, spans) in zip(rows, plain(texts, 200)))
    assert Counter(tuple(r) for r in found) == expected
    assert any(r.n_removed for r in found) and any(r.n_bytes > 200 and not r.n_removed for r in found)


def test_other_columns_pass_and_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([(1, "x" * 300 + "é", 7, 8), (2, "clean", 9, None)], SCHEMA)
    rows = {r.doc_id: r for r in suffix_family.remove_repeated_passages(docs, batches=1).collect()}
    assert (rows[1].doc, bytes(rows[1].kept), rows[1].removed[0].end) == (7, "é".encode(), 300)
    assert (rows[2].doc, bytes(rows[2].kept), rows[2].removed) == (9, b"clean", [])
    assert suffix_family.remove_repeated_passages(docs.limit(0)).count() == 0


def test_arrays_of_equal_size_are_merged(spark):
    arrays = suffix_family.SuffixArrays()
    found = []
    for i in range(7):
        batch = spark.createDataFrame([(i, 1), (100, 1), (200 + i, 2), (None, 2)], "core long, n int")
        found.append({r.core for r in arrays.add(batch).collect()})
    assert found[0] == {200} and all(x == {100, 200 + i} for i, x in enumerate(found) if i)
    assert [size for size, _ in arrays.levels] == [4, 2, 1]


def test_only_the_places_of_repeats_stay_stored(spark):
    """Suffixes, digests and copied bytes take several times the room, and nothing reads them any more."""
    folder = Path(work_dir(spark).removeprefix("file:"), "llm")
    before = set(folder.glob("*"))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(made_up_texts())], SCHEMA)
    result = suffix_family.remove_repeated_passages(docs)
    left = set(folder.glob("*")) - before
    assert left and all(spark.read.parquet(str(x)).columns == suffix_family.PLACE for x in left)
    assert result.filter("size(removed) > 0").count() > 0
