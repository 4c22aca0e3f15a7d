"""Quality rules: counts of a text's words, symbols and repeats, and its distance from ordinary text.

Two histograms describe a text: one of its character classes, and one of the words that are
common in some language. Each is compared with the averages of all documents in each language
by the Jensen-Shannon distance, and the nearest language counts. Short texts say too little
about their distribution and are not judged by it.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import WHITESPACE, read_table, stored, words

# The commonest words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por"],
}
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
# In hundredths of all words.
MOST_REPEATED = 50
# Words from which on distributions are compared, and the largest sum of both distances.
COMPARED_WORDS = 100
FARTHEST = 0.5

LISTED_WORDS = sorted({word for listed in COMMON_WORDS.values() for word in listed})
# Character classes, as written between brackets in a pattern; all others are the last class.
CHARACTER_CLASSES = [r"\x20\x09-\x0D", SYMBOLS, "A-Z", "0-9"]


def occurrences(text: Column, characters: str) -> Column:
    """How many characters of ``text`` belong to a class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def with_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` to rows with an array ``words``.

    These are the words in three-word windows that occur twice or more. Each window is a hash with
    its place, so that sorting brings repeats together. Each repeat covers three words, or fewer if
    the next one starts within them. Columns are built one after another, since Spark would work out
    a nested array anew for each element that looks into it.
    """
    return (texts
            .withColumn("windows", F.expr("""sort_array(transform(
                slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
                struct(xxhash64(w, words[i + 1], words[i + 2]) AS hash, i AS place)))"""))
            .withColumn("places", F.expr("""sort_array(transform(filter(windows, (x, i) ->
                x.hash = get(windows, i + 1).hash OR x.hash = get(windows, i - 1).hash), x -> x.place))"""))
            .withColumn("n_repeat_words", F.expr("""aggregate(places, struct(0L AS n, -3 AS last),
                (a, i) -> struct(a.n + least(3L, i - a.last) AS n, i AS last), a -> a.n)"""))
            .drop("windows", "places"))


def shares(counts: list[Column], total: Column) -> Column:
    """Counts as parts of ``total``, and what they leave of it."""
    parts = [(count / total).cast("double") for count in counts]
    return F.array(*parts, F.lit(1.0) - sum(parts[1:], parts[0]))


def measured(docs: DataFrame) -> DataFrame:
    """Counts and histograms of ``docs`` (``text``); all other columns stay."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITESPACE)) != "")
    return (with_repeated_words(docs.withColumns({"words": words(F.col("text")), "lines": lines}))
            .withColumns({
                "common": F.filter("words", lambda x: x.isin(LISTED_WORDS)),
                "classes": F.array(*[occurrences(text, x) for x in CHARACTER_CLASSES])})
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": (F.length(text) - F.col("classes")[0]).cast("long"),
                "n_symbols": F.col("classes")[1].cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "characters": shares([F.col("classes")[k] for k in range(len(CHARACTER_CLASSES))],
                                     F.greatest(F.length(text), F.lit(1))),
                "vocabulary": shares([F.size("common") - F.size(F.array_remove("common", x))
                                      for x in LISTED_WORDS], F.greatest(F.size("words"), F.lit(1)))})
            .drop("text", "words", "lines", "common", "classes"))


def jensen_shannon(histogram: str, reference: list[float]) -> Column:
    """The distance, from 0 to 1, of an array column from a reference distribution."""
    def part(x: Column, other: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + other))).otherwise(0.0)

    parts = F.zip_with(histogram, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def language_references(texts: DataFrame) -> list[tuple[list[float], list[float]]]:
    """Mean histograms of all texts long enough to compare, for each language with listed words."""
    def mean(column: str, size: int) -> list[Column]:
        return [F.avg(F.col(column)[k]).alias(f"{column}{k}") for k in range(size)]

    classes, listed = len(CHARACTER_CLASSES) + 1, len(LISTED_WORDS) + 1
    rows = (texts.filter(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= COMPARED_WORDS))
            .groupBy("lang").agg(*mean("characters", classes), *mean("vocabulary", listed)).collect())
    return [(list(row[1:1 + classes]), list(row[1 + classes:])) for row in rows]


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    A text fails with fewer than 50 words, or if over half of its words lie in repeated
    three-word windows. Of the others, those with 100 words or more are kept only if their
    characters and their common words are close enough to those of some language. NULL texts
    have no words. Without any text to compare with, distances are not judged.
    """
    texts = stored(measured(docs.select("doc_id", "text", "lang")))
    references = language_references(texts)
    distances = [jensen_shannon("characters", characters) + jensen_shannon("vocabulary", vocabulary)
                 for characters, vocabulary in references]
    near = F.array_min(F.array(*distances)) <= FARTHEST
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = (F.col("n_words") < COMPARED_WORDS) | near if references else F.lit(True)
    return texts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", failed.alias("base_failed"), (~failed & judged).alias("kept"))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality rules' verdict on every document."""
    return judge_texts(read_table(spark, source_dir, "documents"))
