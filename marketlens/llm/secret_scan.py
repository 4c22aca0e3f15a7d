"""Secrets in all versions of all documents, scanned once per distinct content and rule.

A version's content is addressed by its digest. The ledger records which contents have been
scanned by which version of which rule, and what was found. A scan reads only contents
with rules that the ledger lacks for them, adds its findings, and joins everything
known back to all documents that hold the content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import apart, read_table
from marketlens.sources.tables import work_dir

# A private key from its BEGIN line through the END line that belongs to it. Where that is missing,
# the key ends with its base64 lines, of which only the last may be short. Line breaks may be
# written as \n. Possessive groups keep the matcher from recursing on long texts.
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    r"(?:(?:(?!-----)[\s\S])*+-----END \1PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])++(?:Proc-Type|DEK-Info): [^\r\n\\]*+)*+"
    r"(?:(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{16,}+)++"
    r"(?:(?:\r?\n|(?:\\r)?\\n)[ \t]*+[A-Za-z0-9+/=]++(?=[ \t]*+(?:[\r\n\\\"']|\z)))?+)?+)")
# Kind, version and pattern, in the order in which findings at one place are listed. Raising a
# version makes a scan apply the rule to known contents again. A run of fewer characters than
# needed can't contain a longer one, so lengths are part of the patterns but for ``assign``.
RULES = [
    ("assign", 1, r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    ("access", 1, r"AKIA[A-Z0-9]{16,}"),
    ("hex", 1, r"[0-9a-f]{24,}"),
    ("private_key", 2, PRIVATE_KEY),
    ("github", 1, r"gh[opsur]_[A-Za-z0-9]{36,}"),
]
# Characters that the value of an assignment needs.
ASSIGNED_CHARACTERS = 6
BASE_KINDS = ["assign", "access", "hex"]
PLACEHOLDER = "[SECRET]"

SCANNED = "blob string, rules array<string>"
FINDINGS = "blob string, rule string, kind int, start int, end int"


def _name(kind: str, version: int) -> str:
    return f"{kind}/{version}"


def blob_of(text: Column) -> Column:
    """The address of a content; NULL has that of the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _table(spark: SparkSession, ledger: str, name: str, schema: str) -> DataFrame:
    """A table of the ledger; an empty one is made where it is missing."""
    path = f"{ledger}/{name}"
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _spans(blobs: DataFrame) -> DataFrame:
    """Leftmost non-overlapping matches of each content's ``rules``, as code-point spans.

    A match ends after all matches up to it and all the text between them.
    """
    hits = F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(_name(kind, version)).alias("rule"),
                 F.when(F.array_contains("rules", _name(kind, version)),
                        F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("found"))
        for k, (kind, version, pattern) in enumerate(RULES)])
    patterns = F.array(*[F.lit(pattern) for _, _, pattern in RULES])
    upto = Window.partitionBy("blob", "kind").orderBy("pos")
    length = F.length("col.found")
    return (blobs.select("blob", "text", F.explode(F.filter(hits, lambda x: F.size(x.found) > 0)).alias("hit"))
            .select("blob", "hit.kind", "hit.rule", F.posexplode(F.arrays_zip(
                F.col("hit.found").alias("found"),
                F.split("text", F.element_at(patterns, F.col("hit.kind") + 1), -1).alias("gap"))))
            .withColumn("end", F.sum(F.length("col.gap") + F.coalesce(length, F.lit(0))).over(upto))
            .filter(length.isNotNull())  # the last gap has no match after it
            .filter((F.col("kind") != 0) | (F.length(F.regexp_extract("col.found", RULES[0][2], 2))
                                            >= ASSIGNED_CHARACTERS))
            .select("blob", "rule", "kind", (F.col("end") - length).cast("int").alias("start"),
                    F.col("end").cast("int").alias("end")))


def scan(versions: DataFrame, ledger: str) -> DataFrame:
    """Scan what is new in ``versions`` (``text``) and return all findings the ledger has.

    ``ledger`` is a folder, made where it is missing. Scans that write to one ledger must follow
    one another. A scan that broke off is made up for by the next one. Returns ``blob``, ``kind``
    (a rule's place in the list), ``start`` and ``end``.
    """
    spark = versions.sparkSession
    names = F.array(*[F.lit(_name(kind, version)) for kind, version, _ in RULES])
    known = (_table(spark, ledger, "scanned", SCANNED)
             .groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known")))
    contents = versions.filter("text is not null").select(blob_of(F.col("text")).alias("blob"), "text")

    def unseen(blobs: DataFrame) -> DataFrame:
        return (blobs.join(known, "blob", "left")
                .withColumn("rules", F.array_except(
                    names, F.coalesce("known", F.array().cast("array<string>"))))
                .filter(F.size("rules") > 0).drop("known"))

    _table(spark, ledger, "findings", FINDINGS)
    _spans(unseen(contents.dropDuplicates(["blob"]))).write.mode("append").parquet(f"{ledger}/findings")
    # Only now do these contents count as scanned.
    unseen(contents.select("blob").distinct()).write.mode("append").parquet(f"{ledger}/scanned")
    found = spark.read.schema(FINDINGS).parquet(f"{ledger}/findings")
    return (found.filter(F.array_contains(names, F.col("rule")))
            .select("blob", "kind", "start", "end").distinct())


def new_ledger(spark: SparkSession) -> str:
    """A ledger of its own in the shared work folder."""
    return f"{work_dir(spark)}/llm/ledger-{uuid.uuid4().hex}"


@apart("text")
def find_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """Add ``secrets``, the spans (``start``, ``kind``, ``end``) in each text by place, to ``docs``.

    Copies share the findings of their content. Texts without secrets, and NULL ones, have an
    empty array. An earlier column of that name is replaced.
    """
    spans = scan(docs, ledger).groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("secrets"))
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return (docs.drop("secrets").withColumn("blob", blob_of(F.col("text"))).join(spans, "blob", "left")
            .withColumn("secrets", F.coalesce("secrets", none)).drop("blob"))


@apart("text")
def without_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with a placeholder for each secret in ``text``; overlapping ones share it."""
    earlier = Window.partitionBy("blob").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    cuts = (scan(docs, ledger)
            .withColumn("before", F.coalesce(F.max("end").over(earlier), F.lit(0)))
            .filter("end > before").groupBy("blob").agg(
                F.array_sort(F.collect_list(F.struct("start", "before"))).alias("cuts"),
                F.max("end").alias("last")))
    kept = F.transform("cuts", lambda cut: F.when(cut.start >= cut.before, F.concat(
        F.substring("text", cut.before + 1, cut.start - cut.before), F.lit(PLACEHOLDER)))
        .otherwise(""))
    clean = F.concat(F.array_join(kept, ""), F.expr("substring(text, last + 1)"))
    return (docs.withColumn("blob", blob_of(F.col("text"))).join(cuts, "blob", "left")
            .withColumn("text", F.when(F.col("cuts").isNotNull(), clean).otherwise(F.col("text")))
            .select(docs.columns))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind, _, _ in RULES])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(kinds, x.kind + 1), x.start, x.end)), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document: counts of the basic kinds, their digest, and all spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = F.col("secrets")
    counts = [F.size(F.array_remove(F.transform(found, lambda x: x.kind == k), False))
              .cast("long").alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)]
    base = F.filter(found, lambda x: x.kind < len(BASE_KINDS))
    return find_secrets(docs, new_ledger(spark)).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(found).alias("spans"))
