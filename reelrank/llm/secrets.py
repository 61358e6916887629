"""Secret scans with an incremental ledger, in Spark SQL functions only.

Texts are addressed by content: copies and old versions of a text share one digest. The
ledger has a row for each pair of digest and rule version that has been scanned, with
the spans found, so each run scans only pairs it has not seen and then joins the
findings back to every row that holds the text.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import corpus_table
from reelrank.session import new_location, path_exists


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: Password-like assignments, cloud access keys, long hexadecimal strings, private keys and signed web tokens.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 30),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
)
LEDGER_SCHEMA = ("digest binary, rules string, "
                 "spans array<struct<start: long, rank: int, kind: string, end: long, hidden: long>>")


def rule_version(rules: tuple[Rule, ...]) -> str:
    """A digest that changes with every change to the rules."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()


def _hits(text: Column, rank: int, rule: Rule) -> Column:
    """A rule's matches as an array, each with the length of the text since the match before."""
    found = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("key"))
    hits = F.transform(F.filter(found, lambda x: x["match"].isNotNull()), lambda x, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("number"), F.char_length(x["gap"]).alias("gap"),
        F.char_length(x["match"]).alias("length"), (F.char_length(x["key"]) >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), hits).otherwise(F.array().cast(
        "array<struct<rank: int, number: int, gap: int, length: int, counts: boolean>>"))


def find_spans(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The spans in each text (digest, text): digest and spans, ordered by start, then rule.

    ``start`` and ``end`` count code points. ``hidden`` is how far earlier spans reach.
    """
    hits = texts.select("digest", F.explode_outer(F.concat(*(
        _hits(F.col("text"), i, r) for i, r in enumerate(rules)))).alias("hit")).select("digest", "hit.*")
    along = Window.partitionBy("digest", "rank").orderBy("number")
    end = F.sum(F.col("gap").cast("long") + F.col("length")).over(along)
    spans = hits.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    before = Window.partitionBy("digest").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("hidden", F.coalesce(F.max(F.when(F.col("counts"), F.col("end"))).over(before), F.lit(0)))
    kind = F.array(*(F.lit(r.kind) for r in rules))[F.col("rank")]
    return spans.groupBy("digest").agg(F.sort_array(F.collect_list(F.when(F.col("counts"), F.struct(
        "start", "rank", kind.alias("kind"), "end", "hidden")))).alias("spans"))


def content_digest(text_col: str) -> Column:
    """What addresses a text in the ledger; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: str | None = None,
         text_col: str = "text") -> DataFrame:
    """Scan all texts that the ledger lacks, and return its rows (digest, spans) for these rules.

    ``ledger`` is a folder that is created if missing and only grows; without it the run
    keeps a ledger of its own.
    """
    spark, version = docs.sparkSession, rule_version(rules)
    ledger = ledger or new_location(spark, "secret-ledger")
    read = lambda: spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == version)
    unseen = docs.select(content_digest(text_col).alias("digest"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    if path_exists(spark, ledger):
        unseen = unseen.join(read(), "digest", "left_anti")
    (find_spans(unseen.dropDuplicates(["digest"]), rules)
     .select("digest", F.lit(version).alias("rules"), "spans").write.mode("append").parquet(ledger))
    return read().select("digest", "spans")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **scanning) -> DataFrame:
    """doc_id and spans (start, rank, kind, end, hidden) of every row, whatever its other columns are.

    Null and empty texts have no spans; repeated rows each get a row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), content_digest(text_col).alias("digest"))
    found = scan(docs, text_col=text_col, **scanning).where(F.size("spans") > 0).dropDuplicates(["digest"])
    empty = F.array().cast(found.schema["spans"].dataType)
    return rows.join(found, "digest", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text", **scanning) -> DataFrame:
    """``docs`` with each secret in the text replaced by its kind in brackets; all rows and columns stay."""
    found = (scan(docs, text_col=text_col, **scanning).where(F.size("spans") > 0).dropDuplicates(["digest"])
             .select(F.struct("digest", "spans").alias("found")))
    rows = docs.select(F.struct("*").alias("row"), content_digest(text_col).alias("digest"))
    text, spans = F.col("row")[text_col], F.col("found.spans")
    shown = F.transform(spans, lambda s: F.when(s["start"] >= s["hidden"], F.concat(
        F.substring(text, s["hidden"].cast("int") + 1, (s["start"] - s["hidden"]).cast("int")),
        F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
    last = F.array_max(F.transform(spans, lambda s: s["end"])).cast("int")
    clean = F.concat(F.array_join(shown, ""), F.substring(text, last + 1, F.char_length(text)))
    joined = rows.join(found, F.col("digest") == F.col("found.digest"), "left")
    return joined.select(*(F.coalesce(clean, text).alias(c) if c == text_col else F.col("row")[c].alias(c)
                           for c in docs.columns))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the first three kinds, a digest of their spans, and all spans."""
    found = find_secrets(corpus_table(spark, sf_dir, "documents"))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(shown(F.filter("spans", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
                        shown(F.col("spans")).alias("spans"))
