"""Token counts of all texts through a cache that is keyed by content.

The cache has a row for each pair of content digest and tokenizer version. A text is
encoded only if no copy of it has been counted with this vocabulary before.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.encoding import ByteCounts, in_worker, text_blocks, tokenizer_file
from reelrank.llm.tables import corpus_table, stored
from reelrank.session import new_location, path_exists

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """A digest of the vocabulary file, which changes with every change to the tokenizer."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def _encoded(texts: DataFrame, tokenizer: str, folder: str | None, version: str) -> DataFrame:
    def counted(batches):
        encoder = in_worker(ByteCounts, tokenizer_file(tokenizer, folder))
        for batch in batches:
            counts = [encoder.count(block) for block in text_blocks(batch.column(1))]
            flat = [n for block in counts for n in block.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(flat), pa.string()), pa.array(flat, pa.int64())],
                ["digest", "tokenizer", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(counted, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None,
                 cache: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document's whole text.

    ``cache`` is the folder of the counts so far; it is created if missing and grows by
    the texts not yet counted. Without it, the run keeps a cache of its own. A null text
    counts as empty, repeated rows each get a row, and other columns are ignored.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_file(tokenizer, folder))
    cache = cache or new_location(spark, "token-counts")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    misses = docs.select(digest.alias("digest"), text.alias("text"))
    if path_exists(spark, cache):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        misses = misses.join(known, "digest", "left_anti")
    _encoded(misses.dropDuplicates(["digest"]), tokenizer, folder, version).write.mode("append").parquet(cache)
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest"),
                              F.octet_length(text).cast("long").alias("n_bytes")), "content-digests")
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Token counts of all documents, and whether they exceed ``limit``."""
    counts = count_tokens(corpus_table(spark, sf_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
