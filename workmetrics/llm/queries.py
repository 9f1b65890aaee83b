"""Ready-made runs of the corpus operators over a folder of Parquet tables.

Every function takes (spark, folder) and returns digests and counts for each
row of its table, not the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics.llm.byte_pair import byte_pair_codec
from workmetrics.llm.decontamination import benchmark_matches
from workmetrics.llm.line_dedup import drop_repeated_lines
from workmetrics.llm.mixing import mix_sources
from workmetrics.llm.secret_scan import STRONG, find_secrets
from workmetrics.llm.sharding import number_rows, rendezvous_shard
from workmetrics.llm.simhash import near_duplicates
from workmetrics.llm.toxicity import toxicity, train_toxicity
from workmetrics.llm.warc import read_warc, write_warc
from workmetrics.sources.sinks import scratch_path

SHARDS = 40
TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    kept = drop_repeated_lines(table(spark, folder, "documents"), min_docs=10, min_chars=1, keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    found = find_secrets(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["rank"] <= len(STRONG))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind, *_ in STRONG]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles lie within four bits."""
    near = near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return near.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    found = benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window_words=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document by its id, its place there, and its shard if one more were added."""
    payload = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    placed = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(payload) + 16).cast("long").alias("size"), F.crc32(payload).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard("doc_id", [1.0] * SHARDS).alias("shard"), rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return number_rows(placed, "shard", "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A reading order in which no source is repeated more than twice: one row for each reading of a document."""
    mixed = mix_sources(table(spark, folder, "documents"), max_repeats=2.0)
    return mixed.select("doc_id", "source", "epoch", "place")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the labelled ones is kept out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train_toxicity(docs, labels.where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity(model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive of all pages, read back from its files."""
    path = scratch_path(spark, "warc")
    write_warc(table(spark, folder, "pages"), path, min_revisit_bytes=0)
    return read_warc(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document, encoded by the tokenizer in TOKENIZER_DIR and decoded again."""
    docs = table(spark, folder, "documents")
    codec = byte_pair_codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = docs.select("doc_id", codec.round_trip(F.col("text")).alias("t")).select("doc_id", "t.*")
    return found.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
