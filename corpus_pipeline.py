"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, small sources are repeated up to
their mixing weights, and every row gets a shard. ``run`` writes each stage as
Parquet in the shared checkpoint folder and reads it again, so a lost executor
costs tasks of one stage only.

NULL texts count as empty ones, and an empty table stays empty. Documents are
told apart by id and text: ids may repeat or be missing, and rows equal in both are one document.
The documents' own columns stay as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics.llm.decontamination import drop_contaminated
from workmetrics.llm.mixing import mix_sources
from workmetrics.llm.queries import SHARDS, TOXIC_FROM, table
from workmetrics.llm.sharding import rendezvous_shard
from workmetrics.llm.simhash import drop_near_duplicates
from workmetrics.llm.toxicity import toxicity, train_toxicity
from workmetrics.sources.sinks import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a model of all labelled documents."""
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity(model, spark) < TOXIC_FROM)


def _unused(docs: DataFrame, name: str) -> str:
    """The name, with underscores added while the documents have a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their id and text, and the key's column."""
    key = _unused(docs, "row_key")
    return docs.withColumn(key, F.struct("doc_id", F.xxhash64("text"))), key


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    keyed, key = _with_key(docs)
    return drop_near_duplicates(keyed, shingle_words=4, max_bits=4, id_col=key).drop(key)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    keyed, key = _with_key(docs)
    return drop_contaminated(keyed, table(spark, sf_dir, "benchmark"), window_words=10, id_col=key).drop(key)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of small sources up to twice, so that no source drowns in the largest."""
    own = {c: _unused(docs, f"own_{c}") for c in ("epoch", "place") if c in docs.columns}
    mix = mix_sources(docs.withColumnsRenamed(own), max_repeats=2.0).drop("epoch", "place")
    return mix.withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``shard``, or ``shard_`` where the documents have a column of that name."""
    return docs.withColumn(_unused(docs, "shard"), rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
