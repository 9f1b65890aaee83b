"""Documents that hold passages of a benchmark."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workmetrics.llm.bits import has, seen_filters
from workmetrics.sources.sinks import materialize

#: Letters in lower case, digits and all non-ASCII characters make words; other ASCII characters part them.
_FOLD = bytes(b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Words of a shingle; a shorter item is one shingle.
SHINGLE = len(_WEIGHTS)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def _shingles(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words. Collisions only cost a comparison of the words themselves."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    total = len(words) - size + 1
    if total < 1:
        return np.zeros(0, np.uint64)
    mixed = sum(codes[i : i + total] * _WEIGHTS[i] for i in range(size))
    return mixed ^ (mixed >> np.uint64(29))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    filter_bits: int = 1 << 23,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """For every document, the words inside benchmark passages and the items they come from.

    Returns (id, n_words, n_hit, items), one row for each input row; ``items``
    holds the distinct item ids as sorted strings. A passage is a window of
    ``window_words`` consecutive words of an item, or a whole shorter item. NULL
    texts and items have no words. An item without an id still marks words.

    Containing a window means containing all its shingles, so it is enough to
    look for one: the rarest in the documents. Documents are searched for these
    prefixes only; a hit is shuffled with the words around it, placed by the
    prefix's position in the window, and compared word by word.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    windows = materialize(_windows(benchmark, window_words, item_col, item_text_col))
    sizes = [r["size"] for r in windows.select(F.least(F.lit(SHINGLE), "n").alias("size")).distinct().collect()]
    tokens = windows.select(F.explode("shingles").alias("token")).distinct()
    known = spark.sparkContext.broadcast(_filter(tokens, filter_bits))

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                found += [h[has(known.value, h)] for h in (_shingles(words, size) for size in sizes)]
            token, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    counts = texts.select("text").mapInArrow(frequency, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document has is gone after the inner join and the count of its shingles.
    prefixes = materialize(
        windows.select("window", "n", "shingles").distinct()
        .select("window", F.col("n").alias("length"), F.size("shingles").alias("expected"), F.posexplode("shingles").alias("offset", "token"))
        .join(counts, "token").groupBy("window", "length", "expected")
        .agg(F.count(F.lit(1)).alias("present"), F.min(F.struct("n", "token", "offset")).alias("rarest"))
        .where("present = expected").select("window", "length", "rarest.token", "rarest.offset")
    )
    sought = spark.sparkContext.broadcast(_filter(prefixes.select("token").distinct(), filter_bits))
    place = pa.struct({"token": pa.int64(), "at": pa.int64(), "before": pa.int64(), "around": pa.list_(pa.binary())})

    @F.arrow_udf("struct<n_words long, places array<struct<token long, at long, before long, around array<binary>>>>")
    def search(batch: pa.Array) -> pa.Array:
        out = []
        for text in batch.to_pylist():
            words, places = words_of(text), []
            for size in sizes:
                codes = _shingles(words, size)
                for at in np.flatnonzero(has(sought.value, codes)).tolist():
                    start = max(0, at - window_words + size)
                    around = words[start : at + window_words]
                    places.append({"token": int(codes[at].astype(np.int64)), "at": at, "before": at - start, "around": around})
            out.append({"n_words": len(words), "places": places})
        return pa.array(out, pa.struct({"n_words": pa.int64(), "places": pa.list_(place)}))

    searched = materialize(
        texts.select("id", search("text").alias("found")).select("id", "found.*").withColumn("row", F.monotonically_increasing_id())
    )
    start = F.col("before") - F.col("offset") + 1
    matches = (
        searched.select("row", F.explode("places").alias("place")).select("row", "place.*").join(prefixes, "token")
        .where((start > 0) & (start + F.col("length") - 1 <= F.size("around")))
        .where(F.array_join(F.slice(F.col("around").cast("array<string>"), start.cast("int"), F.col("length").cast("int")), " ") == F.col("window"))
        .select("row", "window", (F.col("at") - F.col("offset")).alias("from"), (F.col("at") - F.col("offset") + F.col("length")).alias("to"))
    )
    named = windows.select("window", "item").distinct()
    found = matches.join(named, "window").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("from", "to"))).alias("spans"), F.array_sort(F.collect_set("item")).alias("items")
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, x: F.struct((a["n"] + F.greatest(F.lit(0), x["to"] - F.greatest(x["from"], a["upto"]))).alias("n"),
                              F.greatest(a["upto"], x["to"]).alias("upto")),
        lambda a: a["n"],
    )
    return searched.drop("places").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _windows(benchmark: DataFrame, window_words: int, item_col: str, text_col: str) -> DataFrame:
    """(item, window, n, shingles): all windows of all items, with the hashes of their shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                for at in range(max(1, len(words) - window_words + 1) if words else 0):
                    part = words[at : at + window_words]
                    codes = _shingles(part, min(SHINGLE, len(part))).view(np.int64).tolist()
                    rows.append({"item": item, "window": b" ".join(part).decode(), "n": len(part), "shingles": codes})
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema({"item": pa.string(), "window": pa.string(), "n": pa.int32(), "shingles": pa.list_(pa.int64())})
            )

    items = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary"))
    return items.mapInArrow(cut, "item string, window string, n int, shingles array<long>")


def _filter(tokens: DataFrame, bits: int) -> np.ndarray:
    return seen_filters(tokens, lambda batch: [batch.column(0).to_numpy().view(np.uint64)], bits)[0]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage. Rows without an id all stay, as nothing tells them apart."""
    matches = benchmark_matches(docs, benchmark, window_words, id_col=id_col, text_col=text_col)
    return docs.join(matches.where("n_hit > 0").select(id_col).distinct(), id_col, "left_anti").select(*docs.columns)
