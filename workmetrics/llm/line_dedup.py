"""Removal of lines that many documents repeat: menus, licences, footers."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from workmetrics.llm.bits import has, seen_filters
from workmetrics.sources.sinks import materialize


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no white space at the ends, no upper case (ASCII only)."""
    return line.strip(b" \t\n\x0b\x0c\r").lower()


def _keys(text: bytes | None, min_chars: int) -> list[bytes]:
    keys = {line_key(line) for line in (text or b"").split(b"\n")} - {b""}
    return [k for k in keys if min_chars < 2 or len(k.decode("utf-8", "replace")) >= min_chars]


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 2,
    min_chars: int = 1,
    keep_first: bool = True,
    filter_bits: int = 1 << 25,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents hold.

    Returns (id, text, n_lines, n_dropped). A NULL or empty text is one empty
    line. Lines compare by ``line_key``; keys shorter than ``min_chars`` code
    points and blank lines always stay. With ``keep_first`` the document with
    the smallest id keeps the first such line, else every copy goes. Rows that
    share an id count as documents of their own and lose the same lines.

    Two Bloom filters find the hashes seen once and seen twice. Only lines that
    the second filter suspects are shuffled, as 16-byte digests; counting them
    confirms the repeats and finds the document with the first occurrence.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column(0).to_pylist():
            keys = _keys(text, min_chars)
            yield np.unique(np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys)))

    _, twice = seen_filters(texts.select("text"), hashes, filter_bits)
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(twice))

    @F.arrow_udf("array<binary>")
    def suspects(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        flags = np.unpackbits(shared.value).astype(bool)
        for batch in texts:
            found = []
            for text in batch.to_pylist():
                keys = _keys(text, min_chars)
                hits = has(flags, np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys)))
                found.append([_digest(keys[i]) for i in np.flatnonzero(hits)])
            yield pa.array(found, pa.list_(pa.binary()))

    seen = materialize(texts.select("id", F.explode(suspects("text")).alias("key")))
    repeated = seen.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where(F.col("n") >= min_docs)
    here = F.lit(keep_first) & F.col("id").eqNullSafe(F.col("first"))
    marked = seen.join(repeated, "key").groupBy(F.col("id").alias("_id")).agg(
        F.collect_set(F.when(~here, F.col("key"))).alias("drop"), F.collect_set(F.when(here, F.col("key"))).alias("keep")
    )
    joined = texts.join(marked, F.col("id").eqNullSafe(F.col("_id")), "left").select("id", "text", "drop", "keep")

    rewritten = pa.struct({"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()})

    @F.arrow_udf("struct<text binary, n_lines long, n_dropped long>")
    def rewrite(texts: pa.Array, drops: pa.Array, keeps: pa.Array) -> pa.Array:
        out = []
        for text, drop, keep in zip(texts.to_pylist(), drops.to_pylist(), keeps.to_pylist()):
            lines = (text or b"").split(b"\n")
            kept = _without(lines, set(drop or ()), set(keep or ())) if drop or keep else lines
            out.append({"text": b"\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, rewritten)

    result = joined.select("id", rewrite("text", "drop", "keep").alias("new"))
    return result.select(F.col("id").alias(id_col), F.col("new.text").cast("string").alias("text"), "new.n_lines", "new.n_dropped")


def _without(lines: list[bytes], drop: set[bytes], keep: set[bytes]) -> list[bytes]:
    """``keep`` holds keys of which the first line stays here."""
    kept, done = [], set()
    for line in lines:
        key = line_key(line)
        mark = _digest(key) if key else b""
        if mark in drop or mark in done:
            continue
        if mark in keep:
            done.add(mark)
        kept.append(line)
    return kept
