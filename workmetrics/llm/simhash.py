"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from workmetrics.operators.components import connected_components
from workmetrics.sources.sinks import materialize

#: Variants that a task holds at once; larger slices are worked through in parts.
VARIANTS_AT_ONCE = 1 << 21
BITS = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned integer.

    Words are runs without ASCII white space, with A-Z lower-cased. Every
    shingle (repeats included) votes with the bits of its XXH64 hash, seed 42;
    a bit is set if more than half of them have it. A text of fewer words is
    one shingle, and a text of none has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    votes = np.zeros(BITS, np.int64)
    for at in range(0, total, 1 << 16):
        part = words[at : at + (1 << 16) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document with its fingerprint and the smallest id reachable over links.

    Returns (id, fingerprint long, component_id), one row for each input row.
    Documents link when their fingerprints differ in ``max_bits`` bits or
    fewer; NULL and empty texts have fingerprint 0 and link like any other.
    NULL ids stay in the result and never name a component that has another id.

    Two fingerprints d bits apart meet halfway: some value lies within
    floor(d/2) bits of one and ceil(d/2) of the other. So all distinct
    fingerprints are matched on their variants within half the distance.
    """
    @F.arrow_udf("long")
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    signed = materialize(docs.select(F.col(id_col).alias("id"), sign(F.col(text_col).cast("binary")).alias("fingerprint")))
    classes = materialize(signed.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = connected_components(fingerprint_links(classes, max_bits))
    grouped = classes.join(groups, classes.fingerprint == groups.node)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = grouped.join(smallest, "component").select(F.col("fingerprint").alias("node"), "component_id")
    named = classes.join(linked, classes.fingerprint == linked.node, "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return signed.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat an id are one document, of which one row stays. Rows
    without an id all stay, as nothing tells them apart.
    """
    near = materialize(near_duplicates(docs, shingle_words, max_bits, id_col, text_col))
    extra = near.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    kept = docs.join(extra, id_col, "left_anti").select(*docs.columns)
    if near.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").isEmpty():
        return kept
    return kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(kept.where(F.col(id_col).isNull()))


def fingerprint_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Variants are shuffled by their leading bits: a fingerprint goes to every
    slice of the variant space that one of its variants can fall into, and the
    slice's task makes just the variants that lie there. That ships a
    fingerprint a few dozen times instead of each of its variants. Fingerprints
    that share a variant are tied to the smallest of them, not to each other,
    so a large group of near copies gives a row for each member, not each pair.
    """
    outer = (max_bits + 1) // 2
    variants = classes.count() * sum(comb(BITS, k) for k in range(outer + 1))
    lead = min(24, max(4, ceil(log2(max(1, variants / VARIANTS_AT_ONCE)))))
    flips = F.array(*(F.lit(m) for m in _masks(lead, outer).tolist()))
    routed = classes.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.shiftrightunsigned("fingerprint", BITS - lead).bitwiseXOR(F.col("flip")).alias("slice"), "fingerprint"
    )

    def match(table: pa.Table) -> pa.Table:
        prints = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        pairs = [np.zeros((2, 0), np.uint64), *_links(prints, table.column("slice")[0].as_py(), lead, max_bits)]
        a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
        near = np.bitwise_count(a ^ b) <= max_bits
        return pa.table({"a": a[near].view(np.int64), "b": b[near].view(np.int64)})

    return routed.groupBy("slice").applyInArrow(match, "a long, b long").distinct()


def _masks(bits: int, most: int) -> np.ndarray:
    """All values of so many bits with at most ``most`` of them set."""
    return np.array([sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)], np.int64)


def _links(prints: np.ndarray, slice_: int, lead: int, max_bits: int) -> Iterator[np.ndarray]:
    """Links found among the variants whose ``lead`` leading bits are ``slice_``."""
    inner, outer = max_bits // 2, (max_bits + 1) // 2
    away = np.bitwise_count((prints >> np.uint64(BITS - lead)) ^ np.uint64(slice_))
    prints, away = prints[away <= outer], away[away <= outer]
    if len(prints) < 2:
        return
    masks = {d: _masks(BITS - lead, outer - d).astype(np.uint64) for d in np.unique(away).tolist()}
    if lead < 40 and sum(int((away == d).sum()) * len(m) for d, m in masks.items()) > 4 * VARIANTS_AT_ONCE:
        for bit in (0, 1):
            yield from _links(prints, slice_ * 2 + bit, lead + 1, max_bits)
        return
    rest = np.uint64((1 << (BITS - lead)) - 1)
    value, owner, close = [], [], []
    for d, mask in masks.items():
        own = np.flatnonzero(away == d)
        value.append(((prints[own] & rest)[:, None] ^ mask).ravel())
        owner.append(np.repeat(own.astype(np.int32), len(mask)))
        close.append(np.tile(np.bitwise_count(mask) + d <= inner, len(own)))
    value, owner, close = (np.concatenate(x) for x in (value, owner, close))
    ordered = np.sort(value)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, value), len(shared) - 1)
    met = np.flatnonzero(shared[at] == value)
    at, owner, close = at[met], owner[met], close[met]
    # The centre of a variant is its smallest close fingerprint: whatever else meets there is near enough to it.
    centre = np.full(len(shared), len(prints), np.int64)
    np.minimum.at(centre, at[close], owner[close])
    centre = centre[at]
    tied = (centre < len(prints)) & (centre != owner)
    pairs = np.unique(centre[tied] * len(prints) + owner[tied])
    yield np.stack([prints[pairs // len(prints)], prints[pairs % len(prints)]])
