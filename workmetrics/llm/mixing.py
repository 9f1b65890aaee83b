"""Mixing the sources of a corpus to weights between their sizes and equal shares."""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics.sources.sinks import materialize

#: A source's permutation is added up in 2 ** 12 blocks; its budget runs out inside one of them.
_BLOCK_BITS = 12
#: Up to so many sources the plan of each is broadcast; beyond, a source is joined in so many parts.
_BROADCAST_SOURCES = 100_000
_SALTS = 64


def word_count(text_col: str = "text") -> Column:
    """A token count that needs no tokenizer: runs without white space."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")


def source_exponent(
    sizes: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None, tokens_col: str = "tokens"
) -> float:
    """The exponent, 0 to 1, that turns token shares into mixing weights.

    Weights are proportional to share ** exponent: 1 keeps the natural mix, 0
    makes all sources equal. With ``max_repeats`` it is the smallest exponent at
    which no source is repeated more often than that while the least repeated
    source is read once. With ``min_entropy`` (a share of the entropy of equal
    weights) it is the largest exponent whose weights are that even. If both are
    given, the repetition limit wins. Sizes stay in a table: every step of the
    bisection is one aggregate over it.
    """
    sized = sizes.where(F.col(tokens_col) > 0).select(F.log(F.col(tokens_col).cast("double")).alias("size"))
    smallest, largest, kinds = sized.agg(F.min("size"), F.max("size"), F.count(F.lit(1))).first()
    if kinds < 2 or smallest == largest:
        return 1.0

    def even_enough(exponent: float) -> bool:
        power = F.exp((F.col("size") - largest) * exponent)
        entropy = F.log(F.sum(power)) - F.sum(power * (F.col("size") - largest) * exponent) / F.sum(power)
        return sized.agg(entropy / F.log(F.lit(float(kinds)))).first()[0] >= min_entropy

    def rare_enough(exponent: float) -> bool:
        return (largest - smallest) * (1 - exponent) <= log(max_repeats)

    exponent = 1.0
    if min_entropy is not None:
        exponent = _bisect(lambda x: not even_enough(x), steps=16)
    if max_repeats is not None:
        lowest = _bisect(rare_enough, steps=50)
        exponent = lowest if min_entropy is None else max(lowest, exponent)
    return exponent


def _bisect(holds: Callable[[float], bool], steps: int) -> float:
    """Where a condition that holds towards 1 begins to hold."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = 2.0,
    min_entropy: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with rows of small sources repeated, so that sources meet their mixing weights.

    Adds (or replaces) ``epoch`` (1 for the first reading of a document) and ``place``, a
    pseudo-random number by which sorting (epoch, place) shuffles the corpus.
    The token budget is the smallest that reads every source at least once, so
    no document is dropped. A source read 1.6 times gives all its documents once
    and then the start of a second permutation, up to the first document that
    fills the rest of its tokens. NULL sources are one source; sources without
    words are read once. Rows that repeat an id stay and are repeated together.
    """
    place = F.xxhash64(F.col(id_col), F.lit(seed))
    narrow = materialize(docs.select(F.col(source_col).alias("_source"), place.alias("_place"), word_count(text_col).alias("tokens")))
    sizes = materialize(narrow.groupBy("_source").agg(F.sum("tokens").alias("tokens")))
    exponent = source_exponent(sizes, max_repeats, min_entropy)
    largest = sizes.agg(F.max("tokens")).first()[0] or 1
    # Weight over share, where the largest source is read exactly once.
    repeats = F.pow(F.lit(float(max(largest, 1))) / F.greatest(F.col("tokens"), F.lit(1)), F.lit(1 - exponent))
    planned = sizes.select(
        F.col("_source").alias("_of"), F.when(F.col("tokens") > 0, F.floor(repeats + 1e-9)).otherwise(1).cast("int").alias("_whole"),
        F.when(F.col("tokens") > 0, F.col("tokens") * (repeats - F.floor(repeats + 1e-9))).otherwise(0.0).alias("_rest"),
    )
    cuts = _cuts(narrow, planned)
    few = sizes.count() <= _BROADCAST_SOURCES
    spread = 1 if few else _SALTS
    cuts = F.broadcast(cuts) if few else cuts
    cuts = cuts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    last = F.when(F.col("_place") <= F.col("_cut"), 1).otherwise(0)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), F.col(source_col).alias("_source"), place.alias("_place"))
    added = ("epoch", "place")
    return (
        rows.join(cuts, F.col("_source").eqNullSafe(F.col("_of")) & (F.pmod("_place", F.lit(spread)) == F.col("_part")), "left")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_whole") + last)))
        .select(*(F.col(f"_row.`{c}`") for c in docs.columns if c not in added), F.col("_epoch").alias("epoch"), F.xxhash64("_place", "_epoch").alias("place"))
    )


def _cuts(narrow: DataFrame, planned: DataFrame) -> DataFrame:
    """For each source, the place up to which its documents are read once more.

    Tokens are added up by block first; only the block in which a source's
    budget runs out is read document by document.
    """
    block = F.shiftright("_place", 64 - _BLOCK_BITS)
    blocks = narrow.groupBy("_source", block.alias("_block")).agg(F.sum("tokens").alias("tokens"))
    upto = Window.partitionBy("_source").orderBy("_block")
    running = blocks.withColumn("_before", F.sum("tokens").over(upto) - F.col("tokens"))
    settled = (
        running.join(planned, F.col("_source").eqNullSafe(F.col("_of")))
        .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("tokens") >= F.col("_rest")))
        .select("_of", F.col("_block").alias("_at"), "_before", "_rest")
    )
    inside = Window.partitionBy("_of").orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        narrow.join(settled, F.col("_source").eqNullSafe(F.col("_of")) & (block == F.col("_at")))
        .withColumn("_sum", F.col("_before") + F.sum("tokens").over(inside))
        .where(F.col("_sum") >= F.col("_rest")).groupBy(F.col("_of").alias("_for")).agg(F.min("_place").alias("_cut"))
    )
    return planned.join(cut, F.col("_of").eqNullSafe(F.col("_for")), "left").select("_of", "_whole", "_cut")
