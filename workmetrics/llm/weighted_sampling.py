"""Document fingerprints whose agreement estimates how alike two weighted word lists are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_fingerprints(
    texts: DataFrame, id_cols: Sequence[str], text_col: str = "text", samples: int = 64, clustered: bool = False
) -> DataFrame:
    """(id_cols..., fingerprint): consistent weighted samples of each text's words.

    Terms are lower-cased runs of letters and digits, weighted by how often
    they occur. Two fingerprints agree in a share of their samples that
    estimates the generalised Jaccard similarity of the texts: the sum of the
    smaller weights over the sum of the larger ones. For that, the first, second
    and every further occurrence of a term count as words of their own, and a
    sample is the word with the smallest hash. Each sample takes four hex digits.
    Texts without words (NULL ones too) all get the same fingerprint.

    ``id_cols`` identify a text; rows that repeat them are read as one text.
    ``clustered`` says that the rows already lie together by some of these
    columns; otherwise they are shuffled once, before words are counted.
    """
    rows = texts if clustered else texts.repartition(*id_cols)
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+")
    terms = rows.select(*id_cols, F.explode(words).alias("_word")).select(
        *id_cols, F.when(F.col("_word") != "", F.xxhash64("_word")).alias("_term")
    )
    counts = terms.groupBy(*id_cols, "_term").agg(F.count(F.lit(1)).alias("_n"))
    # The gap between words has no hash, so it wins in no sample; it keeps the texts without words.
    places = F.sequence(F.lit(1).cast("long"), F.when(F.col("_term").isNull(), 1).otherwise(F.col("_n")))
    numbered = counts.select(*id_cols, "_term", F.explode(places).alias("_place"))
    hashed = numbered.select(*id_cols, F.when(F.col("_term").isNotNull(), F.xxhash64("_term", "_place")).alias("_word"))
    smallest = hashed.groupBy(*id_cols).agg(
        *(F.min(F.when(F.col("_word").isNotNull(), F.xxhash64("_word", F.lit(k)))).alias(f"_s{k}") for k in range(samples))
    )
    parts = (F.substring(F.lpad(F.hex(F.xxhash64(f"_s{k}")), 16, "0"), 13, 4) for k in range(samples))
    return smallest.select(*id_cols, F.lower(F.concat(*parts)).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = 64) -> Column:
    """The share of samples in which two fingerprints agree, from 0 to 1."""
    same = (F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4) for k in range(samples))
    return sum((s.cast("int") for s in same), F.lit(0)) / float(samples)
