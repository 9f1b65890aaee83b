"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives.

Every vector is cut into segments, and each segment's mean and deviation are
kept. For two vectors, the products of the means plus or minus the products of
the deviations bound the inner product, so most rows can be told apart from an
anchor's best ones without their full scores. Where the bounds of a few long
segments do not settle it, those of more and shorter ones follow, and the full
score comes last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics.sources.sinks import materialize

#: Rows that a task holds at once, and the rows and anchors that it scores together.
_BLOCK_ROWS, _CELL_ROWS, _CELL_ANCHORS = 1 << 18, 1 << 13, 1 << 7
#: Segments of a vector, from the first bounds to the last.
_SEGMENTS = 4, 16
_MATCH = "anchor_id long, band long, id long, score double"
_FOUND = [("place", np.int64), ("band", np.int64), ("score", np.float64), ("id", np.int64)]


class _Vectors:
    """Vectors with their labels, ids and segment summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, data: np.ndarray, bands: list | None = None):
        self.ids, self.labels, self.data, self.bands = ids, labels, data, bands
        self.norms = np.sqrt((data**2).sum(1))
        self.levels = []
        for count in (n for n in _SEGMENTS if 2 * n <= data.shape[1]):
            starts = np.arange(count) * data.shape[1] // count
            width = np.diff(np.append(starts, data.shape[1]))
            mean = np.add.reduceat(data, starts, 1) / np.sqrt(width)
            self.levels.append((mean, np.sqrt(np.maximum(np.add.reduceat(data**2, starts, 1) - mean**2, 0))))

    def part(self, chosen: slice | np.ndarray) -> _Vectors:
        some = object.__new__(_Vectors)
        some.ids, some.labels, some.data, some.norms = self.ids[chosen], self.labels[chosen], self.data[chosen], self.norms[chosen]
        some.levels, some.bands = [(m[chosen], d[chosen]) for m, d in self.levels], self.bands and self.bands[chosen]
        return some


def _possible(anchors: _Vectors, rows: _Vectors, low: np.ndarray, high: np.ndarray) -> _Vectors:
    """The rows whose score may lie between low and high for any of the anchors."""
    slack = 1e-7 * anchors.norms * rows.norms.max(initial=0)  # for rounding in the summaries
    for level in range(len(rows.levels)):
        (a_mean, a_deviation), (mean, deviation) = anchors.levels[level], rows.levels[level]
        middle, spread = a_mean @ mean.T, a_deviation @ deviation.T
        may = ((middle + spread >= (low - slack)[:, None]) & (middle - spread <= (high + slack)[:, None])).any(0)
        if not may.all():
            rows = rows.part(np.flatnonzero(may))
    return rows


def _best(anchors: _Vectors, rows: _Vectors, k: int, same_label: bool) -> np.ndarray:
    """The k best rows of a block for each anchor and each of its bands, with the anchor's place and the band's."""
    bands = max(map(len, anchors.bands))
    low, high = np.full((len(anchors.ids), bands), np.inf), np.full((len(anchors.ids), bands), -np.inf)
    for i, own in enumerate(anchors.bands):
        low[i, : len(own)], high[i, : len(own)] = [b["low"] for b in own], [b["high"] for b in own]
    held = np.zeros(0, _FOUND)
    for at in range(0, len(rows.ids), _CELL_ROWS):
        cell = rows.part(slice(at, at + _CELL_ROWS))
        fits = ((anchors.labels[:, None] == cell.labels) == same_label).any(0)
        if not fits.any():
            continue
        cell = _possible(anchors, cell.part(np.flatnonzero(fits)), low.min(1), high.max(1))
        scores = anchors.data @ cell.data.T
        scores[((anchors.labels[:, None] == cell.labels) != same_label) | (anchors.ids[:, None] == cell.ids)] = -np.inf
        least = np.maximum(low.min(1), np.finfo(float).min)
        if bands == 1 and high.min() == np.inf and scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, 1)[:, -k])
        place, row = np.nonzero((scores >= least[:, None]) & (scores <= high.max(1)[:, None]))
        score = scores[place, row]
        for j in range(bands):
            inside = (score >= low[place, j]) & (score <= high[place, j])
            found = np.zeros(inside.sum(), _FOUND)
            found["place"], found["band"], found["score"], found["id"] = place[inside], j, score[inside], cell.ids[row[inside]]
            held = np.concatenate([held, found])
        held, rank = _first(held, k)
        full = held[rank == k - 1]
        low[full["place"], full["band"]] = full["score"]
    return held


def _first(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first k rows of each anchor and band by score, then by id, and their ranks from 0."""
    found = found[np.lexsort([found["id"], -found["score"], found["band"], found["place"]])]
    group = found[["place", "band"]]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    return found[rank < k], rank[rank < k]


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, band, id, score, rank): the k best rows for each anchor and band.

    Rows are dealt into blocks, and every block gets all anchors: they are the
    stated queries, a small share of the rows. A task holds one block and lets
    the anchors pass by, then the blocks' best rows are compared.
    """
    none = F.lit(None).cast("array<struct<id: long, low: double, high: double>>")
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("bands", none)
    shown = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    both = dealt.unionByName(shown).withColumn("size", F.size("vector"))
    order = ["block", "size", F.col("bands").isNotNull(), "label", "id"]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, block = None, [], None
        for part in (part for batch in batches for part in _runs(batch)):
            if part.bands is None:
                if part.key != key:
                    key, waiting, block = part.key, [], None
                waiting.append(part)
            elif part.key == key:  # else no row of this block has vectors of this length
                block = block or _joined(waiting)
                for at in range(0, len(part.ids), _CELL_ANCHORS):
                    some = part.part(slice(at, at + _CELL_ANCHORS))
                    found = _best(some, block, k, same_label)
                    band = [some.bands[i][j]["id"] for i, j in zip(found["place"], found["band"])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some.ids[found["place"]]), pa.array(band, pa.int64()), pa.array(found["id"]), pa.array(found["score"])],
                        ["anchor_id", "band", "id", "score"],
                    )

    found = both.repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions(*order).mapInArrow(match, _MATCH)
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _runs(batch: pa.RecordBatch) -> Iterator[_Vectors]:
    """The stretches of a sorted batch that belong to one block, vector length and kind of row."""
    key = list(zip(batch["block"].to_pylist(), batch["size"].to_pylist(), batch["bands"].is_valid().to_pylist()))
    starts = [i for i in range(len(key)) if i == 0 or key[i] != key[i - 1]]
    for a, b in zip(starts, [*starts[1:], len(key)]):
        part = batch.slice(a, b - a)
        data = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
        found = _Vectors(part["id"].to_numpy(), part["label"].to_numpy(), data, part["bands"].to_pylist() if key[a][2] else None)
        found.key = key[a][:2]
        yield found


def _joined(parts: list[_Vectors]) -> _Vectors:
    """One block of the rows, those of one label and a like mean side by side."""
    ids, labels, data = (np.concatenate([getattr(p, n) for p in parts]) for n in ("ids", "labels", "data"))
    order = np.lexsort([data.mean(1), labels])
    return _Vectors(ids[order], labels[order], data[order])


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    A score is the inner product with the anchor; higher ones come first, equal
    ones by id. An anchor's positives are its first ``positives`` other rows of
    its label. Its negatives for a positive are the first ``negatives`` rows of
    other labels that score at least ``least_percent`` and at most
    ``most_percent`` of the positive's score. All rows are searched, and ties
    never make one drop out.

    Components should be whole numbers small enough for exact doubles. Rows
    without an id, a label or a vector, with an empty vector, or with a component
    that is NULL or not finite take no part, and vectors of different lengths are
    not compared. If an id repeats, its rows share one list of positives.
    Anchors without positives, and positives without negatives, give no row.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    vector = F.col(vector_col).cast("array<double>")
    whole = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = materialize(
        rows.where(whole & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"), is_anchor.alias("anchor"))
    )
    blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-used.count() // _BLOCK_ROWS))
    anchors, used = used.where("anchor").drop("anchor"), used.drop("anchor")

    def band(key: Column, low: Column, high: Column) -> Column:
        return F.struct(key.cast("long").alias("id"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = anchors.withColumn("bands", F.array(band(F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))))
    near = materialize(_search(used, everything, blocks, positives, same_label=True).select("anchor_id", "id", "score"))
    bands = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(band(F.col("id"), F.ceil(F.col("score") * least_percent / 100), F.floor(F.col("score") * most_percent / 100)))).alias("bands")
    )
    found = _search(used, anchors.join(bands, "id"), blocks, negatives, same_label=False)
    scored = near.select("anchor_id", F.col("id").alias("band"), F.col("score").alias("positive_score"))
    return found.join(scored, ["anchor_id", "band"]).select(
        "anchor_id", F.col("band").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"),
    )
