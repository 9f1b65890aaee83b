"""Toxic documents, told by class-conditional Kneser-Ney models of expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics.sources.sinks import materialize

#: Bytes of an expression. Insults are inflected, so whole words are too rare to count.
LENGTH = 5
#: Letters in lower case stay, other ASCII characters become a space.
_FOLD = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_PART = 1 << 20
#: Expressions that a worker holds before it adds them up.
_HELD = 1 << 22
_SLOTS = 1 << 22
_DISCOUNT = 0.75
#: Added to a mean evidence before its logarithm.
_LEAST = 1e-4


def expressions(text: bytes | None, length: int = LENGTH) -> Iterator[np.ndarray]:
    """All runs of ``length`` bytes of a folded text, as integers; long texts come in parts."""
    words = b" ".join((text or b"").translate(_FOLD).split())
    if not words:
        return
    data = np.frombuffer(b" " + words + b" ", np.uint8)
    for at in range(0, max(1, len(data) - length + 1), _PART):
        part = data[at : at + _PART + length - 1].astype(np.int64)
        if len(part) >= length:
            codes = part[: len(part) - length + 1].copy()
            for i in range(1, length):
                codes = (codes << 8) | part[i : len(part) - length + 1 + i]
            yield codes


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic expressions with their evidence, and the logistic curve over a document's mean evidence."""

    codes: np.ndarray
    evidence: np.ndarray
    slope: float
    offset: float

    def mean_evidence(self, text: bytes | None, slots: np.ndarray) -> float:
        total, count = 0.0, 0
        for codes in expressions(text):
            count += len(codes)
            codes = codes[slots[_slot(codes)]]
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            total += float(self.evidence[at][self.codes[at] == codes].sum()) if len(codes) else 0.0
        return total / max(count, 1)

    def slots(self) -> np.ndarray:
        """A quick first test for the few expressions that matter."""
        flags = np.zeros(_SLOTS, bool)
        flags[_slot(self.codes)] = True
        return flags


def _slot(codes: np.ndarray) -> np.ndarray:
    return ((codes * 0x9E3779B1) >> 20) & (_SLOTS - 1)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    margin: float = 2.5,
    most_labelled: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learns from all documents and the labels of some; labels other than 0 and 1 are left out.

    A class gives an expression the discounted share of its documents that hold
    it, plus the discounted mass dealt out by continuation counts that both
    classes share: in how many contexts the expression occurs in the whole
    corpus. The difference of the two log-likelihoods, beyond ``margin``, is its
    evidence, and every expression of a toxic document with such evidence is kept.

    About ``most_labelled`` labels, chosen by a hash of the id where there are
    more, are sent to all tasks, so texts stay where they are; they also bound the
    finished model. A fifth of them sets the logistic curve instead of being
    counted. Without labels of both classes every document scores 0.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    share = most_labelled / max(labels.count(), most_labelled)
    drawn = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("labelled")), F.lit(1 << 20)) < share * (1 << 20)
    held = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(5)) == 0
    chosen = F.broadcast(labels.where(drawn).withColumn("held", held))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int | None, list[np.ndarray]] = {0: [], 1: [], None: []}
        held = 0
        for row in (row for batch in batches for at in range(0, len(batch), 100) for row in batch.slice(at, 100).to_pylist()):
            if parts := list(expressions(row["text"], LENGTH + 1)):
                codes = np.unique(np.concatenate(parts))
                found[row["label"]].append(codes)
                held += len(codes)
            if held > _HELD:
                yield from counted(found)
                held = 0
        yield from counted(found)

    def counted(found: dict[int | None, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for label, codes in found.items():
            if codes:
                longer, n = np.unique(np.concatenate(codes), return_counts=True)
                codes.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(longer & ((1 << 8 * LENGTH) - 1)), pa.array(longer >> 8 * LENGTH), pa.array(n * (label == 1)), pa.array(n * (label == 0))],
                    ["code", "before", "toxic", "ordinary"],
                )

    def contexts(part: int) -> Column:
        """The different bytes before an expression, of the 64 that share their two high bits."""
        bit = F.when(F.shiftright("before", 6) == part, F.expr("shiftleft(1L, cast(before & 63 as int))")).otherwise(F.lit(0).cast("long"))
        return F.bit_count(F.bit_or(bit))

    known = texts.join(chosen, "id", "left").select("text", F.when(~F.col("held"), F.col("label")).alias("label"))
    counts = materialize(
        known.mapInArrow(count, "code long, before long, toxic long, ordinary long").groupBy("code")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), sum((contexts(k) for k in range(1, 4)), contexts(0)).alias("contexts"))
    )
    total = counts.agg(
        F.sum("toxic"), F.sum("ordinary"), F.sum("contexts"), F.count_if(F.col("toxic") > 0), F.count_if(F.col("ordinary") > 0)
    ).first()
    nothing = ToxicityModel(np.zeros(1, np.int64), np.zeros(1), 0.0, -30.0)
    if not total[0] or not total[1]:
        return nothing

    def log_likelihood(name: str, rows: int, kinds: int):
        shared = F.col("contexts") / F.lit(float(total[2]))
        return F.log((F.greatest(F.col(name) - _DISCOUNT, F.lit(0.0)) + _DISCOUNT * kinds * shared) / float(rows))

    evidence = log_likelihood("toxic", total[0], total[3]) - log_likelihood("ordinary", total[1], total[4]) - margin
    kept = counts.withColumn("evidence", evidence).where("toxic > 0 and evidence > 0").select("code", "evidence").toArrow().sort_by("code")
    if not kept.num_rows:
        return nothing
    model = ToxicityModel(kept["code"].to_numpy(), kept["evidence"].to_numpy(), 1.0, 0.0)
    evidence = _mean_evidence(model, docs.sparkSession)(F.col("text"))
    found = texts.join(chosen.where("held"), "id").groupBy("label", F.round(F.log(evidence + _LEAST), 1).alias("x")).count()
    slope, offset = _logistic(np.array([[r["label"], r["x"], r["count"]] for r in found.collect()]).reshape(-1, 3))
    return ToxicityModel(model.codes, model.evidence, slope, offset)


def _logistic(bins: np.ndarray) -> tuple[float, float]:
    """A weighted one-variable logistic regression by Newton steps, both classes weighing the same."""
    y, x, n = bins.T
    if len(set(y)) < 2:
        return 2.0, 9.0  # half-way at a mean evidence of 0.01
    w = n / np.where(y == 1, n[y == 1].sum(), n[y == 0].sum())
    X, beta, ridge = np.stack([x, np.ones_like(x)], 1), np.zeros(2), np.diag([1e-3, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(X @ beta, -30, 30)))
        beta += np.linalg.solve((X.T * (w * p * (1 - p))) @ X + ridge, X.T @ (w * (y - p)) - ridge @ beta)
    return float(beta[0]), float(beta[1])


def _mean_evidence(model: ToxicityModel, spark: SparkSession) -> Callable[[Column], Column]:
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def mean_evidence(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slots = shared.value.slots()
        for batch in texts:
            yield pa.array([shared.value.mean_evidence(t, slots) for t in batch.to_pylist()], pa.float64())

    return mean_evidence


def toxicity(model: ToxicityModel, spark: SparkSession, text_col: str = "text") -> Column:
    """A column from 0 to 1, higher for texts that read like the toxic class. NULL texts score as empty ones."""
    evidence = _mean_evidence(model, spark)(F.col(text_col).cast("binary"))
    return 1 / (1 + F.exp(-(F.log(evidence + _LEAST) * model.slope + model.offset)))
