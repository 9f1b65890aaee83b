"""Token ids against a tokenizer library, manifests and hard negatives against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workmetrics.llm.byte_pair import BytePairModel, byte_pair_codec
from workmetrics.llm.hard_negatives import hard_negatives
from workmetrics.llm.merkle_manifest import folded, leaf_digest, merkle_manifest, siblings


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Made-up pieces: control marks, several scripts, spaces of all kinds, letters newer than Unicode 16, runs of one letter.
PIECES = [
    "a", "the", "'s", "'S", " ", "   ", "\n", "\t", "é", "😀", "漢字かな", "ไทย", "<|endoftext|>", "<|endof", "1234", "१२", "՘", "\U00018d90",
    "\xa0", "\u0085", "!", "...", "\x00", "\x1c", "İ", "ß", "�", "z" * 7,
]


@pytest.mark.parametrize("lexicon_words", [0, 40, 1 << 17])
def test_token_ids_equal_the_library(spark, tokenizer_file, lexicon_words):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.choice([1, 3, 10, 60]))) for _ in range(400)]
    texts += [None, "", "", "a" * 100_001, "".join(rng.choices("abcdefgh", k=30_000)), "the  " * 9 + "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    codec = byte_pair_codec(docs, tokenizer_file, lexicon_words=lexicon_words)
    found = docs.withColumn("packed", codec.encode(F.col("text"))).withColumn("back", codec.decode(F.col("packed"))).withColumn("both", codec.round_trip(F.col("text"))).collect()
    library = Tokenizer.from_file(tokenizer_file)
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["packed"], "<u4").tolist() == ids and tuple(r["both"]) == (r["packed"], r["back"])
        assert r["back"] == library.decode(ids, skip_special_tokens=False) == (r["text"] or "")


def test_token_ids_of_an_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(byte_pair_codec(docs, tokenizer_file).encode(F.col("text"))).collect() == []


def test_other_tokenizers_are_refused(tokenizer_file):
    with pytest.raises(ValueError):
        BytePairModel.from_file(os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json"))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root over leaves and each leaf's siblings, from its level up."""
    level, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), fanout):
            run = level[at : at + fanout]
            for k, (_, under) in enumerate(run):
                for i in under:
                    proofs[i] += [d for j, (d, _) in enumerate(run) if j != k]
            above.append((digest("".join(d for d, _ in run)), [i for _, under in run for i in under]))
        level = above
    return level[0][0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest(spark, fanout):
    """One group of more leaves than a block holds, lone leaves, a NULL group, NULL values and clashing names."""
    groups = ["en"] * 700 + [None] * 9 + ["é", "zz", "z", ""]
    rows = [(i, g, None if i % 5 == 0 else f"text {i} ü", i) for i, g in enumerate(groups)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree long").repartition(5)
    leaves = docs.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text")))
    found = merkle_manifest(leaves, "leaf", "lang", "doc_id", fanout=fanout).withColumn("all", siblings(F.col("proof"))).withColumn("end", folded(F.col("leaf"), F.col("proof")))
    found = {r["doc_id"]: r for r in found.collect()}
    by_group: dict = {}
    for i, group, text, _ in rows:
        encoded = f"{len(str(i))}:{i}" + ("-" if text is None else f"{len(text.encode())}:{text}")
        by_group.setdefault(group, []).append((i, digest(encoded)))
    order = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([d for _, d in by_group[g]], fanout) for g in order}
    root, above = tree([trees[g][0] for g in order], fanout)
    assert len(found) == len(rows)
    for g, upper in zip(order, above):
        for (i, leaf), proof in zip(by_group[g], trees[g][1]):
            r = found[i]
            assert (r["leaf"], r["subroot"], r["root"], r["all"], r["end"], r["tree"]) == (leaf, trees[g][0], root, "".join(proof + upper), root, i)


def test_manifest_of_repeated_rows_and_none(spark):
    leaves = spark.createDataFrame([(1, "x", digest("a"))] * 3 + [(None, "x", digest("b"))], "doc_id long, lang string, leaf string")
    found = merkle_manifest(leaves, "leaf", "lang", "doc_id").withColumn("end", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 4 and {r["end"] for r in found} == {r["root"] for r in found} == {tree([digest(x) for x in "baaa"], 2)[0]}
    assert merkle_manifest(leaves.where("false"), "leaf", "lang", "doc_id").collect() == []


def negatives(rows: list[tuple], anchor) -> set[tuple]:
    rows = [r for r in rows if None not in r[:3] and r[2] and all(x is not None and math.isfinite(x) for x in r[2])]
    found = set()
    for i, label, vector in rows:
        if anchor(i):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in rows if j != i and len(v) == len(vector))
            for positive, p, _ in [s for s in scored if s[2] == label][:5]:
                near = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
                found |= {(i, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("spread", [0, 40])
def test_hard_negatives(spark, spread):
    """Random vectors, and vectors in tight clusters whose bounds rule most rows out; many ties, copies and unusable rows."""
    rng = random.Random(9)
    centres = [[rng.randint(-200, 200) for _ in range(33)] for _ in range(4)]
    rows = []
    for i in range(500):
        centre = centres[i % 4] if spread else [0] * 33
        rows.append((i, rng.randint(0, 3), [float(c + rng.randint(-(spread or 2), spread or 2)) for c in centre]))
    rows += [(500 + i, i % 4, rows[20][2]) for i in range(60)]
    rows += [(600, None, rows[0][2]), (640, 1, None), (660, 1, []), (680, 1, [None] * 33), (700, 1, [math.nan] * 33), (720, 1, [math.inf] * 33), (740, 1, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").withColumn("id", F.lit("x")).repartition(4)
    found = {tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()}
    assert found == negatives(rows, lambda i: i % 20 == 0) and len(found) > 50
    assert hard_negatives(frame.where("false"), F.col("vec_id") % 20 == 0).collect() == []
