"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, epoch string, place string, shard string, row_key string"


def write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame([(i, t, "en", source, 1, f"e{n}", "p", "s", "k") for n, (i, t, source) in enumerate(docs)], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    rng = random.Random(4)
    syllables = [a + b for a in "bdfglmnprst" for b in "aeiou"]
    vocabulary = ["".join(rng.choices(syllables, k=3)) for _ in range(3000)]

    def prose(n=80):
        return " ".join(rng.choices(vocabulary, k=n))

    docs = [(i, prose(), "large") for i in range(100, 300)] + [(i, prose(), "small") for i in range(300, 320)]
    # Made-up insults in every fifth document of another source.
    docs += [(i, " ".join(w if i % 5 or k % 6 else "grumpf" + w for k, w in enumerate(prose().split())), "large") for i in range(400, 600)]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(400, 600)] + [(i, 1, 0) for i in range(100, 300)]
    passage, copied = prose(12), prose()
    odd = {
        "same id": [(1, prose(), "large"), (1, prose(), "large"), (1, prose(), "large")],
        "no id": [(None, prose(), "large"), (None, prose(), "large")],
        "copies": [(2, copied, "large"), (2, copied, "large"), (3, copied, "large"), (None, copied, "large")],
        "leaks": [(4, f"{prose()} {passage} {prose()}", "large"), (None, f"{prose()} {passage}", "large")],
        "empty": [(5, None, "large"), (6, "", "large")],
    }
    folder = str(tmp_path_factory.mktemp("corpus"))
    write(spark, folder, docs + [d for part in odd.values() for d in part], labels, [("b1", passage)])
    return docs, odd, run(spark, folder).collect()


def test_each_stage_takes_effect(result):
    docs, odd, rows = result
    texts = [r["text"] for r in rows]
    for _, text, _ in odd["same id"] + odd["no id"]:
        assert text in texts
    assert not {t for _, t, _ in odd["leaks"]} & set(texts)
    assert texts.count(odd["copies"][0][1]) == 1 and sum(not t for t in texts) == 1
    toxic = {t for i, t, _ in docs if 400 <= i and i % 5 == 0}
    clean = {t for _, t, _ in docs} - toxic
    assert len(toxic & set(texts)) <= 2 and len(clean - set(texts)) <= 4
    small = [t for _, t, source in docs if source == "small"]
    assert sum(texts.count(t) for t in small) > len(small) and max(texts.count(t) for _, t, s in docs if s == "large") == 1


def test_own_columns_stay(result):
    for r in result[2]:
        assert r["epoch"].startswith("e") and (r["place"], r["shard"], r["row_key"]) == ("p", "s", "k") and 0 <= r["shard_"] < 40


def test_empty_corpus(spark, tmp_path):
    write(spark, str(tmp_path), [], [], [])
    assert run(spark, str(tmp_path)).collect() == [] and len(STAGES) == 5
