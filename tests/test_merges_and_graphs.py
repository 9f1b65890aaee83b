"""Merges of revised rows and components of long chains, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from workmetrics.operators.components import connected_components
from workmetrics.plans.identity import identity_components
from workmetrics.plans.publish import merge_latest
from workmetrics.sources.sinks import check_run_id, scratch_path


def test_revision_that_moves_to_another_partition(spark):
    path, order = scratch_path(spark, "merge-test"), [F.desc("version")]
    rows = lambda *r: spark.createDataFrame(r, "id string, version int, date string")
    merge_latest(spark, path, rows(("a", 1, "d1"), ("b", 1, "d1"), ("c", 1, "d2")), ["id"], order, "date")
    late = rows(("a", 2, "d2"), ("c", 2, "d3"), ("b", 0, "d3"))
    for _ in range(2):
        merged = merge_latest(spark, path, late, ["id"], order, "date")
        assert sorted(map(tuple, merged.select("id", "version", "date").collect())) == [("a", 2, "d2"), ("b", 1, "d1"), ("c", 2, "d3")]


def test_components_of_chains_stars_and_pairs(spark):
    order = list(range(3000))
    random.Random(4).shuffle(order)
    chain = list(zip(order, order[1:]))
    star = [(5000, 5000 + k) for k in range(1, 400)]
    links = [*chain, *star, (9001, 9000), (9001, 9000), (7000, 7000), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in order}, **{5000 + k: 5000 for k in range(400)}, 9000: 9000, 9001: 9000}


def test_people_across_logins(spark):
    snapshots = spark.createDataFrame(
        [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", None), ("e", 5), ("e", 5)], "agent string, actor_id long"
    )
    intervals = spark.createDataFrame([(1,), (1,), (5,), (8,)], "actor_id long")
    found = {r["agent"]: tuple(r)[1:] for r in identity_components(snapshots, intervals).collect()}
    assert found == {"a": ("a", 3, 2, 2), "b": ("a", 3, 2, 2), "c": ("a", 3, 2, 2), "d": ("d", 1, 0, 0), "e": ("e", 1, 1, 1)}


def test_run_id_with_a_line_end(spark):
    with pytest.raises(ValueError):
        check_run_id("run-1\n")
