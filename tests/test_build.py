"""The stored build (checkpoints in concurrent dependency layers) equals the lazy build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from workmetrics.plans.build import STORED_LAYERS, Build


def rounded(df):
    """Doubles to 8 places: sums of doubles differ in their last bits with the order of addition."""
    return df.select(*[F.round(c, 8).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_layers_only_depend_on_earlier_layers():
    seen: set[str] = set()
    for layer in STORED_LAYERS:
        assert not seen & set(layer)
        seen |= set(layer)
    assert STORED_LAYERS[0] == ("roster",)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_build_equals_lazy_build(spark, request, which):
    base = request.getfixturevalue(which)
    stored = Build(spark, base, materialize=True)
    lazy = Build(spark, base)
    for name in ("targets_met", "manager_index"):
        a = rounded(getattr(stored, name)).cache()
        b = rounded(getattr(lazy, name)).cache()
        try:
            assert a.count() == b.count()
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        finally:
            a.unpersist()
            b.unpersist()
    assert stored._stored


def test_stored_tables_share_one_copy_of_the_schedule(spark, sf001):
    """Tables made from the schedule read its stored distinct rows instead of removing repeated rows again."""
    build = Build(spark, sf001, materialize=True)
    for name in ("adherent_slots", "shrinkage_slots"):
        files = getattr(build, name).inputFiles()
        assert any("/stored-" in f for f in files) and not any("slot_schedule" in f for f in files)
