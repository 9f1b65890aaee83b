"""Row-level de-duplication and latest-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(
    df: DataFrame, copies_share: Sequence[str] | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count exact repeated rows once, optionally keeping only ``columns``.

    A whole-row distinct plans as a hash aggregate keyed on the row, with
    map-side combine. When the feed guarantees that rows equal in some id
    columns are copies, the ids are kept in the projection, so projecting
    before the distinct never merges two different rows; projecting first
    keeps wide text columns out of the shuffle.
    """
    if columns is not None:
        keep = list(dict.fromkeys([*(copies_share or ()), *columns]))
        if not copies_share:
            keep = list(df.columns)
        df = df.select(*keep)
    return df.dropDuplicates()


def latest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], rank_col: str = "_rn", ties_are_copies: bool = False
) -> DataFrame:
    """One row per key: the first by ``order`` (write NULL placement explicitly).

    Rows still tied after ``order`` are told apart by their remaining columns
    (map columns cannot be ordered and are left out), so two different rows
    with the same key and order values always resolve the same way, whatever
    the partitioning. Only tied rows ever compare those columns. With
    ``ties_are_copies`` none are compared, so columns that nobody reads later
    do not enter the shuffle.

    Planned as ``row_number() == 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle, so each key ships one row per
    map task rather than all of its rows.
    """
    tiebreak = [] if ties_are_copies else [F.col(f"`{c}`").asc_nulls_first() for c, t in df.dtypes if not t.startswith("map<")]
    w = Window.partitionBy(*keys).orderBy(*order, *tiebreak)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)
