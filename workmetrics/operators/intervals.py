"""Interval operators: binned overlap joins, merged coverage, as-of fill and sessions.

Spark has no interval join. A plain join on the agent alone compares every
slot with every interval of that agent, and one busy agent or shared login
would land in a single task. Here both sides are cut into fixed time bins and
joined on (key, bin), so the work is proportional to the real overlaps and a
hot key is spread over as many bins as its time span covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _bins(start: Column, last: Column, width: int) -> Column:
    return F.sequence(F.floor(start / width), F.floor(last / width))


def binned_overlap_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
    width: int = 1800,
    touching: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Pairs of left and right rows with the same keys whose intervals overlap.

    Intervals are half-open [start, end). With ``touching`` a right interval
    that ends exactly at the left start also pairs (worth 0 overlap). Each pair
    appears once: it is kept only in the bin of the later start. NULL-ended or
    reversed right intervals never pair. ``how='left'`` keeps unpaired left
    rows with NULL right columns.
    """
    ls, le = left_bounds
    rs, re_ = right_bounds
    lb = left.withColumn(
        "_bin", F.explode(_bins(F.col(ls), F.col(le) - 1, width))
    )
    r_valid = right.where(F.col(rs).isNotNull() & F.col(re_).isNotNull() & (F.col(re_) >= F.col(rs)))
    r_last = F.col(re_) if touching else F.col(re_) - 1
    rb = r_valid.withColumn("_bin", F.explode(_bins(F.col(rs), F.greatest(r_last, F.col(rs)), width)))
    l_al, r_al = lb.alias("l"), rb.alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [F.col("l._bin") == F.col("r._bin")]
    if touching:
        cond.append(F.col(f"r.{re_}") >= F.col(f"l.{ls}"))
    else:
        cond.append(F.col(f"r.{re_}") > F.col(f"l.{ls}"))
    cond.append(F.col(f"r.{rs}") < F.col(f"l.{le}"))
    owner = F.floor(F.greatest(F.col(f"l.{ls}"), F.col(f"r.{rs}")) / width) == F.col("l._bin")
    cond.append(owner)
    joined = l_al.join(r_al, on=cond, how="inner")
    if how == "inner":
        return joined
    raise ValueError("use overlap_sum / merged_coverage for outer semantics")


def overlap_sum(
    slots: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    slot_id: Sequence[str],
    slot_bounds: tuple[str, str],
    interval_bounds: tuple[str, str],
    width: int = 1800,
    touching: bool = True,
) -> DataFrame:
    """Per slot: the summed (not merged) overlap of all matching intervals.

    Returns ``slot_id`` columns plus ``overlap_seconds`` and ``matches`` for
    slots with at least one matching interval; callers left-join it back to
    decide what an unmatched slot scores.
    """
    ss, se = slot_bounds
    is_, ie = interval_bounds
    left = slots.select(*dict.fromkeys([*keys, *slot_id, ss, se]))
    right = intervals.select(*dict.fromkeys([*keys, is_, ie]))
    pairs = binned_overlap_pairs(left, right, keys, (ss, se), (is_, ie), width, touching)
    ov = F.greatest(
        F.lit(0),
        F.least(F.col(f"r.{ie}"), F.col(f"l.{se}")) - F.greatest(F.col(f"r.{is_}"), F.col(f"l.{ss}")),
    )
    return pairs.groupBy(*[F.col(f"l.{c}").alias(c) for c in slot_id]).agg(
        F.sum(ov).alias("overlap_seconds"), F.count(F.lit(1)).alias("matches")
    )


def merged_coverage(
    slots: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    slot_id: Sequence[str],
    slot_bounds: tuple[str, str],
    interval_bounds: tuple[str, str],
    width: int = 1800,
) -> DataFrame:
    """Per slot: the length of the union of matching intervals clipped to the slot.

    Overlap is strict (touching intervals do not count). Within a slot each
    clipped interval adds ``max(0, end - max(start, largest earlier end))``;
    summed, that is the union length. The window is per slot, so its
    partitions are small whatever the key skew.
    """
    ss, se = slot_bounds
    is_, ie = interval_bounds
    left = slots.select(*dict.fromkeys([*keys, *slot_id, ss, se]))
    right = intervals.select(*dict.fromkeys([*keys, is_, ie]))
    pairs = binned_overlap_pairs(left, right, keys, (ss, se), (is_, ie), width, touching=False)
    clipped = pairs.select(
        *[F.col(f"l.{c}").alias(c) for c in slot_id],
        F.greatest(F.col(f"r.{is_}"), F.col(f"l.{ss}")).alias("_cs"),
        F.least(F.col(f"r.{ie}"), F.col(f"l.{se}")).alias("_ce"),
    )
    return union_length(clipped, slot_id, "_cs", "_ce").withColumnRenamed("union_seconds", "covered_seconds")


def time_span(at: Column, span: int = 86_400) -> Column:
    """The number of the time span that holds a moment in seconds."""
    return F.floor(at / span)


def with_overlap(
    slots: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    seconds: int,
    interval_bounds: tuple[str, str],
    touching: bool = False,
    merged: bool = False,
    span: int = 86_400,
    placed: str | None = None,
) -> DataFrame:
    """Distinct slots of equal length with ``overlap_seconds``, the summed overlap of all matching intervals, and ``matches``.

    With ``merged``, time that several intervals cover counts once. Slots
    without a match stay, with 0 and 0. A slot stands in the time span in which
    it starts, an interval in every span whose slots it may reach, so one
    shuffle of each side serves merging, joining and summing. ``placed`` names a
    column with the slots' span (``time_span``) if they are already partitioned
    by the first key and that column; then they are not shuffled at all.
    """
    begin, end = (F.col(c) for c in interval_bounds)
    valid = intervals.where(begin.isNotNull() & end.isNotNull() & (end >= begin))
    spans = F.sequence(time_span(begin - seconds + 1, span), time_span(end if touching else F.greatest(end - 1, begin), span))
    theirs = [f"_of_{k}" for k in (*keys, "span")]
    spread = valid.select(
        *(F.col(k).alias(f"_of_{k}") for k in keys), begin.alias("_from"), end.alias("_to"), F.explode(spans).alias("_of_span")
    )
    if placed:
        spread = spread.repartition(theirs[0], theirs[-1])
    if merged:
        earlier = Window.partitionBy(*theirs).orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
        spread = spread.withColumn("_from", F.greatest("_from", F.max("_to").over(earlier))).where("_from < _to")
    match = (F.col("_to") >= F.col(start)) if touching else (F.col("_to") > F.col(start))
    match = match & (F.col("_from") < F.col(start) + seconds)
    for own, other in zip((*keys, placed or "_span"), theirs):
        # Rows that are already partitioned stay where they are only if the join has no further equality.
        further = placed and own not in (keys[0], placed)
        match = match & (F.col(own).between(F.col(other), F.col(other)) if further else F.col(own) == F.col(other))
    standing = slots if placed else slots.withColumn("_span", time_span(F.col(start), span))
    pairs = standing.join(spread, match, "left")
    length = F.least(F.col("_to"), F.col(start) + seconds) - F.greatest("_from", start)
    overlap = F.when(F.col("_from").isNotNull(), F.greatest(F.lit(0), length)).otherwise(F.lit(0))
    return pairs.groupBy(*standing.columns).agg(
        F.sum(overlap).alias("overlap_seconds"), F.count("_from").alias("matches")
    ).drop("_span")


def union_length(df: DataFrame, group: Sequence[str], start: str, end: str) -> DataFrame:
    """Per group: total length of the union of [start, end) intervals."""
    w = Window.partitionBy(*group).orderBy(F.col(start), F.col(end)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_end = F.max(F.col(end)).over(w)
    contrib = F.greatest(F.lit(0), F.col(end) - F.greatest(F.col(start), F.coalesce(prev_end, F.col(start))))
    return (
        df.withColumn("_contrib", contrib)
        .groupBy(*group)
        .agg(F.sum("_contrib").alias("union_seconds"), F.count(F.lit(1)).alias("pieces"))
    )


def asof_fill(
    events: DataFrame,
    history: DataFrame,
    key: str,
    event_ts: str,
    history_ts: str,
    value: str,
    out: str,
    tiebreak: str | None = None,
    bucket_seconds: int = 3600,
    event_points: DataFrame | None = None,
) -> DataFrame:
    """Backward, inclusive as-of lookup: for each event, the value of the latest
    history row with ``history_ts <= event_ts`` for the same key (NULL if none).

    History rows with a NULL value are ignored; ties on time go to the larger
    ``tiebreak``. The work is split by (key, time bucket): event rows travel
    whole, packed in a struct, through a running ``last(ignorenulls)`` window
    that orders them with the bucket's history (history first on ties), so
    they are never joined back. The value carried into a bucket comes from a
    per-key window over one summary row per bucket, whose size is bounded by
    the time span rather than the row count. ``event_points`` may name a
    cheaper frame with the ``key`` and ``event_ts`` columns whose buckets
    cover every event (a superset is fine); by default the events themselves.
    """
    micros = bucket_seconds * 1_000_000

    def bucket(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / micros)

    hist = history.where(F.col(value).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(history_ts).alias("_ts"),
        F.col(value).cast("string").alias("_v"),
        (F.col(tiebreak) if tiebreak else F.lit(0)).cast("long").alias("_tb"),
    ).withColumn("_b", bucket(F.col("_ts")))
    points = events if event_points is None else event_points
    ev_buckets = points.select(F.col(key).alias("_k"), bucket(F.col(event_ts)).alias("_b")).distinct()

    # Value carried into each bucket: the last history value of an earlier bucket.
    hist_last = hist.groupBy("_k", "_b").agg(F.max_by("_v", F.struct("_ts", "_tb")).alias("_last"))
    carry_w = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        hist_last.unionByName(ev_buckets.withColumn("_last", F.lit(None).cast("string")))
        .groupBy("_k", "_b")
        .agg(F.max("_last").alias("_last"))
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(carry_w))
        .select("_k", "_b", "_carry")
    )

    # Within each bucket: event rows and history rows interleaved by time.
    row_type = StructType(events.schema.fields)
    ev_rows = events.select(
        F.col(key).alias("_k"), F.col(event_ts).alias("_ts"), bucket(F.col(event_ts)).alias("_b"), F.lit(1).alias("_ev"),
        F.lit(None).cast("string").alias("_v"), F.lit(None).cast("long").alias("_tb"),
        F.struct(*[F.col(c) for c in events.columns]).alias("_row"),
    )
    h_rows = hist.join(ev_buckets, ["_k", "_b"], "left_semi").select(
        "_k", "_ts", "_b", F.lit(0).alias("_ev"), "_v", "_tb", F.lit(None).cast(row_type).alias("_row")
    )
    in_w = Window.partitionBy("_k", "_b").orderBy("_ts", "_ev", "_tb").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        ev_rows.unionByName(h_rows)
        .withColumn("_within", F.last("_v", ignorenulls=True).over(in_w))
        .where(F.col("_ev") == 1)
        .join(carry, ["_k", "_b"], "left")
        .select("_row.*", F.coalesce("_within", "_carry").alias(out))
    )


def sessions(df: DataFrame, key: Sequence[str], start: str, end: str, bucket_seconds: int = 3600) -> DataFrame:
    """Merge intervals that overlap or touch into continuous sessions, per key.

    ``start`` and ``end`` are epoch seconds. A session is contiguous, so its
    busy time equals its length. Returns key, session_start, session_end
    (epoch seconds) and intervals.

    No window ever holds a key's whole history. Intervals are merged inside
    (key, start bucket) partitions into disjoint pieces. A piece continues a
    session opened in an earlier bucket exactly when it starts at or before
    the largest end reached in earlier buckets; such pieces come first in
    their bucket. Both the reach and the start of the session still open at a
    bucket's start come from running maxima over one summary row per
    (key, bucket), so the per-key windows are bounded by the time span, not
    by the row count.
    """
    k = list(key)
    order = [F.col(start), F.col(end)]
    w_prev = Window.partitionBy(*k, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    w_run = Window.partitionBy(*k, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    pieces = (
        df.select(*k, start, end, F.floor(F.col(start) / bucket_seconds).alias("_b"))
        .withColumn("_prev_end", F.max(end).over(w_prev))
        .withColumn("_new", F.when(F.col("_prev_end").isNull() | (F.col(start) > F.col("_prev_end")), 1).otherwise(0))
        .withColumn("_pid", F.sum("_new").over(w_run))
        .groupBy(*k, "_b", "_pid")
        .agg(F.min(start).alias("_s"), F.max(end).alias("_e"), F.count(F.lit(1)).alias("_n"))
    )

    # One summary row per (key, bucket): the last piece's start and the largest end.
    # Continuing pieces come first in a bucket, so the bucket opens a session
    # only if its last piece starts after the reach of the earlier buckets.
    before = Window.partitionBy(*k).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        pieces.groupBy(*k, "_b").agg(F.max("_s").alias("_last_s"), F.max("_e").alias("_bmax"))
        .withColumn("_reach", F.max("_bmax").over(before))
        .withColumn("_bstart", F.when(F.col("_reach").isNull() | (F.col("_last_s") > F.col("_reach")), F.col("_last_s")))
        .withColumn("_open", F.max("_bstart").over(before))
        .select(*k, "_b", "_reach", "_open")
    )
    cont = F.coalesce(F.col("_s") <= F.col("_reach"), F.lit(False))
    merged = (
        pieces.join(summary, [*k, "_b"])
        .withColumn("_sid", F.when(cont, F.col("_open")).otherwise(F.col("_s")))
        .groupBy(*k, "_sid")
        .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n"))
    )
    return merged.select(
        *k,
        F.col("_s").alias("session_start"),
        F.col("_e").alias("session_end"),
        F.col("_n").cast("long").alias("intervals"),
    )
