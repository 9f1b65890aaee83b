"""Credentials left in texts, also those whose parts lie apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics.sources.sinks import materialize

_VALUE = r"([A-Za-z0-9+/_.=-]+)"
#: What counts by itself: kind, role, pattern, group that holds the value, least length of that group.
STRONG = (
    ("assign", "secret", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?""" + _VALUE, 1, 6),
    ("access", "identifier", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "secret", r"[0-9a-f]{24,}", 0, 24),
)
#: What counts only beside a part that completes it.
WEAK = (
    ("login", "identifier", r"(?i:user(?:name)?|login|client_?id|account)\x20*[:=]\x20*" + _VALUE, 1, 3),
    ("opaque", "secret", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,64}[0-9])[A-Za-z0-9+/_=-]{32,}", 0, 32),
    ("endpoint", "endpoint", r"https?://[A-Za-z0-9.:-]+", 0, 10),
)
KINDS = [kind for kind, *_ in STRONG + WEAK]


def _lengths(text: Column, kind: str, role: str, pattern: str, group: int, least: int) -> Column:
    """One match after another: (kind, role, code points before it, its own code points, whether it counts).

    ``split`` gives what lies between matches, so places follow from lengths.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m: F.struct(
            F.char_length(m).alias("length"),
            (F.char_length(F.regexp_extract(m, pattern, group) if group else m) >= least).alias("counts"),
        ),
    )
    rows = F.zip_with(
        F.slice(gaps, 1, F.size(found)), found,
        lambda g, m: F.struct(F.lit(kind).alias("kind"), F.lit(role).alias("role"), g.alias("gap"), m["length"].alias("length"), m["counts"].alias("counts")),
    )
    return F.when(text.rlike(pattern), rows)


def find_secrets(docs: DataFrame, scope_chars: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the spans of the credentials in its text.

    Returns (id, spans), one row for each input row; ``spans`` is an array of
    (start, rank, kind, end) in order, in code points with the end exclusive,
    and empty for texts without a finding (NULL ones too). ``rank`` is the place
    of the kind in ``KINDS``. Passwords and keys by name, access identifiers and
    long hexadecimal strings always count. Logins, opaque strings and endpoints
    are everyday text, so they count only if a part that completes them begins
    at most ``scope_chars`` code points away: a secret for a login or endpoint,
    an identifier or endpoint for an opaque string.

    The parts are joined on scope-sized intervals of the text. An interval is
    first reduced to the outermost start of each role, so a text full of parts
    costs a few rows for each of them, not one for each pair.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = materialize(
        docs.select(F.col(id_col).alias("id"), *(_lengths(text, *rule).alias(rule[0]) for rule in STRONG + WEAK))
        .withColumn("row", F.monotonically_increasing_id())
    )
    none = F.lit([]).cast("array<struct<kind:string,role:string,gap:int,length:int,counts:boolean>>")
    matches = scanned.select("row", F.explode(F.array(*(F.coalesce(F.col(k), none) for k in KINDS))).alias("of_kind")).select(
        "row", F.posexplode("of_kind").alias("at", "m")
    ).select("row", "at", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    rank = F.array_position(F.lit(KINDS), F.col("kind")).cast("int")
    parts = materialize(
        matches.withColumn("end", end).where("counts")
        .select("row", "kind", "role", rank.alias("rank"), (F.col("end") - F.col("length")).alias("start"), "end")
    )
    strong = parts.where(F.col("rank") <= len(STRONG))
    linked = _completed(parts, scope_chars)
    spans = strong.unionByName(linked).groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    return scanned.select("row", "id").join(spans, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.lit([]).cast("array<struct<start:long,rank:int,kind:string,end:long>>")).alias("spans")
    )


def _completed(parts: DataFrame, scope_chars: int) -> DataFrame:
    """The weak parts with a complementary part within the scope."""
    interval = F.floor(F.col("start") / scope_chars)
    secret = F.col("role") == "secret"
    extents = parts.groupBy("row", interval.alias("interval"), secret.alias("other_secret")).agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    weak = parts.where(F.col("rank") > len(STRONG)).withColumn("interval", F.explode(F.array(interval - 1, interval, interval + 1)))
    near = (F.col("first") <= F.col("start") + scope_chars) & (F.col("last") >= F.col("start") - scope_chars)
    met = weak.join(extents, ["row", "interval"]).where((secret != F.col("other_secret")) & near)
    return met.select(*parts.columns).distinct()
