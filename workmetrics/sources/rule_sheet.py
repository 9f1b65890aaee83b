"""The exception rule sheet: validation findings and publishing typed rule tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.keys import norm
from workmetrics.operators.rules import is_approved, parse_rule_date, parse_rule_minute
from workmetrics.schemas import RULE_TABLE_SCHEMA

ERROR_CHECKS = ("date_bad", "time_bad", "date_order", "empty_window")


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def rule_findings(raw: DataFrame, known_teams: tuple[str, ...] = policy.KNOWN_TEAMS) -> DataFrame:
    """Per rule row: an array of (check, severity, detail) findings (empty when clean)."""
    d_from, d_to = parse_rule_date("date_from"), parse_rule_date("date_to")
    m_from, m_to = parse_rule_minute("time_from"), parse_rule_minute("time_to", end=True)
    teams = F.filter(F.transform(F.split(norm("team"), ","), lambda x: F.trim(x)), lambda x: x != "")
    unknown = F.array_except(F.coalesce(teams, F.array().cast("array<string>")), F.array(*[F.lit(t) for t in known_teams]))

    def finding(cond: Column, check: str, severity: str, detail: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(check).alias("check"), F.lit(severity).alias("severity"), detail.alias("detail")))

    checks = F.array(
        finding(d_from.isNull() | d_to.isNull(), "date_bad", "error",
                F.format_string("date_from=%s date_to=%s", F.col("date_from"), F.col("date_to"))),
        finding(m_from.isNull() | m_to.isNull(), "time_bad", "error",
                F.format_string("time_from=%s time_to=%s", F.col("time_from"), F.col("time_to"))),
        finding(d_from > d_to, "date_order", "error",
                F.format_string("%s is after %s", F.col("date_from"), F.col("date_to"))),
        finding((d_from == d_to) & (m_from >= m_to), "empty_window", "error",
                F.format_string("same-day window %s-%s is empty", F.col("time_from"), F.col("time_to"))),
        finding((norm("scope") == "agent") & _blank("agent"), "blank_agent", "warning", F.lit("agent scope without an agent")),
        finding(F.size(unknown) > 0, "unknown_team", "warning", F.concat(F.lit("unknown teams: "), F.array_join(unknown, ","))),
    )
    return raw.withColumn("_findings", F.filter(checks, lambda x: x.isNotNull()))


def validate_rules(raw: DataFrame) -> DataFrame:
    """Validation findings for every rule row, approved or not: one row per (rule_id, check),
    plus one duplicate_row warning per extra copy of an exact repeated row."""
    per_row = (
        rule_findings(raw)
        .select("rule_id", F.explode("_findings").alias("f"))
        .select("rule_id", "f.check", "f.severity", "f.detail")
        .dropDuplicates(["rule_id", "check"])
    )
    cols = raw.columns
    w = Window.partitionBy(*cols).orderBy(F.lit(1))
    dups = (
        raw.withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") > 1)
        .select(
            "rule_id", F.lit("duplicate_row").alias("check"), F.lit("warning").alias("severity"),
            F.format_string("copy %d of an earlier row", F.col("_copy")).alias("detail"),
        )
    )
    return per_row.unionByName(dups)


def typed_rule_table(raw: DataFrame) -> DataFrame:
    """Approved, distinct rules with parsed dates and minutes, and a flag for rows failing an error check."""
    approved = raw.where(is_approved("approved")).dropDuplicates()
    found = rule_findings(approved)
    has_error = F.exists("_findings", lambda x: x["severity"] == "error")
    return found.select(
        "rule_id",
        F.trim("rule_kind").alias("rule_kind"),
        norm("scope").alias("scope"),
        "agent", "lead", "squad", "team",
        parse_rule_date("date_from").alias("date_from"),
        parse_rule_date("date_to").alias("date_to"),
        parse_rule_minute("time_from").alias("minute_from"),
        parse_rule_minute("time_to", end=True).alias("minute_to"),
        "new_label", "queues", "job_text", "shift_hours", "component", "day_pattern",
        has_error.alias("_invalid"),
    )


def sync_rule_tables(raw: DataFrame, out_dir: str, strict: bool = True) -> DataFrame:
    """Validates the sheet, then publishes one typed Parquet table per rule kind.

    Strict mode writes nothing and fails when any approved row has an error.
    Lenient mode replaces the tables of clean kinds and keeps the previously
    published table of any kind with an invalid row. Returns the rules that
    are published after the run.
    """
    spark = raw.sparkSession
    typed = typed_rule_table(raw)
    kinds = typed.groupBy("rule_kind").agg(F.max(F.col("_invalid").cast("int")).alias("_bad")).collect()
    bad = sorted(r["rule_kind"] for r in kinds if r["_bad"])
    if strict and bad:
        raise ValueError(f"invalid approved rules in kinds: {bad}")
    cols = [c.split(" ")[0] for c in RULE_TABLE_SCHEMA.split(", ")]
    for row in kinds:
        kind = row["rule_kind"]
        if kind in bad:
            continue
        path = os.path.join(out_dir, f"rule_kind={kind}")
        typed.where(F.col("rule_kind") == kind).select(*cols).drop("rule_kind").write.mode("overwrite").parquet(path)
    try:
        return spark.read.schema(RULE_TABLE_SCHEMA).parquet(out_dir).select(*cols)
    except AnalysisException:
        return spark.createDataFrame([], RULE_TABLE_SCHEMA)
