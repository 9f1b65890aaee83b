"""Exception rules as data: typed rule rows and the joins that apply them.

Rules are kept as a DataFrame and joined to facts, so the plan has the same
size for one rule or thousands. A rule matches a fact row when its scope
(everyone, a lead's agents, a squad substring or one agent), its team list,
its inclusive date range and its half-open time-of-day window all match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workmetrics import policy
from workmetrics.functions.keys import norm

# Largest rule table joined by broadcast; larger tables take a shuffle join by month.
RULE_BROADCAST_LIMIT = 200_000

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_HHMM = r"^([01][0-9]|2[0-3]):([0-5][0-9])$"


def parse_rule_date(text: str | Column) -> Column:
    """ISO yyyy-MM-dd text as a date; blank or invalid text is NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(_ISO_DATE), t.try_cast("date"))


def parse_rule_minute(text: str | Column, end: bool = False) -> Column:
    """HH:MM as minute of day; with ``end`` 23:59 means 1440 (end of day)."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    minute = F.regexp_extract(t, _HHMM, 1).cast("int") * 60 + F.regexp_extract(t, _HHMM, 2).cast("int")
    parsed = F.when(t.rlike(_HHMM), minute)
    if end:
        parsed = F.when(t == policy.END_OF_DAY_TEXT, F.lit(1440)).otherwise(parsed)
    return parsed


def is_approved(col: str | Column = "approved") -> Column:
    return F.coalesce(norm(col) == "yes", F.lit(False))


def typed_rules(raw: DataFrame, kinds: Sequence[str] | None = None, approved_only: bool = True) -> DataFrame:
    """Approved rules with parsed dates, minutes and normalised scope fields.

    Exact repeated rows count once. Unparsable dates or times become NULL, so
    such a rule matches nothing. A sheet of a checked size is typed in one task,
    so that grouping and de-duplicating it needs no shuffle.
    """
    df = (raw.coalesce(1) if rule_rows(raw) <= RULE_BROADCAST_LIMIT else raw).dropDuplicates()
    if approved_only:
        df = df.where(is_approved("approved"))
    if kinds is not None:
        df = df.where(F.trim(F.col("rule_kind")).isin(list(kinds)))
    teams = F.filter(F.transform(F.split(norm("team"), ","), lambda x: F.trim(x)), lambda x: x != "")
    return df.select(
        "rule_id",
        F.trim("rule_kind").alias("rule_kind"),
        norm("scope").alias("scope"),
        norm("agent").alias("r_agent"),
        norm("lead").alias("r_lead"),
        norm("squad").alias("r_squad"),
        F.coalesce(teams, F.array().cast("array<string>")).alias("r_teams"),
        parse_rule_date("date_from").alias("r_date_from"),
        parse_rule_date("date_to").alias("r_date_to"),
        parse_rule_minute("time_from").alias("r_minute_from"),
        parse_rule_minute("time_to", end=True).alias("r_minute_to"),
        F.col("new_label").alias("r_new_label"),
        F.col("queues").alias("r_queues"),
        F.col("job_text").alias("r_job_text"),
        F.col("shift_hours").alias("r_shift_hours"),
        F.trim("component").alias("r_component"),
        F.col("day_pattern").alias("r_day_pattern"),
        F.col("note").alias("r_note"),
    )


def scope_matches(
    agent: Column, lead: Column, squad: Column, team: Column, ignore_team_for_agent: bool = True
) -> Column:
    """Whether a rule's scope and team list cover a fact row (NULL means no match)."""
    scope = F.col("scope")
    who = (
        (scope == "everyone")
        | ((scope == "lead") & (norm(lead) == F.col("r_lead")))
        | ((scope == "squad") & F.contains(norm(squad), F.col("r_squad")))
        | ((scope == "agent") & (norm(agent) == F.col("r_agent")))
    )
    team_ok = (F.size("r_teams") == 0) | F.array_contains("r_teams", norm(team))
    if ignore_team_for_agent:
        team_ok = (scope == "agent") | team_ok
    return F.coalesce(who & team_ok, F.lit(False))


def date_matches(date: Column) -> Column:
    return F.coalesce(date.between(F.col("r_date_from"), F.col("r_date_to")), F.lit(False))


def time_matches(minute: Column) -> Column:
    return F.coalesce((minute >= F.col("r_minute_from")) & (minute < F.col("r_minute_to")), F.lit(False))


def rule_condition(
    agent: str = "agent",
    lead: str = "lead",
    squad: str = "squad",
    team: str = "team",
    date: str = "date",
    minute: str | None = None,
) -> Column:
    cond = scope_matches(F.col(agent), F.col(lead), F.col(squad), F.col(team)) & date_matches(F.col(date))
    if minute is not None:
        cond = cond & time_matches(F.col(minute))
    return cond


# Row counts of rule tables already checked, by (session, plan, input files).
_CHECKED_ROWS: dict[tuple[str, int, tuple[str, ...]], int] = {}


def rule_rows(rules: DataFrame) -> int:
    """Row count of a rule table, counted once per session for the same plan over the same files.

    Every metric applies a few rule tables derived from the same small feed;
    counting each again would add one Spark job per rule application. A
    rewritten feed has new files and so is counted again.
    """
    key = (rules.sparkSession.sparkContext.applicationId, rules.semanticHash(), tuple(sorted(rules.inputFiles())))
    if key not in _CHECKED_ROWS:
        _CHECKED_ROWS[key] = rules.count()
    return _CHECKED_ROWS[key]


def _rule_side(rules: DataFrame, facts: DataFrame, date: str) -> tuple[DataFrame, list[str]]:
    """The rule side of a join: broadcast when its size is within the limit,
    otherwise exploded per month and joined on the month as an equi key."""
    n = rule_rows(rules)
    if n <= RULE_BROADCAST_LIMIT:
        return F.broadcast(rules), []
    months = facts.select(F.trunc(F.col(date), "month").alias("_rule_month")).distinct()
    exploded = months.join(
        rules,
        (F.col("_rule_month") >= F.trunc("r_date_from", "month")) & (F.col("_rule_month") <= F.col("r_date_to")),
    )
    return exploded, ["_rule_month"]


def _with_month(facts: DataFrame, date: str, extra: list[str]) -> DataFrame:
    return facts.withColumn("_rule_month", F.trunc(F.col(date), "month")) if extra else facts


def drop_matching(facts: DataFrame, rules: DataFrame, cond: Column, date: str = "date") -> DataFrame:
    """Facts that no rule matches (a left anti join, so a NULL condition keeps the row)."""
    side, extra = _rule_side(rules, facts, date)
    f = _with_month(facts, date, extra)
    if extra:
        side = side.withColumnRenamed("_rule_month", "_rm")
        cond = cond & (F.col("_rule_month") == F.col("_rm"))
    out = f.join(side, cond, "left_anti")
    return out.drop("_rule_month") if extra else out


def matching_pairs(facts: DataFrame, rules: DataFrame, cond: Column, date: str = "date") -> DataFrame:
    """Every (fact row, matching rule) pair."""
    side, extra = _rule_side(rules, facts, date)
    f = _with_month(facts, date, extra)
    if extra:
        side = side.withColumnRenamed("_rule_month", "_rm")
        cond = cond & (F.col("_rule_month") == F.col("_rm"))
        return f.join(side, cond, "inner").drop("_rule_month", "_rm")
    return f.join(side, cond, "inner")


def flag_matching(facts: DataFrame, rules: DataFrame, cond: Column, flag: str, date: str = "date") -> DataFrame:
    """Adds a boolean ``flag``: whether any rule matches the row (rows are not duplicated)."""
    side, extra = _rule_side(rules, facts, date)
    f = _with_month(facts, date, extra)
    if extra:
        side = side.withColumnRenamed("_rule_month", "_rm")
        cond = cond & (F.col("_rule_month") == F.col("_rm"))
    hit = f.join(side, cond, "left_semi").withColumn(flag, F.lit(True))
    miss = f.join(side, cond, "left_anti").withColumn(flag, F.lit(False))
    out = hit.unionByName(miss)
    return out.drop("_rule_month") if extra else out
