"""All exception rules that cover a fact row, found by lookups instead of comparing every row with every rule.

Rules are listed by day, so a row meets only those in force on its date. Rules
for one agent or one lead are also grouped by that name and joined to the
facts on it, so a row meets only the rules written for its own people. Rules
for everyone and for squads (a text that the squad contains, so no equality)
are shared by all rows. Long-lasting rules are not repeated for each day: they
are listed by name alone, or gathered into one value. One lookup serves every kind
of rule: relabelling, excluding and waiving read the same column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workmetrics.functions.keys import norm
from workmetrics.operators.rules import rule_rows

# Most rules for everyone and for squads that one value holds; more are kept apart by month.
SHARED_RULES_LIMIT = 10_000
# Most days of a rule that is listed under each of its days.
LISTED_DAYS = 62


def _listed(rules: DataFrame) -> Column:
    return F.collect_list(F.struct(*rules.columns))


def _lasting_and_dated(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rules of more than ``LISTED_DAYS`` days, and the others once for each of their days, named ``_day``."""
    days = F.date_diff("r_date_to", "r_date_from")
    dated = rules.where(days.between(0, LISTED_DAYS - 1))
    return rules.where(days >= LISTED_DAYS), dated.select("*", F.explode(F.sequence("r_date_from", "r_date_to")).alias("_day"))


def _with_own(facts: DataFrame, rules: DataFrame, scope: str, column: str, date: str) -> DataFrame:
    """Adds to the list ``_near`` the rules for a row's own agent or lead that may cover its date; NULL stays if there are none."""
    lasting, dated = _lasting_and_dated(rules.where((F.col("scope") == scope) & F.col(f"r_{scope}").isNotNull()))
    name = F.col(f"r_{scope}").alias("_name")
    own, found = norm(column) == F.col("_name"), facts
    for listed, match in (
        (lasting.groupBy(name).agg(_listed(rules).alias("_own")), own),
        (dated.groupBy(name, "_day").agg(_listed(rules).alias("_own")), own & (F.col(date) == F.col("_day"))),
    ):
        joined = found.join(listed, match, "left")
        found = joined.select(*facts.drop("_near").columns, F.coalesce(F.concat("_near", "_own"), "_near", "_own").alias("_near"))
    return found


def _with_shared(facts: DataFrame, rules: DataFrame, date: str) -> DataFrame:
    """Adds ``_shared_rules``: the rules for everyone and for squads that may cover a row's date, NULL if there are none."""
    if rule_rows(rules) <= SHARED_RULES_LIMIT:
        lasting, dated = _lasting_and_dated(rules)
        by_day = dated.groupBy("_day").agg(_listed(rules).alias("_day_rules"))
        found = facts.join(F.broadcast(by_day), F.col(date) == F.col("_day"), "left").drop("_day")
        always = lasting.agg(_listed(rules)).scalar()
        of_day = F.coalesce("_day_rules", F.array().cast(by_day.schema["_day_rules"].dataType))
        return found.withColumn("_shared_rules", F.when(F.col("_day_rules").isNotNull() | (F.size(always) > 0), F.concat(always, of_day))).drop("_day_rules")
    months = facts.select(F.trunc(date, "month").alias("_month")).distinct()
    of_month = months.join(rules, (F.col("_month") >= F.trunc("r_date_from", "month")) & (F.col("_month") <= F.col("r_date_to")))
    lists = of_month.groupBy("_month").agg(_listed(rules).alias("_shared_rules"))
    return facts.withColumn("_month", F.trunc(date, "month")).join(lists, "_month", "left").drop("_month")


def with_rules(
    facts: DataFrame,
    rules: DataFrame,
    out: str = "rules",
    agent: str = "agent",
    lead: str = "lead",
    squad: str = "squad",
    team: str = "team",
    date: str = "date",
    minute: Column | None = None,
    any_time: Sequence[str] = (),
) -> DataFrame:
    """Adds ``out``: the typed rules that cover each row, as an array of structs.

    A rule covers a row if its scope, its team list (which agent rules ignore), its
    inclusive dates and, with ``minute``, its half-open time of day do. Kinds in
    ``any_time`` ignore the time of day. NULLs never match; no row is added or lost.
    """
    found = _with_shared(facts, rules.where(F.col("scope").isin("everyone", "squad")), date).withColumnRenamed("_shared_rules", "_near")
    for scope, column in (("agent", agent), ("lead", lead)):
        found = _with_own(found, rules, scope, column, date)

    def covers(rule: Column) -> Column:
        to_agent = rule["scope"] == "agent"
        in_team = to_agent | (F.size(rule["r_teams"]) == 0) | F.array_contains(rule["r_teams"], norm(team))
        in_squad = (rule["scope"] != "squad") | F.contains(norm(squad), rule["r_squad"])
        covered = F.col(date).between(rule["r_date_from"], rule["r_date_to"]) & in_squad & in_team
        if minute is not None:
            in_time = (minute >= rule["r_minute_from"]) & (minute < rule["r_minute_to"])
            covered &= (in_time | rule["rule_kind"].isin(*any_time)) if any_time else in_time
        return covered

    none = F.array().cast(rules.select(_listed(rules)).schema[0].dataType)
    # Most rows have no rule near them; they skip the search.
    covering = F.when(F.col("_near").isNotNull(), F.filter("_near", covers)).otherwise(none)
    return found.select(*facts.columns, covering.alias(out))


def any_rule(kind: str, also: Callable[[Column], Column] | None = None, rules: str = "rules") -> Column:
    """Whether a rule of this kind covers the row; ``also`` states a further condition on the rule."""

    def wanted(rule: Column) -> Column:
        of_kind = rule["rule_kind"].eqNullSafe(kind)
        return of_kind if also is None else of_kind & F.coalesce(also(rule), F.lit(False))

    return F.when(F.size(rules) > 0, F.exists(rules, wanted)).otherwise(F.lit(False))


def last_rule_value(kind: str, value: str, rules: str = "rules") -> Column:
    """``value`` of the covering rule of this kind with the largest rule_id, or NULL."""
    of_kind = F.filter(rules, lambda rule: rule["rule_kind"] == kind)
    last = F.array_max(F.transform(of_kind, lambda rule: F.struct(rule["rule_id"], rule[value].alias("value"))))
    return F.when(F.size(rules) > 0, last["value"])
