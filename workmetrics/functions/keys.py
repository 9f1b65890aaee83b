"""Column expressions that normalise keys and free text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from workmetrics import policy


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, lower-cased text, for case-insensitive comparisons."""
    return F.lower(F.trim(_col(c)))


def agent_key(email: str | Column, cut_tag: bool = True) -> Column:
    """Agent key from an email: trimmed, lower-cased prefix before '@' (and before any '+tag').

    Case and surrounding white space never change the key. An empty key is NULL.
    """
    key = F.substring_index(norm(email), "@", 1)
    if cut_tag:
        key = F.substring_index(key, "+", 1)
    return F.nullif(key, F.lit(""))


def normalize_queue(queue: str | Column) -> Column:
    """Queue name as rules write it: trimmed, no leading 'CX_', '_' as '-', lower-cased."""
    q = F.regexp_replace(F.trim(_col(queue)), r"^CX_", "")
    return F.lower(F.regexp_replace(q, "_", "-"))


def _first_digits(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def ticket_from_text(comment: str | Column, ticket_id: str | Column) -> Column:
    """Ticket number of an off-queue job.

    Looks in the comment for 'CT-' and 3+ digits, then 'TICKET' (any case) and
    3+ digits, then '#' and 3+ digits; falls back to the ticket field when it is
    3+ digits or 'CT-' and 3+ digits. Only ASCII digits count.
    """
    c = _col(comment)
    t = F.trim(_col(ticket_id))
    return F.coalesce(
        _first_digits(c, r"CT-([0-9]{3,})"),
        _first_digits(c, r"(?i)TICKET\s+([0-9]{3,})"),
        _first_digits(c, r"#([0-9]{3,})"),
        _first_digits(t, r"^(?:CT-)?([0-9]{3,})$"),
    )


def strip_content_tag(classification: str | Column) -> Column:
    """Off-queue classification without its leading content tag."""
    return F.regexp_replace(_col(classification), r"^\[CONTENT\] ", "")


def snake_key(text: str | Column) -> Column:
    """Lower-cased text with spaces as underscores."""
    return F.regexp_replace(F.lower(_col(text)), " ", "_")


def segment(team: str | Column) -> Column:
    """Scoring segment of a team: core, fraud and unknown teams form 'main'."""
    t = norm(team)
    return (
        F.when(t.isNull() | t.isin("core", "fraud"), F.lit("main"))
        .when(t == "social", F.lit("social"))
        .when(t == "content", F.lit("content"))
        .otherwise(F.lit("other"))
    )


def map_squad_alias(squad: str | Column, aliases: Mapping[str, str] | None = None) -> Column:
    """Trimmed squad name, with known aliases (matched case-insensitively) replaced."""
    aliases = policy.CSAT_SQUAD_ALIASES if aliases is None else aliases
    s = F.trim(_col(squad))
    if not aliases:
        return s
    m = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k.lower()), F.lit(v))])
    return F.coalesce(F.try_element_at(m, F.lower(s)), s)


def spanish_month_start(label: str | Column) -> Column:
    """First day of the month named by a '<Spanish month> <year>' label, else NULL."""
    text = F.lower(F.trim(_col(label)))
    pattern = r"^(" + "|".join(policy.SPANISH_MONTHS) + r")\s+([0-9]{4})$"
    name = F.regexp_extract(text, pattern, 1)
    year = F.regexp_extract(text, pattern, 2)
    months = F.create_map(
        *[x for i, m in enumerate(policy.SPANISH_MONTHS) for x in (F.lit(m), F.lit(i + 1))]
    )
    return F.when(
        name != "",
        F.make_date(year.cast("int"), F.try_element_at(months, name), F.lit(1)),
    )
