"""Conversations as training text that parses back into the same turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The grammar: START role "\n" text END, repeated. Both marks are single tokens of common chat models.
START = "<|im_start|>"
END = "<|im_end|>\n"
_PIECE_END = r"<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """Puts a backslash into every ``<|``, after those that are there already, so no mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Takes one backslash out again; the inverse of ``escape`` on every text."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_out(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_in(role: Column) -> Column:
    # A doubled backslash is set aside while "\n" is read, so that the two cannot be confused.
    parts = F.split(unescape(role), r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(formatted, _PIECE_END, -1)

    def turn(piece: Column) -> Column:
        body = F.substring(piece, len(START) + 1, 2**31 - 1)
        line = F.locate("\n", body)
        return F.struct(
            _role_in(F.left(body, line - 1)).alias("role"), unescape(F.substring(body, line + 1, F.lit(2**31 - 1))).alias("text")
        )

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_chats(
    turns: DataFrame, learn_roles: tuple[str, ...] = ("assistant",), id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row for each conversation: its id, ``formatted`` text, loss ``mask`` and ``exact``.

    ``mask`` lists (start, length) in code points of ``formatted``: the texts of
    ``learn_roles``, which a model learns to write. Turns come by number; equal
    numbers by role, then text; repeated rows are turns of their own. NULL roles
    and texts are empty, NULL ids are one conversation.

    Each turn is rendered as it is and parsed back. Where the parser does not
    return the same single turn, because the text holds marks or looks escaped,
    the turn is escaped. ``exact`` says whether the finished conversation parses
    into its source turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    plain = parse(render(_role_out(F.col("role")), F.col("text")))
    same = (F.size(plain) == 1) & (F.get(plain, 0)["text"] == F.col("text")) & ~F.contains(F.col("text"), F.lit("<|"))
    by_turn = Window.partitionBy("id").orderBy("turn", "role", "text")
    placed = (
        rows.withColumn("written", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
        .withColumn("piece", render(_role_out(F.col("role")), F.col("written")))
        .withColumn("end", F.sum(F.char_length("piece")).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("at", F.row_number().over(by_turn))
        .withColumn("length", F.char_length("written"))
    )
    learnt = F.struct((F.col("end") - len(END) - F.col("length")).alias("start"), F.col("length").cast("long").alias("length"))
    whole = placed.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece", "role", "text"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role").isin(*learn_roles), learnt))).alias("mask"),
    )
    source = F.transform("pieces", lambda p: F.struct(p["role"].alias("role"), p["text"].alias("text")))
    formatted = whole.select("id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"), "mask", source.alias("source"))
    return formatted.select(F.col("id").alias(id_col), "formatted", "mask", (parse(F.col("formatted")) == F.col("source")).alias("exact"))


def masked_text(formatted: Column, mask: Column) -> Column:
    """The source text under a loss mask, span after span."""
    return F.array_join(F.transform(mask, lambda m: unescape(F.substring(formatted, m["start"].cast("int") + 1, m["length"].cast("int")))), "")
