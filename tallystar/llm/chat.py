"""Formatting conversations for training, checked by parsing them back.

A turn is a header with its role, its text and an end mark. A text is written as
it is if the parser gets it back unchanged; otherwise the strings in it that
could pass for marks are escaped, which the parser undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """One more backslash in every ``<|``, ``<\\|``, ``<\\\\|`` and so on, so that no mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    """One turn in the template; characters of a role that are not letters, digits or ``._-*`` are percent-encoded."""
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """Array of the turns (role, text) of a formatted conversation."""
    turns = F.filter(F.split(formatted, START.replace("|", r"\|")), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        F.try_url_decode(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring_index(F.substr(t, F.locate("\n", t) + 1), END, 1)).alias("text"),
    ))


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id and ``segments``, an array of (text, loss) whose texts in a row are the formatted conversation.

    Turns follow ``turn``, null first; those with the same number are ordered
    by role and text. Null roles and texts count as empty. A model learns from
    the segments whose loss is true: the texts of the assistant, as escaped.
    A conversation is one training sequence, and so one row.
    """
    who, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    turns = rows.select(F.col(conversation).alias("_id"), F.col(turn).alias("_turn"), who.alias("_role"), said.alias("_text"))
    same = parse(render(F.col("_role"), F.col("_text"))) == F.array(F.struct(F.col("_role").alias("role"), F.col("_text").alias("text")))
    turns = turns.withColumn("_written", F.when(same, F.col("_text")).otherwise(escape(F.col("_text"))))
    whole = turns.groupBy("_id").agg(F.array_sort(F.collect_list(F.struct("_turn", "_role", "_text", "_written"))).alias("_turns"))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        F.struct(F.concat(F.lit(START), F.url_encode(t["_role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["_written"].alias("text"), (t["_role"] == LEARNED_ROLE).alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")),
    )))
    source = F.transform("_turns", lambda t: F.struct(t["_role"].alias("role"), t["_text"].alias("text")))
    made = whole.withColumn("segments", segments)
    checked = F.when(parse(formatted_text("segments")) == source, F.col("segments")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not parse back: "), F.col("_id").cast("string"))))
    return made.select(F.col("_id").alias(conversation), checked.alias("segments"))


def formatted_text(segments: str) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def digest_conversations(rows: DataFrame) -> DataFrame:
    """Lengths and checksums of formatted conversations, read back from their segments."""
    made = format_conversations(rows)
    formatted = formatted_text("segments")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = made.select("conv_id", parse(formatted).alias("turns"), learned.alias("learned"), F.length(formatted).cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
