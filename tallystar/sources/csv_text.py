"""Parsing CSV extract files held as text lines (file_name, line_no, line).

A quote opens a quoted field only at the start of a field, and a quoted field
may span lines. Whether a line ends inside one depends on where it starts, so
both cases are worked out for each line on its own: it ends inside or outside
in either case, or keeps or turns the state. Running over a file, the latest
line of the first kind and the number of turns since then give the state.
Records are then gathered line by line and split into fields with a regular
expression, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.text import strip_unicode
from tallystar.operators.ranking import chunked_last_value, chunked_running_sum
from tallystar.schema import REQUIRED_COLUMNS
from tallystar.sources.extract import NULL_TOKENS

_QUOTED = '"(?:[^"]++|"")*+'
# A comma and the field after it: text in quotes, where two stand for one, with
# anything that follows the closing quote; or any run without commas.
_FIELD = f',({_QUOTED}(?:"[^,]*+)?|[^,]*+)'
# Complete fields, then a quoted one without its closing quote.
_ENDS_INSIDE = f'^(?:(?:{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+{_QUOTED}\\z'


def split_fields(record: F.Column) -> F.Column:
    """Fields of one CSV record, outer quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)

    def unquoted(f: F.Column) -> F.Column:
        inner = F.regexp_extract(f, f"(?s)^({_QUOTED})", 1)
        rest = F.substr(f, F.length(inner) + 2)
        return F.concat(F.replace(F.substr(inner, F.lit(2)), F.lit('""'), F.lit('"')), rest)

    return F.transform(raw, lambda f: F.when(f.startswith('"'), unquoted(f)).otherwise(f))


def records(lines: DataFrame, chunk_rows: int = 1 << 16, order: Sequence[str] = ("line_no",),
            chunk: str | None = None) -> DataFrame:
    """(file_name, record, first_line, record_text) per CSV record; empty lines outside quotes skipped.

    ``record`` numbers the records of a file from 1 (the header). Lines are
    taken in ``order`` within each file (default ``line_no``). A trailing
    carriage return is dropped; lines of one record are joined with a line
    feed. The quote balance and the record numbers are running sums over each
    file, computed chunk by chunk (fixed line ranges, or the ``chunk``
    column) so a very large file is spread over many tasks.
    """
    order = list(order)
    text = F.regexp_replace("line", "\r$", "")
    df = lines.select("file_name", *order, *([chunk] if chunk else []), text.alias("line"))
    after_outside = F.col("line").rlike(_ENDS_INSIDE).cast("int")
    after_inside = F.concat(F.lit('"'), F.col("line")).rlike(_ENDS_INSIDE).cast("int")
    df = df.withColumns({"_after_out": after_outside, "_after_in": after_inside})
    turns = F.when((F.col("_after_out") == 1) & (F.col("_after_in") == 0), 1).otherwise(0)
    df = chunked_running_sum(df, "file_name", order, turns, "_turns", chunk_rows, chunk)
    settled = F.when(F.col("_after_out") == F.col("_after_in"), (F.col("_after_out") + F.col("_turns")) % 2)
    df = chunked_last_value(df, "file_name", order, settled, "_settled", chunk_rows, chunk)
    ends_inside = (F.coalesce("_settled", F.lit(0)) + F.col("_turns")) % 2 == 1
    df = df.withColumn("_ends", F.when(ends_inside, 0).otherwise(1)).drop("_after_out", "_after_in", "_turns", "_settled")
    df = df.where((F.col("line") != "") | (F.col("_ends") == 0))  # an empty line that ends outside quotes began there
    df = chunked_running_sum(df, "file_name", order, F.col("_ends"), "_ended", chunk_rows, chunk)
    df = df.withColumn("record", F.col("_ended") - F.col("_ends") + 1)
    grouped = df.groupBy("file_name", "record").agg(
        F.min(F.struct(*order)).alias("first_line"),
        F.sort_array(F.collect_list(F.struct(*order, "line"))).alias("_lines"),
    )
    return grouped.select("file_name", "record", "first_line",
                          F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("record_text"))


def headers(recs: DataFrame) -> DataFrame:
    """(file_name, columns): header names of line 1, byte-order mark and outer space removed."""
    head = recs.where(F.col("record") == 1)
    names = F.transform(split_fields(F.col("record_text")),
                        lambda n: strip_unicode(F.regexp_replace(n, "^\\x{FEFF}", "")))
    return head.select("file_name", names.alias("columns"))


def missing_columns(heads: DataFrame) -> DataFrame:
    """(file_name, missing_column) for every required column a header lacks."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return heads.select("file_name", F.explode(F.filter(required, lambda c: ~F.array_contains("columns", c))).alias("missing_column"))


def parse_extract_text(lines: DataFrame, recs: DataFrame | None = None, chunk_rows: int = 1 << 16) -> DataFrame:
    """Data records by header name: file_name, record_no and the 22 required text columns.

    Null tokens become null; columns a file lacks are null; extra columns are
    dropped. ``recs`` may pass records already built from ``lines``.
    """
    recs = records(lines, chunk_rows) if recs is None else recs
    heads = headers(recs)
    data = recs.where(F.col("record") > 1).join(heads, "file_name")
    data = data.select("file_name", (F.col("record") - 1).cast("bigint").alias("record_no"),
                       split_fields(F.col("record_text")).alias("_f"), "columns")
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])

    def field(name: str) -> F.Column:
        pos = F.array_position("columns", F.lit(name))
        value = F.when(pos > 0, F.try_element_at("_f", pos.cast("int")))
        return F.when(~F.array_contains(tokens, value), value).alias(name)

    return data.select("file_name", "record_no", *[field(c) for c in REQUIRED_COLUMNS])
