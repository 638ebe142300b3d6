"""Text columns of a row packed into one value, for rows that are shuffled whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR, ESCAPE = "\x01", "\x02"


def packed(columns: Sequence[str]) -> Column:
    """The text ``columns`` as one text, equal only for rows that are equal in all of them.

    The separator is escaped inside texts, and a null is a lone escape.
    """
    texts = [F.replace(F.replace(F.col(c), F.lit(ESCAPE), F.lit(ESCAPE + "e")), F.lit(SEPARATOR), F.lit(ESCAPE + "s")) for c in columns]
    return F.concat_ws(SEPARATOR, *[F.coalesce(t, F.lit(ESCAPE)) for t in texts])


def pack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The text ``columns`` joined into ``_texts``.

    Spark keeps a number and padding for each text of a row, which compress badly.
    """
    return df.select(*[c for c in df.columns if c not in columns], packed(columns).alias("_texts"))


def unpack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``pack_texts`` with their text ``columns`` again."""
    parts = df.withColumn("_texts", F.split("_texts", SEPARATOR, -1))
    texts = {c: F.get("_texts", F.lit(i)) for i, c in enumerate(columns)}
    plain = {c: F.replace(F.replace(t, F.lit(ESCAPE + "s"), F.lit(SEPARATOR)), F.lit(ESCAPE + "e"), F.lit(ESCAPE)) for c, t in texts.items()}
    return parts.withColumns({c: F.when(texts[c] != ESCAPE, t) for c, t in plain.items()}).drop("_texts")
