"""Text cleaning expressions that stay inside the JVM."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters treated as white space when trimming: ASCII controls TAB..CR, the
# file/group/record/unit separators, space, NEL, no-break space, Ogham space
# mark, the Unicode spaces U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; nulls stay null.

    ``btrim`` with an explicit character set runs natively, unlike a regular
    expression replace.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: str | Column) -> Column:
    """Null for null or empty text, the value otherwise."""
    col = _col(c)
    return F.when(col != "", col)


def title_letter_runs(c: str | Column) -> Column:
    """Capitalise every run of letters and lower-case the rest of it.

    ``centro-oeste`` becomes ``Centro-Oeste``: unlike ``initcap``, any
    non-letter (hyphen, digit, apostrophe) starts a new word.
    """
    runs = F.regexp_extract_all(_col(c), F.lit("(\\p{L}+|\\P{L}+)"), 1)
    titled = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))


def normalize_status(c: str | Column) -> Column:
    """Trimmed, lower-cased status used by the cancel and return rules."""
    return F.lower(strip_unicode(c))


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: str | Column) -> Column:
    """Unicode composed form (NFC), so a combining accent equals the precomposed letter.

    Spark has no built-in normalisation; this Arrow-batched helper is the only
    Python step and touches one column.
    """
    return _nfc(_col(c))
