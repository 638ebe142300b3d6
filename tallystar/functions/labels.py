"""Card labels for period-over-period changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UP_ARROW = "▲ "
DOWN_ARROW = "▼ "
COMPARISON_SUFFIX = " vs. ano anterior"


def change_label(value: str | Column, scale: float = 100.0, unit: str = "%") -> Column:
    """Arrow, |value * scale| with two decimals and a decimal comma, unit and suffix.

    Null input gives null. Rounding is half away from zero; there is no
    thousands separator. ``0.666666`` gives ``▲ 66,67% vs. ano anterior``.
    """
    v = F.col(value) if isinstance(value, str) else value
    v = v.cast("double")
    magnitude = F.round(F.abs(v * F.lit(scale)), 2).cast("decimal(38,2)").cast("string")
    arrow = F.when(v >= 0, F.lit(UP_ARROW)).otherwise(F.lit(DOWN_ARROW))
    text = F.concat(arrow, F.translate(magnitude, ".", ","), F.lit(unit), F.lit(COMPARISON_SUFFIX))
    return F.when(v.isNotNull(), text)


def percent_label(value: str | Column) -> Column:
    """Label of a relative change shown in percent."""
    return change_label(value, 100.0, "%")


def points_label(value: str | Column) -> Column:
    """Label of a margin difference shown unscaled, in points."""
    return change_label(value, 1.0, " p.p.")
