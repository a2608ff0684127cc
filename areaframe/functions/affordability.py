"""Ratio rounding, affordability classes, colours and money formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Affordability class labels, lowest ratio band first, and the label for rows without a usable ratio.
CLASS_LABELS = [
    "Highly Inclusive: 0-2.9",
    "Inclusive: 3-4.9",
    "At-Risk: 5-9.9",
    "Exclusionary: 10-14.9",
    "Extremely Exclusionary: 15+",
]
NO_DATA = "No Data"
# Upper (inclusive) edges of the first four bands, applied to the ratio rounded to one decimal.
BAND_UPPER_EDGES = [2.9, 4.9, 9.9, 14.9]
# Map colours of the five classes, in the same order as CLASS_LABELS.
CLASS_COLORS = ["#00ff00", "#a6d96a", "#ffffbf", "#fdae61", "#ff0000"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str, decimals: int) -> Column:
    """Scale, round to a whole number with halves to even, scale back (0.25 -> 0.2, 2.95 -> 3.0)."""
    scale = float(10**decimals)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded double ratio; null when either side is null or the denominator is 0."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def affordability_class(rounded: Column | str) -> Column:
    """Right-closed bands over the rounded ratio; null, zero or negative is 'No Data'."""
    r = _c(rounded)
    expr = F.when(r.isNull() | F.isnan(r) | (r <= 0), F.lit(NO_DATA))
    for edge, label in zip(BAND_UPPER_EDGES, CLASS_LABELS):
        expr = expr.when(r <= edge, F.lit(label))
    return expr.otherwise(F.lit(CLASS_LABELS[-1]))


def class_rank(label: Column | str) -> Column:
    """1 (most inclusive) to 5; unknown labels give null."""
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in CLASS_LABELS]), _c(label)), F.lit(0)).cast("int")


def class_color(label: Column | str) -> Column:
    pairs = []
    for lab, col in zip(CLASS_LABELS, CLASS_COLORS):
        pairs += [F.lit(lab), F.lit(col)]
    return F.try_element_at(F.create_map(*pairs), _c(label))


def dollars(col: Column | str) -> Column:
    """Whole dollars with comma grouping: 1234567 -> '$1,234,567', -5 -> '-$5'; null stays null."""
    v = F.rint(_c(col).cast("double"))
    body = F.format_number(F.abs(v), 0)
    return F.when(v.isNull(), F.lit(None).cast("string")).when(v < 0, F.concat(F.lit("-$"), body)).otherwise(
        F.concat(F.lit("$"), body)
    )


def html_escape(col: Column | str) -> Column:
    c = _c(col)
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
