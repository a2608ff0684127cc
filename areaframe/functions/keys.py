"""Column expressions for Census ids and dirty numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; every other value, zero and extremes included, passes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def block_id(county: str = "county", tract: str = "tract", block: str = "block") -> Column:
    """15-digit block id: county + tract without its dots + block.

    ``concat`` (not ``concat_ws``) so that a missing part gives a missing id.
    """
    return F.concat(F.col(county), F.replace(F.col(tract), F.lit("."), F.lit("")), F.col(block))


def place_id(state: str = "state", place: str = "place") -> Column:
    """7-digit place id: state code + place code."""
    return F.concat(F.col(state), F.col(place))


def id_prefix(col: Column | str, n: int) -> Column:
    """First ``n`` characters of an id, as stored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)


def id_suffix(col: Column | str, n: int) -> Column:
    """Last ``n`` characters of an id."""
    c = F.col(col) if isinstance(col, str) else col
    return F.right(c, F.lit(n))


def whole_number(col: Column | str) -> Column:
    """Text read as a whole number: optional sign and digits only, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))
