"""Text renderings of values for CSV and JSON output."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def shortest_float_text(values: pd.Series) -> pd.Series:
    """Shortest decimal that reads back to the same double: plain from 1e-4 up to 1e16
    with '.0' on whole values, otherwise mantissa, 'e' and a signed two-digit exponent."""
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quote_always(col: Column | str) -> Column:
    """Text wrapped in double quotes with inner quotes doubled."""
    return F.concat(F.lit('"'), F.replace(_c(col), F.lit('"'), F.lit('""')), F.lit('"'))


def quote_if_needed(col: Column | str) -> Column:
    """Text quoted only when it holds a comma, a double quote or a line break."""
    c = _c(col)
    return F.when(c.rlike('[,"\\r\\n]'), quote_always(c)).otherwise(c)


def csv_field(col: str, dtype: str, style: str) -> Column:
    """One CSV field of a column of Spark type ``dtype``.

    ``style`` 'plain': text quoted when needed, null empty.  'nonnumeric':
    text always quoted, numbers bare, null written as two double quotes.
    """
    c = F.col(col)
    if dtype in ("double", "float"):
        text = shortest_float_text(c.cast("double"))
    elif dtype in ("bigint", "int", "smallint", "tinyint"):
        text = c.cast("string")
    elif dtype == "boolean":
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    else:
        text = quote_always(c) if style == "nonnumeric" else quote_if_needed(c)
    empty = F.lit('""') if style == "nonnumeric" else F.lit("")
    return F.coalesce(text, empty)


def csv_header(columns: list[str], style: str) -> str:
    if style == "nonnumeric":
        return ",".join('"' + c.replace('"', '""') + '"' for c in columns)
    return ",".join(('"' + c.replace('"', '""') + '"') if any(ch in c for ch in ',"\r\n') else c for c in columns)
