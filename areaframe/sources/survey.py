"""Survey service responses: JSON arrays of arrays whose row 0 is the header.

Each body is parsed where it lies (no driver round trip); fields are looked up
by each response's own lower-cased header, because the column order differs
between responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY_SCHEMA = "array<array<string>>"


def numbers_as_text(body: Column) -> Column:
    """A JSON text with its numbers in quotes, so that parsing leaves ``1.50`` and ``1E5`` as they are.

    Between unescaped quotes every second part is a string, whose digits stay.
    """
    slash, quote = F.lit("\x01"), F.lit("\x02")  # JSON strings hold no control characters
    hidden = F.replace(F.replace(body, F.lit("\\\\"), slash), F.lit('\\"'), quote)
    parts = F.transform(
        F.split(hidden, '"'), lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, r"-?[0-9][0-9.eE+-]*", '"$0"')).otherwise(part)
    )
    return F.replace(F.replace(F.array_join(parts, '"'), quote, F.lit('\\"')), slash, F.lit("\\\\"))


def parsed(responses: DataFrame) -> DataFrame:
    """Add ``header`` (lower-cased row 0) and ``rows`` (later rows) to each response."""
    arr = F.from_json(numbers_as_text(F.col("body")), BODY_SCHEMA)
    return responses.withColumn("_arr", arr).withColumns(
        {
            "header": F.transform(F.col("_arr")[0], lambda h: F.lower(h)),
            "rows": F.when(F.size("_arr") > 1, F.slice("_arr", 2, F.size("_arr") - 1)).otherwise(
                F.array().cast(BODY_SCHEMA)
            ),
        }
    ).drop("_arr")


def field(row: Column, header: Column, name: str) -> Column:
    """Cell of ``row`` under header name ``name`` (null when the header lacks it)."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(row, pos.cast("int")))


def latest_per_geography(responses: DataFrame, keys: list[str]) -> DataFrame:
    """Of responses sharing ``keys``, the one with the latest ``retrieved_at``, ties to the largest id."""
    packed = F.struct("retrieved_at", "response_id", *[c for c in responses.columns if c not in (*keys, "retrieved_at", "response_id")])
    best = responses.groupBy(*keys).agg(F.max(packed).alias("_r"))
    return best.select(*keys, "_r.*")


def data_rows(responses: DataFrame) -> DataFrame:
    """One row per data row of each body, with the header beside it."""
    return parsed(responses).select(
        "response_id", "table_id", "header", F.posexplode("rows").alias("_pos", "row")
    ).withColumn("row_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


def payload_cells(responses: DataFrame) -> DataFrame:
    """One row per data cell, named by its response's header."""
    rows = data_rows(responses)
    return rows.select(
        "response_id",
        "table_id",
        "row_no",
        F.posexplode("header").alias("_col", "field"),
        "row",
    ).select(
        "response_id",
        "table_id",
        "row_no",
        "field",
        F.try_element_at(F.col("row"), (F.col("_col") + 1).cast("int")).alias("value"),
    )
