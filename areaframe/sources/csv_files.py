"""Header CSV files read by column name, ids kept as text.

Spark binds the columns of all files by the header of the first. Files of one set may order their
columns differently, so records are read as plain fields here, and each file's own header says
which field is which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaframe.sources.csv_records import read_csv_records


def read_csv_typed(spark: SparkSession, path: str, columns: dict[str, str], encoding: str = "UTF-8") -> DataFrame:
    """Columns named in ``columns`` (name -> Spark type), empty fields as null.

    All files hold the same columns, in any order. A file without a header fails the read. Large
    files are read by many tasks, also where quoted fields hold line breaks.
    """
    options = {"encoding": encoding, "escape": '"', "multiLine": True, "lineSep": "\n"}
    names = [c.removesuffix("\r") for c in spark.read.options(**options, header=True).csv(path).columns]
    missing = [c for c in columns if c not in names]
    if missing:
        raise ValueError(f"columns not in the files' header: {missing}")
    slots = [f"field_{i}" for i in range(len(names))]
    parsed = F.from_csv("record", ", ".join(f"{s} string" for s in slots), {"escape": '"'})
    records = read_csv_records(spark, path, encoding).select("file", "record_no", parsed.alias("r"))
    records = records.select("file", "record_no", F.array(*[F.col("r")[s] for s in slots]).alias("fields"))
    is_header = F.lit(True)
    for name in columns:
        is_header &= F.array_position("fields", F.lit(name)) > 0
    headers = records.where((F.col("record_no") == 1) & is_header).select("file", F.col("fields").alias("header"))
    no_header = F.raise_error(F.concat(F.lit("no header with the wanted columns in "), F.col("file"))).cast("array<string>")
    # One expression, so that files of a single record are checked for a header as well.
    is_data = F.when(F.size("header") == 0, False).otherwise(F.col("record_no") > 1)
    data = records.join(headers, "file", "left").withColumn("header", F.coalesce("header", no_header)).where(is_data)

    def value(name: str, kind: str):
        text = F.nullif(F.try_element_at("fields", F.array_position("header", F.lit(name)).cast("int")), F.lit(""))
        return (text if kind == "string" else text.try_cast(kind)).alias(name)

    return data.select(*[value(name, kind) for name, kind in columns.items()])
