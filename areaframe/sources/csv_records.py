"""CSV records from large files, read in splits although quoted fields may hold line breaks.

Spark cuts a text file into splits, and each task reads lines of its own. Whether a line starts a
record depends on all quotes before it: a record is open while their number is odd. So each split
counts its quotes and the lines that would start a record in either case; running sums over the
splits then settle how each begins, and the number of its first record. Lines of one record only
are complete where they are read. The few that are parts of a longer record meet in a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "file string, split bigint, line string, at bigint, before bigint, quotes bigint, even bigint, odd bigint"


def _decoded(lines: pa.Array, encoding: str) -> pa.Array:
    if encoding.lower() in ("utf-8", "utf8"):
        try:
            return lines.cast(pa.string())
        except pa.ArrowInvalid:
            pass  # some bytes are no UTF-8; they are replaced below
    return pa.array([line.decode(encoding, "replace") for line in lines.to_pylist()], pa.string())


def _numbered(batches, encoding: str):
    """Lines of each split with their place, the quotes before and in them, and the record starts so far.

    ``even`` counts the lines up to this one with an even number of quotes before them in the
    split, ``odd`` the others. Only these sums are kept from batch to batch.
    """
    names = [column.split()[0] for column in LINE_SCHEMA.split(", ")]
    split, at, quotes_before, even_before = None, 0, 0, 0
    for batch in batches:
        files, splits, lines = (batch.column(i) for i in range(3))
        start = 0
        while start < batch.num_rows:
            own = (files[start].as_py(), splits[start].as_py())
            if own != split:
                split, at, quotes_before, even_before = own, 0, 0, 0
            same = pc.and_(pc.equal(files, files[start]), pc.equal(splits, splits[start]))
            end = pc.index(same.slice(start), False).as_py()
            end = batch.num_rows if end < 0 else start + end
            part = lines.slice(start, end - start)
            quotes = pc.cast(pc.count_substring(part, b'"'), pa.int64())
            through = pc.add(pc.cumulative_sum(quotes), quotes_before)
            before = pc.subtract(through, quotes)
            even = pc.add(pc.cumulative_sum(pc.subtract(1, pc.bit_wise_and(before, 1))), even_before)
            places = pa.array(range(at + 1, at + 1 + len(part)), pa.int64())
            columns = [files.slice(start, len(part)), splits.slice(start, len(part)), _decoded(part, encoding), places, before, quotes, even]
            yield pa.RecordBatch.from_arrays([*columns, pc.subtract(places, even)], names=names)
            at, quotes_before, even_before, start = at + len(part), through[-1].as_py(), even[-1].as_py(), end


def read_csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8", glob: str = "*") -> DataFrame:
    """(file, record_no, record): the text of every record of every CSV file under ``path``, numbered from 1 per file.

    Records end at line breaks outside quotes, which are left out; \\r\\n counts as one. Empty
    lines are no records but keep their numbers. Quotes stand around whole fields only, and are
    doubled within. A file whose last quote stays open fails the read, as its records cannot be
    told apart.
    """
    # The line end is named, so that Spark leaves a \r where it is.
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"),
    ).mapInArrow(lambda batches: _numbered(batches, encoding), LINE_SCHEMA)

    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    closed = F.pmod(F.col("quotes_before"), F.lit(2)) == 0
    in_file = Window.partitionBy("file")
    begins = (
        lines.groupBy("file", "split")
        .agg(F.max(F.col("before") + F.col("quotes")).alias("quotes"), F.max("even").alias("even"), F.max("odd").alias("odd"))
        .withColumn("quotes_before", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)))
        .withColumn("starts", F.when(closed, F.col("even")).otherwise(F.col("odd")))
        .select(
            F.col("file").alias("__file"),
            F.col("split").alias("__split"),
            closed.alias("closed"),
            F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records_before"),
            (F.sum("quotes").over(in_file) % 2 == 1).alias("unclosed"),
        )
    )
    complain = F.raise_error(F.concat(F.lit("a quote stays open in "), F.col("file"))).cast("boolean")
    starts_record = (F.pmod(F.col("before"), F.lit(2)) == 0) == F.col("closed")
    placed = (
        lines.join(begins, (F.col("file") == F.col("__file")) & (F.col("split") == F.col("__split")))
        .where(F.when(F.col("unclosed"), complain).otherwise(True))
        .select(
            "file",
            (F.col("records_before") + F.when(F.col("closed"), F.col("even")).otherwise(F.col("odd"))).alias("record_no"),
            (starts_record & (F.col("quotes") % 2 == 0)).alias("whole"),
            F.struct("split", "at", F.col("line").alias("text")).alias("line"),
        )
    )
    whole = placed.where("whole").select("file", "record_no", F.col("line.text").alias("record"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("line")), lambda x: x["text"]), "\n")
    pieces = placed.where("NOT whole").groupBy("file", "record_no").agg(joined.alias("record"))
    records = whole.union(pieces).withColumn("record", F.regexp_replace("record", "\r$", ""))
    return records.where("record != ''")
