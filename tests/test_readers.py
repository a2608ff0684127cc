"""Typed CSV reads, GeoParquet reads and coordinate-system handling."""

import csv
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from areaframe.sources.survey import payload_cells
from areaframe.functions.geometry_columns import reproject
from areaframe.sinks import geoparquet
from areaframe.sources.archives import first_header, read_csv_lines, read_zipped_csv
from areaframe.sources.csv_files import read_csv_typed
from areaframe.sources.wkb_columns import read_geoparquet

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def test_typed_csv_keeps_leading_zeros_and_picks_by_name(spark, scratch):
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as f:
        f.write('cbsa_income_2022,extra,cbsa_2020_id\n61953,"x, y",01020\n,z,10100\nabc,q,00007\n')
    df = read_csv_typed(spark, f"{scratch}/a.csv", {"cbsa_2020_id": "string", "cbsa_income_2022": "bigint"})
    assert df.columns == ["cbsa_2020_id", "cbsa_income_2022"]
    assert sorted(tuple(r) for r in df.collect()) == [("00007", None), ("01020", 61953), ("10100", None)]
    with pytest.raises(ValueError):
        read_csv_typed(spark, f"{scratch}/a.csv", {"missing": "string"})


def test_each_file_names_its_own_columns(spark, scratch):
    # made-up names with everything that quoting has to protect
    name = 'A "b", c\r\nd\n e '
    quoted = '"' + name.replace('"', '""') + '"'
    with open(f"{scratch}/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write(f'"id","name","v"\n"01",{quoted},1.5\n"02","",\n')
    with open(f"{scratch}/b.csv", "w", encoding="utf-8", newline="") as f:
        f.write("v,name,id\n2.5, ñ ,03\n,,\n")
    rows = read_csv_typed(spark, scratch, {"id": "string", "name": "string", "v": "double"}).collect()
    assert sorted(map(tuple, rows), key=str) == [("01", name, 1.5), ("02", None, None), ("03", " ñ ", 2.5), (None, None, None)]
    with open(f"{scratch}/c.csv", "w", encoding="utf-8") as f:
        f.write("1,2,3\n")
    with pytest.raises(Exception, match="no header"):
        read_csv_typed(spark, scratch, {"id": "string", "v": "double"}).collect()


def test_geoparquet_read_back(spark, scratch):
    ring = [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]
    rows = [("a", "A", [[ring]]), ("b", "B", []), ("a", None, [[ring], [ring[::-1]]])]
    df = spark.createDataFrame(rows, f"id string, name string, geometry {GEOM}")
    for form in (f"{scratch}/plain", f"file:{scratch}/short", f"file://{scratch}/long"):
        back = read_geoparquet(spark, geoparquet.write_geoparquet(spark, df, form))
        assert back.count() == 3 and df.exceptAll(back).isEmpty()


def test_reprojection_systems(spark):
    df = spark.createDataFrame([([[[{"x": -100.0, "y": 40.0}]]],)], f"geometry {GEOM}")
    same = df.select(reproject("geometry", "EPSG:4269", "EPSG:4326").alias("g")).first().g
    assert same[0][0][0].x == -100.0
    there = df.select(reproject("geometry", "EPSG:4326", "EPSG:3857").alias("g"))
    back = there.select(reproject(F.col("g"), "EPSG:3857", "EPSG:4326").alias("h")).first().h
    assert abs(back[0][0][0].x + 100.0) < 1e-9 and abs(back[0][0][0].y - 40.0) < 1e-9
    with pytest.raises(ValueError):
        reproject("geometry", "EPSG:2163", "EPSG:4326")


def test_numbers_in_survey_bodies_keep_their_text(spark):
    body = r'[["Name","B 1","c"],["a \"7\", 8 \\", 1.50, null],["-3,4",-1E5,"\\\"9"],[true,0.10,12]]'
    rows = [(1, "t", body), (2, "t", None), (3, "t", '[["x"]]')]
    found = payload_cells(spark.createDataFrame(rows, "response_id long, table_id string, body string")).collect()
    cells = {(r.row_no, r.field): r.value for r in found}
    assert [cells[i, "b 1"] for i in (1, 2, 3)] == ["1.50", "-1E5", "0.10"]
    assert [cells[i, "name"] for i in (1, 2, 3)] == ['a "7", 8 \\', "-3,4", "true"]
    assert [cells[i, "c"] for i in (1, 2, 3)] == [None, '\\"9', "12"]


def test_one_file_with_quoted_line_breaks_is_read_in_splits(spark, scratch):
    rng = random.Random(5)
    made_up = ["plain", 'say "hi"', "a,b", "two\nlines", "\n\n", "", "one\r\nmore", '"', "é"]
    rows = [[str(i), rng.choice(made_up), rng.choice(made_up)] for i in range(3000)]
    with open(f"{scratch}/long name+.csv", "w", encoding="latin-1", newline="") as f:
        csv.writer(f).writerows([["id", "a", "b"], *rows])
    with open(f"{scratch}/short.csv", "w", encoding="latin-1", newline="") as f:
        f.write('id,a,b\n\n1,"x\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_csv_lines(spark, f"{scratch}/long*")
        found = {r.line_no: r.fields for r in lines.collect()}
        typed = read_csv_typed(spark, f"{scratch}/long*", {"b": "string", "id": "int"}, encoding="ISO-8859-1").collect()
        assert spark.read.text(f"{scratch}/long*").rdd.getNumPartitions() > 20
        with pytest.raises(Exception, match="a quote stays open"):
            read_csv_lines(spark, f"{scratch}/short.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {i + 1: fields for i, fields in enumerate([["id", "a", "b"], *rows])}
    assert lines.first().source_file == "long name+.csv"
    assert sorted((r.id, r.b or "") for r in typed) == [(i, fields[2]) for i, fields in enumerate(rows)]


def test_members_of_archives_are_read_one_by_one(spark, scratch):
    with zipfile.ZipFile(f"{scratch}/a.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("x/1.csv", 'v,id\n1.50,"01"\n,"0\n2"\n')
        z.writestr("2.CSV", "id,other,v\n03,z,\n")
        z.writestr("empty.csv", "")
        z.writestr("notes.txt", "id,v\n9,9\n")
    with zipfile.ZipFile(f"{scratch}/none.zip", "w"):
        pass
    rows = read_zipped_csv(spark, scratch, ["id", "v"]).collect()
    assert {r.id: r.v for r in rows} == {"01": "1.50", "0\n2": None, "03": None} and len(rows) == 3


def test_first_header_of_the_first_file(spark, scratch):
    for name, text in (("c.csv", "x,y\n1,2\n"), ("b.csv", 'pl\xe4ce,"a, ""b"""\n1,2\n'), ("a.csv", "")):
        with open(os.path.join(scratch, name), "w", encoding="latin-1") as f:
            f.write(text)
    assert first_header(spark, scratch) == ["pl\xe4ce", 'a, "b"']
