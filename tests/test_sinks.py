"""Round trips for the file formats, with awkward rows."""

import csv
import io
import json
import math

import numpy as np
import pyarrow.parquet as pq

from areaframe.functions import geo_arrow, wkb
from areaframe.sinks import geoparquet, shapefile
from areaframe.sinks.text_files import read_data_lines, write_csv, write_csv_records
from areaframe.sources import geojson, wkb_columns

GEOM = "array<array<array<struct<x:double,y:double>>>>"
ROWS = [
    ("0100938", 'ʻOgalü "town", AL', 306600.0, 5e-06, 7),
    ("0200001", "Doña Ana CDP, NM", None, 1e16, -3),
    ("0300002", "plain", 339800.0, None, None),
    ("0400003", "line\nbreak", 0.1 + 0.2, -0.0001, 0),
]
SCHEMA = "id string, name string, v double, w double, n bigint"


def _read_back(spark, path, header):
    text = "\n".join([header] + [r.line for r in read_data_lines(spark, path, header).collect()])
    return list(csv.DictReader(io.StringIO(text)))


def test_plain_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path, header = write_csv(spark, df, f"{scratch}/plain")
    got = {r["id"]: r for r in _read_back(spark, path, header)}
    for rid, name, v, w, n in ROWS:
        r = got[rid]
        assert r["name"] == name
        assert (r["v"] == "" and v is None) or float(r["v"]) == v
        assert (r["w"] == "" and w is None) or float(r["w"]) == w
        assert (r["n"] == "" and n is None) or int(r["n"]) == n
    assert "5e-06" in {r["w"] for r in got.values()} and "339800.0" in {r["v"] for r in got.values()}


def test_every_part_file_starts_with_header(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path, header = write_csv(spark, df, f"{scratch}/parts")
    import glob

    parts = sorted(glob.glob(f"{path}/part-*"))
    assert parts and all(open(p, encoding="utf-8").readline().rstrip("\n") == header for p in parts)


def test_quoted_csv_quotes_text_not_numbers(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path, header = write_csv(spark, df, f"{scratch}/quoted", style="nonnumeric")
    assert header == '"id","name","v","w","n"'
    lines = {r.line for r in read_data_lines(spark, path, header).collect()}
    assert '"0300002","plain",339800.0,"",""' in lines
    assert any(line.startswith('"0100938","ʻOgalü ""town"", AL",306600.0,5e-06,7') for line in lines)


def test_wkb_round_trip_keeps_holes_and_parts(spark):
    shell = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [1.0, 1.0]]
    shape = [[np.array(shell), np.array(hole)], [np.array(shell) + 10]]
    for multi in (None, True):
        back = wkb.decode(wkb.encode(shape, multi))
        assert len(back) == 2 and np.array_equal(back[0][1], np.array(hole))
    assert wkb.encode([])[:5] == b"\x01\x06\x00\x00\x00" and wkb.decode(wkb.encode([])) == []
    rows = [("a", [[[{"x": p[0], "y": p[1]} for p in shell], [{"x": p[0], "y": p[1]} for p in hole]]]), ("b", [])]
    df = spark.createDataFrame(rows, f"GEOID string, geometry {GEOM}")
    enc = wkb_columns.wkb_from_geometry(df, "GEOID", multi=True)
    dec = wkb_columns.geometry_from_wkb(enc, "GEOID")
    got = {r.GEOID: r for r in dec.collect()}
    assert got["b"].geometry == [] and len(got["a"].geometry[0]) == 2
    assert dec.schema["geometry"].metadata == {"crs": "EPSG:4326"}
    again = {r.GEOID: r.wkb for r in wkb_columns.wkb_from_geometry(dec, "GEOID", multi=True).collect()}
    assert again == {r.GEOID: r.wkb for r in enc.collect()}


def test_geoparquet_has_geo_footer(spark, scratch):
    rows = [("a", [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]]])]
    df = spark.createDataFrame(rows, f"id string, geometry {GEOM}")
    path = geoparquet.write_geoparquet(spark, df, f"{scratch}/gp")
    parts = geoparquet.list_parts(path)
    meta = geoparquet.read_geo_metadata(parts[0])
    assert meta["primary_column"] == "geometry" and meta["columns"]["geometry"]["encoding"] == "WKB"
    table = pq.read_table(parts[0])
    assert wkb.decode(table.column("geometry")[0].as_py())[0][0].shape == (4, 2)


def test_geojson_lines_and_collections_read_back(spark, scratch):
    feats = [
        {"type": "Feature", "properties": {"GEOID": "1", "NAMELSAD": "Añasco"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"GEOID": "2", "NAMELSAD": "x"}, "geometry": None},
        {"type": "Feature", "properties": {"GEOID": "3", "NAMELSAD": "y"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
    ]
    with open(f"{scratch}/a.json", "w", encoding="utf-8") as f:
        f.write(json.dumps({"type": "FeatureCollection", "features": feats[:2]}, indent=2))
    with open(f"{scratch}/b.json", "w", encoding="utf-8") as f:
        f.write(json.dumps(feats[2]) + "\n")
    got = {r.properties["GEOID"]: r for r in geojson.read_features(spark, f"{scratch}/*.json").collect()}
    assert got["1"].properties["NAMELSAD"] == "Añasco" and len(got["1"].geometry[0][0]) == 4
    assert got["2"].geometry == [] and len(got["3"].geometry) == 2


def test_shapefile_archive_round_trip():
    fields = shapefile.short_field_names(["avm_income_ratio", "avm_income_ratio_category", "name", "v"])
    names = [f for _, f in fields]
    assert len(set(names)) == 4 and all(len(n) <= 10 for n in names)
    shell = np.array([[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]])
    hole = np.array([[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 1.0]])
    rows = [(3.25, "At-Risk: 5-9.9", "Añasco ʻx", 7), (None, None, "empty", None)]
    data = shapefile.archive_bytes("t", fields, ["F", "C", "C", "N"], rows, [[[shell, hole]], []])
    got_names, got_rows, shapes = shapefile.read_archive(data)
    assert got_names == names
    assert got_rows[0][names[2]] == "Añasco ʻx" and float(got_rows[0][names[0]]) == 3.25
    assert got_rows[1][names[0]] is None and shapes[1] == []
    rings = [r for p in shapes[0] for r in p]
    assert len(rings) == 2 and not math.isnan(rings[0][0][0])


def test_geometry_arrow_codec_round_trip(spark):
    shapes = [[], [[np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]])]]]
    back = geo_arrow.decode(geo_arrow.encode(shapes))
    assert back[0] == [] and np.array_equal(back[1][0][0], shapes[1][0][0])


def test_feature_collections_per_partition_read_back(spark, scratch):
    from areaframe.sinks.geojson import write_collections

    rows = [(str(i), f"p{i}", [[[{"x": 0.0 + i, "y": 0.0}, {"x": 1.0 + i, "y": 0.0}, {"x": 1.0 + i, "y": 1.0}, {"x": 0.0 + i, "y": 0.0}]]])
            for i in range(6)] + [("9", "empty", [])]
    df = spark.createDataFrame(rows, f"GEOID string, NAMELSAD string, geometry {GEOM}").repartition(3)
    write_collections(df, f"{scratch}/fc")
    got = {r.properties["GEOID"]: r.geometry for r in geojson.read_features(spark, f"{scratch}/fc/*.txt").collect()}
    assert set(got) == {r[0] for r in rows} and got["9"] == []
    assert [(p.x, p.y) for p in got["2"][0][0]] == [(2.0, 0.0), (3.0, 0.0), (3.0, 1.0), (2.0, 0.0)]


def test_a_record_with_line_breaks_is_one_row(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for style in ("plain", "nonnumeric"):
        records = write_csv_records(spark, df, f"{scratch}/{style}", style)
        names = [next(csv.reader(io.StringIO(r.line)))[1] for r in records.collect()]
        assert sorted(names) == sorted(name for _, name, *_ in ROWS)
