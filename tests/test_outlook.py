"""Hand-worked cases for class moves, people per class, certainty, ranks and nearest places."""

import math
import random

from areaframe.functions.affordability import CLASS_LABELS, NO_DATA
from areaframe.plans import nearest, outlook, ranking, survey

HIGH, INCLUSIVE, AT_RISK, EXCLUSIONARY, EXTREME = CLASS_LABELS


def test_places_move_to_the_class_of_their_later_value(spark):
    rows = [
        ("1", "M", 280.0, 0.1, 100, HIGH),  # 2.8 grows to 3.1
        ("1", "M", 300.0, -0.1, 100, INCLUSIVE),  # 3.0 falls to 2.7
        ("1", "M", 600.0, 0.1, 100, AT_RISK),
        ("1", "M", 600.0, None, 100, AT_RISK),
        ("1", "M", None, 0.1, 100, NO_DATA),
        ("2", "N", None, None, 100, NO_DATA),
    ]
    columns = "cbsa_2020_id string, cbsa_name string, avm_2023 double, hpa_2012_2024 double, cbsa_income_2022 long, avm_income_ratio_category string"
    df = spark.createDataFrame(rows, columns)
    got = {r.cbsa_2020_id: r for r in outlook.class_moves(df, 1).collect()}
    m = got["1"]
    assert (m.places, m.not_compared, m.moved_less_inclusive, m.moved_more_inclusive) == (3, 2, 1, 1)
    assert (m.highly_inclusive_now, m.inclusive_now, m.at_risk_now) == (1, 1, 1)
    assert (m.highly_inclusive_later, m.inclusive_later, m.at_risk_later) == (1, 1, 1)
    assert (got["2"].places, got["2"].not_compared) == (0, 1)
    still = outlook.class_moves(df, 0).first()
    assert still.moved_less_inclusive == still.moved_more_inclusive == 0


def test_people_count_once_by_the_kept_line(spark):
    line = "source_file string, line_no long, county string, tract string, block string, state string, place string, PlaceName string, stab string, pop20 string"
    lines = [
        ("a", 3, "01001", "1", "1", "01", "00001", "A", "AL", "10"),
        ("a", 4, "01001", "1", "1", "01", "00002", "B", "AL", "99"),  # the block already has a place
        ("a", 5, "01001", "1", "2", "01", "00001", "A", "AL", "-5"),
        ("a", 6, "01001", "1", "3", "01", "00001", "A", "AL", "x"),
        ("a", 7, "01001", "1", "4", "01", "00002", "B", "AL", "30"),
    ]
    people = outlook.place_populations(spark.createDataFrame(lines, line))
    assert {r.place_2020_id: r.population for r in people.collect()} == {"0100001": 10, "0100002": 30}
    places = [
        ("0100001", 2.0, HIGH, "1", "M"),
        ("0100001", None, NO_DATA, "1", "M"),
        ("0100002", 6.0, AT_RISK, "1", "M"),
        ("0100003", 6.0, AT_RISK, "2", "N"),
    ]
    final = spark.createDataFrame(
        places, "place_2020_id string, avm_income_ratio double, avm_income_ratio_category string, cbsa_2020_id string, cbsa_name string"
    )
    got = sorted(tuple(r) for r in outlook.population_by_class(final, people).collect())
    assert got == [("1", "M", AT_RISK, 1, 30, 0.75), ("1", "M", HIGH, 1, 10, 0.25), ("2", "N", AT_RISK, 1, 0, None)]


def test_class_holds_only_within_the_margin(spark):
    body = '[["B19013_001M","GEO_ID"],["10","US00001"],["20","US00001"],["100","US00002"],["-222222222","US00003"],[null,"US00004"]]'
    response = [("B19013", "all", "r1", "2024-01-01", body), ("B19013", "all", "r0", "2023-01-01", '[["GEO_ID"],["US00009"]]')]
    margins = survey.metro_income_margins(
        spark.createDataFrame(response, "table_id string, ucgid string, response_id string, retrieved_at string, body string")
    )
    assert {r.cbsa_2020_id: r.income_margin for r in margins.collect()} == {"00001": 20, "00002": 100, "00003": None, "00004": None}
    rows = [(str(i), "P", f"0000{i}", 290.0, 100, 2.9, HIGH) for i in (1, 2, 3)] + [("4", "P", "00001", None, 100, None, NO_DATA)]
    final = spark.createDataFrame(
        rows,
        "place_2020_id string, place_name string, cbsa_2020_id string, avm_2023 double, cbsa_income_2022 long, "
        "avm_income_ratio double, avm_income_ratio_category string",
    )
    got = {r.place_2020_id: tuple(r)[5:] for r in outlook.certainty(final, margins).collect()}
    assert got == {
        "1": (20, 2.4, 3.6, HIGH, INCLUSIVE, False),
        "2": (100, 1.4, None, HIGH, EXTREME, False),
        "3": (None, None, None, None, None, None),
    }


def test_ranks_equal_a_count_of_greater_ratios(spark):
    dice = random.Random(5)
    rows = [
        (f"{i:03}", "P", dice.choice(["AL", "TX"]), dice.choice("123"), "M", dice.choice([None, -1.0, *range(1, 40)]))
        for i in range(300)
    ]
    rows = [(*r[:5], None if r[5] is None else float(r[5])) for r in rows]
    df = spark.createDataFrame(
        rows, "place_2020_id string, place_name string, state string, cbsa_2020_id string, cbsa_name string, avm_income_ratio double"
    )
    valued = [r for r in rows if r[5] and r[5] > 0]
    want = []
    for position, r in enumerate(sorted(valued, key=lambda r: (-r[5], r[0])), 1):
        above = [o for o in valued if o[5] > r[5]]
        ranks = (len(above), sum(o[2] == r[2] for o in above), sum(o[3] == r[3] for o in above))
        want.append((position, *r, *(n + 1 for n in ranks)))
    assert [tuple(r) for r in ranking.rank_places(df).orderBy("position").collect()] == want


def test_nearest_inclusive_place_equals_brute_force(spark):
    dice = random.Random(3)
    spots = [(f"{i:03}", dice.uniform(-125, -110), dice.uniform(30, 40)) for i in range(60)]
    # far from all others, across the date line, and twice at one spot
    spots += [("900", 179.5, 51.0), ("901", -179.5, 51.0), ("902", 20.0, -45.0), ("903", -100.0, 35.0), ("904", -100.0, 35.0), ("905", -100.0, 35.2)]
    classes = {s[0]: (HIGH, AT_RISK, EXTREME)[i % 3] for i, s in enumerate(spots)}
    classes |= {"900": EXTREME, "901": HIGH, "902": EXCLUSIONARY, "903": INCLUSIVE, "904": INCLUSIVE, "905": EXTREME}
    square = [(-0.1, -0.1), (0.1, -0.1), (0.1, 0.1), (-0.1, -0.1)]
    shapes = [(i, [[[{"x": x + a, "y": y + b} for a, b in square]]]) for i, x, y in spots]
    shapes = spark.createDataFrame(shapes, "GEOID string, geometry array<array<array<struct<x:double,y:double>>>>")
    columns = "place_2020_id string, place_name string, cbsa_name string, avm_income_ratio double, avm_income_ratio_category string"
    final = spark.createDataFrame([(i, "P" + i, "M", 1.0, c) for i, c in classes.items()], columns)

    def km(a, b):
        (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
        h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(h))

    got = {r.place_2020_id: r for r in nearest.nearest_inclusive(final, shapes).collect()}
    where = {i: (x, y) for i, x, y in spots}
    assert set(got) == {i for i, c in classes.items() if c in (EXCLUSIONARY, EXTREME)}
    for i, r in got.items():
        options = sorted((round(km(where[i], where[t]), 6), t) for t, c in classes.items() if c in (HIGH, INCLUSIVE))
        assert r.nearest_place_2020_id == options[0][1] and abs(r.distance_km - options[0][0]) < 1e-5
    assert got["900"].nearest_place_2020_id == "901" and got["905"].nearest_place_2020_id == "903"
    alone = nearest.nearest_inclusive(final.where(final.place_2020_id == "900"), shapes).collect()
    assert [(r.place_2020_id, r.nearest_place_2020_id, r.distance_km) for r in alone] == [("900", None, None)]
