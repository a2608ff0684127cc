"""DuckDB statements that state what the survey and report jobs return.

They run over views named after the raw tables and serve as independent
checks of the Spark jobs in tests.
"""

from areaframe.plans.home_values_sql import BLOCK_CROSSWALK_SQL, CROSSWALK_LINES_SQL, PLACE_HOME_VALUES_SQL, TRACT_HOME_VALUES_SQL


def _latest_estimates(table_id: str, id_chars: int, id_col: str, value_col: str) -> str:
    est = f"{table_id.lower()}_001e"
    return f"""
WITH r AS (
  SELECT * FROM survey_responses WHERE table_id = '{table_id}'
  QUALIFY row_number() OVER (PARTITION BY ucgid ORDER BY retrieved_at DESC, response_id DESC) = 1),
p AS (SELECT json_transform(body, '[["VARCHAR"]]') AS a FROM r),
h AS (SELECT list_transform(a[1], lambda x: lower(x)) AS header, unnest(a[2:]) AS row FROM p)
SELECT right(row[list_position(header, 'geo_id')], {id_chars}) AS {id_col},
       CASE WHEN regexp_full_match(row[list_position(header, '{est}')], '[+-]?[0-9]+')
            THEN TRY_CAST(row[list_position(header, '{est}')] AS BIGINT) END AS {value_col}
FROM h
"""


# Median household income per metro from the latest income response.
METRO_INCOME_SURVEY_SQL = _latest_estimates("B19013", 5, "cbsa_2020_id", "cbsa_income_2022")

# Survey median home value per place from the latest response per requested geography.
PLACE_SURVEY_VALUES_SQL = _latest_estimates("B25077", 7, "place_2020_id", "place_home_value_census_2022")

# Every data cell of every survey body, named by its response's own header.
SURVEY_PAYLOAD_CELLS_SQL = """
WITH p AS (SELECT response_id, table_id, json_transform(body, '[["VARCHAR"]]') AS a FROM survey_responses),
r AS (SELECT response_id, table_id, a, generate_subscripts(a, 1) AS i FROM p),
c AS (SELECT response_id, table_id, i - 1 AS row_no, a[1] AS header, a[i] AS row,
             generate_subscripts(a[1], 1) AS j FROM r WHERE i > 1)
SELECT response_id, table_id, CAST(row_no AS INTEGER) AS row_no, lower(header[j]) AS field, row[j] AS value FROM c
"""

# Blocks whose data lines name more than one place, with the place of their first line.
CROSSWALK_CONFLICTS_SQL = f"""
SELECT block_2020, count(DISTINCT place_2020_id) AS places, count(*) AS lines,
       count(DISTINCT source_file) AS files,
       first(place_2020_id ORDER BY source_file, line_no) AS kept_place_2020_id
FROM ({CROSSWALK_LINES_SQL}) l
GROUP BY block_2020 HAVING count(DISTINCT place_2020_id) >= 2
"""

# Lines, header lines, states, blocks and unnamed lines per crosswalk file.
CROSSWALK_FILE_PROFILE_SQL = """
SELECT source_file,
       count(*) FILTER (WHERE line_no <= 2) AS header_lines,
       count(*) FILTER (WHERE line_no > 2) AS data_lines,
       min(line_no) FILTER (WHERE line_no > 2) AS first_line,
       max(line_no) FILTER (WHERE line_no > 2) AS last_line,
       count(DISTINCT state) FILTER (WHERE line_no > 2) AS states,
       count(DISTINCT county || replace(tract, '.', '') || block) FILTER (WHERE line_no > 2) AS blocks,
       count(*) FILTER (WHERE line_no > 2)
         - count(DISTINCT county || replace(tract, '.', '') || block) FILTER (WHERE line_no > 2) AS repeated_blocks,
       count(*) FILTER (WHERE line_no > 2 AND PlaceName IS NULL) AS unnamed_lines
FROM xwalk_rows GROUP BY source_file
"""

# Blocks with a value, a place, both or only one, per two-character prefix.
BLOCK_JOIN_COVERAGE_SQL = f"""
WITH v AS (SELECT DISTINCT block_2020 FROM block_values),
x AS (SELECT block_2020 FROM ({BLOCK_CROSSWALK_SQL}) c),
b AS (SELECT coalesce(v.block_2020, x.block_2020) AS id, v.block_2020 IS NOT NULL AS hv, x.block_2020 IS NOT NULL AS hx
      FROM v FULL JOIN x ON v.block_2020 = x.block_2020)
SELECT substr(id, 1, 2) AS state,
       count(*) FILTER (WHERE hv) AS value_blocks, count(*) FILTER (WHERE hx) AS xwalk_blocks,
       count(*) FILTER (WHERE hv AND hx) AS in_both, count(*) FILTER (WHERE hv AND NOT hx) AS value_only,
       count(*) FILTER (WHERE hx AND NOT hv) AS xwalk_only
FROM b GROUP BY 1
"""

# Valued places and tracts per two-character prefix.
PLACES_PER_STATE_SQL = f"""
WITH p AS (SELECT substr(place_2020_id, 1, 2) AS state, count(*) AS places FROM ({PLACE_HOME_VALUES_SQL}) q GROUP BY 1),
t AS (SELECT substr(tract_2020_id, 1, 2) AS state, count(*) AS tracts FROM ({TRACT_HOME_VALUES_SQL}) q GROUP BY 1)
SELECT coalesce(p.state, t.state) AS state, coalesce(places, 0) AS places, coalesce(tracts, 0) AS tracts
FROM p FULL JOIN t ON p.state = t.state
"""

# Number, median and mean of place home values.
NATIONAL_MEDIAN_PLACE_VALUE_SQL = f"""
SELECT count(*) AS places, median(avm_2023) AS median_avm_2023, avg(avm_2023) AS mean_avm_2023
FROM ({PLACE_HOME_VALUES_SQL}) q
"""

# Rows, distinct keys and distinct whole rows of the block file, crosswalk data lines and place values.
DUPLICATE_SUMMARY_SQL = f"""
WITH l AS ({CROSSWALK_LINES_SQL}),
xl AS (SELECT x.* EXCLUDE (source_file, line_no) FROM xwalk_rows x WHERE line_no > 2),
pv AS ({PLACE_HOME_VALUES_SQL})
SELECT 'block_values' AS source, (SELECT count(*) FROM block_values) AS rows,
       (SELECT count(DISTINCT block_2020) FROM block_values) AS distinct_keys,
       (SELECT count(*) FROM block_values) - (SELECT count(DISTINCT block_2020) FROM block_values) AS repeated_keys,
       (SELECT count(*) FROM block_values) - (SELECT count(*) FROM (SELECT DISTINCT * FROM block_values)) AS repeated_rows
UNION ALL
SELECT 'xwalk_rows', (SELECT count(*) FROM l), (SELECT count(DISTINCT block_2020) FROM l),
       (SELECT count(*) FROM l) - (SELECT count(DISTINCT block_2020) FROM l),
       (SELECT count(*) FROM xl) - (SELECT count(*) FROM (SELECT DISTINCT * FROM xl))
UNION ALL
SELECT 'place_home_values', (SELECT count(*) FROM pv), (SELECT count(DISTINCT place_2020_id) FROM pv),
       (SELECT count(*) FROM pv) - (SELECT count(DISTINCT place_2020_id) FROM pv),
       (SELECT count(*) FROM pv) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pv))
"""

# Bounding box and feature counts of each boundary layer.
LAYER_EXTENT_SQL = """
WITH pts AS (
  SELECT 'place' AS layer, unnest(flatten(flatten(geometry))) AS p FROM place_shapes
  UNION ALL SELECT 'metro', unnest(flatten(flatten(geometry))) FROM metro_shapes
  UNION ALL SELECT 'water', unnest(flatten(flatten(geometry))) FROM water_areas),
counts AS (
  SELECT 'place' AS layer, count(*) AS features, count(*) FILTER (WHERE len(flatten(flatten(geometry))) = 0) AS empty_features FROM place_shapes
  UNION ALL SELECT 'metro', count(*), count(*) FILTER (WHERE len(flatten(flatten(geometry))) = 0) FROM metro_shapes
  UNION ALL SELECT 'water', count(*), count(*) FILTER (WHERE len(flatten(flatten(geometry))) = 0) FROM water_areas),
box AS (SELECT layer, min(p.x) AS min_x, min(p.y) AS min_y, max(p.x) AS max_x, max(p.y) AS max_y FROM pts GROUP BY layer)
SELECT c.layer, features, empty_features, min_x, min_y, max_x, max_y FROM counts c LEFT JOIN box USING (layer)
"""
