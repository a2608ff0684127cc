"""DuckDB statements that state what the home value jobs return.

They run over views named after the raw tables and serve as independent
checks of the Spark jobs in tests.
"""

# Crosswalk data lines with the ids built from their text.
CROSSWALK_LINES_SQL = """
SELECT county || replace(tract, '.', '') || block AS block_2020,
       state || place AS place_2020_id, PlaceName, stab, source_file, line_no
FROM xwalk_rows WHERE line_no > 2
"""

# One place per block: the first data line by file name, then line number.
BLOCK_CROSSWALK_SQL = f"""
SELECT block_2020, place_2020_id, PlaceName, stab
FROM ({CROSSWALK_LINES_SQL}) l
QUALIFY row_number() OVER (PARTITION BY block_2020 ORDER BY source_file, line_no) = 1
"""

# Block values with NaN as null.
BLOCK_VALUES_CLEAN_SQL = """
SELECT block_2020,
       CASE WHEN isnan(p50_avm_202312) THEN NULL ELSE p50_avm_202312 END AS avm_2023,
       CASE WHEN isnan(avg_annual_hpa_2012_2024) THEN NULL ELSE avg_annual_hpa_2012_2024 END
         AS avg_annual_hpa_2012_2024
FROM block_values
"""

# Block values joined with the crosswalk.
BLOCK_PLACE_VALUES_SQL = f"""
SELECT v.block_2020, v.avm_2023, v.avg_annual_hpa_2012_2024, x.place_2020_id, x.PlaceName, x.stab
FROM ({BLOCK_VALUES_CLEAN_SQL}) v JOIN ({BLOCK_CROSSWALK_SQL}) x USING (block_2020)
"""

# Median value and appreciation per place, valued places only.
PLACE_HOME_VALUES_SQL = f"""
SELECT place_2020_id, PlaceName, stab,
       round_even(median(avm_2023), 0) AS avm_2023,
       median(avg_annual_hpa_2012_2024) AS avg_annual_hpa_2012_2024
FROM ({BLOCK_PLACE_VALUES_SQL}) b
WHERE place_2020_id IS NOT NULL AND PlaceName IS NOT NULL AND stab IS NOT NULL
GROUP BY place_2020_id, PlaceName, stab
HAVING median(avm_2023) IS NOT NULL
"""

# Median value and appreciation per tract from all block rows.
TRACT_HOME_VALUES_SQL = f"""
SELECT substr(block_2020, 1, 11) AS tract_2020_id,
       round_even(median(avm_2023), 0) AS avm_2023,
       median(avg_annual_hpa_2012_2024) AS avg_annual_hpa_2012_2024
FROM ({BLOCK_VALUES_CLEAN_SQL}) v
GROUP BY 1
"""
