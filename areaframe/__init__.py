"""areaframe: area-based home value and income analytics on Apache Spark.

The package compares each city (Census place) with the median household income
of its metro area.  Jobs read raw block values, crosswalk lines, survey
responses and boundary layers, roll blocks up to places and tracts with exact
medians, clean and overlay polygons, assign each place the metro it overlaps
most, compute and classify value-to-income ratios, check the results and
export map-ready layers.

Layout:

* ``functions``  column expressions and the small numeric kernels used inside tasks
* ``operators``  reusable DataFrame -> DataFrame operators (medians, keep-first,
  spatial joins, overlays, checks)
* ``sources`` / ``sinks``  file formats (CSV variants, JSON survey bodies,
  GeoJSON, WKB/GeoParquet, zipped shapefiles)
* ``plans``  the end-to-end jobs, each a function of (spark, tables_dir)
* ``streaming``  incremental versions of the roll-up, crosswalk and survey jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
