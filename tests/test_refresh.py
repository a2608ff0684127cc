"""The end-to-end refresh: check rows, all outputs or none, the same after a stop or a rerun."""

import os

import pytest

from areaframe import stages
from areaframe.plans import exports, refresh
from areaframe.session import WORK_DIR_CONF

#: Thresholds that the smallest tables, a few places of many states, can pass.
REGION = {
    "place_thresholds": {"min_places": 20, "states": 11, "tract_states": 52},
    "min_rows": 20,
    "states": 6,
    "prefix": "48",
}


@pytest.fixture
def own_work_dir(spark, scratch):
    """The session with a working folder that no other run has published to."""
    stages.forget_stages()
    spark.conf.set(WORK_DIR_CONF, scratch)
    yield spark
    spark.conf.unset(WORK_DIR_CONF)
    stages.forget_stages()


def files_below(folder):
    # Part files are named anew by each write, so sets are told by their folder and size.
    found = [os.path.join(at, name) for at, _, names in os.walk(folder.removeprefix("file:")) for name in names]
    return sorted((os.path.relpath(os.path.dirname(f), folder.removeprefix("file:")), os.path.getsize(f)) for f in found)


def test_refresh_reports_all_checks_and_reruns_identically(spark, small_dir):
    first = sorted(tuple(r) for r in refresh.affordability_refresh(spark, small_dir).collect())
    stages.forget_stages()
    again = sorted(tuple(r) for r in refresh.affordability_refresh(spark, small_dir).collect())
    assert first == again
    assert {r[0] for r in first} == {"place_values", "boundaries", "final"}
    assert len(first) == 20
    # the national thresholds cannot pass on the smallest tables, so nothing is published
    assert all(r[5] is False for r in first)


def test_other_thresholds_are_checked_anew(spark, small_dir):
    def expected(**thresholds):
        rows = refresh.affordability_refresh(spark, small_dir, **thresholds).where("stage = 'final'").collect()
        return {r["check"]: r["expected"] for r in rows}

    assert expected(min_rows=0) != expected()


def test_a_region_publishes_all_outputs_at_once_and_only_once(own_work_dir, small_dir, monkeypatch):
    spark = own_work_dir

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    assert refresh.published_folder(spark, small_dir) is None
    with monkeypatch.context() as m:
        m.setattr(exports, "feature_geoparquet", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.affordability_refresh(spark, small_dir, **REGION)
    assert refresh.published_folder(spark, small_dir) is None

    rows = refresh.affordability_refresh(spark, small_dir, **REGION).collect()
    assert all(r.passed and r.published for r in rows)
    folder = refresh.published_folder(spark, small_dir)
    files = files_below(folder)
    sets = {os.path.dirname(f"{name}/").split("/")[0] for name, _ in files}
    assert len(sets) == 11 and not [name for name in sets if ".tmp-" in name]
    ids = [r.place_2020_id for r in spark.read.parquet(f"{folder}/place_geoparquet").orderBy("_metadata.file_name").collect()]
    assert len(ids) > 20 and ids == sorted(ids)

    stages.forget_stages()
    refresh.affordability_refresh(spark, small_dir, **REGION)
    assert refresh.published_folder(spark, small_dir) == folder and files_below(folder) == files
    assert len(stages.list_names(spark, os.path.dirname(folder))) == 2  # the other is what the stopped run left
