import pytest

from areaframe.plans import reports, survey
from areaframe.plans import reports_sql as q
from tests.helpers import assert_same_rows, duck

CASES = [
    (survey.metro_income_survey, q.METRO_INCOME_SURVEY_SQL),
    (survey.place_survey_values, q.PLACE_SURVEY_VALUES_SQL),
    (survey.survey_payload_cells, q.SURVEY_PAYLOAD_CELLS_SQL),
    (reports.crosswalk_conflicts, q.CROSSWALK_CONFLICTS_SQL),
    (reports.crosswalk_file_profile, q.CROSSWALK_FILE_PROFILE_SQL),
    (reports.block_join_coverage, q.BLOCK_JOIN_COVERAGE_SQL),
    (reports.places_per_state, q.PLACES_PER_STATE_SQL),
    (reports.national_median_place_value, q.NATIONAL_MEDIAN_PLACE_VALUE_SQL),
    (reports.duplicate_summary, q.DUPLICATE_SUMMARY_SQL),
    (reports.layer_extent, q.LAYER_EXTENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(mid_dir, sql))


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_report_matches_sql_on_odd_rows(spark, job, sql):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd), duck(odd, sql))
