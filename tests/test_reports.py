from __future__ import annotations

import os

import pytest

from courtcast.plans import reports as jobs
from tests.conftest import assert_frames_match, duck, spark_rows

CASES = [
    ("upset_rates", jobs.upset_rates, jobs.UPSET_RATES_SQL, ["season", "seed_gap"]),
    ("conference_strength_history", jobs.conference_strength_history, jobs.CONFERENCE_STRENGTH_HISTORY_SQL, ["conf_abbrev", "season"]),
    ("ranking_system_accuracy", jobs.ranking_system_accuracy, jobs.RANKING_SYSTEM_ACCURACY_SQL, ["season", "system_name"]),
    ("similar_past_teams", jobs.similar_past_teams, jobs.SIMILAR_PAST_TEAMS_SQL, ["team_id", "position"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, key):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_frames_match(spark_rows(job(spark, data_dir)), duck(data_dir, sql), key)
