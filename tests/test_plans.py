"""Physical plans of extracts: the concept filter reaches the observation scan and unused columns are not read."""

import os
import re

import pytest

from carefold.plans import facts


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


@pytest.mark.parametrize("job", [facts.staging_events, facts.biochemistry_panel, facts.care_movements,
                                 facts.oi_prophylaxis])
def test_obs_scan_is_filtered_and_pruned(spark, job):
    df = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    obs_scans = [s for s in _scans(df) if "concept_id" in s]
    assert obs_scans
    for s in obs_scans:
        pushed = re.search(r"PushedFilters: \[([^\]]*)", s).group(1)
        assert "concept_id" in pushed and "EqualTo(voided,0)" in pushed
        assert "value_text" not in s and "value_modifier" not in s
