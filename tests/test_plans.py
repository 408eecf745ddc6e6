"""Physical plans of the main jobs: no Cartesian products, nested-loop joins or row-wise Python UDFs,
and filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelfwatch.plans import forest_jobs as fj
from shelfwatch.plans import jobs

JOBS = [jobs.stratified_biomass_by_area, jobs.survey_table, jobs.set_totals, jobs.landings_table,
        jobs.harmonized_landings, jobs.length_weight_fits, jobs.numbers_at_length, jobs.group_biomass,
        jobs.kernel_density, fj.design_table, fj.pooled_forests, fj.model_performance,
        fj.combined_curves, fj.indicator_status_report]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_row_udf(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = _plan(jobs.valid_tows(spark, small_dir))
    scan = plan[plan.index("Scan parquet"):]
    assert "EqualTo(set_type,1)" in scan
    assert "ReadSchema: struct<mission:string,set_no:bigint,tow_date:date,stratum:string,tow_dist:double," \
           "set_type:int>" in scan
