"""CSV export: every row of each output lands in its (variant, scale) folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import jobs
from shelfwatch.sources.tables import Tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_export_counts_match_outputs(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    manifest = {(r["table"], r["variant"], r["scale"]): r["rows"]
                for r in jobs.survey_export_csv(spark, data_dir).collect()}
    t = Tables(spark, data_dir)
    for name, (df, by) in jobs._outputs(t, 2022).items():
        variant = F.col("variant") if "variant" in by else F.lit(None).cast("string")
        expected = {(name, r["variant"], r["scale"]): r["n"]
                    for r in df.groupBy(variant.alias("variant"), "scale").count()
                    .withColumnRenamed("count", "n").collect()}
        got = {k: v for k, v in manifest.items() if k[0] == name}
        assert got == expected, name
