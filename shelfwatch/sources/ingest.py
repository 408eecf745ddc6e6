"""Ingest raw tables with a declared schema, validate rows, and quarantine failures.

Each ingest writes one table with a `status` partition (clean / quarantine)
and a `year` partition, so the clean rows land partitioned by year and the
work runs once; the returned DataFrame reads the clean rows back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.columns import utc_date
from shelfwatch.sources.schemas import CATCH_RECORDS, TOWS
from shelfwatch.sources.stages import write_stage


def first_failure(checks: list[tuple[str, F.Column]]) -> F.Column:
    """Name of the first failing check (a check passes when its condition is true)."""
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def check_tows(tows: DataFrame) -> DataFrame:
    """Distinct tows with trimmed stratum text and the reason a tow is quarantined (or NULL)."""
    reason = first_failure([("missing_tow_dist", F.col("tow_dist").isNotNull()),
                            ("non_positive_tow_dist", F.col("tow_dist") > 0)])
    cols = [F.trim("stratum").alias(c) if c == "stratum" else F.col(c) for c in TOWS.fieldNames()]
    return tows.dropDuplicates(["mission", "set_no"]).select(*cols, reason.alias("reason"))


def check_catch_records(records: DataFrame) -> DataFrame:
    """Distinct landing records with the first failed check (or NULL when clean)."""
    reason = first_failure([
        ("missing_weight", F.col("round_weight_kg").isNotNull()),
        ("negative_weight", F.col("round_weight_kg") >= 0),
        ("year_mismatch", F.col("year") == F.year("landed_date")),
        ("entered_before_landing", utc_date("entered_at") >= F.col("landed_date")),
    ])
    return records.dropDuplicates(["record_id"]).select(*CATCH_RECORDS.fieldNames(), reason.alias("reason"))


def _split_write(spark: SparkSession, checked: DataFrame, year: F.Column, out: str,
                 columns: list[str]) -> DataFrame:
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    write_stage(checked.withColumn("status", status).withColumn("year_part", year), out,
                ["status", "year_part"])
    return spark.read.parquet(f"{out}/status=clean").select(*columns)


def ingest_tows(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read tows with the declared schema; clean tows go to `out/status=clean/year_part=Y`."""
    checked = check_tows(spark.read.schema(TOWS).parquet(path))
    return _split_write(spark, checked, F.year("tow_date"), out, TOWS.fieldNames())


def ingest_catch_records(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Read landing records with the declared schema; clean ones land partitioned by year."""
    checked = check_catch_records(spark.read.schema(CATCH_RECORDS).parquet(path))
    return _split_write(spark, checked, F.col("year"), out, CATCH_RECORDS.fieldNames())


INGEST_CATCH_RECORDS_SQL = """
SELECT DISTINCT ON (record_id) * FROM catch_records
WHERE round_weight_kg IS NOT NULL AND round_weight_kg >= 0 AND year = year(landed_date)
  AND entered_at >= CAST(landed_date AS TIMESTAMPTZ)
"""

INGEST_TOWS_SQL = """
SELECT DISTINCT ON (mission, set_no) mission, set_no, tow_date, trim(stratum) AS stratum, tow_dist,
       set_type, lat, lon, depth_m, bottom_temp, remarks
FROM tows WHERE tow_dist IS NOT NULL AND tow_dist > 0
"""
