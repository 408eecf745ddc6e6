"""Landing-record checks that decide which yearly landings partitions must be rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import utc_date


def late_records(records: DataFrame, grace_days: int = 90) -> DataFrame:
    """Records keyed in more than `grace_days` after 31 December of their landing year."""
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    days = F.datediff(utc_date("entered_at"), year_end)
    return (records.select("record_id", "year", "entered_at", days.cast("int").alias("days_late"))
            .filter(F.col("days_late") > grace_days).dropDuplicates(["record_id"]))


LATE_LANDING_RECORDS_SQL = """
SELECT DISTINCT ON (record_id) record_id, year, entered_at,
       CAST(CAST(entered_at AS DATE) - make_date(year, 12, 31) AS INTEGER) AS days_late
FROM catch_records
WHERE CAST(entered_at AS DATE) - make_date(year, 12, 31) > 90
"""
