"""How unusual each year's climate was, measured against what is normal for the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def climate_anomalies(readings: DataFrame, base_start: int = 1991, base_end: int = 2020, band: float = 0.5,
                      width: int = 5) -> DataFrame:
    """Yearly departure from the monthly normals per series and area, with its class, running mean and rank.

    Departures are taken month by month, so a year that lacks its winter readings doesn't look warm. Months without
    a reading in the base period don't count. Readings without an area form an area of their own. `z` and `class` are
    NULL where the base years don't differ, and `running_mean` where one of its `width` years is missing.
    """
    series, in_base = ["series", "area"], F.col("year").between(base_start, base_end)
    monthly = (readings.filter("value is not null").dropDuplicates(["reading_id"])
               .groupBy(F.lower(F.trim("series")).alias("series"), "area", "year", "month").agg(F.avg("value").alias("value")))
    season = Window.partitionBy(*series, "month")
    yearly = (monthly.withColumn("normal", F.avg(F.when(in_base, F.col("value"))).over(season)).filter("normal is not null")
              .groupBy(*series, "year").agg(F.avg(F.col("value") - F.col("normal")).alias("anomaly"),
                                            F.max(F.abs("value")).alias("size")))
    whole = Window.partitionBy(*series)
    around = whole.orderBy("year").rangeBetween(-(width // 2), width // 2)
    spread = F.stddev_samp(F.when(in_base, F.col("anomaly"))).over(whole)
    # Equal years can differ by rounding, which is no spread and gives none of them a higher rank.
    rounding = 1e-12 * F.max("size").over(whole)
    z = F.col("anomaly") / F.col("spread")
    return yearly.withColumn("spread", F.when(spread > rounding, spread)).select(
        *series, "year", "anomaly", z.alias("z"),
        F.when(z > band, "high").when(z < -band, "low").when(z.isNotNull(), "normal").alias("class"),
        F.when(F.count("anomaly").over(around) == width, F.avg("anomaly").over(around)).alias("running_mean"),
        F.rank().over(whole.orderBy(F.round("anomaly", 9).desc())).alias("rnk"))


CLIMATE_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) lower(trim(series)) AS series, area, year, month, value
           FROM climate_readings WHERE value IS NOT NULL),
m AS (SELECT series, area, year, month, AVG(value) AS value FROM r GROUP BY ALL),
n AS (SELECT series, area, month, AVG(value) AS normal FROM m WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL),
y AS (SELECT m.series, m.area, m.year, AVG(m.value - n.normal) AS anomaly
      FROM m JOIN n ON n.series = m.series AND n.area IS NOT DISTINCT FROM m.area AND n.month = m.month GROUP BY ALL),
s AS (SELECT series, area, stddev_samp(anomaly) FILTER (year BETWEEN 1991 AND 2020) AS sd FROM y GROUP BY ALL),
z AS (SELECT y.*, CASE WHEN s.sd > 1e-12 THEN y.anomaly / s.sd END AS z
      FROM y JOIN s ON s.series = y.series AND s.area IS NOT DISTINCT FROM y.area)
SELECT series, area, year, anomaly, z,
       CASE WHEN z > 0.5 THEN 'high' WHEN z < -0.5 THEN 'low' WHEN z IS NOT NULL THEN 'normal' END AS class,
       (SELECT CASE WHEN COUNT(*) = 5 THEN AVG(o.anomaly) END FROM y o WHERE o.series = z.series
          AND o.area IS NOT DISTINCT FROM z.area AND o.year BETWEEN z.year - 2 AND z.year + 2) AS running_mean,
       1 + (SELECT COUNT(*) FROM y o WHERE o.series = z.series AND o.area IS NOT DISTINCT FROM z.area
              AND round(o.anomaly, 9) > round(z.anomaly, 9)) AS rnk
FROM z
"""
