"""What observers saw aboard fishing trips, and how many vessels carried one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.indicators import shannon_diversity


def discard_diversity(trips: DataFrame, first_other_code: int = 9000) -> DataFrame:
    """Number, weight and Shannon diversity of discarded species per fleet, year and quarter.

    Repeated rows of a trip count once. Codes from `first_other_code` on aren't animals.
    """
    keys = ["fleet", "year", "quarter"]
    discards = (trips.filter(F.size("discards") > 0).dropDuplicates(["trip_id"])
                .select("fleet", F.year("landed_date").alias("year"), F.quarter("landed_date").alias("quarter"),
                        F.explode("discards").alias("_d")))
    weights = (discards.select(*keys, "_d.species", "_d.discard_kg").filter(F.col("species") < first_other_code)
               .groupBy(*keys, "species").agg(F.sum("discard_kg").alias("kg")).filter("kg > 0"))
    totals = weights.groupBy(*keys).agg(F.sum("kg").alias("discard_kg"))
    return shannon_diversity(weights, keys, "kg").join(totals, keys).select(*keys, "n_species", "discard_kg", "h")


def observer_coverage(trips: DataFrame) -> DataFrame:
    """Vessels that landed in each fleet and year, and how many of them carried an observer at least once.

    `observed` is NULL where no trip of the fleet and year reports whether one was aboard.
    """
    vessels = (trips.groupBy("fleet", F.year("landed_date").alias("year"), "vessel_id")
               .agg(F.bool_or("observed").alias("seen")))
    return vessels.groupBy("fleet", "year").agg(
        F.count(F.lit(1)).alias("total"), F.sum(F.col("seen").cast("int")).alias("observed"))


DISCARD_DIVERSITY_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM fleet_trips),
e AS (SELECT fleet, year(landed_date)::INTEGER AS year, quarter(landed_date)::INTEGER AS quarter,
             unnest(discards) AS d FROM t),
s AS (SELECT fleet, year, quarter, d.species AS species, SUM(d.discard_kg) AS kg FROM e WHERE d.species < 9000
      GROUP BY fleet, year, quarter, d.species HAVING SUM(d.discard_kg) > 0),
p AS (SELECT *, kg / SUM(kg) OVER (PARTITION BY fleet, year, quarter) AS p FROM s)
SELECT fleet, year, quarter, COUNT(*) AS n_species, SUM(kg) AS discard_kg, -SUM(p * ln(p)) AS h
FROM p GROUP BY fleet, year, quarter
"""

OBSERVED_VESSEL_PERCENT_SQL = """
WITH v AS (SELECT fleet, year(landed_date)::INTEGER AS year, vessel_id, bool_or(observed) AS seen
           FROM fleet_trips GROUP BY ALL),
p AS (SELECT fleet, year, 100.0::DOUBLE * SUM(seen::INTEGER) / COUNT(*) AS percent FROM v GROUP BY fleet, year)
SELECT fleet, year, CASE WHEN fleet = 'fixed' THEN COALESCE(percent, 0) ELSE percent END AS percent FROM p
"""
