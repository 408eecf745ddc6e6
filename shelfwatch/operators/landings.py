"""Commercial landings from three reporting eras, harmonised and placed in areas.

* summary era (1968-1985): yearly totals per division and landings code;
* trip era (1986-2002): catches per fishing sub-trip, located by the sub-trip;
* record era (2003 on): individual landing records.

Each era is aggregated to (year, unit, code) in tonnes, the eras are stacked,
codes are cleaned and tagged with commercial groups, and the result can be
fanned out to survey species and summed by area.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import constants as K
from shelfwatch.sources.schemas import GROUP_FLAGS

ERA_COLUMNS = ("year", "unit", "code", "catch_t")


def _code_map(code_maps: DataFrame, era: str) -> DataFrame:
    return (code_maps.filter(F.col("era") == era)
            .select("source_code", "code").dropDuplicates(["source_code"]))


def summary_era(landings_summary: DataFrame, years=K.SUMMARY_YEARS,
                divisions=K.SUMMARY_DIVISIONS) -> DataFrame:
    """Summary landings per (year, unit, code): upper-cased division text, repeats counted."""
    unit = F.upper("area_desc")
    return (landings_summary.filter(F.col("year").between(*years) & unit.isin(*divisions))
            .groupBy("year", unit.alias("unit"), "code").agg(F.sum("catch_t").alias("catch_t")))


SUMMARY_ERA_LANDINGS_SQL = """
SELECT year, upper(area_desc) AS unit, code, SUM(catch_t) AS catch_t
FROM landings_summary
WHERE year BETWEEN 1968 AND 1985 AND upper(area_desc) IN ('4VS', '4VN', '4X', '4W')
GROUP BY year, upper(area_desc), code
"""


def trip_era(sub_trips: DataFrame, trip_catches: DataFrame, code_maps: DataFrame,
             years=K.TRIP_YEARS, divisions=K.TRIP_DIVISIONS) -> DataFrame:
    """Trip landings per (year, unit, code); live weight is already in tonnes.

    Catches are summed per sub-trip and species code before the join, so the
    join moves one row per sub-trip and code instead of every catch row.
    """
    keys = ["year", "catcher_id", "region", "trip", "sub_trip"]
    trips = (sub_trips.filter(F.col("year").between(*years) & F.col("division").isin(*divisions))
             .select(*keys, F.concat_ws("", "division", "sub_area").alias("unit"))
             .dropDuplicates(keys + ["unit"]))
    per_trip = (trip_catches.filter(F.col("year").between(*years))
                .groupBy(*keys, "source_code").agg(F.sum("live_weight").alias("catch_t")))
    cond = [per_trip[k] == trips[k] for k in keys if k != "region"]
    cond.append(per_trip["region"].eqNullSafe(trips["region"]))
    joined = per_trip.join(trips, cond).select(per_trip["year"], "unit", "source_code", "catch_t")
    return (joined.join(_code_map(code_maps, "trip"), "source_code")
            .groupBy("year", "unit", "code").agg(F.sum("catch_t").alias("catch_t")))


TRIP_ERA_LANDINGS_SQL = """
WITH s AS (SELECT DISTINCT year, catcher_id, region, trip, sub_trip, division, sub_area FROM sub_trips
           WHERE year BETWEEN 1986 AND 2002 AND division IN ('4VS', '4VN', '4X', '4W'))
SELECT c.year, s.division || COALESCE(s.sub_area, '') AS unit, m.code, SUM(c.live_weight) AS catch_t
FROM trip_catches c
JOIN s ON s.year = c.year AND s.catcher_id = c.catcher_id AND s.trip = c.trip
      AND s.sub_trip = c.sub_trip AND s.region IS NOT DISTINCT FROM c.region
JOIN (SELECT DISTINCT source_code, code FROM code_maps WHERE era = 'trip') m ON m.source_code = c.source_code
GROUP BY c.year, s.division || COALESCE(s.sub_area, ''), m.code
"""


def record_tonnes(kg_col: str = "round_weight_kg") -> F.Column:
    """Kilograms to tonnes rounded half away from zero to 4 places, in exact decimal."""
    return F.round(F.col(kg_col).cast("decimal(24,8)") * F.lit(Decimal("0.001")), 4)


def record_era(catch_records: DataFrame, code_maps: DataFrame, end_year: int = 2022,
               first_year: int = K.RECORD_FIRST_YEAR, divisions=K.RECORD_DIVISIONS,
               excluded_category: str = "OTHER", dedupe: bool = True) -> DataFrame:
    """Record landings per (year, unit, code): each record once, rounded per record, summed."""
    recs = catch_records.filter(F.col("year").between(first_year, end_year)
                                & F.upper("division").isin(*divisions)
                                & F.col("category").isNotNull()
                                & (F.col("category") != excluded_category))
    if dedupe:
        recs = recs.dropDuplicates(["record_id"])
    return (recs.join(_code_map(code_maps, "record"), "source_code")
            .groupBy("year", "unit", "code")
            .agg(F.sum(record_tonnes()).cast("double").alias("catch_t")))


RECORD_ERA_LANDINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM catch_records
           WHERE year BETWEEN 2003 AND 2022 AND upper(division) IN ('4V', '4X', '4W')
             AND category IS NOT NULL AND category <> 'OTHER')
SELECT r.year, r.unit, m.code,
       CAST(SUM(round(CAST(r.round_weight_kg AS DECIMAL(24,8)) * 0.001::DECIMAL(4,3), 4)) AS DOUBLE) AS catch_t
FROM r JOIN (SELECT DISTINCT source_code, code FROM code_maps WHERE era = 'record') m
  ON m.source_code = r.source_code
GROUP BY r.year, r.unit, m.code
"""


def normalize_units(unit: F.Column, aliases=None) -> F.Column:
    """Upper-case a reporting unit and replace whole-value aliases; NULL stays NULL."""
    aliases = aliases or K.UNIT_ALIASES
    u = F.upper(unit)
    return reduce(lambda e, kv: F.when(u == kv[0], F.lit(kv[1])).otherwise(e),
                  aliases.items(), u)


def harmonize(eras: list[DataFrame], commercial_codes: DataFrame | None,
              dropped=K.DROPPED_LANDINGS_CODES, merged=None) -> DataFrame:
    """Stack eras, drop and merge codes (rows stay separate), tag groups, normalise units.

    Without `commercial_codes` the rows are cleaned but not tagged (and no
    code is dropped for lacking a group).
    """
    merged = merged or K.MERGED_LANDINGS_CODES
    stacked = reduce(DataFrame.unionByName, [e.select(*ERA_COLUMNS) for e in eras])
    code = reduce(lambda e, kv: F.when(F.col("code") == kv[0], F.lit(kv[1])).otherwise(e),
                  merged.items(), F.col("code"))
    cleaned = (stacked.filter(~F.col("code").isin(*dropped))
               .select("year", normalize_units(F.col("unit")).alias("unit"),
                       code.alias("code"), "catch_t"))
    if commercial_codes is None:
        return cleaned
    groups = commercial_codes.select("code", "name", *GROUP_FLAGS)
    return cleaned.join(groups, "code").select("year", "unit", "code", "catch_t", "name",
                                               *GROUP_FLAGS)


HARMONIZED_LANDINGS_SQL = f"""
WITH e AS (
  SELECT * FROM ({SUMMARY_ERA_LANDINGS_SQL}) UNION ALL SELECT * FROM ({TRIP_ERA_LANDINGS_SQL})
  UNION ALL SELECT * FROM ({RECORD_ERA_LANDINGS_SQL})),
c AS (
  SELECT year,
         CASE upper(unit) WHEN '4VSA' THEN '4VSB' WHEN '4VSS' THEN '4VSU' WHEN '4VNN' THEN '4VN'
              ELSE upper(unit) END AS unit,
         CASE WHEN code IN (512, 514, 516, 518, 520, 525) THEN 529 WHEN code = 562 THEN 564
              ELSE code END AS code,
         catch_t
  FROM e WHERE code NOT IN (164, 199, 368, 399, 400, 420, 422, 460, 502, 542, 589, 623, 889,
                            900, 901, 902, 905, 906, 908, 922, 923, 927, 956))
SELECT c.year, c.unit, c.code, c.catch_t, g.name, g.groundfish, g.clupeids, g.invertebrates,
       g.forage, g.flatfish, g.finfish, g.large_pelagics, g.gadoids, g.skates
FROM c JOIN commercial_codes g ON g.code = c.code
"""


def apportion_species(harmonized: DataFrame, taxa: DataFrame) -> DataFrame:
    """Fan each landings code out to the survey species it covers, catch x share."""
    shares = (taxa.filter(F.col("land_code").isNotNull())
                         .select(F.col("land_code").alias("code"), "species", "land_share"))
    return (harmonized.join(shares, "code")
            .select("year", "unit", "code", "species",
                    (F.col("catch_t") * F.col("land_share")).alias("catch_t")))


APPORTIONED_LANDINGS_SQL = f"""
WITH h AS ({HARMONIZED_LANDINGS_SQL})
SELECT h.year, h.unit, h.code, t.species, h.catch_t * t.land_share AS catch_t
FROM h JOIN taxa t ON t.land_code = h.code
"""

LANDINGS_SCALES = ("nafo", "esswss", "shelf")


def landings_by_area(apportioned: DataFrame, unit_areas: DataFrame,
                     scales=LANDINGS_SCALES) -> DataFrame:
    """Landings per (scale, area, year, species); units without an area row drop."""
    ua = unit_areas.select("unit", *scales)
    areas = F.array(*[F.struct(F.lit(s).alias("scale"), F.col(s).alias("area")) for s in scales])
    return (apportioned.join(ua, "unit")
            .select("year", "species", "catch_t", F.explode(areas).alias("_sa"))
            .groupBy(F.col("_sa.scale").alias("scale"), F.col("_sa.area").alias("area"),
                     "year", "species")
            .agg(F.sum("catch_t").alias("catch_t")))


LANDINGS_TABLE_SQL = f"""
WITH a AS ({APPORTIONED_LANDINGS_SQL}),
j AS (SELECT a.*, u.nafo, u.esswss, u.shelf FROM a JOIN unit_areas u ON u.unit = a.unit),
s AS (SELECT 'nafo' AS scale, nafo AS area, year, species, catch_t FROM j
      UNION ALL SELECT 'esswss', esswss, year, species, catch_t FROM j
      UNION ALL SELECT 'shelf', shelf, year, species, catch_t FROM j)
SELECT scale, area, year, species, SUM(catch_t) AS catch_t FROM s
GROUP BY scale, area, year, species
"""


def landings_by_commercial_group(harmonized: DataFrame, unit_areas: DataFrame,
                                 flags=GROUP_FLAGS, all_label: str = "ALL") -> DataFrame:
    """Landings per (division, year, commercial group); groups overlap, ALL holds every row."""
    ua = unit_areas.select("unit", F.col("nafo").alias("area"))
    grps = F.array(F.lit(all_label), *[F.when(F.col(f) == 1, F.lit(f)) for f in flags])
    return (harmonized.join(ua, "unit")
            .select("area", "year", "catch_t", F.explode(grps).alias("grp"))
            .filter(F.col("grp").isNotNull())
            .groupBy("area", "year", "grp").agg(F.sum("catch_t").alias("catch_t")))


LANDINGS_BY_GROUP_SQL = f"""
WITH h AS ({HARMONIZED_LANDINGS_SQL}),
j AS (SELECT h.*, u.nafo AS area FROM h JOIN unit_areas u ON u.unit = h.unit),
g AS (SELECT area, year, catch_t, 'ALL' AS grp FROM j
""" + "".join(f"      UNION ALL SELECT area, year, catch_t, '{f}' FROM j WHERE {f} = 1\n"
              for f in GROUP_FLAGS) + """)
SELECT area, year, grp, SUM(catch_t) AS catch_t FROM g GROUP BY area, year, grp
"""
