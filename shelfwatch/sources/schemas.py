"""Declared schemas of the raw survey and landings tables.

Reading with a declared schema keeps column types fixed at the boundary and
lets the Parquet reader prune columns without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TOWS = _schema(("mission", S), ("set_no", L), ("tow_date", DATE), ("stratum", S),
               ("tow_dist", D), ("set_type", I), ("lat", D), ("lon", D),
               ("depth_m", D), ("bottom_temp", D), ("remarks", S))

CATCHES = _schema(("mission", S), ("set_no", L), ("species", I), ("size_class", I),
                  ("total_number", D), ("total_weight", D), ("sample_weight", D))

SPECIMENS = _schema(("mission", S), ("set_no", L), ("species", I), ("fish_no", L),
                    ("length_cm", I), ("weight_g", D), ("count", D), ("sex", I))

STRATA = _schema(("stratum", S), ("surface_nm2", D), ("unit", S))

TAXA = _schema(("species", I), ("common_name", S), ("fun_group", S), ("q", D),
               ("len_corr", D), ("mean_weight_kg", D), ("trophic_level", D),
               ("lifespan_yr", D), ("guild", S), ("land_code", I), ("land_share", D))

LANDINGS_SUMMARY = _schema(("year", I), ("area_code", I), ("area_desc", S),
                           ("code", I), ("catch_t", D))

SUB_TRIPS = _schema(("year", I), ("catcher_id", L), ("region", S), ("trip", L),
                    ("sub_trip", I), ("division", S), ("sub_area", S),
                    ("landed_date", DATE))

TRIP_CATCHES = _schema(("year", I), ("catcher_id", L), ("region", S), ("trip", L),
                       ("sub_trip", I), ("source_code", I), ("live_weight", D))

CATCH_RECORDS = _schema(("record_id", L), ("year", I), ("landed_date", DATE),
                        ("entered_at", TS), ("division", S), ("unit", S),
                        ("source_code", I), ("round_weight_kg", D), ("category", S))

CODE_MAPS = _schema(("era", S), ("source_code", I), ("code", I))

GROUP_FLAGS = ("groundfish", "clupeids", "invertebrates", "forage", "flatfish",
               "finfish", "large_pelagics", "gadoids", "skates")

COMMERCIAL_CODES = _schema(("code", I), ("name", S), *[(f, I) for f in GROUP_FLAGS])

UNIT_AREAS = _schema(("unit", S), ("nafo", S), ("esswss", S), ("shelf", S))

CLIMATE_READINGS = _schema(("reading_id", L), ("series", S), ("area", S), ("year", I), ("month", I), ("value", D))

FLEET_TRIPS = _schema(("trip_id", L), ("vessel_id", L), ("fleet", S), ("landed_date", DATE),
                      ("observed", T.BooleanType()),
                      ("discards", T.ArrayType(_schema(("species", I), ("discard_kg", D)))))

SAVED_SHARES = _schema(("forest_id", L), ("area", S), ("period", S), ("response", S), ("predictor", S),
                       ("share_r2", D),
                       ("splits", T.ArrayType(_schema(("tree", I), ("split_value", D), ("gain", D)))))

SAVED_SITES = _schema(("forest_id", L), ("year", I), ("predictor", S), ("value", D))

SCHEMAS: dict[str, T.StructType] = {
    "tows": TOWS,
    "catches": CATCHES,
    "specimens": SPECIMENS,
    "strata": STRATA,
    "taxa": TAXA,
    "landings_summary": LANDINGS_SUMMARY,
    "sub_trips": SUB_TRIPS,
    "trip_catches": TRIP_CATCHES,
    "catch_records": CATCH_RECORDS,
    "code_maps": CODE_MAPS,
    "commercial_codes": COMMERCIAL_CODES,
    "unit_areas": UNIT_AREAS,
    "climate_readings": CLIMATE_READINGS,
    "fleet_trips": FLEET_TRIPS,
    "saved_shares": SAVED_SHARES,
    "saved_sites": SAVED_SITES,
}

# Small lookup tables of constant size: safe to broadcast at any data scale.
LOOKUPS = ("strata", "taxa", "code_maps", "commercial_codes", "unit_areas")
