"""Domain constants of the continental-shelf survey and landings.

These are default parameter values; every operator that uses one takes it as
an argument, so another survey can supply its own.
"""

# Standard tow length in nautical miles; catches are scaled to it.
STANDARD_TOW_NM = 1.75

# Net wing spread in feet: 35 up to 1981 and 41 from 1982; feet per nautical mile.
NET_WIDTH_FT_OLD, NET_WIDTH_FT_NEW, NET_CHANGE_YEAR = 35.0, 41.0, 1982
FEET_PER_NM = 6080.2

# Set biomass above this many kg is an outlier and zeroed, except for the exempt species (spiny dogfish).
OUTLIER_KG = 8000.0
OUTLIER_EXEMPT_SPECIES = (220,)

# Mean weight (kg) used when a species has none on record.
DEFAULT_MEAN_WEIGHT_KG = 0.5

# Years in which non-finite abundance (from a zero mean weight) is repaired to 1.
REPAIR_YEARS = (2012,)

# Species codes from this value up are not animals (debris, eggs, unidentified matter).
NON_ANIMAL_SPECIES = 9000

# Survey strata bounds of the 4VWX management unit.
STRATUM_MIN, STRATUM_MAX = 440, 495
SURVEY_UNIT = "4VWX"
SUMMER_MONTHS = (6, 7, 8)

# First year of the stratified series.
FIRST_SERIES_YEAR = 1970

# Logistic catchability at length per group: q = g / (1 + exp(-(a + b * length * len_corr))).
# Values are (a, b, g): cod, haddock, pelagic gadoids, demersal gadoids, flatfish, ling, small pelagics.
CATCHABILITY_GROUPS = {
    "cod": (-5.14, 0.141, 0.870),
    "haddock": (-2.80, 0.0661, 1.5),
    "pg": (-4.61, 0.0789, 0.58),
    "dg": (-3.50, 0.0925, 0.968),
    "ff": (-4.35, 0.111, 0.831),
    "ling": (-13.9, 0.193, 1.66),
    "sp": (-17.7165, 0.175, 37710.7),
}

# Fishing-power factors of the older survey vessels, by mission prefix and species:
# (prefixes, species, max length or None, factor). HAM and ATC: 0.8 for cod, witch and
# yellowtail; ATC only: 1.2 for haddock and 0.7 for American plaice at 28 cm or less.
VESSEL_FACTORS = (
    (("HAM", "ATC"), (10, 41, 42), None, 0.8),
    (("ATC",), (11,), None, 1.2),
    (("ATC",), (40,), 28, 0.7),
)

# Survey strata of each NAFO division on the shelf.
DIVISION_STRATA = {
    "4VN": tuple(range(440, 443)),
    "4VS": tuple(range(443, 453)),
    "4W": tuple(range(453, 467)),
    "4X": tuple(range(470, 479)) + tuple(range(480, 486)) + tuple(range(490, 496)),
}
# Eastern (ESS) and western (WSS) shelf, by division.
DIVISION_REGION = {"4VN": "ESS", "4VS": "ESS", "4W": "ESS", "4X": "WSS"}
SHELF = "SHELF"
AREA_SCALES = ("strat", "nafo", "esswss", "shelf")

# Landings codes dropped before harmonising (not fish, or not comparable across eras).
DROPPED_LANDINGS_CODES = (164, 199, 368, 399, 400, 420, 422, 460, 502, 542, 589, 623,
                          889, 900, 901, 902, 905, 906, 908, 922, 923, 927, 956)
# Landings codes merged into one: clam codes into 529 and a whelk code into 564.
MERGED_LANDINGS_CODES = {512: 529, 514: 529, 516: 529, 518: 529, 520: 529, 525: 529, 562: 564}

# Reporting-unit aliases of the record era.
UNIT_ALIASES = {"4VSA": "4VSB", "4VSS": "4VSU", "4VNN": "4VN"}

# Divisions kept in each landings era.
SUMMARY_DIVISIONS = ("4VS", "4VN", "4X", "4W")
TRIP_DIVISIONS = ("4VS", "4VN", "4X", "4W")
RECORD_DIVISIONS = ("4V", "4X", "4W")
SUMMARY_YEARS, TRIP_YEARS, RECORD_FIRST_YEAR = (1968, 1985), (1986, 2002), 2003
