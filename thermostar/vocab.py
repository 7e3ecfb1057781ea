"""Vocabularies and thresholds of the indicator data.

Matching against every list here is exact and case-sensitive.
"""

# The single name of the top level of the area hierarchy.
WORLD = "World"

# Continents and their subregions, in the publisher's order.
CONTINENT_SUBREGIONS = {
    "Africa": ["Eastern Africa", "Middle Africa", "Northern Africa", "Southern Africa", "Western Africa"],
    "Americas": ["Caribbean", "Central America", "South America", "Northern America"],
    "Asia": ["Central Asia", "Eastern Asia", "South-eastern Asia", "Southern Asia", "Western Asia"],
    "Europe": ["Eastern Europe", "Northern Europe", "Southern Europe", "Western Europe"],
    "Oceania": ["Australia and New Zealand", "Melanesia", "Micronesia", "Polynesia"],
}

CONTINENTS = list(CONTINENT_SUBREGIONS)

# Subregion name -> continent name.
SUBREGION_CONTINENT = {sub: cont for cont, subs in CONTINENT_SUBREGIONS.items() for sub in subs}

SUBREGIONS = list(SUBREGION_CONTINENT)

# English month names; the month number is the position, from 1.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Season spellings by quarter (1 = December-January-February): the long form
# uses ASCII hyphens, the short form en dashes (U+2013).
SEASONS_LONG = ["December-January-February", "March-April-May", "June-July-August", "September-October-November"]
SEASONS_SHORT = ["Dec–Jan–Feb", "Mar–Apr–May", "Jun–Jul–Aug", "Sep–Oct–Nov"]

# The only annual period.
ANNUAL = "Meteorological year"

# Area and period type labels.
AREA_TYPES = ["world", "continent", "subregion", "country"]
PERIOD_TYPES = ["month", "season", "annual"]

# Metric names that the reports read.
TEMPERATURE_CHANGE = "Temperature change"
STANDARD_DEVIATION = "Standard Deviation"

# Valid years (both bounds kept) and the plausible range of a change, in degrees C.
MIN_YEAR = 1880
MAX_YEAR = 2200
MIN_PLAUSIBLE_CHANGE = -20.0
MAX_PLAUSIBLE_CHANGE = 20.0

# Cell texts that mean "no value".
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "n/a", "#N/A", "<NA>"]

# Identifier columns of the wide file and their names in the long rows.
WIDE_IDENTIFIERS = ["area_code", "m49_code", "area", "months_code", "months", "element_code", "element", "unit"]
LONG_NAMES = {"area": "area_name", "months": "period_name", "element": "element_name"}

# Maximum text widths of the staging columns.
STAGING_WIDTHS = {"m49_code": 10, "area_name": 200, "period_name": 50, "element_name": 100, "unit": 20}


def month_numbers():
    """Month name -> number 1..12."""
    return {name: i + 1 for i, name in enumerate(MONTHS)}


def season_quarters():
    """Season spelling (both forms) -> quarter 1..4."""
    out = {}
    for i, (long_name, short_name) in enumerate(zip(SEASONS_LONG, SEASONS_SHORT)):
        out[long_name] = i + 1
        out[short_name] = i + 1
    return out


def period_names():
    """Every known period name -> its period type."""
    out = {m: "month" for m in MONTHS}
    out.update({s: "season" for s in season_quarters()})
    out[ANNUAL] = "annual"
    return out
