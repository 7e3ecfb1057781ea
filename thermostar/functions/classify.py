"""Area and period classification as column expressions.

Type labels look at the name stripped of surrounding white space.  The
parent, month-number and quarter lookups use the name exactly as written, so
a padded name keeps its type but loses those attributes.
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermostar import vocab
from thermostar.functions.text import literal_map, strip_ws


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def area_type_of(name, strict: bool = False) -> Column:
    """'world', 'continent', 'subregion' or 'country' (the fallback).

    A null name gives NULL, or fails the query when ``strict``.
    """
    n = _c(name)
    s = strip_ws(n)
    label = (
        F.when(s == F.lit(vocab.WORLD), "world")
        .when(s.isin(vocab.CONTINENTS), "continent")
        .when(s.isin(vocab.SUBREGIONS), "subregion")
        .otherwise("country")
    )
    if strict:
        return F.when(n.isNull(), F.raise_error(F.lit("area name is null"))).otherwise(label)
    return F.when(n.isNotNull(), label)


def parent_name_of(name, area_type) -> Column:
    """'World' for a continent, the vocabulary continent of a subregion's
    unstripped name, NULL otherwise (countries never get a parent)."""
    n, t = _c(name), _c(area_type)
    return (
        F.when(t == "continent", F.lit(vocab.WORLD))
        .when(t == "subregion", F.try_element_at(literal_map(vocab.SUBREGION_CONTINENT), n))
    )


def period_type_of(name, strict: bool = False) -> Column:
    """'month', 'season' or 'annual' from the stripped name.

    An unknown name gives NULL, or fails the query when ``strict``.
    """
    n = _c(name)
    label = F.try_element_at(literal_map(vocab.period_names()), strip_ws(n))
    if strict:
        return F.when(
            label.isNull(),
            F.raise_error(F.concat(F.lit("unknown period name: "), F.coalesce(n, F.lit("NULL")))),
        ).otherwise(label)
    return label


def month_number_of(name) -> Column:
    """1-12 for an exactly written month name, else NULL."""
    return F.try_element_at(literal_map(vocab.month_numbers()), _c(name))


def quarter_of(name) -> Column:
    """1-4 for an exactly written season name (Dec-Jan-Feb = 1), else NULL."""
    return F.try_element_at(literal_map(vocab.season_quarters()), _c(name))
