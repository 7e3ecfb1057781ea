"""Patterns over the years that the warming of countries has in common."""
from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermostar.operators.ids import stored
from thermostar.operators.reports import annual_by_country

# Tasks carry the functions of this module with them, so executors need only the third-party libraries.
register_pickle_by_value(sys.modules[__name__])

NEGLIGIBLE = 1e-12


def country_deviations(rows: DataFrame) -> DataFrame:
    """(m49_code, year, cell): annual change less the country's mean, 0 where
    a value is missing; countries without values are left out."""
    annual = annual_by_country(rows).groupBy("m49_code", "year").agg(F.max("temperature_change").cast("double").alias("value"))
    means = annual.groupBy("m49_code").agg(F.avg("value").alias("mean")).where("mean is not null")
    return annual.join(means, "m49_code").select("m49_code", "year", F.coalesce(F.col("value") - F.col("mean"), F.lit(0.0)).alias("cell"))


def table_of(series: pd.DataFrame, years: list[int]) -> np.ndarray:
    """A row per series and a column per year of ``years``, from arrays of years and cells."""
    table = np.zeros((len(series), len(years)))
    if len(series):
        rows = np.repeat(np.arange(len(series)), series["years"].map(len))
        table[rows, np.searchsorted(years, np.concatenate(series["years"].to_list()))] = np.concatenate(series["cells"].to_list())
    return table


def products_of_years(cells: DataFrame, years: list[int]) -> np.ndarray:
    """For each two years, the product of their cells summed over countries.

    Every task sums the countries it holds; the result has a row and a column
    per year, however many countries there are.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(years), len(years)))
        for batch in batches:
            total += (table := table_of(batch, years)).T @ table
        yield pd.DataFrame({"year": range(len(years)), "products": list(total)})

    series = cells.groupBy("m49_code").agg(F.collect_list(F.struct("year", "cell")).alias("cells"))
    sums = (series.select(F.col("cells.year").alias("years"), F.col("cells.cell").alias("cells")).mapInPandas(add_up, "year int, products array<double>")
            .select("year", F.posexplode("products").alias("other", "product")).groupBy("year", "other").agg(F.sum("product")))
    total = np.zeros((len(years), len(years)))
    for year, other, product in sums.collect():
        total[year, other] = product
    return total


def warming_patterns(rows: DataFrame, patterns: int = 5) -> tuple[DataFrame, DataFrame]:
    """(patterns, loadings): the strongest common patterns, and how far each country follows them.

    The patterns are the right singular vectors of the table of countries by
    years (see ``country_deviations``), with the share of all squared cells
    that each explains.  They are scaled to length 1 and point so that they
    rise over the years.  There are fewer if the table has a lower rank.
    """
    spark = rows.sparkSession
    cells = stored(country_deviations(rows), "deviations")
    years = [r["year"] for r in cells.select("year").distinct().orderBy("year").collect()]  # at most one per valid year
    products = products_of_years(cells, years)
    strengths, vectors = np.linalg.eigh(products) if years else (np.empty(0), np.empty((0, 0)))
    found, whole = [], float(np.trace(products))
    for number, at in enumerate(np.argsort(strengths)[::-1][:patterns], 1):
        if strengths[at] > NEGLIGIBLE * whole:
            weights = vectors[:, at] * (-1 if vectors[:, at] @ (np.array(years) - np.mean(years)) < 0 else 1)
            found += [(number, year, float(w), float(strengths[at] / whole)) for year, w in zip(years, weights, strict=True)]
    table = spark.createDataFrame(found, "pattern int, year int, weight double, explained_share double")
    loadings = cells.join(F.broadcast(table), "year").groupBy("m49_code", "pattern").agg(F.sum(F.col("cell") * F.col("weight")).alias("loading"))
    return table, loadings
