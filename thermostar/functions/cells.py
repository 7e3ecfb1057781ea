"""Parsing of the raw year cells of the wide file.

Cells are text.  A cell is missing when it is null, empty or one of the
missing tokens; otherwise it must be a number.
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermostar import vocab


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def cell_is_missing(col) -> Column:
    c = _c(col)
    return c.isNull() | c.isin(vocab.MISSING_TOKENS)


def cell_value(col, strict: bool = True) -> Column:
    """The cell as a double, NULL when missing.

    With ``strict`` a cell that is neither missing nor a number fails the
    query, as a bad number would fail any load of the file; otherwise it
    becomes NULL.
    """
    c = _c(col)
    number = c.try_cast("double")
    if strict:
        number = F.when(
            number.isNull(),
            F.raise_error(F.concat(F.lit("year cell is not a number: "), c)),
        ).otherwise(number)
    return F.when(cell_is_missing(c), F.lit(None).cast("double")).otherwise(number)


def cell_decimal4(col, strict: bool = False) -> Column:
    """The decimal text of the cell rounded to 4 places, ties away from zero.

    Rounding the text (not the double) keeps 1.00185 -> 1.0019.  NULL when
    missing.  A cell that is not a number, or does not fit decimal(10,4)
    after rounding, fails the query when ``strict``; otherwise it is NULL.
    """
    c = _c(col)
    number = c.try_cast("decimal(10,4)")
    if strict:
        number = F.when(number.isNull(), F.raise_error(F.concat(F.lit("year cell does not fit decimal(10,4): "), c))).otherwise(number)
    return F.when(cell_is_missing(c), F.lit(None).cast("decimal(10,4)")).otherwise(number)


def cell_fits_decimal4(col) -> Column:
    """True when the cell is missing or a finite number that fits decimal(10,4)."""
    c = _c(col)
    return cell_is_missing(c) | c.try_cast("decimal(10,4)").isNotNull()


def decimal4_cells(cols: list) -> Column:
    """The cells of several columns as one array of rounded decimals.

    One expression serves all cells, so a plan stays small however many year
    columns a file has.
    """
    return F.transform(F.array(*cols).cast("array<string>"), lambda c: cell_decimal4(c))


def cells_fit_decimal4(cols: list) -> Column:
    """True when every cell is missing or a number that fits decimal(10,4)."""
    return F.forall(F.array(*cols).cast("array<string>"), cell_fits_decimal4)
