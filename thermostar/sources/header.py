"""Header analysis of a wide file.

The set of year columns is dynamic, so it is read from the schema.  All
header errors are raised here, before any data is scanned.
"""
from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from thermostar import vocab
from thermostar.errors import HeaderError

_YEAR = re.compile(r"^Y([0-9]+)$")


@dataclass(frozen=True)
class WideHeader:
    identifiers: list          # identifier columns, in vocabulary order
    year_columns: dict         # column name -> year, every Y<digits> column
    ignored: list              # other columns, dropped

    def years_between(self, lo: int, hi: int) -> dict:
        return {c: y for c, y in self.year_columns.items() if lo <= y <= hi}

    def valid_year_columns(self) -> dict:
        return self.years_between(vocab.MIN_YEAR, vocab.MAX_YEAR)

    def bad_year_columns(self) -> dict:
        return {c: y for c, y in self.year_columns.items() if not vocab.MIN_YEAR <= y <= vocab.MAX_YEAR}


def inspect_header(df: DataFrame, identifiers=None) -> WideHeader:
    """Split the columns of a wide frame into identifiers and year columns.

    Fails on a missing identifier, on no year column, on a column that starts
    with 'Y' but is not 'Y' plus digits, and on two columns with one year.
    """
    identifiers = list(identifiers or vocab.WIDE_IDENTIFIERS)
    columns = df.columns
    missing = [c for c in identifiers if c not in columns]
    if missing:
        raise HeaderError("missing identifier columns: " + ", ".join(missing))
    years, ignored, bad = {}, [], []
    for c in columns:
        if c in identifiers:
            continue
        if c.startswith("Y"):
            m = _YEAR.match(c)
            if not m:
                bad.append(c)
                continue
            years[c] = int(m.group(1))
        else:
            ignored.append(c)
    if bad:
        raise HeaderError("year columns must be 'Y' plus digits: " + ", ".join(bad))
    if not years:
        raise HeaderError("no year column")
    if len(set(years.values())) != len(years):
        raise HeaderError("two columns name the same year")
    return WideHeader(identifiers, years, ignored)
