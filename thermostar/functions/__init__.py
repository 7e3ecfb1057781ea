"""Column expressions shared by the operators.

Everything here builds Catalyst expressions from built-in functions, so it
runs inside whole-stage code generation with no Python on the executors.
"""
from thermostar.functions.cells import cell_decimal4, cell_fits_decimal4, cell_is_missing, cell_value, cells_fit_decimal4, decimal4_cells
from thermostar.functions.classify import (
    area_type_of,
    month_number_of,
    parent_name_of,
    period_type_of,
    quarter_of,
)
from thermostar.functions.text import literal_map, strip_ws

__all__ = [
    "area_type_of",
    "cell_decimal4",
    "cell_fits_decimal4",
    "cell_is_missing",
    "cell_value",
    "cells_fit_decimal4",
    "decimal4_cells",
    "literal_map",
    "month_number_of",
    "parent_name_of",
    "period_type_of",
    "quarter_of",
    "strip_ws",
]
