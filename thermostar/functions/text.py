"""Text helpers."""
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: Unicode
# White_Space plus the ASCII separators 0x1C-0x1F.  Spark's trim() would only
# remove blanks, so tabs and no-break spaces need this pattern.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_ws(col) -> Column:
    """Remove surrounding white space (tabs and no-break spaces included)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_WS, "")


def literal_map(mapping: dict) -> Column:
    """A constant MapType expression; Catalyst folds it once per query."""
    items = []
    for key, value in mapping.items():
        items.append(F.lit(key))
        items.append(F.lit(value))
    return F.create_map(*items)
