"""Reference SQL of the jobs whose results are exactly defined.

Each statement is DuckDB SQL over views named after the input tables
(temperature_wide, temperature_revisions, area_codes, element_codes).  The
statements live in ``operators/sql`` beside the operators they describe:
``star_tables.sql`` holds the common table expressions (long rows,
dimensions, fact, star rows) and every other file the final query of one
job, named after it.  Tests run them to check the Spark jobs.
"""
from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
# Common table expressions, in dependency order.
PRELUDES = ["star_tables.sql", "revision_tables.sql"]


def _prelude() -> str:
    parts = [(SQL_DIR / name).read_text(encoding="utf-8").strip().rstrip(",") for name in PRELUDES
             if (SQL_DIR / name).exists()]
    return "WITH " + ",\n".join(parts) + "\n"


# Jobs whose result is the union of other jobs' results.
UNIONS = {
    "integrity_report": ["check_not_null", "check_widths", "check_domains", "check_unique", "check_references"],
}


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    prelude = _prelude()
    bodies = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name in PRELUDES:
            continue
        bodies[path.stem] = path.read_text(encoding="utf-8")
    out = {name: prelude + body for name, body in bodies.items()}
    for name, parts in UNIONS.items():
        out[name] = prelude + "\nUNION ALL\n".join(f"SELECT * FROM (\n{bodies[p]}\n)" for p in parts)
    return out
