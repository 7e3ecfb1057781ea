"""Small wide inputs built by the tests.  All codes, names and values are
made up for the tests."""
import os
import uuid

HEADER = ("Area Code,Area Code (M49),Area,Months Code,Months,Element Code,Element,Unit,"
          "Y1879,Y2000,Y2001")

GOLDEN_ROWS = [
    "1,'001,World,30,Meteorological year,1,Temperature change,°C,0.1,0.7,0.8",
    "11,'002,Africa,30,Meteorological year,1,Temperature change,°C,,0.5,",
    "101,'014,Eastern Africa,30,Meteorological year,1,Temperature change,°C,,0.4,0.6",
    "1000,'404,Kenya,30,Meteorological year,1,Temperature change,°C,25,1.00185,20",
    "1000,'404,Kenya,30,Meteorological year,2,Standard Deviation,°C,,0.3,21",
    "1000,'404,Kenya,21,Dec–Jan–Feb,1,Temperature change,°C,,-20.5,",
    "1000,'404,Kenya,1,January,1,Temperature change,°C,,0.2,20.0001",
    '1001,\'900,"Testland, Republic of",30,Meteorological year,1,Temperature change,°C,,,1.1',
]


def write_csv(folder: str, rows, header: str = HEADER, name: str | None = None) -> str:
    path = os.path.join(folder, name or f"wide-{uuid.uuid4().hex}.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for row in rows:
            fh.write(row + "\n")
    return path


def golden_wide(spark, folder, rows=None, header: str = HEADER):
    from thermostar.sources.csv import read_wide_csv

    return read_wide_csv(spark, write_csv(folder, GOLDEN_ROWS if rows is None else rows, header))


def replace_row(index: int, new: str):
    rows = list(GOLDEN_ROWS)
    rows[index] = new
    return rows
