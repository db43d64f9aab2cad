"""A small lending database, written as Parquet extracts for tests, whose star is known
row by row: four places, three libraries, five authors and books, four patrons and ten
loans, with a null rating, null durations, a shared location and zip codes with leading
zeros.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from starloom.plans import model

D = dt.date


def seed_rows() -> dict[str, list[tuple]]:
    return {
        "locations": [
            (1, "Enns", "Upper Austria", "4470"),
            (2, "Leonding", "Upper Austria", "4060"),
            (3, "Mytown", "MA", "01234"),
            (4, "Sometown", "NH", "03078"),
        ],
        "library": [(1, "Stadtbibliothek", 1), (2, "Schulbibliothek HTL", 2), (3, "Pfarrbibliothek", 1)],
        "authors": [
            (1, "Melville", "Herman", D(1819, 8, 1)),
            (2, "Scammer", "Ima", None),
            (3, "Blissford", "Serenity", None),
            (4, "Whodunit", "Rodney", None),
            (5, "Abugov", "D.", None),
        ],
        "books": [
            ("A1111", "Moby Dick", 1, 10),
            ("A2222", "Get Rich Really Fast", 2, 1),
            ("A3333", "Finding Inner Peace", 3, None),
            ("A4444", "Great Mystery Stories", 4, 5),
            ("A5555", "Software Wizardry", 5, 10),
        ],
        "patrons": [
            (100, "Smith", "Jane", "123 Main Street", 3),
            (101, "Chen", "William", "16 S. Maple Road", 3),
            (102, "Fernandez", "Maria", "502 Harrison Blvd.", 4),
            (103, "Murphy", "Sam", "57 Main Street", 3),
        ],
        "transactions": [
            (1, 100, "A1111", D(2015, 5, 15), 1, Decimal(6), 20, 1),
            (2, 100, "A2222", D(2015, 6, 12), 2, Decimal(2), 5, 2),
            (3, 101, "A3333", D(2015, 7, 1), 3, Decimal(8), 8, 2),
            (4, 101, "A2222", D(2016, 1, 1), 1, Decimal(10), 20, 3),
            (5, 102, "A3333", D(2016, 7, 1), 1, Decimal(1), 1, 3),
            (6, 103, "A4444", D(2018, 7, 1), 2, Decimal(2), 2, 2),
            (7, 100, "A4444", D(2018, 7, 2), 1, Decimal(10), 31, 1),
            (8, 102, "A2222", D(2018, 7, 3), 2, Decimal(5), 45, 1),
            (9, 102, "A5555", D(2019, 1, 1), 1, Decimal(7), None, 2),
            (10, 101, "A2222", D(2019, 1, 2), 1, Decimal(9), None, 3),
        ],
        "loan_feed": [],
    }


def write_extracts(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` (one file, rows in order)."""
    os.makedirs(folder, exist_ok=True)
    for name, spec in model.ALL_INPUT_SPECS.items():
        df = spark.createDataFrame(rows.get(name, []), spec.ddl).coalesce(1)
        tmp = os.path.join(folder, f"_{name}")
        df.write.parquet(tmp)
        (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    return folder
