"""Foreign CSV files: columns by header, typed rows, malformed records with their text."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql.types import StructType

from loadscope.session import run_folder
from loadscope.sources.foreign_csv import load_csv, scan_csv

SCHEMA = StructType().add("code", "string").add("amount", "double").add("day", "date")


def folder_of(*texts: str) -> str:
    folder = tempfile.mkdtemp(prefix="foreign csv ")
    for i, text in enumerate(texts):
        with open(f"{folder}/part {i}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return folder


def test_records_by_header(spark):
    # Made-up files: other column orders, an extra column, quoted commas, quotes and line breaks, and malformed records.
    path = folder_of(
        'code,amount,day\n01003,1.5,2024-03-05\n"a,""b""\nc",NaN,\n"",,2024-01-01\n,x,2024-01-01\n1,2\n',
        '\ufeff"day","note","code","amount"\n2024-03-06,hi," é ",2\n2024-13-06,hi,b,2\n2024-03-06,hi,b,2,9\n',
        "amount,day,code\n",
    )
    rows = [tuple(r) for r in scan_csv(spark, path, SCHEMA).collect()]
    got = {(code, str(amount), str(day), problem, line) for code, amount, day, problem, line in rows}
    none = (None, "None", "None")
    assert len(rows) == len(got) and got == {
        ("01003", "1.5", "2024-03-05", None, None),
        ('a,"b"\nc', "nan", "None", None, None),
        ("", "None", "2024-01-01", None, None),
        (*none, "value", ",x,2024-01-01"),
        (*none, "fields", "1,2"),
        (" é ", "2.0", "2024-03-06", None, None),
        (*none, "value", "2024-13-06,hi,b,2"),
        (*none, "fields", "2024-03-06,hi,b,2,9"),
    }
    sound, malformed = load_csv(spark, path, SCHEMA, run_folder(spark, "foreign-csv"))
    assert sound.count() == 4 and malformed.count() == 4 and sound.columns == SCHEMA.names


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="no header"):
        scan_csv(spark, folder_of("code,amount\n1,2\n"), SCHEMA)
