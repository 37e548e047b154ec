"""Preparation, report and forecast-evaluation jobs against reference SQL, plus golden cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F


def _labelled(spark, sizes):
    rows, day = [], datetime.date(2024, 1, 1)
    for label, size in enumerate(sizes):
        for _ in range(size):
            rows.append(("01000", day, label))
            day += datetime.timedelta(days=1)
    return spark.createDataFrame(rows, "postalcode string, date date, cluster int")


def test_window_counts_golden(spark):
    from loadscope.operators.series import window_counts

    df = spark.createDataFrame([(144,), (145,), (1000,)], "n int")
    w, t, tr, v = window_counts(F.col("n"))
    got = [tuple(r) for r in df.select(w, tr, v, t).collect()]
    assert got == [(0, 0, 0, 0), (1, 0, 0, 1), (856, 547, 137, 172)]
