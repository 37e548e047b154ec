"""Readings, weather and context jobs against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from loadscope.operators.readings import by_meter


def test_large_tables_get_more_partitions(spark):
    readings = spark.range(4000).withColumnRenamed("id", "meter_id")
    dealt = by_meter(readings, rows_per_task=20)
    assert dealt.rdd.getNumPartitions() == 200
    assert dealt.count() == 4000
