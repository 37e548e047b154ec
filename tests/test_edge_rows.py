"""Rows at the edges of what sources deliver; all of them are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadscope.functions.geo import utm_central_meridian
from loadscope.functions.timeparts import parse_written_time
from loadscope.operators.readings import current_readings
from loadscope.plans import forest_jobs
from loadscope.sources.tables import meter_readings


def test_white_space_around_written_times(spark):
    rows = spark.createDataFrame([("\t2024-03-05T14:00:00+01:00 \n",)], "time string")
    assert rows.select(parse_written_time("time")).first()[0] == dt.datetime(2024, 3, 5, 14)


def test_unknown_coordinate_system_fails(spark):
    with pytest.raises(Exception, match="unsupported coordinate system: 3035"):
        spark.createDataFrame([(3035,)], "srid int").select(utm_central_meridian(F.col("srid"))).collect()


def test_area_with_a_one_day_class_can_be_split(spark):
    days = [("01001", dt.date(2024, 1, 1) + dt.timedelta(days=k), *[float(k + j) for j in range(6)], 0 if k else 1) for k in range(12)]
    schema = "postalcode string, date date, " + ", ".join(f"{f} double" for f in forest_jobs.DAY_FEATURES) + ", cluster int"
    rows = forest_jobs.split_rows(spark.createDataFrame(days, schema)).collect()
    assert all(r.splittable and r.n_classes == 2 for r in rows)
    assert [r.is_train for r in rows if r.cluster == 1] == [True]


def test_next_day_follows_the_last_reading(spark, sf0001):
    """Weather and demographics cover the whole year here, so the next day has all features."""
    last = current_readings(meter_readings(spark, sf0001)).groupBy("postalcode").agg(F.date_add(F.max(F.to_date("time")), 1).alias("next"))
    found = forest_jobs.next_day_probabilities(spark, sf0001).groupBy("postalcode", "as_of_date").agg(F.sum("probability").alias("total")).join(last, "postalcode").collect()
    assert found and all(r.as_of_date == r.next and r.total == pytest.approx(1) for r in found)
