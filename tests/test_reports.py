"""Reports on use and its context, and clustering of tiny tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from loadscope.functions.profile import HOUR_COLS, SHARE_COLS
from loadscope.plans import clustering_jobs as cj
from loadscope.plans import report_jobs as rj
from loadscope.sources.tables import METER_READINGS, socio_economic, weather_obs

from .oracle import assert_matches


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_use_intensity_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(rj.area_use_intensity(spark, folder), folder, rj.AREA_USE_INTENSITY_SQL)


def test_context_report_covers_all_labelled_days(spark, odd):
    shapes = cj.find_load_shapes(spark, odd, write_csv=False)
    report = rj.context_of_shapes(shapes, weather_obs(spark, odd), socio_economic(spark, odd)).toPandas()
    days = shapes.labelled.toPandas()
    assert report.days.sum() == len(days)
    distances = np.linalg.norm(days[SHARE_COLS].to_numpy()[:, None] - report[SHARE_COLS].to_numpy()[None], axis=2)
    own = [list(report.cluster).index(c) for c in days.cluster]
    assert (distances[np.arange(len(days)), own] <= distances.min(axis=1) + 1e-9).all()

    totals = {(r.postalcode, r.date): sum(r[h] for h in HOUR_COLS) for r in shapes.table.collect()}
    weather = duckdb.sql(f"""SELECT postalcode, CAST(substr(trim(time), 1, 10) AS DATE) AS date, avg(airtemperature) AS t
        FROM (SELECT DISTINCT * FROM '{odd}/weather_obs.parquet') GROUP BY 1, 2""").df()
    warmth = {(r.postalcode, r.date.date()): r.t for r in weather.itertuples()}
    for row in report.itertuples():
        own_days = [(d.postalcode, d.date) for d in days.itertuples() if d.cluster == row.cluster]
        before = [totals[a, d - dt.timedelta(days=1)] for a, d in own_days if (a, d - dt.timedelta(days=1)) in totals]
        assert row.areas == len({a for a, _ in own_days}) and row.prev_day_consumption == pytest.approx(np.mean(before))
        assert row.airtemperature == pytest.approx(np.nanmean([warmth.get(key, np.nan) for key in own_days]))


@pytest.mark.parametrize("days,clusters", [(0, set()), (1, {0})])
def test_clustering_of_tiny_tables(spark, days, clusters):
    # Made-up readings of one meter.
    rows = [(1, "01003", dt.datetime(2024, 3, 1 + d, h), 1.0 + h, "residential", dt.datetime(2024, 4, 1)) for d in range(days) for h in range(24)]
    folder = tempfile.mkdtemp(prefix="tiny-tables-")
    spark.createDataFrame(rows, METER_READINGS).write.parquet(f"{folder}/meter_readings.parquet")
    for job in (cj.load_curve_clustering, cj.area_pattern_clustering, cj.cluster_profiles):
        got = job(spark, folder).collect()
        assert len(got) == days and {r.cluster for r in got} == clusters
    coordinates = cj.pca_projection(spark, folder).select(F.col("pca1") + F.col("pca2")).collect()
    assert [r[0] for r in coordinates] == [0.0] * days
