"""Projections, point-in-polygon tagging, exports and GeoJSON layers."""

from __future__ import annotations

import json
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from loadscope.functions.geo import GRS80_A, GRS80_INV_F, to_lonlat, utm_to_lonlat
from loadscope.operators.spatial import point_in_polygon_join
from loadscope.plans import geo_jobs as gj
from loadscope.sources.geojson import read_boundary_layer
from loadscope.sources.tables import BOUNDARY_LAYERS, ZONE_POLYGONS, boundary_layers, zone_polygons

from .oracle import assert_matches

SQL_CASES = [
    (gj.spatial_join, gj.SPATIAL_JOIN_SQL),
    (gj.area_parcel_summary, gj.AREA_PARCEL_SUMMARY_SQL),
    (gj.tagged_parcels_export, gj.TAGGED_PARCELS_EXPORT_SQL),
    (gj.make_points, gj.MAKE_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_geo_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


def test_utm_golden_points(spark):
    df = spark.createDataFrame([(500000.0, 0.0), (800026.98, 4611628.55), (None, 1.0)], "x double, y double")
    lon, lat = utm_to_lonlat(F.col("x"), F.col("y"), -3.0)
    rows = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    assert rows[0].lon == pytest.approx(-3.0, abs=1e-9) and rows[0].lat == pytest.approx(0.0, abs=1e-9)
    assert rows[1].lon == pytest.approx(0.6, abs=1e-6) and rows[1].lat == pytest.approx(41.6, abs=1e-6)
    assert rows[2].lon is None and rows[2].lat is None


def _to_europe(lon: float, lat: float) -> tuple[float, float]:
    """Forward equal-area projection EPSG:3035, whose formula is exact, to hold its inverse against."""
    e2 = (2 - 1 / GRS80_INV_F) / GRS80_INV_F
    e, centre, phi, lam = math.sqrt(e2), math.radians(52), math.radians(lat), math.radians(lon - 10)

    def q(angle: float) -> float:
        s = math.sin(angle)
        return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    pole = q(math.pi / 2)
    b0, b, radius = math.asin(q(centre) / pole), math.asin(q(phi) / pole), GRS80_A * math.sqrt(pole / 2)
    d = GRS80_A * math.cos(centre) / math.sqrt(1 - e2 * math.sin(centre) ** 2) / (radius * math.cos(b0))
    k = radius * math.sqrt(2 / (1 + math.sin(b0) * math.sin(b) + math.cos(b0) * math.cos(b) * math.cos(lam)))
    return 4321000 + k * d * math.cos(b) * math.sin(lam), 3210000 + k / d * (math.cos(b0) * math.sin(b) - math.sin(b0) * math.cos(b) * math.cos(lam))


def test_points_of_four_systems(spark):
    places = [(lon, lat) for lon in (-9.5, 0.6, 10.0, 31.0) for lat in (35.1, 41.6, 52.0, 70.2)]
    rows = [(*_to_europe(*place), 3035, *place) for place in places]
    rows += [(3962799.45, 2999718.85, 3035, 5.0, 50.0), (800026.98, 4611628.55, 25830, 0.6, 41.6), (500000.0, 0.0, 25831, 3.0, 0.0), (2.5, 41.0, 4326, 2.5, 41.0)]
    df = spark.createDataFrame(rows, "x double, y double, srid int, lon double, lat double")
    lon, lat = to_lonlat(F.col("x"), F.col("y"), F.col("srid"))
    for r in df.select("lon", "lat", lon.alias("a"), lat.alias("b")).collect():
        assert r.a == pytest.approx(r.lon, abs=2e-7) and r.b == pytest.approx(r.lat, abs=2e-7)
    for srid in (2154, None):
        other = spark.createDataFrame([(1.0, 2.0, srid)], "x double, y double, srid int")
        with pytest.raises(Exception, match="unsupported coordinate system"):
            other.select(to_lonlat(F.col("x"), F.col("y"), F.col("srid"))[0]).collect()


def _inside(rings: list, x: float, y: float) -> bool:
    odd = False
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if (a.y > y) != (b.y > y) and x < a.x + (b.x - a.x) * (y - a.y) / (b.y - a.y):
                odd = not odd
    return odd


def test_layers_tag_like_a_plain_search(spark, sf0001):
    layers = gj.layers_in_degrees(boundary_layers(spark, sf0001)).collect()
    tags: dict = {}
    for r in gj.multi_layer_geotagging(spark, sf0001).collect():
        tags.setdefault((r.parcel_id, r.lon, r.lat), []).append((r.layer, r.polygon_id, r.zone_name))
    assert {layer for zones in tags.values() for layer, _, _ in zones} >= {"grid_1km", "municipality", "supply_district", "flood_zone"}
    for (_, lon, lat), zones in tags.items():
        want = [] if lon is None else [(z.layer, z.polygon_id, z.zone_name) for z in layers if _inside(z.rings, lon, lat)]
        assert sorted(zones, key=str) == sorted(want or [(None, None, None)], key=str)


def test_ragged_polygons_at_every_cell_size(spark):
    # Made-up star with a star-shaped hole, on coordinates that often meet cell borders.
    dice = random.Random(2)

    def star(radius: int) -> list[dict]:
        ring = [{"x": float(round(radius * dice.uniform(0.5, 1) * math.cos(k / 20 * math.pi))), "y": float(round(radius * dice.uniform(0.5, 1) * math.sin(k / 20 * math.pi)))} for k in range(40)]
        return [*ring, ring[0]]

    polygons = spark.createDataFrame([(1, "flood_zone", "star", 25830, [star(100), star(40)])], BOUNDARY_LAYERS)
    rings = polygons.first().rings
    points = [(i, dice.uniform(-110, 110), dice.uniform(-110, 110)) for i in range(2000)]
    want = {i for i, x, y in points if _inside(rings, x, y)}
    for cell in (1000.0, 25.0, 7.0):
        got = point_in_polygon_join(spark.createDataFrame(points, "id long, x double, y double"), polygons, ["polygon_id"], cell_size=cell, how="inner")
        assert sorted(r.id for r in got.collect()) == sorted(want)


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def test_point_in_polygon_edges_holes_and_misses(spark):
    # Two squares sharing the edge x = 10; the left one has a hole [2,4]x[2,4]
    # that a third polygon fills; one diamond with slanted edges.
    polygons = spark.createDataFrame(
        [
            (1, "A", "a", 25830, [_square(0, 0, 10, 10), _square(2, 2, 4, 4)]),
            (2, "B", "b", 25830, [_square(10, 0, 20, 10)]),
            (3, "C", "c", 25830, [_square(2, 2, 4, 4)]),
            (4, "D", "d", 25830, [[{"x": 30.0, "y": 0.0}, {"x": 40.0, "y": 10.0}, {"x": 30.0, "y": 20.0},
                                   {"x": 20.0, "y": 10.0}, {"x": 30.0, "y": 0.0}]]),
        ],
        ZONE_POLYGONS,
    )
    points = spark.createDataFrame(
        [
            (1, 5.0, 5.0),  # inside A only
            (2, 10.0, 5.0),  # on shared edge: A and B
            (3, 3.0, 3.0),  # inside the hole: C only
            (4, 2.0, 3.0),  # on the hole edge: A and C
            (5, 50.0, 50.0),  # outside everything
            (6, None, 1.0),  # no coordinates
            (7, 10.0, 0.0),  # shared corner: A and B
            (8, 35.0, 15.0),  # on the slanted edge of D
            (9, 30.0, 10.0),  # inside D
            (10, 5.0, 5.0),  # same point as parcel 1
        ],
        "parcel_id long, x double, y double",
    )
    # A small cell size makes polygons span many cells; matches must not repeat.
    for cell in (1000.0, 3.0):
        got = point_in_polygon_join(points, polygons, ["polygon_id"], cell_size=cell).collect()
        pairs = sorted((r.parcel_id, r.polygon_id if r.polygon_id is not None else -1) for r in got)
        assert pairs == [
            (1, 1), (2, 1), (2, 2), (3, 3), (4, 1), (4, 3), (5, -1), (6, -1), (7, 1), (7, 2), (8, 4), (9, 4), (10, 1)
        ]


def test_reproject_polygons_keeps_order_and_box(spark, sf001):
    got = gj.reproject_polygons(spark, sf001).orderBy("polygon_id").collect()
    src = zone_polygons(spark, sf001).orderBy("polygon_id").collect()
    assert [g.polygon_id for g in got] == [s.polygon_id for s in src]
    for g, s in zip(got, src):
        assert [len(r) for r in g.rings] == [len(r) for r in s.rings]
        lons = [v.x for r in g.rings for v in r]
        lats = [v.y for r in g.rings for v in r]
        assert min(lons) == g.min_lon and max(lats) == g.max_lat
        assert -10 < g.min_lon < 5 and 35 < g.min_lat < 45
    pts = gj.reproject_points(spark, sf001).where("lon IS NOT NULL").limit(3).collect()
    assert all(-10 < p.lon < 5 and 35 < p.lat < 45 for p in pts)


def test_parcel_geotagging_matches_spatial_join(spark, sf001):
    tagged = gj.parcel_geotagging(spark, sf001)
    plain = gj.spatial_join(spark, sf001)
    a = sorted((r.parcel_id, r.polygon_id or -1, r.postalcode) for r in tagged.collect())
    b = sorted((r.parcel_id, r.polygon_id or -1, r.postalcode) for r in plain.collect())
    assert a == b
    lonlat = {r.parcel_id: (r.lon, r.lat) for r in gj.reproject_points(spark, sf001).collect()}
    for r in tagged.limit(50).collect():
        assert (r.lon, r.lat) == lonlat[r.parcel_id]


def test_boundary_layer_round_trip(spark):
    # Made-up boundaries written as GeoJSON: one collection line and one single-feature line.
    folder = tempfile.mkdtemp(prefix="geojson-test-")
    ring = [[0.0, 0.0], [1.5, 0.0], [1.5, 2.25], [0.0, 0.0]]
    hole = [[0.5, 0.5], [1.0, 0.5], [1.0, 1.0], [0.5, 0.5]]
    coll = {
        "type": "FeatureCollection",
        "crs": {"type": "name", "properties": {"name": "EPSG:25830"}},
        "features": [
            {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": [ring, hole]},
             "properties": {"polygon_id": 7, "postalcode": "01003", "zone_name": "Sant Martí l·l"}}
        ],
    }
    single = {
        "type": "Feature",
        "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::25831"}},
        "geometry": {"type": "Polygon", "coordinates": [ring]},
        "properties": {"polygon_id": 8, "postalcode": "25001", "zone_name": "z"},
    }
    with open(f"{folder}/layer.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps(coll, ensure_ascii=False) + "\n" + json.dumps(single) + "\n")
    rows = read_boundary_layer(spark, folder).orderBy("polygon_id").collect()
    assert [(r.polygon_id, r.postalcode, r.zone_name, r.srid) for r in rows] == [
        (7, "01003", "Sant Martí l·l", 25830),
        (8, "25001", "z", 25831),
    ]
    assert [[(v.x, v.y) for v in r] for r in rows[0].rings] == [[tuple(p) for p in ring], [tuple(p) for p in hole]]
