"""Coordinate systems of shapefiles, and MultiPolygon features of GeoJSON layers."""

from __future__ import annotations

import json
import struct
import tempfile

import pytest
from pyarrow import fs

from loadscope.sources.geojson import read_boundary_layer, read_layer_features
from loadscope.sources.shapefile import Records, _attributes, srid_of


@pytest.mark.parametrize(
    "text,srid",
    [
        ('PROJCS["ETRS_1989_UTM_Zone_30N",GEOGCS["GCS_ETRS_1989"]]', 25830),
        ('PROJCS["WGS_1984_UTM_Zone_31N",GEOGCS["GCS_WGS_1984"]]', 32631),
        ('GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984"]]', 4326),
        ('PROJCS["ETRS89 / LAEA Europe",GEOGCS["ETRS89",AUTHORITY["EPSG","4258"]],AUTHORITY["EPSG","3035"]]', 3035),
    ],
)
def test_known_systems(text, srid):
    assert srid_of(text) == srid


def test_unknown_system_is_an_error():
    with pytest.raises(ValueError, match="Lambert-93"):
        srid_of('PROJCS["RGF93 / Lambert-93",GEOGCS["RGF93"]]')


def test_geojson_features_of_several_polygons(spark):
    # Made-up feature: two squares, the first with a hole.
    def square(x: float, size: float) -> list:
        return [[x, x], [x + size, x], [x + size, x + size], [x, x + size], [x, x]]

    feature = {
        "type": "Feature",
        "crs": {"type": "name", "properties": {"name": "EPSG:25830"}},
        "geometry": {"type": "MultiPolygon", "coordinates": [[square(0, 9), square(1, 2)], [square(20, 5)]]},
        "properties": {"polygon_id": 3, "postalcode": "01003", "layer": "l", "name": "two"},
    }
    folder = tempfile.mkdtemp(prefix="geojson-test-")
    with open(f"{folder}/layer.json", "w", encoding="utf-8") as file:
        file.write(json.dumps(feature) + "\n")
    assert sorted((r.polygon_id, len(r.rings), r.srid) for r in read_boundary_layer(spark, folder).collect()) == [(3, 1, 25830), (3, 2, 25830)]
    (row,) = read_layer_features(spark, folder).collect()
    assert (row.layer, row.name, row.polygons, len(row.rings)) == ("l", "two", 2, 3)
    assert [(v.x, v.y) for v in row.rings[0]] == [tuple(v) for v in square(0, 9)[::-1]]
    assert [(v.x, v.y) for v in row.rings[1]] == [tuple(v) for v in square(1, 2)]

    feature["geometry"] = {"type": "Point", "coordinates": [1.0, 2.0]}
    with open(f"{folder}/point.json", "w", encoding="utf-8") as file:
        file.write(json.dumps(feature) + "\n")
    with pytest.raises(Exception, match="not a polygon"):
        read_boundary_layer(spark, folder).collect()


def test_attributes_beyond_the_first_64_kilobytes(tmp_path):
    # Made-up attribute file: 400 records of 255 bytes.
    field = struct.pack("<11sc4xBB14x", b"name", b"C", 254, 0)
    header = struct.pack("<4BIHH20x", 3, 124, 1, 1, 400, 65, 255)
    records = b"".join(b" " + f"zone {i}".encode().ljust(254) for i in range(400))
    (tmp_path / "layer.dbf").write_bytes(header + field + b"\r" + records)
    attributes, deleted = _attributes(fs.LocalFileSystem(), Records(f"{tmp_path}/layer", 100, 300))
    assert [a["name"] for a in attributes] == [f"zone {i}" for i in range(100, 400)]
    assert not any(deleted)
