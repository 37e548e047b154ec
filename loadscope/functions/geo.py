"""Geometry as column expressions: projected coordinates to longitude/latitude and point-in-polygon.

Everything here builds plain Spark ``Column`` expressions (trigonometry,
hyperbolic functions and higher-order array functions), so projections and
containment tests run inside the JVM next to the scan, with no Python per row.

Polygons use the table layout ``rings: array<array<struct<x, y>>>``: the first
ring is the outer boundary, further rings are holes, every ring is closed
(last vertex equals the first).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid (ETRS89; treated as equal to WGS84 for EPSG:4326 output).
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101

# Universal Transverse Mercator constants: scale on the central meridian,
# false easting and false northing (northern hemisphere), in metres.
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0

# Lambert azimuthal equal-area projection of Europe (EPSG:3035): centre in degrees, false easting and northing in metres.
LAEA_CENTRE = (10.0, 52.0)
LAEA_FALSE_EASTING = 4321000.0
LAEA_FALSE_NORTHING = 3210000.0

# EPSG code blocks of UTM north zones: ETRS89 (25828-25838) and WGS84 (32601-32660).
ETRS89_UTM_NORTH_BASE = 25800
WGS84_UTM_NORTH_BASE = 32600


def _kruger_series(inv_f: float) -> tuple[float, list[float], list[float]]:
    """Rectifying radius factor and the inverse Krueger series coefficients (4th order in n)."""
    f = 1.0 / inv_f
    n = f / (2.0 - f)
    n2, n3, n4 = n * n, n**3, n**4
    rect = (1.0 + n2 / 4.0 + n4 / 64.0) / (1.0 + n)
    beta = [
        n / 2.0 - 2.0 * n2 / 3.0 + 37.0 * n3 / 96.0 - n4 / 360.0,
        n2 / 48.0 + n3 / 15.0 - 437.0 * n4 / 1440.0,
        17.0 * n3 / 480.0 - 37.0 * n4 / 840.0,
        4397.0 * n4 / 161280.0,
    ]
    delta = [
        2.0 * n - 2.0 * n2 / 3.0 - 2.0 * n3 + 116.0 * n4 / 45.0,
        7.0 * n2 / 3.0 - 8.0 * n3 / 5.0 - 227.0 * n4 / 45.0,
        56.0 * n3 / 15.0 - 136.0 * n4 / 35.0,
        4279.0 * n4 / 630.0,
    ]
    return rect, beta, delta


_RECT, _BETA, _DELTA = _kruger_series(GRS80_INV_F)


def utm_central_meridian(srid: Column) -> Column:
    """Central meridian in degrees of a UTM-north EPSG code; any other code is an error, null stays null."""
    etrs = (srid >= ETRS89_UTM_NORTH_BASE + 1) & (srid <= ETRS89_UTM_NORTH_BASE + 60)
    wgs = (srid >= WGS84_UTM_NORTH_BASE + 1) & (srid <= WGS84_UTM_NORTH_BASE + 60)
    zone = F.when(etrs, srid - ETRS89_UTM_NORTH_BASE).when(wgs, srid - WGS84_UTM_NORTH_BASE)
    unknown = F.raise_error(F.concat(F.lit("unsupported coordinate system: "), srid.cast("string"))).cast("int")
    return zone.when(srid.isNotNull(), unknown) * 6.0 - 183.0


def utm_to_lonlat(x: Column, y: Column, central_meridian_deg: Column | float = -3.0) -> tuple[Column, Column]:
    """Inverse transverse Mercator (Krueger series) from UTM metres to (lon, lat) degrees.

    Accurate to well under a millimetre across a zone and beyond, so results
    agree with standard projection libraries far inside 1e-6 degrees. Null in,
    null out.
    """
    cm = central_meridian_deg if isinstance(central_meridian_deg, Column) else F.lit(central_meridian_deg)
    k0a = UTM_K0 * GRS80_A * _RECT
    xi = (y - F.lit(UTM_FALSE_NORTHING)) / F.lit(k0a)
    eta = (x - F.lit(UTM_FALSE_EASTING)) / F.lit(k0a)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(xi * (2 * j)) * F.cosh(eta * (2 * j))
        eta_p = eta_p - F.lit(b) * F.cos(xi * (2 * j)) * F.sinh(eta * (2 * j))
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, d in enumerate(_DELTA, start=1):
        lat = lat + F.lit(d) * F.sin(chi * (2 * j))
    lon = cm + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return lon, F.degrees(lat)


def _laea_constants() -> tuple[float, float, float, float, list[float]]:
    """Authalic radius, sine and cosine of the centre's authalic latitude, scale factor, and the latitude series."""
    e2 = (2 - 1 / GRS80_INV_F) / GRS80_INV_F
    e = math.sqrt(e2)

    def q(sine: float) -> float:
        return (1 - e2) * (sine / (1 - e2 * sine * sine) + math.atanh(e * sine) / e)

    sine = math.sin(math.radians(LAEA_CENTRE[1]))
    radius, sine_beta = GRS80_A * math.sqrt(q(1.0) / 2), q(sine) / q(1.0)
    cosine_beta = math.sqrt(1 - sine_beta**2)
    scale = GRS80_A * math.cos(math.radians(LAEA_CENTRE[1])) / math.sqrt(1 - e2 * sine**2) / (radius * cosine_beta)
    series = [e2 / 3 + 31 * e2**2 / 180 + 517 * e2**3 / 5040, 23 * e2**2 / 360 + 251 * e2**3 / 3780, 761 * e2**3 / 45360]
    return radius, sine_beta, cosine_beta, scale, series


def laea_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """Inverse Lambert azimuthal equal-area projection of Europe (EPSG:3035) to (lon, lat) degrees; null in, null out."""
    radius, sine_beta, cosine_beta, scale, series = _laea_constants()
    east, north = (x - LAEA_FALSE_EASTING) / scale, (y - LAEA_FALSE_NORTHING) * scale
    distance = F.greatest(F.hypot(east, north), F.when(x.isNotNull() & y.isNotNull(), F.lit(1e-9)))
    arc = F.asin(distance / (2 * radius)) * 2
    beta = F.asin(F.cos(arc) * sine_beta + north * F.sin(arc) * cosine_beta / distance)
    lat = beta
    for j, c in enumerate(series, start=1):
        lat = lat + F.sin(beta * (2 * j)) * c
    lon = F.atan2(east * F.sin(arc), distance * cosine_beta * F.cos(arc) - north * sine_beta * F.sin(arc))
    return F.degrees(lon) + LAEA_CENTRE[0], F.degrees(lat)


def to_lonlat(x: Column, y: Column, srid: Column) -> tuple[Column, Column]:
    """(lon, lat) degrees of a point in the coordinate system of its own row.

    Known are 4326 (degrees), 3035 (Europe, equal-area), 25830 and 25831 (UTM zones 30 and 31 north); any other code is
    an error, and so is a missing one.
    """
    unknown = F.raise_error(F.concat(F.lit("unsupported coordinate system: "), F.coalesce(srid.cast("string"), F.lit("null")))).cast("double")
    meridian = F.when(srid == 25830, -3.0).otherwise(3.0)
    ways = zip((x, y), laea_to_lonlat(x, y), utm_to_lonlat(x, y, meridian), strict=True)
    lon, lat = (F.when(srid == 4326, own).when(srid == 3035, laea).when(srid.isin(25830, 25831), utm).otherwise(unknown) for own, laea, utm in ways)
    return lon, lat


def ring_to_lonlat(ring: Column, central_meridian_deg: Column | float = -3.0) -> Column:
    """Project every vertex of a ring from UTM, keeping vertex order; x becomes longitude, y latitude."""
    return _moved(ring, lambda x, y: utm_to_lonlat(x, y, central_meridian_deg))


def rings_to_lonlat(rings: Column, srid: Column) -> Column:
    """Project every vertex of all rings from the coordinate system of the row."""
    return F.transform(rings, lambda ring: _moved(ring, lambda x, y: to_lonlat(x, y, srid)))


def _moved(ring: Column, project: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    def vertex(v: Column) -> Column:
        lon, lat = project(v["x"], v["y"])
        return F.struct(lon.alias("x"), lat.alias("y"))

    return F.transform(ring, vertex)


def _vertices(rings: Column) -> Column:
    return F.flatten(rings)


def bounding_box(rings: Column) -> tuple[Column, Column, Column, Column]:
    """(min x, max x, min y, max y) over every vertex of every ring."""
    xs = F.transform(_vertices(rings), lambda v: v["x"])
    ys = F.transform(_vertices(rings), lambda v: v["y"])
    return F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys)


def edges(rings: Column) -> Column:
    """All edges of all rings as structs (ax, ay, bx, by)."""

    def of_ring(ring: Column) -> Column:
        def edge(a: Column, i: Column) -> Column:
            b = ring[i + 1]
            return F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))

        return F.transform(F.slice(ring, F.lit(1), F.greatest(F.size(ring) - 1, F.lit(0))), edge)

    return F.flatten(F.transform(rings, of_ring))


def _side(e: Column, x: Column, y: Column) -> Column:
    """Positive left of the edge from a to b, negative right of it, 0 on its line."""
    return (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])


def edge_near_box(e: Column, min_x: Column, max_x: Column, min_y: Column, max_y: Column) -> Column:
    """False only if the edge surely misses the box: its own box misses it, or all corners lie on one side of it."""
    overlaps = (F.greatest(e["ax"], e["bx"]) >= min_x) & (F.least(e["ax"], e["bx"]) <= max_x) & (F.greatest(e["ay"], e["by"]) >= min_y) & (F.least(e["ay"], e["by"]) <= max_y)
    corners = [_side(e, x, y) for x in (min_x, max_x) for y in (min_y, max_y)]
    return overlaps & (F.least(*corners) <= 0) & (F.greatest(*corners) >= 0)


def on_edge(e: Column, x: Column, y: Column) -> Column:
    """True when the point lies on the edge or an end of it (exact arithmetic test)."""
    return (_side(e, x, y) == 0.0) & x.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"])) & y.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))


def _right_of(e: Column, x: Column, y: Column) -> Column:
    """For an edge that passes the height ``y``: does it do so right of ``x``?"""
    return F.when(e["by"] > e["ay"], _side(e, x, y) > 0).otherwise(_side(e, x, y) < 0)


def _above(e: Column, x: Column, y: Column) -> Column:
    """For an edge that passes ``x``: does it do so above ``y``?"""
    return F.when(e["bx"] > e["ax"], _side(e, x, y) < 0).otherwise(_side(e, x, y) > 0)


def _is_odd(items: Column, counts: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(False), lambda odd, item: odd != counts(item))


def inside_edges(all_edges: Column, x: Column, y: Column) -> Column:
    """Even-odd test: true when a rightward ray from the point crosses an odd number of edges.

    Only edges that pass the point's height matter, so the others may be left out.
    Points on an edge may come out either way.
    """
    return _is_odd(all_edges, lambda e: ((e["ay"] > y) != (e["by"] > y)) & _right_of(e, x, y))


def same_side(near_edges: Column, x: Column, y: Column, ref_x: Column, ref_y: Column) -> Column:
    """True when a point and a reference point are both inside or both outside.

    The edges crossed are counted on a way of two legs, level from the point and then upright to the reference, so
    only edges near that way are needed. Both legs ask the same expression on which side of an edge their corner lies,
    so rounding can't make them disagree.
    """

    def crossed(e: Column) -> Column:
        level = ((e["ay"] > y) != (e["by"] > y)) & (_right_of(e, x, y) != _right_of(e, ref_x, y))
        upright = ((e["ax"] > ref_x) != (e["bx"] > ref_x)) & (_above(e, ref_x, y) != _above(e, ref_x, ref_y))
        return level != upright

    return ~_is_odd(near_edges, crossed)


def point_wkt(x: Column, y: Column) -> Column:
    """``POINT (x y)`` with each coordinate in shortest round-trip decimal form; null if either is null."""
    return F.concat(F.lit("POINT ("), x.cast("string"), F.lit(" "), y.cast("string"), F.lit(")"))

