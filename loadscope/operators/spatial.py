"""Distributed point-in-polygon join.

Polygons are indexed by a regular grid. A cell of a polygon holds only the edges
that cross the cell and whether the cell's reference point is inside, so no row
carries a whole polygon, and a cell wholly inside holds no edge at all. A point is
inside if an even number of its cell's edges lie between it and an inside
reference point.

Each point falls in exactly one cell and a polygon has one row a cell, so the join
is an equi-join on the cell with that test as an extra condition: Spark plans it as
a hash or sort-merge join (never a cartesian product), and a matching pair is made
exactly once. The outer side is the point table, so unmatched points and points
without coordinates come out once with null polygon columns.

Scale notes: the polygon side grows with the number and length of boundaries, not
with the points, and AQE broadcasts it only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides shuffle on the cell
and AQE splits skewed cells of the point side. Rings must not cross each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.functions.geo import bounding_box, edge_near_box, edges, inside_edges, on_edge, same_side

# Grid cell edge in coordinate units (metres for UTM). Postal-area polygons
# span kilometres, so a polygon touches a handful of cells and a cell holds a
# handful of polygon edges.
DEFAULT_CELL_SIZE = 1000.0
# Where a cell's reference point stands: off the round coordinates at which boundaries tend to run.
_REF = 0.6180339887498949
# Edges this share of a cell outside it still count as crossing it, so that rounding loses none.
_MARGIN = 1e-6


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / size)


def polygon_cells(polygons: DataFrame, cell_size: float = DEFAULT_CELL_SIZE, rings: str = "rings") -> DataFrame:
    """One row per (polygon, grid cell that it meets): the polygon's columns without its rings, ``_cx``, ``_cy``, ``_edges``, ``_inside``."""
    kept = [c for c in polygons.columns if c != rings]
    min_x, max_x, min_y, max_y = bounding_box(F.col(rings))
    boxed = polygons.select(*kept, edges(F.col(rings)).alias("_edges"), _cell(min_x, cell_size).alias("_from"), _cell(max_x, cell_size).alias("_to"), F.sequence(_cell(min_y, cell_size), _cell(max_y, cell_size)).alias("_rows"))

    def border(cell: str, side: int) -> Column:
        return (F.col(cell) + side + _MARGIN * (2 * side - 1)) * cell_size

    # A row of cells needs the edges at its height: they also tell which reference points are inside.
    rows = boxed.select(*kept, "_edges", "_from", "_to", F.explode("_rows").alias("_cy"))
    rows = rows.withColumn("_edges", F.filter("_edges", lambda e: (F.greatest(e["ay"], e["by"]) >= border("_cy", 0)) & (F.least(e["ay"], e["by"]) <= border("_cy", 1))))
    cells = rows.withColumn("_cx", F.explode(F.sequence("_from", "_to"))).withColumn("_inside", inside_edges(F.col("_edges"), *_reference(cell_size)))
    near = F.filter("_edges", lambda e: edge_near_box(e, border("_cx", 0), border("_cx", 1), border("_cy", 0), border("_cy", 1)))
    return cells.withColumn("_edges", near).where(F.col("_inside") | (F.size("_edges") > 0)).select(*kept, "_cx", "_cy", "_edges", "_inside")


def _reference(cell_size: float) -> tuple[Column, Column]:
    return (F.col("_cx") + _REF) * cell_size, (F.col("_cy") + _REF) * cell_size


def point_in_polygon_join(
    points: DataFrame,
    polygons: DataFrame,
    polygon_columns: list[str],
    x: str = "x",
    y: str = "y",
    cell_size: float = DEFAULT_CELL_SIZE,
    how: str = "left",
) -> DataFrame:
    """Join each point to every polygon that covers it (inside, or on any ring's edge or vertex).

    ``polygon_columns`` are carried from the polygon side. With ``how='left'`` every point appears at least once.
    """
    own = points.select(*[F.col(c).alias(f"_q_{c}") for c in points.columns], _cell(F.col(x), cell_size).alias("_qx"), _cell(F.col(y), cell_size).alias("_qy"))
    cells = polygon_cells(polygons.select(*[F.col(c).alias(f"_p_{c}") for c in polygon_columns], "rings"), cell_size)
    px, py = F.col(f"_q_{x}"), F.col(f"_q_{y}")
    covered = F.exists("_edges", lambda e: on_edge(e, px, py)) | (F.col("_inside") == same_side(F.col("_edges"), px, py, *_reference(cell_size)))
    joined = own.join(cells, (F.col("_qx") == F.col("_cx")) & (F.col("_qy") == F.col("_cy")) & covered, how)
    return joined.select(*[F.col(f"_q_{c}").alias(c) for c in points.columns], *[F.col(f"_p_{c}").alias(c) for c in polygon_columns])
