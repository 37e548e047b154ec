"""Polygon layers delivered as shapefiles, read in parallel.

A shapefile is several files of one name: ``.shp`` (shapes), ``.shx`` (where each shape
begins), ``.dbf`` (attributes, one record of fixed length a shape), ``.prj`` (coordinate
system) and ``.cpg`` (text encoding). The index says how many shapes there are, so a
layer is cut into ranges of records when the read is planned, and each task reads only
its range of the three data files. Nothing of a layer passes through the driver but the
sizes of its files.

One row per feature: ``layer`` (the files' name), ``srid``, ``attributes`` (text by field,
without trailing spaces), ``polygons`` (how many the feature has) and ``rings``, all rings
in stored order. Outer rings run clockwise and holes counterclockwise, as the format has
it. Deleted records are left out; a record without a shape has null rings. The folder
must be readable by its path from every executor.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "layer string, srid int, attributes map<string, string>, polygons int, rings array<array<struct<x: double, y: double>>>"
HEADER, INDEX_ENTRY = 100, 8
#: A task reads about this much of a layer's shapes.
MOST_BYTES = 16 << 20
POLYGONS = {5, 15, 25}
#: EPSG codes of the coordinate systems whose .prj names carry no code; UTM zones follow a rule.
NAMED_SYSTEMS = {"GCS_WGS_1984": 4326, "GCS_ETRS_1989": 4258, "ETRS_1989_LAEA": 3035}
_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])


def srid_of(projection: str) -> int:
    """The EPSG code of a .prj text, from its own code or its name; other systems are an error."""
    code = re.search(r'AUTHORITY\["EPSG",\s*"?(\d+)"?\]\]\s*$', projection)
    name = re.match(r'\s*\w+\["([^"]+)"', projection)
    name = name.group(1) if name else projection[:80]
    zone = re.fullmatch(r"(ETRS|WGS)_19(?:89|84)_UTM_Zone_(\d+)N", name)
    if code:
        return int(code.group(1))
    if zone:
        return (25800 if zone.group(1) == "ETRS" else 32600) + int(zone.group(2))
    if name in NAMED_SYSTEMS:
        return NAMED_SYSTEMS[name]
    raise ValueError(f"unknown coordinate system: {name}")


@dataclass
class Records(InputPartition):
    """Some neighbouring records of one layer."""

    stem: str
    first: int
    count: int


def _ranges(files: fs.FileSystem, stem: str, most_bytes: int) -> Iterator[Records]:
    index, shapes = files.get_file_info([f"{stem}.shx", f"{stem}.shp"])
    records = (index.size - HEADER) // INDEX_ENTRY
    each = max(1, records * most_bytes // max(shapes.size, 1))
    for first in range(0, records, each):
        yield Records(stem, first, min(each, records - first))


def _part(files: fs.FileSystem, path: str, start: int, size: int) -> bytes:
    with files.open_input_file(path) as file:
        file.seek(start)
        return file.read(size)


def _attributes(files: fs.FileSystem, part: Records) -> tuple[list[dict[str, str]], list[bool]]:
    """The attributes of the part's records, and which of them are deleted."""
    path = f"{part.stem}.dbf"
    header, size = struct.unpack("<2H", _part(files, path, 8, 4))
    fields, at = [], 1
    descriptors = _part(files, path, 32, header - 33)
    for start in range(0, len(descriptors) // 32 * 32, 32):
        name, width = descriptors[start : start + 11].split(b"\0")[0].decode("ascii"), descriptors[start + 16]
        fields.append((name, at, at + width))
        at += width
    encoding = "latin-1"
    if files.get_file_info(f"{part.stem}.cpg").type == fs.FileType.File:
        encoding = _part(files, f"{part.stem}.cpg", 0, 64).decode("ascii").strip()
    data = _part(files, path, header + part.first * size, part.count * size)
    rows = [data[i * size : (i + 1) * size] for i in range(part.count)]
    return [{name: row[a:b].decode(encoding).rstrip(" \0") for name, a, b in fields} for row in rows], [row[:1] == b"*" for row in rows]


def _rings(record: bytes) -> list[np.ndarray] | None:
    """The rings of one shape as arrays of points."""
    kind = int.from_bytes(record[:4], "little")
    if kind == 0:
        return None
    if kind not in POLYGONS:
        raise ValueError(f"shape type {kind} is no polygon")
    parts, points = np.frombuffer(record, "<i4", 2, 36)
    starts = np.frombuffer(record, "<i4", parts, 44)
    return np.split(np.frombuffer(record, "<f8", 2 * points, 44 + 4 * int(parts)).reshape(-1, 2), starts[1:])


def _is_outer(ring: np.ndarray) -> bool:
    """Whether a closed ring runs clockwise."""
    x, y = (ring - ring[0]).T
    return bool((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() < 0)


class ShapefileReader(DataSourceReader):
    def __init__(self, path: str, most_bytes: int):
        self.path, self.most_bytes = path, most_bytes

    def _files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path) if ":" in self.path else (fs.LocalFileSystem(), self.path)

    def partitions(self) -> list[Records]:
        files, root = self._files()
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        return [part for info in sorted(found, key=lambda info: info.path) if info.path.endswith(".shx") for part in _ranges(files, info.path[:-4], self.most_bytes)]

    def read(self, partition: Records) -> Iterator[pa.RecordBatch]:
        files, _ = self._files()
        srid = srid_of(_part(files, f"{partition.stem}.prj", 0, 1 << 16).decode())
        entries = np.frombuffer(_part(files, f"{partition.stem}.shx", HEADER + partition.first * INDEX_ENTRY, partition.count * INDEX_ENTRY), ">i4").astype(np.int64).reshape(-1, 2) * 2
        start = int(entries[0, 0])
        shapes = _part(files, f"{partition.stem}.shp", start, int(entries[-1].sum()) + 8 - start)
        features = [_rings(shapes[at - start + 8 : at - start + 8 + size]) for at, size in entries.tolist()]
        attributes, deleted = _attributes(files, partition)
        rows = [(a, f) for a, f, gone in zip(attributes, features, deleted, strict=True) if not gone]
        layer = partition.stem.rsplit("/", 1)[-1]
        columns = [
            pa.array([layer] * len(rows), pa.string()),
            pa.array([srid] * len(rows), pa.int32()),
            pa.array([list(a.items()) for a, _ in rows], pa.map_(pa.string(), pa.string())),
            pa.array([None if f is None else sum(map(_is_outer, f)) for _, f in rows], pa.int32()),
            pa.array([None if f is None else [[{"x": x, "y": y} for x, y in ring.tolist()] for ring in f] for _, f in rows], pa.list_(pa.list_(_POINT))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["layer", "srid", "attributes", "polygons", "rings"])


class ShapefileSource(DataSource):
    """``spark.read.format("shapefile")``: all layers in a folder and the folders below it."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> ShapefileReader:
        return ShapefileReader(self.options["path"], int(self.options.get("maxPartitionBytes", MOST_BYTES)))


def read_shapefiles(spark: SparkSession, path: str, most_bytes: int = MOST_BYTES) -> DataFrame:
    """All features of the layers below ``path``; a task reads about ``most_bytes`` of shapes."""
    spark.dataSource.register(ShapefileSource)
    return spark.read.format("shapefile").option("maxPartitionBytes", most_bytes).load(path)
