"""Folders of shapefiles as a Spark source: ``spark.read.format("shapefiles").load(folder)``.

Every set of files (.shp, .shx, .dbf, .prj) is checked when the read is planned and split by its index, so
that ranges of records are read in parallel. The rows have the attributes by their names in the .dbf
file, and ``geom``, the geometry struct of :mod:`boreal.functions.geometry`, null for a null shape.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..functions import kernels, overlay

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS = 20_000  # in a range
KNOWN = {"shp", "shx", "dbf", "prj", "cpg", "sbn", "sbx", "xml", "qix"}  # what a layer's files may be
LINE, POLYGON = 3, 5
# EPSG:3005 by its parameters, as its name differs between writers.
BC_ALBERS = {"standard_parallel_1": 50.0, "standard_parallel_2": 58.5, "central_meridian": -126.0, "false_easting": 1_000_000.0}
BC_ALBERS_NAMES = {"longitude_of_center": "central_meridian"}
GEOMETRY = ("struct<kind:string,srid:int,coords:array<array<array<array<double>>>>,"
            "xmin:double,ymin:double,xmax:double,ymax:double>")
COORDS = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))


@dataclass
class Field:
    name: str
    kind: str
    start: int
    length: int
    decimals: int

    @property
    def type(self) -> str:
        if self.kind in "NF":
            return "bigint" if self.kind == "N" and not self.decimals and self.length <= 18 else "double"
        return "string"


@dataclass
class Records(InputPartition):
    """A range of records of one shapefile, given by its path without the ending."""
    stem: str
    first: int
    count: int


class Folder:
    """The files of a folder."""

    def __init__(self, path: str):
        self.fs, self.path = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
        names = [f.path for f in self.fs.get_file_info(fs.FileSelector(self.path)) if f.is_file]
        names = [n for n in names if not n.rsplit("/", 1)[-1].startswith((".", "_"))]
        for name in names:
            if name.rsplit(".", 1)[-1].lower() not in KNOWN:
                raise ValueError(f"{name}: not a file of a shapefile")
        self.stems = sorted(n[:-4] for n in names if n.lower().endswith(".shp"))
        if not self.stems:
            raise ValueError(f"{path}: holds no .shp file")

    def read(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        with self.fs.open_input_file(name) as f:
            f.seek(start)
            data = f.read(length)
        if length is not None and len(data) < length:
            raise ValueError(f"{name}: cut off after {start + len(data)} bytes")
        return data

    def check(self, stem: str) -> int:
        """The number of records, after the sizes, format and projection of a layer's files were checked."""
        sizes = {}
        for ending in ("shp", "shx"):
            name = f"{stem}.{ending}"
            head = self.read(name, 0, 100)
            code, words = struct.unpack(">i20xi", head[:28])
            if code != 9994:
                raise ValueError(f"{name}: not a shapefile")
            sizes[ending] = self.fs.get_file_info(name).size
            if sizes[ending] != 2 * words:
                raise ValueError(f"{name}: cut off or damaged, {sizes[ending]} bytes instead of {2 * words}")
        n = (sizes["shx"] - 100) // 8
        rows, header, length = struct.unpack("<IHH", self.read(f"{stem}.dbf", 4, 8))
        size = self.fs.get_file_info(f"{stem}.dbf").size
        if rows != n or size < header + rows * length:
            raise ValueError(f"{stem}.dbf: cut off or damaged, {rows} rows in {size} bytes for {n} shapes")
        text = self.read(f"{stem}.prj").decode().lower()
        found = {BC_ALBERS_NAMES.get(k, k): float(v) for k, v in re.findall(r'parameter\s*\[\s*"([^"]+)"\s*,\s*([-+.0-9e]+)', text)}
        if any(found.get(k) != v for k, v in BC_ALBERS.items()):
            raise ValueError(f"{stem}.prj: reports need EPSG:3005")
        return n

    def fields(self, stem: str) -> list[Field]:
        header = struct.unpack("<H", self.read(f"{stem}.dbf", 8, 2))[0]
        data, found, start = self.read(f"{stem}.dbf", 32, header - 32), [], 1
        for at in range(0, len(data) - 1, 32):
            if data[at] == 0x0D:
                break
            name, kind, length, decimals = struct.unpack("<11sc4xBB", data[at:at + 18])
            found.append(Field(name.split(b"\0")[0].decode(), kind.decode(), start, length, decimals))
            start += length
        return found


def value(raw: bytes, field: Field):
    """An attribute; blank text and numbers are null."""
    text = raw.decode("utf-8", "replace").rstrip(" \0")
    if field.type == "string":
        return text or None
    text = text.strip("* ")
    return None if not text else int(text) if field.type == "bigint" else float(text)


def shape(content: bytes, name: str) -> tuple | None:
    """(kind, coordinates, bounds) of a record. Shells run clockwise in the file, and holes the other way."""
    kind = struct.unpack("<i", content[:4])[0]
    if kind == 0:
        return None
    if kind not in (LINE, POLYGON):
        raise ValueError(f"{name}: shape type {kind} is neither a line nor a polygon")
    box = struct.unpack("<4d", content[4:36])
    parts, points = struct.unpack("<2i", content[36:44])
    starts = [*np.frombuffer(content, "<i4", parts, 44).tolist(), points]
    xy = np.frombuffer(content, "<f8", 2 * points, 44 + 4 * parts).reshape(-1, 2)
    rings = [xy[a:b] for a, b in zip(starts, starts[1:])]
    if kind == LINE:
        found = [[r] for r in rings]
    else:
        rings = [r[::-1] for r in rings]
        shells = [r for r in rings if kernels._twice_signed_area(r) >= 0]
        found = [rings] if len(shells) == 1 and shells[0] is rings[0] else \
            [[r] for r in rings] if len(shells) == len(rings) else overlay.assemble(rings)
    name = ("MULTI" if len(found) > 1 else "") + ("LINESTRING" if kind == LINE else "POLYGON")
    return name, [[r.tolist() for r in part] for part in found], box


class ShapefileReader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path, schema

    def partitions(self) -> list[Records]:
        folder = Folder(self.path)
        return [Records(stem, at, min(RECORDS, n - at)) for stem in folder.stems for n in [folder.check(stem)]
                for at in range(0, n, RECORDS)] or [Records("", 0, 0)]

    def read(self, part: Records) -> Iterator[pa.RecordBatch]:
        if not part.count:
            return
        folder, name = Folder(self.path), f"{part.stem}.shp"
        index = np.frombuffer(folder.read(f"{part.stem}.shx", 100 + 8 * part.first, 8 * part.count), ">i4").reshape(-1, 2) * 2
        start = int(index[0, 0])
        data = folder.read(name, start, int(index[-1].sum()) + 8 - start)
        shapes = []
        for n, (at, length) in enumerate(index.tolist(), part.first + 1):
            if struct.unpack(">2i", data[at - start:at - start + 8]) != (n, length // 2):
                raise ValueError(f"{name}: record {n} is damaged")
            shapes.append(shape(data[at - start + 8:at - start + 8 + length], name))
        fields = {f.name: f for f in folder.fields(part.stem)}
        header, length = struct.unpack("<HH", folder.read(f"{part.stem}.dbf", 8, 4))
        rows = folder.read(f"{part.stem}.dbf", header + part.first * length, part.count * length)
        columns = []
        for column in self.schema.fields[:-1]:
            f = fields[column.name]
            columns.append(pa.array([value(rows[i + f.start:i + f.start + f.length], f) for i in range(0, len(rows), length)],
                                    {"bigint": pa.int64(), "double": pa.float64()}.get(column.dataType.simpleString(), pa.string())))
        known = [s or (None, None, (None,) * 4) for s in shapes]
        geom = pa.StructArray.from_arrays(
            [pa.array([k for k, _, _ in known], pa.string()), pa.array([3005] * len(known), pa.int32()), pa.array([c for _, c, _ in known], COORDS),
             *[pa.array([b[i] for _, _, b in known], pa.float64()) for i in range(4)]],
            names=["kind", "srid", "coords", "xmin", "ymin", "xmax", "ymax"], mask=pa.array([s is None for s in shapes]))
        yield pa.RecordBatch.from_arrays([*columns, geom], names=self.schema.names)


class Shapefiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "shapefiles"

    def schema(self) -> str:
        folder = Folder(self.options["path"])
        folder.check(folder.stems[0])
        return ", ".join([f"`{f.name}` {f.type}" for f in folder.fields(folder.stems[0])] + [f"geom {GEOMETRY}"])

    def reader(self, schema: T.StructType) -> ShapefileReader:
        return ShapefileReader(self.options["path"], schema)


def read_shapefiles(spark: SparkSession, folder: str):
    """The layer in a folder of one or more shapefiles in EPSG:3005."""
    spark.dataSource.register(Shapefiles)
    return spark.read.format("shapefiles").load(folder)
