"""Declared schemas and readers for the tenure tables and boundary layers.

Every table is read with ``spark.read.parquet`` and checked against its declared schema
before any plan is built on it, so a file with renamed, missing or retyped columns fails
fast instead of producing a wrong report. Reads stay lazy: Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as G
from ..operators.spatial import n_cells
from ..session import cut_lineage

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "consultation_areas": _schema(("feature_id", L), ("contact_organization_name", S), ("shape", S)),
    "landscape_units": _schema(("feature_id", L), ("landscape_unit_name", S), ("geometry", S)),
    "harvest_areas": _schema(("treaty_side_agreement_id", L), ("area_type", S), ("status", S), ("geometry", S)),
    "nation_areas": _schema(("feature_id", L), ("fn_area_r", S), ("geometry", S)),
    "harvest_auth": _schema(
        ("feature_id", L), ("map_label", S), ("file_type_description", S), ("file_type_code", S),
        ("file_status_code", S), ("life_cycle_status_code", S), ("issue_date", TS),
        ("current_expiry_date_calc", TS), ("admin_district_code", S), ("geometry", S)),
    "harvest_amend": _schema(("forest_file_id", S), ("cutting_permit_id", S), ("amend_status_date", TS)),
    "road_lines": _schema(
        ("feature_id", L), ("forest_file_id", S), ("road_section_id", S), ("entry_timestamp", TS),
        ("update_timestamp", TS), ("change_timestamp4", TS), ("retirement_date", TS),
        ("revision_count", I), ("update_userid", S), ("geometry", S)),
    "road_sections": _schema(
        ("feature_id", L), ("map_label", S), ("road_section_id", S), ("road_section_length", D),
        ("amendment_id", I), ("file_type_code", S), ("file_type_description", S),
        ("file_status_code", S), ("life_cycle_status_code", S), ("award_date", TS),
        ("expiry_date", TS), ("geographic_district_code", S), ("geometry", S)),
    "special_use_polys": _schema(
        ("feature_id", L), ("map_label", S), ("special_use_description", S), ("file_status_code", S),
        ("amendment_id", I), ("life_cycle_status_code", S), ("admin_district_code", S),
        ("retirement_date", TS), ("geometry", S)),
    "special_use_permits": _schema(
        ("forest_file_id", S), ("entry_timestamp", TS), ("update_timestamp", TS), ("update_userid", S)),
    "recreation_polys": _schema(
        ("feature_id", L), ("map_label", S), ("file_status_code", S), ("project_type", S),
        ("life_cycle_status_code", S), ("project_established_date", TS), ("amendment_id", I),
        ("geographic_district_code", S), ("geometry", S)),
    "recreation_lines": _schema(
        ("feature_id", L), ("map_label", S), ("feature_length", D), ("file_status_code", S),
        ("project_type", S), ("life_cycle_status_code", S), ("project_established_date", TS),
        ("amendment_id", I), ("district_code", S), ("geometry", S)),
}

# Geometry text column and family of every spatial table.
GEOMETRY: dict[str, tuple[str, str]] = {
    "consultation_areas": ("shape", "polygon"),
    "landscape_units": ("geometry", "polygon"),
    "harvest_areas": ("geometry", "polygon"),
    "nation_areas": ("geometry", "polygon"),
    "harvest_auth": ("geometry", "polygon"),
    "road_lines": ("geometry", "line"),
    "road_sections": ("geometry", "line"),
    "special_use_polys": ("geometry", "polygon"),
    "recreation_polys": ("geometry", "polygon"),
    "recreation_lines": ("geometry", "line"),
}

ZONE_LAYERS = ("consultation_areas", "landscape_units", "harvest_areas", "nation_areas")
AUTHORIZATION_TABLES = ("harvest_auth", "road_lines", "road_sections", "special_use_polys",
                        "recreation_polys", "recreation_lines", "harvest_amend", "special_use_permits")
SPATIAL_AUTH_TABLES = ("harvest_auth", "road_lines", "road_sections", "special_use_polys",
                       "recreation_polys", "recreation_lines")
POLYGON_AUTH_TABLES = ("harvest_auth", "special_use_polys", "recreation_polys")


class SchemaMismatch(ValueError):
    pass


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Raise when a table's columns or types differ from its declared schema."""
    want = [(f.name.lower(), f.dataType) for f in SCHEMAS[name].fields]
    got = [(f.name.lower(), f.dataType) for f in df.schema.fields]
    if want != got:
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")
    return df


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin a table whose scan yields fewer partitions than the cluster has cores.

    Small files hold one Parquet row group, which a scan cannot split, so decoding and every
    later stage would run in one task. Counting the partitions of a plain file scan only plans
    it (nothing runs); filters and column pruning still reach the scan through the
    repartition. Large tables arrive in many splits and are left alone."""
    par = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < par:
        return df.repartition(par)
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from ``<base>/<name>.parquet`` and check its schema."""
    return spread_small(check_schema(spark.read.parquet(table_path(base, name)), name))


def read_spatial(spark: SparkSession, base: str, name: str, srid: int = 3005) -> DataFrame:
    """Read a spatial table and add the decoded ``geom`` struct and ``geom_fault``."""
    return decoded(read_table(spark, base, name), name, srid)


def decoded(df: DataFrame, name: str, srid: int = 3005) -> DataFrame:
    """Rows of the spatial table ``name`` with ``geom`` and ``geom_fault`` added. Filter first:
    what is gone by now is never decoded."""
    text, family = GEOMETRY[name]
    return G.with_geometry(df, text, family, "geom", srid)


def usable(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Rows whose geometry is valid."""
    return df.where(F.col(f"{geom}_fault").isNull())


@dataclass
class LayerStats:
    rows: int
    vertices: int
    cells: int  # of the spatial join's grid, under the shapes' boxes


@dataclass
class ZoneLayers:
    """The four boundary layers, decoded once per run and kept for every report.

    Each frame has ``zone_id``, ``geom`` and the layer's attributes; invalid geometries are
    removed. ``stats`` bounds each layer's size, which decides whether it may be broadcast.
    """

    aoi: DataFrame  # zone_id, organization, geom
    units: DataFrame  # zone_id, unit_name, geom
    harvest_areas: DataFrame  # zone_id, area_type, status, geom
    nations: DataFrame  # zone_id, fn_area, geom
    stats: dict

    def iha(self) -> DataFrame:
        """Active important harvest areas (type and status compared exactly)."""
        from ..functions.rules import ACTIVE, IHA_AREA_TYPE
        return self.harvest_areas.where((F.col("area_type") == IHA_AREA_TYPE) & (F.col("status") == ACTIVE))

    def aoi_of(self, organization: str) -> DataFrame:
        return self.aoi.where(F.col("organization") == organization)

    def unpersist(self) -> None:
        for df in (self.aoi, self.units, self.harvest_areas, self.nations):
            df.unpersist()


class SridMismatch(ValueError):
    pass


def load_zone_layers(spark: SparkSession, base: str, srids: dict | None = None,
                     expected_srid: int = 3005) -> ZoneLayers:
    """Read, check, decode and persist the four boundary layers.

    ``srids`` may declare a layer's coordinate system; any layer declared (or carrying
    EWKT) in another system than ``expected_srid`` fails the job.
    """
    srids = srids or {}
    for name, s in srids.items():
        if s != expected_srid:
            raise SridMismatch(f"{name} is declared in EPSG:{s}, reports need EPSG:{expected_srid}")
    renames = {
        "consultation_areas": {"feature_id": "zone_id", "contact_organization_name": "organization"},
        "landscape_units": {"feature_id": "zone_id", "landscape_unit_name": "unit_name"},
        "harvest_areas": {"treaty_side_agreement_id": "zone_id"},
        "nation_areas": {"feature_id": "zone_id", "fn_area_r": "fn_area"},
    }
    frames = {}
    stats = {}
    for name in ZONE_LAYERS:
        text, _ = GEOMETRY[name]
        df = read_spatial(spark, base, name, srids.get(name, expected_srid))
        # decoded once per run and written to the checkpoint folder: every report reads the
        # small decoded layer instead of re-decoding it, and its plan stays a plain scan
        df = cut_lineage(usable(df).drop(text, "geom_fault").withColumnsRenamed(renames[name]))
        row = df.agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.sum(G.n_vertices("geom")), F.lit(0)).alias("v"),
                     F.coalesce(F.sum(n_cells("geom")), F.lit(0)).alias("c"),
                     F.coalesce(F.max(F.when(F.col("geom.srid") != expected_srid, 1).otherwise(0)), F.lit(0)).alias("bad")).first()
        if row["bad"]:
            raise SridMismatch(f"{name} holds geometry outside EPSG:{expected_srid}")
        stats[name] = LayerStats(int(row["n"]), int(row["v"]), int(row["c"]))
        frames[name] = df
    return ZoneLayers(frames["consultation_areas"], frames["landscape_units"],
                      frames["harvest_areas"], frames["nation_areas"], stats)
