"""Inputs shared by the report jobs of one run: table readers and decoded zone layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import kernels
from ..functions.rules import DEFAULT_ORGANIZATION
from ..operators import spatial as SP
from ..session import cut_lineage
from ..sources import tables as TB


_ZONES: dict = {}
_CONTEXTS: dict = {}


def _run_key(spark: SparkSession, *parts) -> tuple:
    return (spark.sparkContext.applicationId,) + parts


class ReportInputs:
    """Reads tables from one folder and decodes the boundary layers once per run.

    Decoded layers are kept for the life of the Spark application, keyed by folder and
    declared coordinate systems, so every job of a run shares one decoding (the layers are
    checkpointed, so they also survive lost executors). Pass ``fresh=True`` after the layer
    files change."""

    def __init__(self, spark: SparkSession, base: str, zone_srids: dict | None = None, fresh: bool = False):
        self.spark = spark
        self.base = base
        self._zone_srids = zone_srids
        self._key = _run_key(spark, base, tuple(sorted((zone_srids or {}).items())))
        if fresh:
            _ZONES.pop(self._key, None)
            for k in [k for k in _CONTEXTS if k[:len(self._key)] == self._key]:
                _CONTEXTS.pop(k)
        self._zones = _ZONES.get(self._key)

    def table(self, name: str) -> DataFrame:
        return TB.read_table(self.spark, self.base, name)

    def spatial(self, name: str) -> DataFrame:
        return TB.read_spatial(self.spark, self.base, name)

    @property
    def zones(self) -> TB.ZoneLayers:
        if self._zones is None:
            self._zones = TB.load_zone_layers(self.spark, self.base, self._zone_srids)
            _ZONES[self._key] = self._zones
        return self._zones

    def context(self, organization: str = DEFAULT_ORGANIZATION) -> "ZoneContext":
        """The organization's zone context, built once per run."""
        key = self._key + (organization,)
        if key not in _CONTEXTS:
            _CONTEXTS[key] = ZoneContext(self, organization)
        return _CONTEXTS[key]

    def small(self, *layers: str) -> bool:
        """Whether the named zone layers together pass the broadcast size check."""
        st = self.zones.stats
        return SP.may_broadcast(TB.LayerStats(*(sum(getattr(st[n], c) for n in layers) for c in ("rows", "vertices", "cells"))))


class ZoneContext:
    """The zones one organization's reports are tagged with.

    * ``aoi``: consultation areas named exactly as the organization;
    * ``units``: landscape units whose *name* is that of a unit meeting the AOI (a unit
      elsewhere with the same name qualifies too);
    * ``iha``: active important harvest areas;
    * ``nations``: nation areas.
    """

    def __init__(self, inputs: ReportInputs, organization: str = DEFAULT_ORGANIZATION):
        self.inputs = inputs
        self.organization = organization
        z = inputs.zones
        self.aoi = z.aoi_of(organization)
        # zone-sized frames: computed once here and reused by every plan of the run
        self.unit_aoi = cut_lineage(unit_aoi_counts(inputs, organization))
        self.unit_names = cut_lineage(self.unit_aoi.where(F.col("unit_name").isNotNull())
                                      .select("unit_name").distinct())
        self.units = cut_lineage(z.units.join(self.unit_names, "unit_name", "left_semi"))
        self.iha = z.iha()
        self.nations = z.nations


def unit_aoi_counts(inputs: ReportInputs, organization: str) -> DataFrame:
    """(zone_id, unit_name, n_aoi): landscape units meeting the organization's consultation
    areas, with the number of its area polygons each one meets."""
    z = inputs.zones
    aoi = SP.zone_frame(z.aoi_of(organization), [], "a")
    pairs = SP.spatial_pairs(z.units.select("zone_id", "unit_name", "geom"), aoi, right_geom="ageom",
                             right_key="a_id", right_small=inputs.small("consultation_areas"))
    return pairs.groupBy("zone_id", "unit_name").agg(F.count(F.lit(1)).alias("n_aoi"))


def tag_features(feats: DataFrame, ctx: ZoneContext, key: str = "feature_id",
                 geom: str = "geom") -> DataFrame:
    """One pass of the spatial join that tags features with every zone they meet.

    Returns (``key``, layer, zone_id, zone_name) with layer ``aoi``, ``lu`` or ``iha``.
    The three layers are stacked into one zone frame so the features are scanned and tested
    once.
    """
    zones = (
        ctx.aoi.select(F.lit("aoi").alias("z_layer"), F.col("zone_id").alias("z_id"),
                       F.col("organization").alias("z_name"), F.col("geom").alias("zgeom"))
        .unionByName(ctx.units.select(F.lit("lu").alias("z_layer"), F.col("zone_id").alias("z_id"),
                                      F.col("unit_name").alias("z_name"), F.col("geom").alias("zgeom")))
        .unionByName(ctx.iha.select(F.lit("iha").alias("z_layer"), F.col("zone_id").alias("z_id"),
                                    F.lit(None).cast("string").alias("z_name"), F.col("geom").alias("zgeom")))
    )
    # ids are unique within a layer only
    zones = zones.withColumn("z_key", F.concat_ws(":", "z_layer", "z_id"))
    small = ctx.inputs.small("consultation_areas", "landscape_units", "harvest_areas")
    pairs = SP.spatial_pairs(feats.select(key, geom), zones, left_geom=geom, right_geom="zgeom",
                             right_key="z_key", right_small=small)
    return pairs.select(key, F.col("z_layer").alias("layer"), F.col("z_id").alias("zone_id"),
                        F.col("z_name").alias("zone_name"))


def nation_pairs(feats: DataFrame, nations: DataFrame, small: bool, key: str = "feature_id",
                 geom: str = "geom", measured: bool = True) -> DataFrame:
    """(``key``, nation zone_id, fn_area, shared) for nations sharing positive area with a
    polygon, or positive length with a line; touching alone does not count. ``shared`` is
    the clipped area or length when ``measured``, else 1.0 (cheaper: the overlap is only
    tested)."""
    nz = SP.zone_frame(nations, ["fn_area"], "n")
    pairs = SP.spatial_pairs(feats.select(key, geom), nz, left_geom=geom, right_geom="ngeom",
                             right_key="n_id", mode="measure" if measured else "overlaps", right_small=small)
    return pairs.where(F.col("_measure") > kernels.AREA_EPS).select(
        key, F.col("n_id").alias("nation_id"), F.col("n_fn_area").alias("fn_area"),
        F.col("_measure").alias("shared"))


def nation_overlaps(feats: DataFrame, ctx: ZoneContext, key: str = "feature_id",
                    geom: str = "geom", measured: bool = True) -> DataFrame:
    """Nation overlaps of features against the context's nation layer (see nation_pairs)."""
    return nation_pairs(feats, ctx.nations, ctx.inputs.small("nation_areas"), key, geom, measured)
