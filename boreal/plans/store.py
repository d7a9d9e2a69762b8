"""The authorization tables laid out by reporting year and area, so that a yearly report reads only its part.

Each table is written under ``<root>/report_store/<source folder>/<table>/`` in folders by ``report_year``,
``area_x`` and ``area_y``. A row lies in every year whose report may need it, and in none (null) if no report
does, so nothing is lost. Its area is the square that holds its whole shape; shapes that cross a square's
border, faulty shapes and tables without shapes have none (null) and are read for every area.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules as R
from ..sources import sinks
from ..sources.tables import AUTHORIZATION_TABLES, GEOMETRY, SCHEMAS, decoded, spread_small
from .context import ReportInputs
from .exclusions import TABLES
from .reports import DEFAULT_YEAR, REPORTS

AREA_SIZE = 200_000.0  # metres; smaller squares leave out more, and pay once their files are large
PLACE = "report_year int, area_x int, area_y int"


def years_by(df: DataFrame, label: Column, date: str, years: str) -> DataFrame:
    """(label_of_<years>, <years>): the reporting years of each label's dates; a label has few of them,
    however many rows it has."""
    year = R.reporting_year_of(date)
    return (df.where(label.isNotNull() & year.isNotNull()).groupBy(label.alias(f"label_of_{years}"))
            .agg(F.collect_set(year).alias(years)))


def in_years(df: DataFrame, label: Column, own: Column | None, *others: DataFrame) -> DataFrame:
    """A row of ``df`` for each year of its own date or of its label in ``others``; one with a null year if
    there is none."""
    columns, found = df.columns, [F.array(own)] if own is not None else []
    for other in others:
        key, years = other.columns
        df = df.join(other, label == F.col(key), "left")
        found.append(F.coalesce(years, F.array().cast("array<int>")))
    years = F.array_distinct(F.array_compact(F.concat(*found)))
    return df.select(*columns, F.explode_outer(years).alias("report_year"))


def with_years(inputs: ReportInputs, name: str, df: DataFrame) -> DataFrame:
    """The rows ``df`` of table ``name``, each once for every reporting year whose report may need it."""
    if name == "harvest_auth":
        amended = years_by(inputs.table("harvest_amend"), R.amendment_label("forest_file_id", "cutting_permit_id"),
                           "amend_status_date", "amended")
        return in_years(df, F.col("map_label"), R.reporting_year_of("issue_date"), amended)
    if name in ("road_lines", "road_sections"):
        label = R.road_label("forest_file_id", "road_section_id")
        awarded = years_by(inputs.table("road_sections"), F.col("map_label"), "award_date", "awarded")
        if name == "road_lines":
            return in_years(df, label, R.reporting_year_of("change_timestamp4"), awarded)
        # a report lists all sections of a road that it names
        changed = years_by(inputs.table("road_lines"), label, "change_timestamp4", "changed")
        return in_years(df, F.col("map_label"), None, awarded, changed)
    if name == "special_use_polys":
        entered = years_by(inputs.table("special_use_permits"), F.col("forest_file_id"), "entry_timestamp", "entered")
        return in_years(df, F.col("map_label"), None, entered)
    date = {"harvest_amend": "amend_status_date", "special_use_permits": "entry_timestamp"}.get(name, "project_established_date")
    return df.withColumn("report_year", R.reporting_year_of(date))


def with_areas(df: DataFrame, name: str, size: float) -> DataFrame:
    """``df`` with the square that holds each row's whole shape, or nulls."""
    if name not in GEOMETRY:
        return df.withColumns({"area_x": F.lit(None).cast("int"), "area_y": F.lit(None).cast("int")})
    columns = df.columns
    low_x, high_x, low_y, high_y = (F.floor(F.col(f"geom.{c}") / size).cast("int") for c in ("xmin", "xmax", "ymin", "ymax"))
    inside = F.col("geom_fault").isNull() & (low_x == high_x) & (low_y == high_y)
    return decoded(df, name).select(*columns, F.when(inside, low_x).alias("area_x"), F.when(inside, low_y).alias("area_y"))


def store_path(spark: SparkSession, base: str, root: str | None = None) -> str:
    return f"{sinks.output_root(spark, root)}/report_store/{sinks.folder_name(base.rstrip('/').rsplit('/', 1)[-1], base.rstrip('/'))}"


def write_store(spark: SparkSession, base: str, root: str | None = None, size: float = AREA_SIZE) -> str:
    """Write the store of the tables in ``base`` and return its path. A rerun replaces each table.
    Each shape is decoded once, where it is read. Rows are then rebalanced by folder: small folders get one
    file, and those with many rows are split among tasks."""
    inputs, path = ReportInputs(spark, base), store_path(spark, base, root)
    for name in AUTHORIZATION_TABLES:
        (with_years(inputs, name, with_areas(inputs.table(name), name, size)).hint("rebalance", "report_year", "area_x", "area_y")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("report_year", "area_x", "area_y").parquet(f"{path}/{name}"))
    return path


def read_store(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored table with ``report_year``, ``area_x`` and ``area_y``."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
    return spark.read.schema(f"{columns}, {PLACE}").parquet(f"{path}/{name}")


class StoredInputs(ReportInputs):
    """Inputs of one organization's reports for one year, read from the store at ``path``.

    Only files of that year are read and, of features that must meet the organization's consultation areas,
    only those of squares around these. Zone layers still come from ``base``."""

    def __init__(self, spark: SparkSession, base: str, path: str, year: int, organization: str = R.DEFAULT_ORGANIZATION,
                 size: float = AREA_SIZE):
        super().__init__(spark, base)
        self.path, self.year = path, year
        self.around = self.zones.aoi_of(organization).agg(*[
            F.floor(f(f"geom.{c}") / size).cast("int").alias(c)
            for f, c in ((F.min, "xmin"), (F.max, "xmax"), (F.min, "ymin"), (F.max, "ymax"))]).first()

    def table(self, name: str) -> DataFrame:
        return spread_small(self.part(name)) if name in AUTHORIZATION_TABLES else super().table(name)

    def part(self, name: str) -> DataFrame:
        """The stored rows of ``name`` that the reports need."""
        rows = read_store(self.spark, self.path, name).where(F.col("report_year") == self.year)
        if name in TABLES.values():  # a road's sections count wherever they are
            a = self.around
            near = F.col("area_x").between(a.xmin, a.xmax) & F.col("area_y").between(a.ymin, a.ymax)
            rows = rows.where(F.col("area_x").isNull() | near)
        return rows.drop("report_year", "area_x", "area_y")


def report_from_store(spark: SparkSession, base: str, path: str, dataset: str, year: int = DEFAULT_YEAR,
                      organization: str = R.DEFAULT_ORGANIZATION, size: float = AREA_SIZE) -> DataFrame:
    """A yearly report, the same as from the tables; ``size`` is that of the store's squares."""
    return REPORTS[dataset](StoredInputs(spark, base, path, year, organization, size), year, organization)


def report_source_store(spark: SparkSession, base: str, root: str | None = None, year: int = DEFAULT_YEAR,
                        organization: str = R.DEFAULT_ORGANIZATION) -> DataFrame:
    """Lay out the tables, publish the year's harvest report from its part, and count the features and labels
    of every dataset and reporting year (null: in no report)."""
    path = write_store(spark, base, root)
    sinks.publish_report(report_from_store(spark, base, path, "forest_auth", year, organization),
                         sinks.output_root(spark, root), organization, year, "forest_auth")
    rows = []
    for dataset, name in TABLES.items():
        label = R.road_label("forest_file_id", "road_section_id") if name == "road_lines" else F.col("map_label")
        rows.append(read_store(spark, path, name).select(F.lit(dataset).alias("DATASET"), F.col("report_year").alias("YEAR"),
                                                         "feature_id", label.alias("label")))
    return reduce(DataFrame.unionByName, rows).groupBy("DATASET", "YEAR").agg(
        F.count_distinct("feature_id").alias("FEATURES"), F.count_distinct("label").alias("LABELS"))


def reporting_year_sql(date: str) -> str:
    return (f"CASE WHEN month({date}) = 8 AND day({date}) = 31 AND {date} > date_trunc('day', {date}) THEN NULL "
            f"ELSE year({date}) + CASE WHEN month({date}) >= 9 THEN 1 ELSE 0 END END")


# Checking SQL (DuckDB dialect) used by the tests to check report_source_store.
REPORT_SOURCE_STORE_SQL = f"""
WITH feature AS (
  SELECT 'forest_auth' AS dataset, feature_id, map_label AS label, {reporting_year_sql("issue_date")} AS y FROM harvest_auth
  UNION ALL SELECT 'forest_road', feature_id, forest_file_id || ' ' || coalesce(road_section_id, ''),
                   {reporting_year_sql("change_timestamp4")} FROM road_lines
  UNION ALL SELECT 'spec_use', feature_id, map_label, NULL FROM special_use_polys
  UNION ALL SELECT 'recr_poly', feature_id, map_label, {reporting_year_sql("project_established_date")} FROM recreation_polys
  UNION ALL SELECT 'recr_line', feature_id, map_label, {reporting_year_sql("project_established_date")} FROM recreation_lines),
event AS (
  SELECT 'forest_auth' AS dataset, forest_file_id || ' ' || coalesce(cutting_permit_id, '') AS label,
         {reporting_year_sql("amend_status_date")} AS y FROM harvest_amend
  UNION SELECT 'forest_road', map_label, {reporting_year_sql("award_date")} FROM road_sections
  UNION SELECT 'spec_use', forest_file_id, {reporting_year_sql("entry_timestamp")} FROM special_use_permits),
placed AS (
  SELECT dataset, feature_id, label, y FROM feature WHERE y IS NOT NULL
  UNION SELECT f.dataset, feature_id, f.label, e.y FROM feature f JOIN event e ON f.dataset = e.dataset AND f.label = e.label
  WHERE e.y IS NOT NULL)
SELECT dataset AS DATASET, y AS YEAR, count(DISTINCT feature_id) AS FEATURES, count(DISTINCT label) AS LABELS
FROM (SELECT * FROM placed UNION ALL
      SELECT dataset, feature_id, label, NULL FROM feature f WHERE NOT EXISTS (
        SELECT 1 FROM placed p WHERE p.dataset = f.dataset AND p.feature_id = f.feature_id))
GROUP BY dataset, y
"""
