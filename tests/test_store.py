"""The tables laid out by year and area: reports from them, the files these read, and reruns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from boreal.plans import reports, store
from boreal.plans.context import ReportInputs

YEAR = 2024
SIZE = 50_000.0  # small squares, so that a consultation area leaves some out


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def path(spark, base, tmp_path_factory):
    return store.write_store(spark, base, str(tmp_path_factory.mktemp("store")), SIZE)


@pytest.mark.parametrize("dataset", reports.DATASETS)
def test_reports_are_the_same_from_the_store(spark, base, path, dataset):
    organization = reports.R.DEFAULT_ORGANIZATION
    stored = store.report_from_store(spark, base, path, dataset, YEAR, organization, SIZE).collect()
    assert Counter(stored) == Counter(reports.REPORTS[dataset](ReportInputs(spark, base), YEAR, organization).collect())
    assert stored or dataset == "recr_line"  # these tables have no trail for the year and organization


def files(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_a_year_reads_only_its_own_files_around_the_consultation_areas(spark, base, path):
    inputs = store.StoredInputs(spark, base, path, YEAR, size=SIZE)
    stored = files(store.read_store(spark, path, "harvest_auth"))
    year = {f for f in stored if f"report_year={YEAR}/" in f}
    assert set() < files(inputs.part("harvest_auth")) < year < stored
    assert all(f"report_year={YEAR}/" in f for f in files(inputs.part("road_sections")))


def copies(df, columns):
    """How often each different row is there, as (hash, number) pairs."""
    return set(map(tuple, df.groupBy(*df.columns).count().select(F.xxhash64(*columns), "count").collect()))


def test_no_row_is_lost_or_added_by_a_rerun(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    for _ in range(2):
        path = store.write_store(spark, base, str(tmp_path))
    for name in store.AUTHORIZATION_TABLES:  # a row is as often in each of its years as in the table
        table = ReportInputs(spark, base).table(name)
        assert copies(store.read_store(spark, path, name), table.columns) == copies(table, table.columns)
