"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

import oracle
from salesmart import jobs
from salesmart.operators.reference_sql import SALES_MART_CTES, available, reference_sql

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, folder):
    path = oracle.scale_dir(folder)
    oracle.assert_same(getattr(jobs, name)(spark, path), path, reference_sql(name))


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_sale_matches_apart_from_its_open_id(spark, folder):
    path = oracle.scale_dir(folder)
    fact = jobs.fact_sale(spark, path)
    sql = f"WITH {SALES_MART_CTES}\nSELECT * FROM fact"
    oracle.assert_same(fact.drop("id"), path, sql)
    ids = fact.agg({"id": "min"}).first()[0], fact.select("id").distinct().count()
    assert ids[0] >= 1
    assert ids[1] == fact.count() == jobs.sales_lines(spark, path).count()
