"""Check jobs against their reference SQL on sample, edge-case and empty tables."""

import importlib
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

import keyslice.jobs
from keyslice.jobs.shop import SCHEMAS
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import assert_matches_sql


def discover_jobs_with_sql():
    for module_info in pkgutil.iter_modules(keyslice.jobs.__path__, "keyslice.jobs."):
        namespace = vars(importlib.import_module(module_info.name))
        for name, sql in namespace.items():
            if name.endswith("_SQL"):
                job_name = name.removesuffix("_SQL").lower()
                yield pytest.param(namespace[job_name], sql, id=job_name)


@pytest.fixture(scope="module")
def pool():
    """Thread pool to check the three datasets concurrently; Spark is mostly idle on tiny tables."""
    with ThreadPoolExecutor(3) as executor:
        yield executor


@pytest.mark.parametrize(("job", "sql"), list(discover_jobs_with_sql()))
def test_job_matches_reference_sql(spark, shop_folders, pool, job, sql):
    def check_job(folder):
        assert_matches_sql(job(spark.newSession(), folder), folder, sql)

    list(pool.map(check_job, shop_folders.values()))


def get_referenced_tables(sql):
    return [name for name in SCHEMAS if re.search(rf"(FROM|JOIN) {name}\b", sql)]


@pytest.fixture(scope="module")
def folders_lacking(tmp_path_factory):
    """Map each table name to a folder of edge-case tables in which only that table is empty."""
    tables = make_edge_case_rows()
    return {
        name: write_tables(tmp_path_factory.mktemp(name), tables | {name: []})
        for name in tables
    }


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        case
        for case in discover_jobs_with_sql()
        if len(get_referenced_tables(case.values[1])) > 1
    ],
)
def test_job_matches_reference_sql_with_one_table_empty(
    spark, folders_lacking, pool, job, sql
):
    def check_job(folder):
        assert_matches_sql(job(spark.newSession(), folder), folder, sql)

    list(
        pool.map(
            check_job, [folders_lacking[name] for name in get_referenced_tables(sql)]
        )
    )
