"""Every query with DuckDB SQL returns the same rows from Spark and from the SQL,
on the sf0.01 tables and on the small copy with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from tomekit.plans.sql import ORACLE_SQL

from .conftest import data_dir
from .helpers import diff, duck, plan_function, rows_of_spark, rows_of_sql, same

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {f: duck(os.path.join(data_dir(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(name, folder, spark, cons):
    root = os.path.join(data_dir(), folder)
    cols_spark, spark_rows = rows_of_spark(plan_function(name)(spark, root))
    cols_sql, sql_rows = rows_of_sql(cons[folder], ORACLE_SQL[name])
    assert cols_spark == cols_sql
    assert len(spark_rows) == len(sql_rows), diff(spark_rows, sql_rows)
    assert same(tuple(spark_rows), tuple(sql_rows)), diff(spark_rows, sql_rows)
