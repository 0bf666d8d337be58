"""Every job with reference SQL returns exactly the reference rows, on sf0.01 and on the odd tables."""

import os

import pytest

from liftlog import jobs
from liftlog.plans import reference_sql, reference_sql_names
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = getattr(jobs, name)(spark, path)
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, reference_sql(name), columns)
    assert got == want, diff(got, want)
