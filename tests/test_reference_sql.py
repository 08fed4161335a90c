"""Each report with reference SQL returns the same rows as the SQL, on the regular and the dirty tables."""

import datetime as dt

import pytest

from campuslens.operators import sql as reference
from campuslens.plans import reports
from campuslens.streaming import jobs

from .compare import duck, duck_rows, spark_rows
from .conftest import data_dir

RUN_DATE = dt.date(2025, 12, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference.names())
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    query = getattr(reports, name, None) or getattr(jobs, name)
    got = query(spark, folder, RUN_DATE)
    con = duck(folder)
    expected = duck_rows(con, reference.reference_sql(name, RUN_DATE))
    actual = spark_rows(got)
    assert len(actual) == len(expected)
    assert actual == expected
