"""Jobs with reference SQL return exactly what the SQL states, at sf0.001."""

from __future__ import annotations

import pytest

from tableveil.plans import clinical
from tableveil.plans.sql import available, reference_sql

from conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name):
    folder = data_dir("sf0.001")
    job = getattr(clinical, name)
    assert_matches_sql(job(spark, folder), reference_sql(name), folder)
