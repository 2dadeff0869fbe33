"""Every report and job, checked against its reference SQL on sample, edge-case and empty tables."""

import importlib
import pkgutil

import pytest

from meterbook import jobs, plans
from meterbook.plain_sql import LIBRARY_FOLDER, load_statements
from tests.comparing import assert_matches_sql

STATEMENTS = load_statements(LIBRARY_FOLDER)
QUERIES = {
    name: function
    for package in (jobs, plans)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    for name, function in vars(importlib.import_module(module.name)).items()
    if name in STATEMENTS and function.__module__ == module.name
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_result_matches_reference_sql(spark, folders, name, tables):
    assert_matches_sql(
        QUERIES[name](spark, folders[tables]), STATEMENTS[name], folders[tables]
    )
