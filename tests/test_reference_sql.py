"""Every job with reference SQL returns what its SQL states, on the small and the odd tables."""

import os

import pytest

from tabforge.plans import campaign, census, drift, irrigation, occupancy, occupancy_history
from tabforge.plans.reference import reference_sql

from .conftest import data_root
from .oracle import compare, duck

MODULES = [campaign, irrigation, census, occupancy, occupancy_history, drift]
RENAMED = {"stratified_split": "census_stratified_split"}


def job(name):
    fn_name = RENAMED.get(name, name)
    for m in MODULES:
        if hasattr(m, fn_name):
            return getattr(m, fn_name)
    raise KeyError(name)


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    sql = reference_sql()[name]
    result = job(name)(spark, path)
    got = [tuple(r) for r in result.collect()]
    con = duck(path)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert cols == result.columns, (cols, result.columns)
    diff = compare(got, want)
    assert diff is None, diff
