"""Every job with a SQL statement of its result equals it on the shared tables."""

import os

import pytest

from roomflow.plans import catalog, oracles
from tests.compare import diff, duckdb_for

# Jobs whose result a SQL statement states.
JOBS = {name: fn for name, fn in catalog.JOBS.items() if name in oracles.ORACLES}

DATASETS = ["sf0.01", "odd"]


def test_every_statement_has_a_job():
    assert set(oracles.ORACLES) == set(JOBS)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables")
    return base, duckdb_for(base)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_statement(spark, dataset, name):
    base, con = dataset
    problem = diff(JOBS[name](spark, base), con, oracles.ORACLES[name])
    assert problem is None, problem
