"""Each report against its reference SQL, run by DuckDB over the same landed tables (sf0.01)."""

import pytest

from compare import diff, duck
from transitstar.plans import  jobs, reports


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


def test_gold_check_fails_on_repeated_null_keys(spark, odd):
    from transitstar.operators.quality import CheckFailed

    with pytest.raises(CheckFailed):
        jobs.gold_check_suite(spark, odd).collect()
