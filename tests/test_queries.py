"""Test every catalog query against sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from barmart.queries import has_reference_sql, read_reference_sql
from barmart.queries.catalog import all_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Prefetch query results concurrently, since each query uses only one core on small tables."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {name: pool.submit(run_query, name) for name in QUERIES}
    yield lambda name: (
        run_query(name) if futures[name].cancel() else futures[name].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_reference_sql(name)])
def test_query_matches_reference_sql(name, data_dir, empty_dir, result_of):
    expected = run_sql(data_dir, read_reference_sql(name))
    assert expected.num_rows or data_dir == empty_dir
    assert_same_rows(result_of(name), expected)
