"""Compare each catalogue query with its reference SQL on realistic, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from footfall import plans
from footfall.operators.timeline import BLOCK_ROWS_SETTING
from footfall.plans.monitoring_sql import CURRENT_ALERTS_WITHOUT_TIME
from tests.support import assert_matches_sql, get_reference_queries

QUERIES = plans.get_query_catalogue()
SQL = get_reference_queries()
CASES = [
    *(
        (tables, name)
        for tables in ("supplied", "odd")
        for name in (*SQL, "current_alert_job")
    ),
    *(("empty", name) for name in QUERIES),
]


@pytest.fixture(scope="module")
def folders(test_data, odd_data, empty_data) -> dict[str, Path]:
    return {"supplied": test_data / "sf0.001", "odd": odd_data, "empty": empty_data}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since query planning dominates runtime on tables this small."""

    def run_query(tables: str, name: str) -> pa.Table:
        session = spark.newSession()
        if tables == "odd":
            session.conf.set(BLOCK_ROWS_SETTING, "5")
        return QUERIES[name](session, str(folders[tables])).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference(results, folders, tables, name):
    result = results[tables, name].result()
    if name in SQL:
        assert_matches_sql(result, folders[tables], SQL[name])
    elif name == "current_alert_job":
        assert_matches_sql(
            result.drop_columns("last_alert_time"),
            folders[tables],
            CURRENT_ALERTS_WITHOUT_TIME,
        )
    else:
        assert result.num_rows == 0
    if tables == "odd":
        assert result.num_rows > 0, "the messy tables should exercise every query"
