"""Check that each built-in report with reference SQL returns the same rows as that SQL in DuckDB."""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loglathe.cli import discover_reports
from tests.comparing import assert_matches_sql_result

REPORTS = discover_reports()
SQL_STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            sys.modules[report.__module__], f"{name.upper()}_SQL", None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since on tiny tables each spends most of its time waiting."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql_result(
            REPORTS[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_report_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
