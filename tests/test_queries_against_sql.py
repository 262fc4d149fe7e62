"""Compare each query with its reference SQL, where one exists, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

import rainfare
from rainfare.queries import QUERIES
from tests.support import assert_same_rows, expected_result

SQL_QUERY_NAMES = sorted(
    path.stem
    for path in Path(rainfare.__file__).parent.glob("*/sql/*.sql")
    if path.stem in QUERIES
)

# These columns depend on the current time or have no canonical serialization. Each job's own tests cover them.
COLUMNS_NOT_IN_SQL = {
    "bronze_trips_ingest": ["ingestion_date", "ingestion_ts"],
    "bronze_weather_ingest": ["ingestion_date", "ingestion_ts"],
    "weather_publish": ["msg_value"],
    "trip_records_publish": ["msg_value"],
    "trips_republish": ["msg_value"],
}


def get_column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield an (actual, expected) future per selected case. Cases run concurrently because small queries leave cores idle."""

    def run_case(data_dir, name):
        return QUERIES[name](spark, data_dir).toArrow(), expected_result(data_dir, name)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_case, request.getfixturevalue(case["tables"]), case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(outcomes, tables, name):
    result, expected = outcomes[tables, name].result()
    actual = result.drop_columns(COLUMNS_NOT_IN_SQL.get(name, []))

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0 or tables == "empty_dir"
