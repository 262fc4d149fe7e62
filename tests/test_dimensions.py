"""Tests for loading the zone lookup and zone history dimensions."""

from datetime import date

import pytest

from rainfare import Lake
from rainfare.catalog import DIM_ZONES_HISTORY, DIM_ZONES_LOOKUP, ZONE_SNAPSHOTS
from rainfare.plans import dimensions
from rainfare.sources.tables import is_in_dates
from tests.support import assert_same_rows, expected_result, collect_sorted_rows

CSV_HEADER = "zone_id,snapshot_date,zone_name,borough,service_area\n"


def read_csv(spark, directory, text):
    (directory / "zones.csv").write_text(text, encoding="utf-8")
    return collect_sorted_rows(
        dimensions.read_lookup_files(spark, str(directory / "zones.csv"))
    )


def test_lookup_csv_preserves_string_values(spark, tmp_path):
    lines = '1,2026-03-02,"The ""Ladle"", Lower",,core\n2,2026-03-02, Café\\ ,"two\nlines",""\n'
    assert read_csv(spark, tmp_path, CSV_HEADER + lines) == [
        (1, date(2026, 3, 2), 'The "Ladle", Lower', None, "core"),
        (2, date(2026, 3, 2), " Café\\ ", "two\nlines", ""),
    ]


@pytest.mark.parametrize(
    "text",
    [
        CSV_HEADER + "one,2026-03-02,a,b,c\n",
        CSV_HEADER.replace("zone_name,borough", "borough,zone_name") + "1,,a,b,c\n",
    ],
)
def test_malformed_lookup_csv_fails_to_load(spark, tmp_path, text):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, tmp_path, text)


def test_snapshot_loads_are_order_independent_and_idempotent(spark, lake, awkward_dir):
    snapshots_df = Lake(spark, awkward_dir).read(ZONE_SNAPSHOTS)
    for snapshot_date in (
        "2026-02-23",
        "2026-03-16",
        "2026-03-05",
        "2026-03-09",
        "2026-02-23",
    ):
        snapshot_df = snapshots_df.filter(is_in_dates("snapshot_date", [snapshot_date]))
        dimensions.load_zone_lookup(lake, snapshot_df)
        dimensions.load_zone_history(lake, snapshot_df)

    assert_same_rows(
        lake.read(DIM_ZONES_LOOKUP), expected_result(awkward_dir, "current_zones")
    )
    assert_same_rows(
        lake.read(DIM_ZONES_HISTORY).drop("seen_on"),
        expected_result(awkward_dir, "dim_zones_history"),
    )
