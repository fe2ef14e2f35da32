"""Tests for the marts and reports built from the example CSV files."""

import pytest

from fleetledger.catalog import register_tables
from fleetledger.jobs import marts
from fleetledger.jobs.reports import run_report
from fleetledger.plans import reports
from fleetledger.queries import compute_mart
from tests.example import FILES, read_result_lines, write_example

EXPECTED_MARTS = {
    marts.LOCATION_MART: [
        "1,Airport,Springfield,IL,SUV,400.0,1,400.0,400.0,400.0,1,48.0,48.0",
        "1,Airport,Springfield,IL,Sedan,170.5,3,56.83,100.0,20.0,2,2.28,6.83",
        "2,Downtown,Springfield,MO,SUV,,1,,,,1,2.0,2.0",
        "2,Downtown,Springfield,MO,Sedan,-30.0,1,-30.0,-30.0,-30.0,1,-1.0,-1.0",
        "2,Downtown,Springfield,MO,,75.25,1,75.25,75.25,75.25,1,1.0,1.0",
        "3,Harbor,Portland,OR,SUV,2.01,2,1.01,1.01,1.0,1,0.0,0.01",
        "99,,,,Sedan,60.0,1,60.0,60.0,60.0,1,,",
        ",,,,,10.0,1,10.0,10.0,10.0,0,,",
    ],
    marts.USER_MART: [
        "U1,Ada,Reed,u1@example.com,3,210.5,70.17,100.0,50.5,6.5",
        "U2,Bo,Stone,u2@example.com,4,422.01,105.5,400.0,1.0,48.34",
        "U3,Cy,Vale,u3@example.com,2,-30.0,-30.0,-30.0,-30.0,1.0",
        "U9,,,,1,75.25,75.25,75.25,75.25,1.0",
        ",,,,1,10.0,10.0,10.0,10.0,",
    ],
    marts.DAILY_MART: [
        "2024-01-01,2,150.5",
        "2024-01-02,3,420.0",
        "2024-01-03,3,105.25",
        "2024-01-04,2,2.01",
        ",1,10.0",
    ],
    marts.CITY_MART: [
        "1,Springfield,SUV,400.0,1,400.0,400.0,400.0",
        "1,Springfield,Sedan,170.5,3,56.833333333333336,100.0,20.0",
        "2,Springfield,SUV,,1,,,",
        "2,Springfield,Sedan,-30.0,1,-30.0,-30.0,-30.0",
        "3,Portland,SUV,2.01,2,1.005,1.01,1.0",
    ],
    marts.SITE_MART: [
        "1,570.5,4,142.63,400.0,20.0,3,0.75,3",
        "2,45.25,3,22.63,75.25,-30.0,3,0.0,0",
        "3,2.01,2,1.01,1.01,1.0,1,0.0,0",
        "99,60.0,1,60.0,60.0,60.0,1,,",
        ",10.0,1,10.0,10.0,10.0,0,,",
    ],
    marts.DURATION_MART: ["SUV,12.5,50.01", "Sedan,1.46,5.83", ",1.0,1.0"],
}
# Expected first-column values for each sorted report, in row order.
EXPECTED_RANKINGS = {
    "top_revenue_locations": ["1", "99", "2", "", "3"],
    "revenue_summary": ["1", "99", "2", "", "3"],
    "top_rental_hours": ["1", "1", "2", "2", "3"],
    "most_active_users": ["U2", "U1", "U3", "U9", ""],
    "top_spending_users": ["U2", "U1", "U9", "", "U3"],
    "top_spenders_by_id": ["U2", "U1", "U9", "", "U3"],
    "daily_trend": ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", ""],
    "peak_revenue_day": ["2024-01-02"],
    "top_revenue_cities": ["Springfield", "Portland"],
    "most_rented_vehicle_type": ["SUV"],
}


def _to_sorted_csv_lines(df) -> list[str]:
    rows = df.collect()
    return sorted(
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("marts")
    marts.build_marts(
        spark, write_example(output_dir / "input"), str(output_dir), marts.ALL_MARTS
    )
    return output_dir


@pytest.mark.parametrize("mart", EXPECTED_MARTS, ids=lambda mart: mart.table.folder)
def test_stored_mart_matches_expected_rows(spark, output, mart):
    assert _to_sorted_csv_lines(mart.table.read(spark, str(output))) == sorted(
        EXPECTED_MARTS[mart]
    )


@pytest.mark.parametrize("name", EXPECTED_RANKINGS)
def test_report_is_saved_in_order(spark, output, name):
    register_tables(spark, str(output))
    run_report(spark, name, str(output))
    assert [
        line.split(",")[0] for line in read_result_lines(output, name)
    ] == EXPECTED_RANKINGS[name]


def test_top_vehicle_type_breaks_ties_by_code_point(spark, output):
    mart_df = marts.LOCATION_MART.table.read(spark, str(output))
    expected = [
        ",,,1",
        "1,Airport,Sedan,3",
        "2,Downtown,SUV,1",
        "3,Harbor,SUV,2",
        "99,,Sedan,1",
    ]
    assert (
        _to_sorted_csv_lines(reports.top_vehicle_type_per_location(mart_df)) == expected
    )


def test_duplicate_dimension_rows_fan_out_rentals(spark, tmp_path):
    dimensions = ("users", "vehicles", "locations")
    files_with_duplicates = {
        name: FILES[name] + FILES[name].splitlines()[1] for name in dimensions
    }
    input_dir = write_example(tmp_path, **files_with_duplicates)
    by_location, by_user, by_day = (
        _to_sorted_csv_lines(compute_mart(spark, input_dir, mart))
        for mart in marts.CORE_MARTS
    )
    sedan_line = "1,Airport,Springfield,IL,Sedan,290.5,5,58.1,100.0,20.0,2,2.23,11.17"
    assert by_location.count(sedan_line) == 2
    assert "U1,Ada,Reed,u1@example.com,6,421.0,70.17,100.0,50.5,13.0" in by_user
    assert "2024-01-01,4,301.0" in by_day
