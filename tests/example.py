"""Eleven example rentals with hand-computed mart results. Users and data errors are synthetic."""

from pathlib import Path

FILES = {
    "rental_transactions": """\
transaction_id,user_id,vehicle_id,pickup_location,rental_start_time,rental_end_time,total_amount
T01,U1,V1,1,2024-01-01 08:00:00,2024-01-01 12:00:00,100.00
T02,U1,V2,1,2024-01-01 23:00:00,2024-01-02 01:30:00,50.50
T03,U2,V1,001,2024-01-02 09:00:00,2024-01-02 09:20:00,20.00
T04,U2,V3,1,2024-01-02 10:00:00,2024-01-04 10:00:00,400.00
T05,U3,V3,2,2024-01-02 11:00:00,2024-01-02 13:00:00,abc
T06,U3,V1,2.9,2024-01-03 12:00:00,2024-01-03 11:00:00,-30.00
T07,U9,V9,2,2024-01-03 06:00:00,2024-01-03 07:00:00,75.25
T08,U1,V2,99,2024-01-03 07:00:00,,60.00
T09,,,,not-a-time,2024-01-03 09:00:00,10.00
T10,U2,V3,3,2024-01-04 00:00:00,2024-01-04 00:00:18,1.00
T11,U2,V3,3,2024-01-04 05:00:00,2024-01-04 05:00:00,1.01
""",
    "vehicles": """\
vehicle_id,vehicle_type
V1,Sedan
V2,Sedan
V3,SUV
V4,Van
""",
    "users": """\
user_id,first_name,last_name,email
U1,Ada,Reed,u1@example.com
U2,Bo,Stone,u2@example.com
U3,Cy,Vale,u3@example.com
U4,Di,West,u4@example.com
""",
    "locations": """\
location_id,location_name,city,state
1,Airport,Springfield,IL
2,Downtown,Springfield,MO
3,Harbor,Portland,OR
4,Depot,Austin,TX
""",
}

EXPECTED_SUMMARY = [(1, 570.5), (99, 60.0), (2, 45.25), (None, 10.0), (3, 2.01)]


def write_example(input_dir: Path, **overrides: str) -> str:
    """Write the example CSV files, with optional per-dataset overrides, and return the directory."""
    for dataset, text in (FILES | overrides).items():
        (input_dir / dataset).mkdir(parents=True, exist_ok=True)
        (input_dir / dataset / "upload.csv").write_text(text)
    return str(input_dir)


def read_result_lines(output_dir: Path, name: str) -> list[str]:
    """Read the CSV lines of a saved result in file name order, skipping headers."""
    files = sorted((output_dir / "results" / name).glob("*.csv"))
    return [line for file in files for line in file.read_text().splitlines()[1:]]
