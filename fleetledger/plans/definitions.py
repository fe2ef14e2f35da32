"""Reference definitions of each result in plain DuckDB SQL.

The queries in the ``sql`` folders favour clarity over scalability, and the tests validate the Spark
plans against them. They expect the uploaded tables to be views named after their datasets.
"""

from importlib.resources import files


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs for typed rows and exact marts to a query."""
    ctes = (
        files("fleetledger.plans")
        .joinpath("sql", "typed_rows_and_marts.sql")
        .read_text()
    )
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def load_plan_sql(name: str) -> str:
    """Load the reference SQL for a mart, report or analysis."""
    return prepend_shared_ctes(
        files("fleetledger.plans").joinpath("sql", f"{name}.sql").read_text()
    )


def load_query_sql(name: str) -> str:
    """The statement for a view that is defined in ``fleetledger.queries`` itself."""
    return prepend_shared_ctes(
        files("fleetledger.queries").joinpath("sql", f"{name}.sql").read_text()
    )
