"""Schemas and required columns for the four input datasets."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


class InputError(ValueError):
    """The uploads need a manual fix before they can be read in full."""


class MissingColumnsError(InputError):
    """A table is missing columns that a job requires."""

    def __init__(self, table: str, missing: Iterable[str], origin: str = ""):
        self.table = table
        self.missing = sorted(missing)
        suffix = f" (in {origin})" if origin else ""
        super().__init__(
            f"{table} lacks required columns: {', '.join(self.missing)}{suffix}"
        )


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str, origin: str = ""
) -> DataFrame:
    """Validate that ``df`` has all ``columns`` (case-sensitive, extras allowed) and return it."""
    missing = set(columns) - set(df.columns)
    if missing:
        raise MissingColumnsError(table, missing, origin)
    return df


@dataclass(frozen=True, eq=False)
class Dataset:
    """An input dataset definition: its string columns, key first, and their aliases."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)
    other_folders: tuple[str, ...] = ()

    @property
    def folders(self) -> tuple[str, ...]:
        return self.name, *self.other_folders

    @property
    def archive(self) -> str:
        return f"{self.name}.parquet"

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)

    @property
    def upload_schema(self) -> str:
        return f"{self.text_schema}, uploaded_at timestamp"

    def conform(
        self, df: DataFrame, required: Iterable[str] | None = None, origin: str = ""
    ) -> DataFrame:
        """Conform ``df`` to the upload schema: the string columns in order, then ``uploaded_at``.

        Empty strings and missing optional columns become null. Jobs that need fewer columns than
        the dataset requires can pass ``required``. ``origin`` names the source file in errors.
        """
        input_columns = df.columns
        renames = {
            alias: name
            for alias, name in self.aliases.items()
            if alias in input_columns and name not in input_columns
        }
        if renames:
            df = df.withColumnsRenamed(renames)
        require_columns(
            df, self.required if required is None else required, self.name, origin
        )

        def col_or_null(name: str) -> str:
            return name if name in df.columns else "NULL"

        return df.selectExpr(
            *(
                f"nullif(CAST({col_or_null(name)} AS string), '') AS {name}"
                for name in self.columns
            ),
            f"CAST({col_or_null('uploaded_at')} AS timestamp) AS uploaded_at",
        )


# Directory names and CSV column names of the uploads.
RENTALS = Dataset(
    "rental_transactions",
    columns=(
        "transaction_id",
        "user_id",
        "vehicle_id",
        "pickup_location",
        "dropoff_location_id",
        "rental_start_time",
        "rental_end_time",
        "total_amount",
    ),
    required=(
        "user_id",
        "vehicle_id",
        "pickup_location",
        "rental_start_time",
        "rental_end_time",
        "total_amount",
    ),
    aliases={
        "pickup_location_id": "pickup_location",
        "start_time": "rental_start_time",
        "end_time": "rental_end_time",
    },
    other_folders=("transactions",),
)
VEHICLES = Dataset(
    "vehicles",
    columns=("vehicle_id", "vehicle_type", "make", "model", "year", "daily_rate"),
    required=("vehicle_id", "vehicle_type"),
)
USERS = Dataset(
    "users",
    columns=("user_id", "first_name", "last_name", "email", "signup_date", "city"),
    required=("user_id", "first_name", "last_name", "email"),
)
LOCATIONS = Dataset(
    "locations",
    columns=("location_id", "location_name", "city", "state", "country", "zip_code"),
    required=("location_id", "location_name", "city", "state"),
)
DATASETS = (RENTALS, VEHICLES, USERS, LOCATIONS)
