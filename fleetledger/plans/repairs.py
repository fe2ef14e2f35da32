"""Repair misformatted values so that they can be included in the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    when,
)

from fleetledger.datasets import RENTALS
from fleetledger.functions.parsing import (
    normalize_text,
    parse_amount,
    parse_epoch_seconds,
    parse_location_key,
)
from fleetledger.operators.joins import lookup
from fleetledger.operators.skew import find_all_hot_keys

# Each rule set holds a parser and the (pattern, replacement) pairs for known formatting errors.
_AMOUNT_RULES = parse_amount, [(r"^\$", ""), (r",(\d\d)\z", ".$1")]
_LOCATION_RULES = parse_location_key, [("^LOC-", "")]
_TIME_RULES = (
    parse_epoch_seconds,
    [
        (r"^(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z\z", "$1 $2"),
        (r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$1-$2 $4:00"),
    ],
)
_REPAIR_RULES = {
    "pickup_location": _LOCATION_RULES,
    "dropoff_location_id": _LOCATION_RULES,
    "rental_start_time": _TIME_RULES,
    "rental_end_time": _TIME_RULES,
    "total_amount": _AMOUNT_RULES,
}


def repaired_rentals(
    raw_rentals: DataFrame, vehicles: DataFrame, users: DataFrame
) -> DataFrame:
    """Return all rentals, still as strings, listing any changed columns in ``repaired_columns``.

    An amount, timestamp or location is rewritten only if the result parses. An ID is replaced only
    if it matches exactly one dimension ID, ignoring ASCII case and surrounding spaces. No values
    are guessed, so the repair is idempotent.
    """
    dimensions = {"user_id": users, "vehicle_id": vehicles}
    df = raw_rentals.withColumns(
        {f"loose_{key}": normalize_text(key) for key in dimensions}
    )
    hot_keys = find_all_hot_keys(df, [f"loose_{key}" for key in dimensions])
    for key, dimension in dimensions.items():
        join_key = f"loose_{key}"
        df = lookup(
            df,
            _find_unambiguous_ids(dimension, key),
            [join_key],
            hot=hot_keys[join_key],
        )
    repaired = {key: coalesce(f"listed_{key}", key) for key in dimensions}

    for name, (parse, rewrites) in _REPAIR_RULES.items():
        candidate = f"draft_{name}"
        df = df.withColumn(candidate, _apply_rewrites(name, rewrites))
        is_repairable = (col(candidate) != col(name)) & isnotnull(parse(candidate))
        repaired[name] = when(is_repairable, col(candidate)).otherwise(col(name))

    changed_names = (when(value != col(name), name) for name, value in repaired.items())
    repaired_columns = concat_ws(",", *changed_names)
    return df.select(
        *(repaired.get(name, col(name)).alias(name) for name in RENTALS.columns),
        "uploaded_at",
        nullif(repaired_columns, lit("")).alias("repaired_columns"),
    )


def _apply_rewrites(column_name: str, rewrites: list[tuple[str, str]]) -> Column:
    text = col(column_name)
    for pattern, replacement in rewrites:
        text = regexp_replace(text, pattern, replacement)
    return text


def _find_unambiguous_ids(dimension: DataFrame, key: str) -> DataFrame:
    """Return the dimension IDs that do not collide with another ID after normalization."""
    return (
        dimension.groupBy(normalize_text(key).alias(f"loose_{key}"))
        .agg(F.min(key).alias(f"listed_{key}"), F.max(key).alias("last"))
        .filter(col(f"listed_{key}") == col("last"))
        .drop("last")
    )
