"""Profile history and linked accounts, derived from repeated user profile uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from fleetledger.datasets import USERS
from fleetledger.functions.exact import coalesce_zero
from fleetledger.functions.parsing import normalize_text
from fleetledger.operators.graph import connected_components
from fleetledger.operators.groups import with_group_aggregates
from fleetledger.operators.projection import select_with_barrier
from fleetledger.operators.running import (
    over_following,
    over_preceding,
    add_running_aggregates,
)
from fleetledger.operators.skew import find_hot_keys
from fleetledger.operators.totals import aggregate_rentals
from fleetledger.operators.versions import deduplicate_per_upload

_ATTRIBUTE_COLUMNS = USERS.columns[1:]


def user_profile_history(users: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per profile version, valid from upload to the next change."""
    hot = find_hot_keys(users, "user_id")
    uploads = deduplicate_per_upload(
        hot.gather(users.dropna(subset=["user_id"])), "user_id"
    )
    window_args = (["user_id"], "uploaded_at", hot)
    attributes = struct(*_ATTRIBUTE_COLUMNS)
    previous = over_preceding(F.max, struct("uploaded_at", attributes.alias("details")))
    with_previous = add_running_aggregates(uploads, *window_args, previous=previous)
    changes = with_previous.filter(
        ~attributes.eqNullSafe(col("previous.details"))
    ).drop("previous")
    versions = add_running_aggregates(
        changes,
        *window_args,
        earlier=over_preceding(F.sum, lit(1)),
        valid_to=over_following(F.min, "uploaded_at"),
    )
    return versions.select(
        "user_id",
        (coalesce_zero("earlier") + 1).cast("int").alias("version_number"),
        *_ATTRIBUTE_COLUMNS,
        col("uploaded_at").alias("valid_from"),
        "valid_to",
    )


def linked_user_accounts(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Group accounts connected by shared email addresses and add each group's totals.

    Each account is linked only to the minimum user ID for each of its addresses, so a
    placeholder address produces one edge per account rather than one per pair.
    """
    accounts = users.dropna(subset=["user_id"])
    emails = select_with_barrier(
        accounts, "user_id", normalize_text("email").alias("address")
    )
    user_emails = emails.filter("address != ''").distinct()
    edges = with_group_aggregates(
        user_emails, ["address"], "user_id", first_id=F.min("user_id")
    )
    components = connected_components(edges, "user_id", "first_id").withColumnRenamed(
        "node", "user_id"
    )

    members = select_with_barrier(
        accounts.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(aggregate_rentals(rentals, ["user_id"]), "user_id", "left"),
        "user_id",
        coalesce("root", "user_id").alias("group_id"),
        "rentals",
        "revenue",
    )
    group_aggs = {
        "size": count("*"),
        "rented": F.sum("rentals"),
        "spent": F.sum("revenue"),
    }
    return with_group_aggregates(members, ["group_id"], "user_id", **group_aggs).select(
        "user_id",
        "group_id",
        col("size").alias("group_size"),
        coalesce_zero("rented").alias("group_rentals"),
        col("spent").cast("double").alias("group_spent"),
    )
