"""Streaming jobs for user sessionization and 30-day signup conversion."""

import math
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    timestamp_seconds,
)

from fleetledger.datasets import USERS
from fleetledger.functions.exact import TOTAL_TYPE
from fleetledger.functions.parsing import parse_date
from fleetledger.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_to_epoch_seconds,
    period_number,
    utc_date,
)
from fleetledger.operators.intervals import max_previous_end
from fleetledger.operators.projection import select_with_barrier
from fleetledger.plans.facts import select_non_null_rentals, parse_rentals
from fleetledger.sources.merge_table import (
    PERIOD_S,
    Batch,
    MergeTable,
    partition_by_date,
    partition_by_span,
)
from fleetledger.sources.workspace import run_concurrently, staged
from fleetledger.streaming.base import MergingStreamJob

_SESSION_KEYS = ["user_id", "first_s", "last_s"]
_USER_DAY_KEYS = ["user_id", "day"]
_DAY_SCHEMA = (
    f"user_id string, day date, first_s bigint, rentals bigint, revenue {TOTAL_TYPE}"
)


class UserSessions(MergingStreamJob):
    """Rental sessions per user, with a 72-hour inactivity gap.

    A late-arriving rental can merge two stored sessions, so no session is ever final. Each batch
    writes only deltas: its new sessions, plus retractions (negated metrics) for those they replace.
    """

    name = "stream_user_sessions"
    max_gap_s = 72 * SECONDS_PER_HOUR

    @cached_property
    def sessions(self) -> MergeTable:
        schema = f"user_id string, first_s bigint, last_s bigint, rentals bigint, spent {TOTAL_TYPE}"
        partition = partition_by_span("first_s", "last_s")
        return MergeTable(
            self.spark,
            self.path("sessions"),
            schema,
            partition,
            _sum_session_deltas,
            _SESSION_KEYS,
        )

    def stream(self) -> DataFrame:
        return select_non_null_rentals(
            parse_rentals(self.uploads()), "user_id", "start_s", also=("amount",)
        )

    def merge(self, batch: Batch, rows: DataFrame) -> None:
        # Rentals that start in the same gap-sized time bucket share a session, so pre-aggregating
        # by bucket reduces even the most active user to one row per three days.
        bucketed_rentals = rows.select(
            "user_id",
            period_number("start_s", self.max_gap_s).alias("session"),
            col("start_s").alias("first_s"),
            col("start_s").alias("last_s"),
            lit(1).alias("rentals"),
            col("amount").alias("spent"),
        )
        candidate_partitions = self.sessions.partitions_meeting(
            rows, f"start_s - {self.max_gap_s}", f"start_s + {self.max_gap_s}"
        )
        with staged(
            self.sessions.read(candidate_partitions, near=rows.select("user_id"))
        ) as stored_sessions:
            merged_sessions = self._join_pieces(
                stored_sessions.unionByName(_merge_sessions(bucketed_rentals))
            )
            retractions = stored_sessions.withColumns(
                {name: -col(name) for name in ("rentals", "spent")}
            )
            self.sessions.merge(
                batch, _sum_session_deltas(merged_sessions.unionByName(retractions))
            )

    def _join_pieces(self, partial_sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("first_s")
        gap_s = col("first_s") - max_previous_end(user_window, "last_s")
        flagged_df = partial_sessions.withColumn("opens", gap_s > self.max_gap_s)
        return _merge_sessions(
            flagged_df.withColumn("session", count_if("opens").over(user_window))
        )

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "user_id",
            timestamp_seconds("first_s").alias("first_start"),
            timestamp_seconds("last_s").alias("last_start"),
            "rentals",
            col("spent").cast("double"),
        )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    sessions = partial_sessions.groupBy("user_id", "session").agg(
        F.min("first_s").alias("first_s"),
        F.max("last_s").alias("last_s"),
        F.sum("rentals").alias("rentals"),
        F.sum("spent").alias("spent"),
    )
    return sessions.drop("session")


def _sum_session_deltas(sessions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("rentals", "spent"))
    return sessions.groupBy(*_SESSION_KEYS).agg(*sums).filter(col("rentals") != 0)


class SignupConversion(MergingStreamJob):
    """Rentals within 30 days of each signup, regardless of which is uploaded first.

    Both streams are stored by user and day and joined incrementally: each batch joins its rentals
    to all signups, and its new signups to previously stored rentals. Re-uploading a user profile
    adds no matches.
    """

    name = "stream_signup_conversion"
    window_days = 30

    @cached_property
    def conversions(self) -> MergeTable:
        path = self.path("conversions")
        return MergeTable(
            self.spark,
            path,
            _DAY_SCHEMA,
            partition_by_date("day"),
            _aggregate_by_user_day,
            _USER_DAY_KEYS,
        )

    @cached_property
    def rental_days(self) -> MergeTable:
        return MergeTable(
            self.spark, self.path("rental_days"), _DAY_SCHEMA, partition_by_date("day")
        )

    @cached_property
    def signups(self) -> MergeTable:
        schema = "user_id string, day date"
        return MergeTable(
            self.spark, self.path("signups"), schema, partition_by_date("day")
        )

    def stream(self) -> DataFrame:
        signup_day = parse_date("signup_date").alias("day")
        signups = select_with_barrier(
            self.uploads(USERS), "user_id", signup_day
        ).dropna()
        rentals = parse_rentals(self.uploads())
        rental_starts = select_non_null_rentals(
            rentals, "user_id", "start_s", also=("amount",)
        ).select(
            "user_id",
            utc_date("start_s").alias("day"),
            col("start_s").alias("first_s"),
            lit(1).alias("rentals"),
            col("amount").alias("revenue"),
        )
        return rental_starts.unionByName(signups, allowMissingColumns=True)

    def merge(self, batch: Batch, rows: DataFrame) -> None:
        is_signup = isnull("rentals")
        batch_signups = rows.filter(is_signup).select(*_USER_DAY_KEYS).distinct()
        batch_rentals = _aggregate_by_user_day(rows.filter(~is_signup))
        signup_periods = self.signups.partitions_of(rows.filter(is_signup))
        rental_periods = self.rental_days.partitions_of(rows.filter(~is_signup))
        period_offsets = range(
            math.ceil(self.window_days * SECONDS_PER_DAY / PERIOD_S) + 1
        )
        lookback_periods = {
            period - offset for period in rental_periods for offset in period_offsets
        }
        lookahead_periods = {
            period + offset for period in signup_periods for offset in period_offsets
        }

        stored_signups = self.signups.read(signup_periods, near=batch_signups)
        with staged(
            batch_signups.join(stored_signups, _USER_DAY_KEYS, "left_anti")
        ) as new_signups:
            signups = self.signups.read(
                lookback_periods, near=rows.select("user_id")
            ).union(new_signups)
            stored_rentals = self.rental_days.read(
                lookahead_periods, near=new_signups.select("user_id")
            )
            matches = self._match(signups, batch_rentals).unionByName(
                self._match(new_signups, stored_rentals)
            )
            self.conversions.merge(batch, _aggregate_by_user_day(matches))
            run_concurrently(
                self.spark,
                lambda: self.signups.merge(batch, new_signups),
                lambda: self.rental_days.merge(batch, batch_rentals),
            )

    def _match(self, signups: DataFrame, rental_days: DataFrame) -> DataFrame:
        """Range-join each signup to the rental days in its window, keeping the signup's ``day``.

        A window overlaps at most two window-sized time buckets. Including the bucket in the join
        key limits each signup to two buckets of candidate days, however active the user is.
        """
        time_bucket = period_number(
            date_to_epoch_seconds("day"), self.window_days * SECONDS_PER_DAY
        )
        bucketed_signups = signups.select(
            "user_id",
            "day",
            explode(array(time_bucket, time_bucket + 1)).alias("stretch"),
        )
        bucketed_rentals = rental_days.withColumn(
            "stretch", time_bucket
        ).withColumnRenamed("day", "rental_day")
        candidates = bucketed_signups.join(bucketed_rentals, ["user_id", "stretch"])
        return candidates.filter(
            datediff("rental_day", "day").between(0, self.window_days - 1)
        )

    def result(self) -> DataFrame:
        return self.conversions.read().select(
            "user_id",
            col("day").alias("signup_date"),
            timestamp_seconds("first_s").alias("first_rental_time"),
            "rentals",
            col("revenue").cast("double"),
        )


def _aggregate_by_user_day(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy(*_USER_DAY_KEYS).agg(
        F.min("first_s").alias("first_s"),
        F.sum("rentals").alias("rentals"),
        F.sum("revenue").alias("revenue"),
    )
