"""Pure-Python parsing of raw uploads, for brute-force reference implementations of the Spark jobs."""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"


class Rental(NamedTuple):
    transaction_id: str | None
    user_id: str | None
    vehicle_id: str | None
    pickup: int | None
    drop_off: int | None
    start: datetime | None
    end: datetime | None
    amount: Decimal | None
    uploaded_at: datetime
    text: tuple

    @property
    def date(self):
        return self.start and self.start.date()

    @property
    def hours(self) -> float | None:
        return (
            (self.end - self.start).total_seconds() / 3600
            if self.start and self.end
            else None
        )

    @property
    def is_timed(self) -> bool:
        return self.hours is not None and self.hours > 0


def read_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None


def read_key(text: str | None) -> int | None:
    if not re.fullmatch(rf"\s*{_NUMBER_PATTERN}\s*", text or "", re.ASCII):
        return None
    key = int(Decimal(text))
    return key if -(2**31) <= key < 2**31 else None


def read_amount(text: str | None) -> Decimal | None:
    if not re.fullmatch(
        rf"\s*{_NUMBER_PATTERN}([eE][+-]?\d+)?\s*", text or "", re.ASCII
    ):
        return None
    # Decimal rejects exponents with many digits, so check for overflow and underflow with float first.
    if abs(float(text)) >= 1e13:
        return None
    amount = Decimal(text if float(text) else 0).quantize(
        Decimal("1e-6"), ROUND_HALF_UP
    )
    return amount if abs(amount) < 10**12 else None


def read_rentals(rows: Iterable[tuple]) -> list[Rental]:
    rentals = []
    for *fields, uploaded_at in rows:
        text = tuple(field or None for field in fields)
        parsed_values = (
            *map(read_key, text[3:5]),
            *map(read_time, text[5:7]),
            read_amount(text[7]),
        )
        rentals.append(Rental(*text[:3], *parsed_values, uploaded_at, text))
    return rentals


def group_by(items: Iterable, key: Callable[..., Hashable]) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def sum_revenue(rentals: Iterable[Rental]) -> float | None:
    amounts = [rental.amount for rental in rentals if rental.amount is not None]
    return float(sum(amounts)) if amounts else None
