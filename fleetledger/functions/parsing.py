"""Parse uploaded strings into typed values. Malformed values become null and never fail a job.

Spark's casts accept values that are invalid in uploads (``NaN``, non-ASCII digits, timestamps
without seconds), so values are validated with a regex before casting. Each function takes the
name of a string column.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    octet_length,
    translate,
    trim,
    upper,
    when,
)

AMOUNT_TYPE = "decimal(18,6)"

_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_DECIMAL = rf"^\s*+{_NUMBER}\s*+\z"
_SCIENTIFIC = rf"^\s*+{_NUMBER}[eE][+-]?\d++\s*+\z"
_DATE = r"^\d\d\d\d-\d\d-\d\d\z"
_TIME = r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_amount(text: str) -> Column:
    """Parse a number with magnitude below 10^12 as a decimal with scale 6."""
    # Check the magnitude first, since casting 1e-999999999 to decimal would expand every zero.
    return expr(f"""
        try_cast(CASE
            WHEN {text} RLIKE r'{_DECIMAL}' THEN {text}
            WHEN {text} NOT RLIKE r'{_SCIENTIFIC}' THEN NULL
            WHEN abs(try_cast({text} AS double)) < 1e-7 THEN '0'
            WHEN abs(try_cast({text} AS double)) < 1e13 THEN {text}
        END AS {AMOUNT_TYPE})""")


def parse_location_key(text: str) -> Column:
    """Parse a 32-bit integer, dropping padding and any fraction: ``007`` and ``7.9`` become 7."""
    return expr(rf"""
        try_cast(CASE
            WHEN {text} NOT RLIKE r'\D' THEN {text}
            WHEN {text} RLIKE r'{_DECIMAL}' THEN regexp_replace({text}, r'(\d*+)\.\d*+', '0$1')
        END AS int)""")


def parse_epoch_seconds(text: str) -> Column:
    """Parse a valid UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format to epoch seconds."""
    # Spark constant-folds the inner CASE during planning. Its first branch is only a fast path.
    return expr(f"""
        CASE WHEN {text} >= '0001' AND {text} RLIKE r'{_TIME}' THEN
            CASE WHEN current_timezone() IN ('UTC', 'Etc/UTC', 'GMT')
                THEN unix_seconds(try_cast({text} AS timestamp_ltz))
                ELSE CAST(try_cast({text} AS timestamp_ntz) - timestamp_ntz'1970-01-01' AS bigint)
            END
        END""")


def parse_date(text: str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return expr(
        f"""
        CASE WHEN {text} >= '0001' AND {text} RLIKE r'{_DATE}' THEN try_cast({text} AS date) END"""
    )


def normalize_text(text: str) -> Column:
    """Trim surrounding spaces and convert ASCII letters to uppercase."""
    trimmed = trim(text)
    # ``translate`` is slow, so use it only for strings with non-ASCII characters.
    translated = translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return when(length(text) == octet_length(text), upper(trimmed)).otherwise(
        translated
    )
