"""Expressions over `timestamp_utc`, an unvalidated string with the expected format YYYY-MM-DDTHH:MM.

None of them depends on the session time zone or raises on malformed input.
"""

# Spark's cast validates the digits, date and time, but accepts padding, signs, short fields and suffixes.
# Checking the length, both ends and the separators rejects these more cheaply than a full regex.
_HAS_TIMESTAMP_FORMAT = (
    "octet_length(timestamp_utc) = 16 AND timestamp_utc >= '0' AND timestamp_utc < ':'"
    " AND instr(timestamp_utc, '-') = 5 AND instr(timestamp_utc, 'T') = 11"
)
_HAS_ZERO_MINUTES = "endswith(timestamp_utc, ':00')"
_HAS_VALID_MINUTES = rf"({_HAS_ZERO_MINUTES} OR timestamp_utc RLIKE r':[0-5][0-9]\z')"
_TIMESTAMP_CAST = "try_cast(timestamp_utc AS TIMESTAMP_NTZ)"

IS_VALID_TIMESTAMP = f"({_HAS_TIMESTAMP_FORMAT} AND {_HAS_VALID_MINUTES} AND {_TIMESTAMP_CAST} IS NOT NULL)"
IS_WHOLE_HOUR = f"({_HAS_TIMESTAMP_FORMAT} AND {_HAS_ZERO_MINUTES} AND {_TIMESTAMP_CAST} IS NOT NULL)"
# The parsed TIMESTAMP_NTZ, or null if the string is not a valid timestamp.
PARSED_TIMESTAMP = (
    f"IF({_HAS_TIMESTAMP_FORMAT} AND {_HAS_VALID_MINUTES}, {_TIMESTAMP_CAST}, NULL)"
)

HOUR_TEXT = "substr(timestamp_utc, 12, 2)"
# For reports that skip timestamp validation: the leading integer of the two-character hour field, or 0 if none.
LENIENT_HOUR = f"coalesce(try_cast({HOUR_TEXT} AS INT), try_cast(substr(timestamp_utc, 12, 1) AS INT), 0)"

# These are only meaningful for valid timestamps. The epoch is 1970-01-01T00:00.
DAY = "try_cast(timestamp_utc AS DATE)"
HOUR_OF_DAY = f"try_cast({HOUR_TEXT} AS INT)"
EPOCH_DAY = f"unix_date({DAY})"
EPOCH_HOUR = f"({EPOCH_DAY} * 24 + {HOUR_OF_DAY})"
EPOCH_MINUTE = f"({EPOCH_HOUR} * 60L + try_cast(substr(timestamp_utc, 15, 2) AS INT))"


def to_year_month(date_expr: str = DAY) -> str:
    """Convert a date or timestamp to a YYYYMM integer."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def format_timestamp(timestamp_expr: str) -> str:
    """Format a timestamp as YYYY-MM-DDTHH:MM. `date_format` would shift times in the session time zone's DST gap."""
    return f"replace(substr(CAST({timestamp_expr} AS STRING), 1, 16), ' ', 'T')"


def format_epoch_minute(epoch_minute: str) -> str:
    """Format minutes since the epoch as YYYY-MM-DDTHH:MM. Inverse of `EPOCH_MINUTE`."""
    return format_timestamp(
        f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + ({epoch_minute}) * INTERVAL '1' MINUTE"
    )


def format_epoch_hour(epoch_hour: str) -> str:
    """Format hours since the epoch as YYYY-MM-DDTHH:MM. Inverse of `EPOCH_HOUR`."""
    return format_epoch_minute(f"({epoch_hour}) * 60L")
