"""Plan the requests to send to the archive API."""

from datetime import date

from pyspark.sql import DataFrame

from heliovane.functions import PRECEDING_ROWS_FRAME, alias_exprs, over, times
from heliovane.functions.measures import MEASURES
from heliovane.loading.payloads import decode
from heliovane.loading.sites import HAS_COORDINATES, filter_complete_entries
from heliovane.operators.series import filter_on_the_hour
from heliovane.schemas import REQUEST_KEY

# Default date range to request, inclusive at both ends.
DEFAULT_START_DATE = date(2024, 1, 1)
DEFAULT_END_DATE = date(2025, 1, 1)


def build_site_requests(
    sites: DataFrame, start: date = DEFAULT_START_DATE, end: date = DEFAULT_END_DATE
) -> DataFrame:
    """Build one request covering the full date range for each site entry with coordinates."""
    variables = ",".join(measure.variable for measure in MEASURES)
    return sites.filter(HAS_COORDINATES).selectExpr(
        "site_seq",
        "lat AS latitude",
        "lon AS longitude",
        f"'{variables}' AS hourly",
        f"DATE'{start}' AS start_date",
        f"DATE'{end}' AS end_date",
        "'UTC' AS timezone",
    )


def split_requests(requests: DataFrame, max_days: int) -> DataFrame:
    """Split requests into consecutive date ranges of at most `max_days` to limit response size."""
    chunks = requests.selectExpr(
        "*",
        f"explode(sequence(0, datediff(end_date, start_date), {max_days})) AS skipped",
    )
    date_exprs = {
        "start_date": "date_add(start_date, skipped)",
        "end_date": f"least(date_add(start_date, skipped + {max_days - 1}), end_date)",
    }
    return chunks.selectExpr(
        *(
            f"{date_exprs.get(column, column)} AS {column}"
            for column in requests.columns
        )
    )


def find_pending_requests(
    sites: DataFrame,
    responses: DataFrame,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Return requests that have no valid response yet, with `n_attempts` and the latest failure `reason`.

    Only complete site entries are considered. An entry that was never requested is pending for the full date range.
    """
    attempts = decode(responses).groupBy(*REQUEST_KEY)
    attempts = attempts.agg(
        *alias_exprs(
            n_attempts="count(*)",
            is_done="bool_or(status = 'ok')",
            reason="max_by(status, response_id)",
        )
    )
    pending = (
        filter_complete_entries(sites)
        .join(attempts, "site_seq", "left")
        .filter("is_done IS NOT TRUE")
    )
    return pending.selectExpr(
        "site_seq",
        f"coalesce(start_date, DATE'{start}') AS start_date",
        f"coalesce(end_date, DATE'{end}') AS end_date",
        "coalesce(n_attempts, 0) AS n_attempts",
        "coalesce(reason, 'never_sent') AS reason",
    )


def backfill_requests(
    locations: DataFrame,
    readings: DataFrame,
    start: date = DEFAULT_START_DATE,
    end: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Build one request per location and gap, with its `missing_hours`.

    A gap is a maximal run of days in the range with fewer than 24 hourly readings each. No date spine is needed:
    every gap ends just before a complete day, and the day after the range is added as a complete sentinel for each
    location. A location's window partition holds at most one row per day.
    """
    daily_counts = (
        filter_on_the_hour(readings)
        .groupBy("location_id", *alias_exprs(day=times.DAY))
        .agg(*alias_exprs(n_hours="count(*)"))
    )
    sentinel_days = locations.selectExpr(
        "id AS location_id", f"date_add(DATE'{end}', 1) AS day", "24L AS n_hours"
    )
    daily_counts = daily_counts.filter(
        f"day BETWEEN DATE'{start}' AND DATE'{end}'"
    ).unionByName(sentinel_days)

    last_complete_day = f"max(IF(n_hours = 24, day, NULL)) {over(['location_id'], 'day', PRECEDING_ROWS_FRAME)}"
    with_gap_start = daily_counts.selectExpr(
        "*", f"coalesce(date_add({last_complete_day}, 1), DATE'{start}') AS start_date"
    )
    gaps = with_gap_start.groupBy("location_id", "start_date").agg(
        *alias_exprs(end_date="date_sub(max(day), 1)", n_present="sum(n_hours) - 24")
    )
    coordinates = locations.selectExpr("id AS location_id", "latitude", "longitude")
    return coordinates.join(
        gaps.filter("start_date <= end_date"), "location_id"
    ).selectExpr(
        *coordinates.columns,
        "start_date",
        "end_date",
        "(datediff(end_date, start_date) + 1) * 24 - n_present AS missing_hours",
    )
