"""Dispatch simulation of a wind and solar plant with battery storage over each location's history.

Each hour's charge depends on the previous one, but a parallel prefix scan avoids processing a whole series in one
task. Any run of hours maps a charge c to c + `shift`, clamped between some `low` and `high`, and composing two such
transitions gives another of the same form. Daily transitions are therefore composed into block transitions, and each
day's initial charge is found by applying all preceding transitions.
"""

from pyspark.sql import DataFrame

from heliovane.analytics.energy import PANEL_OUTPUT, TURBINE_OUTPUT
from heliovane.analytics.pooling import filter_paired_readings
from heliovane.functions import PRECEDING_ROWS_FRAME, alias_exprs, over, times
from heliovane.operators.series import BLOCK_KEY, filter_on_the_hour
from heliovane.session import materialize
from heliovane.sources.table import publish

# In hours of output at rated power. The turbine and the panel have the same rated power.
HOURLY_DEMAND, BATTERY_SIZE = 0.3, 4.0

_BLOCK_DAYS = 64


def simulate_dispatch(
    readings: DataFrame, demand: float = HOURLY_DEMAND, capacity: float = BATTERY_SIZE
) -> DataFrame:
    """Compute `supply`, end-of-hour `charge`, and `curtailed` and `unserved` energy per hour with both solar and wind.

    The battery starts empty, is lossless, and holds its charge through hours with no reading.
    """

    def charge_after_hours(hours_expr: str, initial_charge: str) -> str:
        step = f"least(greatest(held + hour.supply - {demand}D, 0D), {capacity}D)"
        return f"aggregate({hours_expr}, {initial_charge}, (held, hour) -> {step})"

    def charge_after_transitions(transitions_expr: str, initial_charge: str) -> str:
        step = "least(greatest(held + effect.shift, effect.low), effect.high)"
        return (
            f"aggregate({transitions_expr}, {initial_charge}, (held, effect) -> {step})"
        )

    hourly = filter_on_the_hour(filter_paired_readings(readings)).selectExpr(
        "*", f"{PANEL_OUTPUT} + {TURBINE_OUTPUT} AS supply"
    )
    daily = hourly.groupBy("location_id", *alias_exprs(day_no=times.EPOCH_DAY)).agg(
        *alias_exprs(
            shift=f"sum(supply - {demand}D)",
            hours="sort_array(collect_list(struct(timestamp_utc, supply)))",
        )
    )
    bounds = alias_exprs(
        low=charge_after_hours("hours", "0D"),
        high=charge_after_hours("hours", f"{capacity}D"),
    )
    daily = materialize(
        daily.select("*", *bounds, *alias_exprs(block=f"floor(day_no / {_BLOCK_DAYS})"))
    )

    sorted_days = "sort_array(collect_list(struct(day_no, shift, low, high)))"
    blocks = daily.groupBy(*BLOCK_KEY).agg(
        *alias_exprs(shift="sum(shift)", days=sorted_days)
    )
    blocks = blocks.select(
        "*",
        *alias_exprs(
            low=charge_after_transitions("days", "0D"),
            high=charge_after_transitions("days", f"{capacity}D"),
        ),
    )
    transitions = "collect_list(struct(shift, low, high))"
    blocks = blocks.selectExpr(
        *BLOCK_KEY,
        f"{transitions} {over(['location_id'], 'block', PRECEDING_ROWS_FRAME)} AS earlier",
    )
    block_starts = blocks.selectExpr(
        *BLOCK_KEY, f"{charge_after_transitions('earlier', '0D')} AS block_start"
    )

    daily = daily.join(block_starts, list(BLOCK_KEY)).selectExpr(
        "*",
        f"{transitions} {over(BLOCK_KEY, 'day_no', PRECEDING_ROWS_FRAME)} AS earlier",
    )
    daily = daily.selectExpr(
        "location_id",
        "hours",
        f"{charge_after_transitions('earlier', 'block_start')} AS day_start",
    )
    balance_expr = f"{charge_after_hours('slice(hours, 1, place)', 'day_start')} + own.supply - {demand}D AS balance"
    balances = daily.selectExpr("*", "posexplode(hours) AS (place, own)").selectExpr(
        "location_id", "own.*", balance_expr
    )
    return balances.selectExpr(
        "location_id",
        "timestamp_utc",
        "supply",
        f"least(greatest(balance, 0D), {capacity}D) AS charge",
        f"greatest(balance - {capacity}D, 0D) AS curtailed",
        "greatest(0D - balance, 0D) AS unserved",
    )


def publish_dispatch(
    readings: DataFrame,
    folder: str,
    demand: float = HOURLY_DEMAND,
    capacity: float = BATTERY_SIZE,
) -> DataFrame:
    """Publish and return the hourly `dispatch` table, and publish per-location energy totals as `dispatch_totals`."""
    hourly = publish(
        simulate_dispatch(readings, demand, capacity), f"{folder}/dispatch"
    )
    totals = alias_exprs(
        demand=f"count(*) * {demand}D",
        unserved="sum(unserved)",
        curtailed="sum(curtailed)",
    )
    publish(hourly.groupBy("location_id").agg(*totals), f"{folder}/dispatch_totals")
    return hourly
