"""Electricity supply and demand metrics derived from the weather at each location."""

from pyspark.sql import DataFrame

from heliovane.analytics.pooling import filter_paired_readings
from heliovane.functions import clamp, correlation, alias_exprs, times
from heliovane.functions.measures import SOLAR, TEMPERATURE, WIND
from heliovane.operators.series import filter_on_the_hour

# Generic turbine wind speeds in m/s, rated panel irradiance in W/m^2, and the degree-day base temperature in Celsius.
CUT_IN_WIND, RATED_WIND, CUT_OUT_WIND = 3, 12, 25
RATED_SOLAR = 1000
BASE_TEMPERATURE = 18

# Output as a fraction of rated power. The turbine power curve is cubic between cut-in and rated wind speed.
TURBINE_OUTPUT = f"""CASE WHEN {WIND.column} < {CUT_IN_WIND} OR {WIND.column} >= {CUT_OUT_WIND} THEN 0
                          WHEN {WIND.column} >= {RATED_WIND} THEN 1
                          ELSE (pow({WIND.column}, 3) - {CUT_IN_WIND**3}) / {RATED_WIND**3 - CUT_IN_WIND**3} END"""
PANEL_OUTPUT = clamp(f"{SOLAR.column} / {RATED_SOLAR}", 0, 1)


def compute_daily_summary(readings: DataFrame) -> DataFrame:
    """Summarize temperature, wind and solar energy per location and UTC day. Incomplete days are not extrapolated."""
    by_day = filter_on_the_hour(readings).groupBy(
        "location_id", *alias_exprs(day=times.DAY)
    )
    return by_day.agg(
        *alias_exprs(
            n_hours="count(*)",
            n_solar_hours=f"count({SOLAR.column})",
            min_temperature_c=f"min({TEMPERATURE.column})",
            max_temperature_c=f"max({TEMPERATURE.column})",
            avg_wind_ms=f"avg({WIND.column})",
            max_wind_ms=f"max({WIND.column})",
            solar_kwh_m2=f"sum({SOLAR.column}) / 1000",
        )
    )


def capacity_factors(readings: DataFrame) -> DataFrame:
    """Compute the capacity factor (mean fraction of rated power) of a generic turbine and solar panel per location."""
    return readings.groupBy("location_id").agg(
        *alias_exprs(
            n_wind_hours=f"count({WIND.column})",
            wind_capacity_factor=f"avg({TURBINE_OUTPUT})",
            n_solar_hours=f"count({SOLAR.column})",
            solar_capacity_factor=f"avg({PANEL_OUTPUT})",
        )
    )


def compute_complementarity(readings: DataFrame) -> DataFrame:
    """Compute the solar-wind correlation and the mean nighttime and daytime wind speeds per location."""
    by_location = filter_paired_readings(readings).groupBy("location_id")
    return by_location.agg(
        *alias_exprs(
            n_hours="count(*)",
            correlation=correlation(SOLAR.column, WIND.column),
            dark_wind_ms=f"avg({WIND.column}) FILTER (WHERE {SOLAR.column} <= 0)",
            light_wind_ms=f"avg({WIND.column}) FILTER (WHERE {SOLAR.column} > 0)",
        )
    )


def degree_days(
    readings: DataFrame, base_temperature: float = BASE_TEMPERATURE
) -> DataFrame:
    """Compute heating and cooling degree days per location and month from daily means of plausible temperatures."""
    daily = filter_on_the_hour(readings.filter(TEMPERATURE.is_plausible)).groupBy(
        "location_id", *alias_exprs(day=times.DAY)
    )
    daily = daily.agg(
        *alias_exprs(excess=f"avg({TEMPERATURE.column}) - {base_temperature}")
    )
    return daily.groupBy(
        "location_id", *alias_exprs(obs_month=times.to_year_month("day"))
    ).agg(
        *alias_exprs(
            n_days="count(*)",
            heating_degree_days="sum(IF(excess < 0, -excess, 0))",
            cooling_degree_days="sum(IF(excess > 0, excess, 0))",
        )
    )
