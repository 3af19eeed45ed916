"""Impute outages that are too long to interpolate, using the season, the hour of day and neighbouring locations.

An estimate is the location's own normal for that hour of day and time of year, plus a fitted coefficient times
its neighbours' mean anomaly (deviation from normal) at the same hour. Neighbours are pooled by area, a narrow one
and a wide fallback, which avoids a pairwise join of locations. Normals and pools are arrays over the 24 hours of
a day, so joins shuffle one row per day or period instead of one per hour.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from heliovane.analytics.quality import MAX_INTERPOLATION_GAP_HOURS
from heliovane.functions import geo, alias_exprs, over, times
from heliovane.functions.measures import MEASURES, Measure, unpivot_measures
from heliovane.operators import parcels
from heliovane.operators.keys import join_aggregates, semi_join
from heliovane.operators.proximity import as_points
from heliovane.operators.series import to_hourly_series
from heliovane.session import (
    COMPACT_WRITE_OPTIONS,
    run_concurrently,
    get_shuffle_partitions,
    stage,
    task_count,
)
from heliovane.sources.table import publish

AREA_WIDTHS_KM = (100, 450)
# Normals are means over periods of this many days, smoothed across adjacent periods with these weights.
PERIOD_DAYS = 15
PERIOD_WEIGHTS = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}
# Coefficients are fitted separately for each neighbour count, with the count capped at this value.
MANY_NEIGHBOURS = 4

_HOURS_PER_CHUNK = 1000
_HOURS_PER_TASK = 500_000
# To limit skew, an area with more locations than this is split across tasks by day.
_CROWDED_AREA = 1000
_PERIOD_KEY = ["location_id", "period"]
_AREA_KEY = ["area_km", "area"]
_TARGET_DAY_KEY = ["location_id", "measure", "day_no"]
_MODEL_KEY = ["measure", "area_km", "support"]
_PERIOD_OF_HOUR = f"floor(hour_no / {24 * PERIOD_DAYS}) AS period"
_DAY_OF_HOUR = "floor(hour_no / 24) AS day_no"
_HOUR_OF_DAY = "int(pmod(hour_no, 24)) AS hour"


def build_plausible_series(readings: DataFrame) -> DataFrame:
    """Build the hourly series with one column per measure label, replacing implausible values with null."""
    return to_hourly_series(
        readings,
        *(f"IF({m.is_plausible}, {m.column}, NULL) AS {m.label}" for m in MEASURES),
    )


def find_outage_hours(
    series: DataFrame, longer_than: int = MAX_INTERPOLATION_GAP_HOURS
) -> DataFrame:
    """Return `location_id`, `measure`, `hour_no` and `gap_hours` for every hour of each long gap within a series.

    Before any shuffle, each series is reduced to 64-hour bitmaps that mark which hours have a value.
    """
    bitmap_exprs = {
        m.label: f"bit_or(shiftleft(1L, int(hour_no & 63))) FILTER (WHERE {m.label} IS NOT NULL)"
        for m in MEASURES
    }
    bitmaps = (
        series.groupBy("location_id", *alias_exprs(start="hour_no & -64"))
        .agg(*alias_exprs(**bitmap_exprs))
        .repartition("location_id")
    )
    bitmaps = bitmaps.selectExpr(
        "location_id", "start", unpivot_measures(MEASURES, bits=lambda m: m.label)
    )
    runs = bitmaps.filter("bits IS NOT NULL").selectExpr(
        "location_id",
        "measure",
        f"{_set_bit_positions_expr('bits & ~shiftleft(bits, 1)', of_full_word=0)} AS firsts",
        f"{_set_bit_positions_expr('bits & ~shiftrightunsigned(bits, 1)', of_full_word=63)} AS lasts",
        "start",
    )
    previous_end = f"lag(start + array_max(lasts)) {over(['location_id', 'measure'], 'start')} - start AS previous"
    gaps = runs.selectExpr("*", previous_end).filter(
        "size(firsts) > 1 OR firsts[0] - previous > 1"
    )
    gaps = gaps.selectExpr(
        "*",
        "inline(arrays_zip(concat(array(previous), lasts), firsts)) AS (before, after)",
    )
    gaps = gaps.selectExpr(
        "location_id", "measure", "start + before AS before", "start + after AS after"
    )
    # Gaps can be arbitrarily long, so split them into chunks and repartition before exploding to hourly rows.
    chunks = gaps.filter(f"after - before - 1 > {longer_than}").selectExpr(
        "*", f"explode(sequence(before + 1, after - 1, {_HOURS_PER_CHUNK})) AS piece"
    )
    return chunks.repartition(
        get_shuffle_partitions(series.sparkSession), "location_id", "piece"
    ).selectExpr(
        "location_id",
        "measure",
        "after - before - 1 AS gap_hours",
        f"explode(sequence(piece, least(piece + {_HOURS_PER_CHUNK}, after) - 1)) AS hour_no",
    )


def estimate_hours(
    locations: DataFrame, series: DataFrame, targets: DataFrame, model_path: str
) -> DataFrame:
    """Add `normal`, `n_neighbours` and `estimate` to `targets` (`location_id`, `measure`, `hour_no`).

    The model is fitted on `series`, restricted to the areas and days of the target hours, and is published at
    `model_path`. Target hours are dropped if their location has no values at all for the measure.
    """
    spark = series.sparkSession
    areas = _assign_areas(locations)
    tasks = task_count(spark, series.count(), _HOURS_PER_TASK)
    targets, normals = run_concurrently(
        spark,
        lambda: stage(targets, **COMPACT_WRITE_OPTIONS),
        lambda: stage(_compute_normals(series, tasks), **COMPACT_WRITE_OPTIONS),
    )
    days = stage(
        targets.selectExpr(
            "location_id", "measure", _DAY_OF_HOUR, _PERIOD_OF_HOUR
        ).distinct()
    )
    target_area_days = days.join(areas, "location_id")
    pools = stage(
        _pooled_anomalies(
            series,
            normals,
            _build_pool_members(normals, areas, target_area_days),
            tasks,
        ),
        **COMPACT_WRITE_OPTIONS,
    )
    coefficients = publish(_fit_anomaly_coefficients(pools), model_path)

    neighbour_pools = target_area_days.join(
        pools, [*_AREA_KEY, "day_no", "measure"]
    ).groupBy(*_TARGET_DAY_KEY)
    neighbour_pools = neighbour_pools.agg(
        *alias_exprs(
            **{
                f"pool_{km}": f"first(struct(n, total)) FILTER (WHERE area_km = {km})"
                for km in AREA_WIDTHS_KM
            }
        )
    )
    hours = targets.selectExpr("*", _DAY_OF_HOUR, _HOUR_OF_DAY).join(
        _with_normals(days, normals), _TARGET_DAY_KEY
    )
    estimated = _with_best_pool(
        hours.join(neighbour_pools, _TARGET_DAY_KEY, "left"), coefficients
    )
    estimated = estimated.selectExpr("*", "normals[hour] AS normal")
    lower_bound = _case_by_measure(lambda m: m.lowest)
    upper_bound = _case_by_measure(lambda m: m.highest)
    return estimated.selectExpr(
        *targets.columns,
        "normal",
        "coalesce(best.n, 0) AS n_neighbours",
        f"least(greatest(normal + coalesce(best.correction, 0), {lower_bound}), {upper_bound}) AS estimate",
    )


def impute_outages(
    locations: DataFrame, readings: DataFrame, output_dir: str
) -> DataFrame:
    """Impute a `value` for every hour and measure of each long outage. Publish the fitted coefficients as `model`."""
    series = build_plausible_series(readings)
    return estimate_hours(
        locations, series, find_outage_hours(series), f"{output_dir}/model"
    ).selectExpr(
        "location_id",
        "measure",
        f"{times.format_epoch_hour('hour_no')} AS timestamp_utc",
        "estimate AS value",
        "gap_hours",
        "n_neighbours",
    )


def backtest_imputation(
    locations: DataFrame,
    readings: DataFrame,
    output_dir: str,
    outage_days: int = 3,
    hidden_share: float = 0.1,
) -> DataFrame:
    """Hold out and impute random blocks of days. Return the RMSE of the estimates and of the normals per measure."""
    series = build_plausible_series(readings)
    uniform_hash = f"(xxhash64(location_id, floor(hour_no / {24 * outage_days})) / {2.0**64} + 0.5)"
    holdout = series.filter(f"{uniform_hash} < {hidden_share}")
    holdout = holdout.selectExpr(
        "location_id", "hour_no", unpivot_measures(MEASURES, actual=lambda m: m.label)
    )
    imputed = estimate_hours(
        locations,
        series.filter(f"{uniform_hash} >= {hidden_share}"),
        holdout.filter("actual IS NOT NULL"),
        f"{output_dir}/model",
    )
    rmse_exprs = {
        f"{method}_rmse": f"sqrt(avg(pow({method} - actual, 2)))"
        for method in ("estimate", "normal")
    }
    return imputed.groupBy("measure").agg(
        *alias_exprs(
            n_hidden="count(*)",
            n_with_neighbours="count_if(n_neighbours > 0)",
            **rmse_exprs,
        )
    )


def _set_bit_positions_expr(mask: str, of_full_word: int) -> str:
    """Build an expression for the positions of the set bits in `mask`, in ascending order.

    Most `bits` words are all ones, so a fast path returns their single known position, `of_full_word`.
    """
    return f"IF(bits = -1, array({of_full_word}), filter(sequence(0, 63), place -> getbit({mask}, place) = 1))"


def _case_by_measure(value: Callable[[Measure], int]) -> str:
    return (
        "CASE measure "
        + " ".join(
            f"WHEN '{measure.label}' THEN {value(measure)}" for measure in MEASURES
        )
        + " END"
    )


def _hourly_array_expr(aggregate: str) -> str:
    """Build an array expression that evaluates `aggregate` for each `hour` of the day."""
    return (
        "array("
        + ", ".join(f"{aggregate} FILTER (WHERE hour = {hour})" for hour in range(24))
        + ")"
    )


def _compute_normals(series: DataFrame, tasks: int) -> DataFrame:
    """Compute each measure's hourly normals per location and period, including empty periods near ones with data."""
    agg_exprs = {
        f"{name}_{m.label}": f"{name}({m.label})"
        for m in MEASURES
        for name in ("sum", "count")
    }
    totals = (
        series.selectExpr("*", _PERIOD_OF_HOUR, _HOUR_OF_DAY)
        .groupBy(*_PERIOD_KEY, "hour")
        .agg(*alias_exprs(**agg_exprs))
    )
    kernel = ", ".join(f"{shift}, {weight}" for shift, weight in PERIOD_WEIGHTS.items())
    exploded = totals.repartition(tasks, "location_id").selectExpr(
        "*", f"explode(map({kernel})) AS (shift, weight)"
    )
    means = {
        m.label: f"try_divide(sum(weight * sum_{m.label}), sum(weight * count_{m.label}))"
        for m in MEASURES
    }
    smoothed = exploded.groupBy(
        "location_id", *alias_exprs(period="period + shift"), "hour"
    ).agg(*alias_exprs(**means))
    return smoothed.groupBy(*_PERIOD_KEY).agg(
        *alias_exprs(
            **{
                f"normals_{m.label}": _hourly_array_expr(f"max({m.label})")
                for m in MEASURES
            }
        )
    )


def _with_normals(days: DataFrame, normals: DataFrame) -> DataFrame:
    """Look up each day's `normals`.

    Where the period has none, as in a very long outage, fall back to the location's hourly mean, then its overall mean.
    """
    normals = semi_join(normals, days, ["location_id"])
    normals = normals.selectExpr(
        *_PERIOD_KEY,
        unpivot_measures(MEASURES, of_period=lambda m: f"normals_{m.label}"),
    )
    means = ", ".join(f"avg(of_period[{hour}])" for hour in range(24))
    fallbacks = normals.groupBy("location_id", "measure").agg(
        *alias_exprs(of_record=f"array({means})")
    )
    fallbacks = fallbacks.selectExpr("*", "array_compact(of_record) AS known").filter(
        "size(known) > 0"
    )
    fallbacks = fallbacks.selectExpr(
        "*", "try_divide(aggregate(known, 0D, (a, b) -> a + b), size(known)) AS overall"
    )
    return (
        days.join(fallbacks, ["location_id", "measure"])
        .join(normals, [*_PERIOD_KEY, "measure"], "left")
        .selectExpr(
            *_TARGET_DAY_KEY,
            "zip_with(coalesce(of_period, of_record), of_record, (a, b) -> coalesce(a, b, overall)) AS normals",
        )
    )


def _with_best_pool(hours: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add `best`: the `correction` and neighbour count `n` of the area with the highest explained variance.

    `best` is null if there are no neighbours. If nothing was fitted, the narrowest area is used with a coefficient of 1.
    """
    candidates = []
    for km in AREA_WIDTHS_KM:
        n = f"pool_{km}.n[hour]"
        total = f"pool_{km}.total[hour]"
        area_coefficients = coefficients.filter(f"area_km = {km}").selectExpr(
            "measure",
            *(
                f"{column} AS {column}_{km}"
                for column in ("support", "share", "explained")
            ),
        )
        hours = hours.selectExpr("*", f"least({n}, {MANY_NEIGHBOURS}) AS support_{km}")
        # Broadcast the coefficients, as there is only one row per measure and support.
        hours = hours.join(
            area_coefficients.hint("broadcast"), ["measure", f"support_{km}"], "left"
        )
        sort_keys = f"explained_{km} AS explained, {-km} AS narrowness"
        correction = f"coalesce(share_{km}, 1) * try_divide({total}, {n}) AS correction"
        candidates.append(
            f"IF({n} > 0, struct({sort_keys}, {correction}, {n} AS n), NULL)"
        )
    return hours.selectExpr("*", f"array_max(array({', '.join(candidates)})) AS best")


def _assign_areas(locations: DataFrame) -> DataFrame:
    """Assign each `location_id` with valid coordinates to one grid cell (`area`) per width (`area_km`)."""
    cells = ", ".join(
        f"{km}, xxhash64({geo.grid_cell(1000 * km)})" for km in AREA_WIDTHS_KM
    )
    points = as_points(locations, "id AS location_id")
    return points.selectExpr(
        "location_id", f"stack({len(AREA_WIDTHS_KM)}, {cells}) AS (area_km, area)"
    )


def _build_pool_members(
    normals: DataFrame, areas: DataFrame, target_area_days: DataFrame
) -> DataFrame:
    """For each location and period in `normals`, return its areas and the `days` on which their pools are needed."""
    join_key = [*_AREA_KEY, "period"]
    location_periods = normals.select(*_PERIOD_KEY).join(areas, "location_id")
    required_days = (
        target_area_days.groupBy(*join_key)
        .agg(*alias_exprs(days="collect_set(day_no)"))
        .join(location_periods.groupBy(*join_key).count(), join_key)
    )
    days_expr = f"explode(IF(count > {_CROWDED_AREA}, transform(days, day -> array(day)), array(days))) AS days"
    return join_aggregates(location_periods, required_days, join_key).selectExpr(
        *_PERIOD_KEY, *_AREA_KEY, days_expr
    )


def _pooled_anomalies(
    series: DataFrame, normals: DataFrame, members: DataFrame, tasks: int
) -> DataFrame:
    """Compute the hourly anomaly count (`n`), sum (`total`) and sum of squares (`squares`) per area, day and `measure`.

    Values are shuffled as parcels and cogrouped with their normals. Each member's values and normals are then
    shuffled by area, one period per row. They compress far better than their differences, so the anomalies are
    computed after the shuffle.
    """
    fields = ["hour_no", *(m.label for m in MEASURES)]
    normal_columns = [f"normals_{m.label}" for m in MEASURES]
    n_partitions = task_count(
        series.sparkSession, tasks * _HOURS_PER_TASK, parcels.ROWS_PER_PART
    )
    partition_expr = f"int(pmod(xxhash64({', '.join(_PERIOD_KEY)}), {n_partitions}))"
    values = series.selectExpr("*", _PERIOD_OF_HOUR).selectExpr(
        "location_id", *fields, f"{partition_expr} AS _part"
    )
    members, normals = (
        df.selectExpr("*", f"{partition_expr} AS part") for df in (members, normals)
    )
    members = members.repartitionById(n_partitions, "part").join(
        normals.repartitionById(n_partitions, "part"), ["part", *_PERIOD_KEY]
    )
    array_fields = [
        StructField(field, ArrayType(values.schema[field].dataType)) for field in fields
    ]
    cogrouped = (
        parcels.shuffle_parcels(values, n_partitions)
        .groupBy("part")
        .cogroup(members.groupBy("part"))
    )
    member_values = cogrouped.applyInArrow(
        _with_observed_hours, StructType([*members.schema, *array_fields])
    ).filter("size(hour_no) > 0")
    member_values = member_values.selectExpr(
        *_AREA_KEY, "array_min(days) AS first_day", *normal_columns, *fields
    )
    hours = member_values.repartition(tasks, *_AREA_KEY, "first_day").selectExpr(
        *_AREA_KEY,
        "first_day",
        *normal_columns,
        f"inline(arrays_zip({', '.join(fields)})) AS ({', '.join(fields)})",
    )
    anomalies = hours.selectExpr("*", _DAY_OF_HOUR, _HOUR_OF_DAY).selectExpr(
        "*",
        unpivot_measures(
            MEASURES, anomaly=lambda m: f"{m.label} - normals_{m.label}[hour]"
        ),
    )
    agg_exprs = dict(
        n="count(anomaly)", total="sum(anomaly)", squares="sum(anomaly * anomaly)"
    )
    pools = anomalies.filter("anomaly IS NOT NULL").groupBy(
        *_AREA_KEY, "first_day", "day_no", "measure"
    )
    return pools.agg(
        *alias_exprs(
            **{
                name: _hourly_array_expr(aggregate)
                for name, aggregate in agg_exprs.items()
            }
        )
    ).drop("first_day")


def _with_observed_hours(received: pa.Table, members: pa.Table) -> pa.Table:
    """Add list columns with the hours and values in the `received` parcels for each member's location and `days`."""
    if not len(received) or not len(members):
        return pa.table({})
    hours = parcels.unpack_parcels(received["parcel"].to_pylist())
    epoch_days = hours["hour_no"].to_numpy().astype(np.int64) // 24
    observed = pa.table(
        dict(
            location_id=hours["location_id"], day=epoch_days, row=np.arange(len(hours))
        )
    )
    days = members["days"].combine_chunks()
    member_indices = days.value_parent_indices()
    requested = pa.table(
        dict(
            location_id=members["location_id"].take(member_indices),
            day=days.flatten(),
            member=member_indices,
        )
    )
    matched = observed.join(
        requested, ["location_id", "day"], join_type="inner", use_threads=False
    ).sort_by("member")
    offsets = pa.array(
        np.searchsorted(matched["member"].to_numpy(), np.arange(len(members) + 1)),
        pa.int32(),
    )
    for field in hours.drop_columns("location_id").column_names:
        list_column = pa.ListArray.from_arrays(
            offsets, hours[field].take(matched["row"]).combine_chunks()
        )
        members = members.append_column(field, list_column)
    return members


def _fit_anomaly_coefficients(pools: DataFrame) -> DataFrame:
    """Regress a location's anomaly on its neighbours' mean anomaly, giving the slope `share` and variance `explained`.

    Every pool member is a training example, with the other members as its neighbours. The least-squares sums over
    these leave-one-out examples are derived from the pool's aggregates, which avoids rescanning the readings.
    """
    pools = pools.selectExpr(
        "measure",
        "area_km",
        "inline(arrays_zip(n, total, squares)) AS (n, total, squares)",
    )
    grouped = pools.filter("n > 1").groupBy(
        "measure", "area_km", *alias_exprs(support=f"least(n - 1, {MANY_NEIGHBOURS})")
    )
    sums = grouped.agg(
        *alias_exprs(
            n_examples="sum(n)",
            xx="sum(((n - 2) * total * total + squares) / pow(n - 1, 2))",
            xy="sum((total * total - squares) / (n - 1))",
            yy="sum(squares)",
        )
    )
    return sums.filter("xx > 0 AND yy > 0").selectExpr(
        *_MODEL_KEY, "n_examples", "xy / xx AS share", "xy / xx * xy / yy AS explained"
    )
