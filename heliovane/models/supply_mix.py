"""Optimize wind and solar capacity per location so that each grid cell's supply tracks a constant target of 1.

This is a non-negative least squares problem with one column per source, solved by column generation. A cell can have
any number of sources, but the solution is sparse, with no more nonzero capacities than the cell has hours. Each task
therefore solves over a small working set. All sources are then priced against the residual in a distributed pass, and
the best candidates are added to the working set until none improves the objective.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from heliovane.analytics.energy import PANEL_OUTPUT, TURBINE_OUTPUT
from heliovane.analytics.maps import assign_regions
from heliovane.functions import alias_exprs
from heliovane.functions.measures import RESOURCES, SOLAR, WIND, unpivot_measures
from heliovane.operators.keys import join_salted
from heliovane.operators.ordering import top_per_group
from heliovane.operators.series import to_hourly_series
from heliovane.session import COMPACT_WRITE_OPTIONS, materialize, stage, task_count
from heliovane.sources.table import publish

# A source is eligible if it has values for at least this percentage of its cell's hours.
MIN_COVERAGE_PERCENT = 90
NEW_SOURCES_PER_PASS = 256
# A cell has converged when its mismatch is provably within this relative gap, or rounding error, of the optimum.
_RELATIVE_GAP, _ROUNDING = 5e-4, 1e-11
_READINGS_PER_TASK = 500_000

_SOURCE_KEY = ["location_id", "measure"]
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_MEMBERS_TYPE = pa.list_(
    pa.struct(dict(location_id=pa.int64(), measure=pa.string(), share=pa.float64()))
)
_PROFILE_SCHEMA = pa.schema(
    dict(
        cell=pa.string(),
        location_id=pa.int64(),
        measure=pa.string(),
        profile=_FLOAT_LIST_TYPE,
    )
)
_MIX_SCHEMA = pa.schema(
    dict(
        cell=pa.string(),
        members=_MEMBERS_TYPE,
        unmet=_FLOAT_LIST_TYPE,
        mismatch=pa.float64(),
        moved=pa.bool_(),
    )
)


def plan_supply_mix(
    locations: DataFrame,
    readings: DataFrame,
    output_dir: str,
    sources_per_pass: int = NEW_SOURCES_PER_PASS,
) -> DataFrame:
    """Compute each source's `capacity`, with its one-degree cell's `n_hours` and `mismatch` (mean of (supply - 1)^2).

    A source is a location's wind or solar resource with nonzero output. Missing hours are imputed with its mean output.
    Publishes the result as `capacities`.
    """
    sources, profiles = _prepare_sources(locations, readings)
    working_set = top_per_group(
        sources, ["cell"], "location_id, measure", sources_per_pass
    )
    converged = []
    working_set = working_set.selectExpr(*_SOURCE_KEY, "0D AS share")
    while True:
        mixes = stage(
            profiles.join(working_set, _SOURCE_KEY)
            .groupBy("cell")
            .applyInArrow(_optimize_mix, from_arrow_schema(_MIX_SCHEMA))
        )
        # Profiles have mean 1 and the optimal shares sum to at most 1, so the maximum gain bounds the optimality gap.
        gain_expr = "2 * aggregate(zip_with(profile, unmet, (a, b) -> a * b), 0D, (a, b) -> a + b) / size(unmet) AS gain"
        with_residuals = join_salted(
            profiles, mixes.where("moved").drop("members"), ["cell"], salt="location_id"
        )
        candidates = with_residuals.selectExpr("*", gain_expr).where(
            f"gain > {_RELATIVE_GAP} * mismatch + {10 * _ROUNDING}D"
        )
        new_sources = materialize(
            top_per_group(
                candidates.select("cell", *_SOURCE_KEY, "gain"),
                ["cell"],
                "gain DESC",
                sources_per_pass,
            )
        )
        converged.append(mixes.drop("unmet").join(new_sources, "cell", "left_anti"))
        if new_sources.isEmpty():
            break
        active_sources = mixes.join(new_sources, "cell", "left_semi").selectExpr(
            "inline(members)"
        )
        working_set = (
            active_sources.union(new_sources.selectExpr(*_SOURCE_KEY, "0D"))
            .groupBy(*_SOURCE_KEY)
            .agg(*alias_exprs(share="max(share)"))
        )

    mixes = reduce(DataFrame.union, converged)
    planned = join_salted(
        sources, mixes.select("cell", "mismatch"), ["cell"], salt="location_id"
    )
    planned = planned.join(mixes.selectExpr("inline(members)"), _SOURCE_KEY, "left")
    metrics = "n_hours", "coalesce(share / mean, 0) AS capacity", "mismatch"
    return publish(
        planned.selectExpr(*_SOURCE_KEY, "cell_lat", "cell_lon", *metrics),
        f"{output_dir}/capacities",
    )


def _prepare_sources(
    locations: DataFrame, readings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the eligible sources and each one's `profile`: its output per hour of its cell, divided by its `mean`."""
    output_expr = unpivot_measures(
        RESOURCES, output={SOLAR: PANEL_OUTPUT, WIND: TURBINE_OUTPUT}.get
    )
    tasks = task_count(readings.sparkSession, readings.count(), _READINGS_PER_TASK)
    series = to_hourly_series(readings, SOLAR.column, WIND.column).repartition(
        tasks, "location_id"
    )
    records = (
        series.selectExpr("location_id", "hour_no", output_expr)
        .where("output IS NOT NULL")
        .groupBy(*_SOURCE_KEY)
    )
    records = records.agg(
        *alias_exprs(
            mean="avg(output)",
            n="count(*)",
            hours="collect_list(struct(hour_no, output))",
        )
    )
    records = records.selectExpr("*", "hours.hour_no", "hours.output").drop("hours")
    cells = assign_regions(locations, 1).toDF("location_id", "cell_lat", "cell_lon")
    cells = cells.selectExpr("*", "string(array(cell_lat, cell_lon)) AS cell")
    records = stage(records.join(cells, "location_id"), **COMPACT_WRITE_OPTIONS)

    sources = join_salted(
        records, stage(_build_calendars(records)), ["cell"], salt="location_id"
    )
    sources = sources.where(f"mean > 0 AND 100 * n >= {MIN_COVERAGE_PERCENT} * n_hours")
    profiles = sources.mapInArrow(_build_profiles, from_arrow_schema(_PROFILE_SCHEMA))
    return stage(sources.drop("hour_no", "output", "calendar")), stage(
        profiles, **COMPACT_WRITE_OPTIONS
    )


def _build_calendars(records: DataFrame) -> DataFrame:
    """Return each cell's distinct hours with data, as a count (`n_hours`) and a sorted array (`calendar`).

    Hours are aggregated into a bitmap of 64-bit words, so tasks do not hold an entry for every (cell, hour) they read.
    """
    bitmaps = records.selectExpr("cell", "explode(hour_no) AS hour_no").groupBy(
        "cell", *alias_exprs(word="hour_no >> 6")
    )
    bitmaps = bitmaps.agg(
        *alias_exprs(bits="bit_or(shiftleft(1L, hour_no & 63))")
    ).groupBy("cell")
    bitmaps = bitmaps.agg(
        *alias_exprs(
            n_hours="sum(bit_count(bits))",
            words="sort_array(collect_list(struct(word, bits)))",
        )
    )
    decode_expr = "filter(sequence(64 * w.word, 64 * w.word + 63), hour_no -> getbit(w.bits, hour_no & 63) = 1)"
    return bitmaps.selectExpr(
        "cell", "n_hours", f"flatten(transform(words, w -> {decode_expr})) AS calendar"
    )


def _build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_profile(
        calendar: pa.ListScalar,
        hours: pa.ListScalar,
        outputs: pa.ListScalar,
        mean: pa.Scalar,
    ) -> np.ndarray:
        values = np.ones(len(calendar))
        values[np.searchsorted(calendar.values, hours.values)] = (
            outputs.values.to_numpy() / mean.as_py()
        )
        return values

    for batch in batches:
        profiles = list(
            map(
                build_profile,
                batch["calendar"],
                batch["hour_no"],
                batch["output"],
                batch["mean"],
            )
        )
        yield pa.record_batch(
            [
                *batch.select(["cell", *_SOURCE_KEY]).columns,
                pa.array(profiles, _FLOAT_LIST_TYPE),
            ],
            _PROFILE_SCHEMA,
        )


def _optimize_mix(working_set: pa.Table) -> pa.Table:
    working_set = working_set.sort_by([(column, "ascending") for column in _SOURCE_KEY])
    profiles = np.stack(working_set["profile"].to_numpy())
    initial_shares = working_set["share"].to_numpy()
    shares = solve_nnls(profiles @ profiles.T / profiles.shape[1], initial_shares)
    residual = 1 - shares @ profiles
    initial_residual = 1 - initial_shares @ profiles
    active_sources = (
        working_set.select(_SOURCE_KEY)
        .append_column("share", [shares])
        .filter(shares > 0)
        .to_pylist()
    )
    mismatch = np.mean(residual**2)
    mix = (
        working_set["cell"][0].as_py(),
        active_sources,
        residual,
        mismatch,
        mismatch < np.mean(initial_residual**2),
    )
    return pa.Table.from_pylist([dict(zip(_MIX_SCHEMA.names, mix))], _MIX_SCHEMA)


def solve_nnls(gram: np.ndarray, initial_shares: np.ndarray) -> np.ndarray:
    """Minimize x'Gx - 2 sum(x) over x >= 0 with the Lawson-Hanson active-set method, starting at `initial_shares`."""
    shares = initial_shares
    cost = np.inf
    regularized_gram = gram + 1e-14 * np.diag(gram.diagonal())
    while (new_cost := shares @ gram @ shares - 2 * shares.sum()) < cost:
        cost = new_cost
        gains = np.where(shares > 0, 0, 1 - gram @ shares)
        if gains.max() <= _ROUNDING:
            break
        is_free = shares > 0
        is_free[gains.argmax()] = True
        while True:
            target = np.zeros(len(shares))
            free_idx = np.flatnonzero(is_free)
            target[free_idx] = np.linalg.solve(
                regularized_gram[np.ix_(free_idx, free_idx)], np.ones(len(free_idx))
            )
            if not len(negative_idx := np.flatnonzero(target < 0)):
                break
            # Step toward the target until the first share reaches zero, then drop it from the free set and re-solve.
            steps = shares[negative_idx] / (shares[negative_idx] - target[negative_idx])
            shares = np.maximum(shares + steps.min() * (target - shares), 0)
            is_free[negative_idx[steps.argmin()]] = False
        shares = target
    return shares
