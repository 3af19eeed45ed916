"""The eight standard reports. They take stored times and values as they are, unchecked and unconverted."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.analytics.pooling import (
    INDEX_COLUMN,
    index_columns,
    select_location_names,
    pooled_agg_exprs,
    totals,
    join_location_names,
)
from heliovane.functions import alias_exprs, times
from heliovane.functions.measures import (
    RESOURCES,
    SOLAR,
    WIND,
    WIND_WEIGHT,
    Measure,
    has,
)
from heliovane.session import run_concurrently, materialize
from heliovane.sources.table import publish

TOP_HOURS = 10

_COUNT_AGG = {"n_obs": "count(*)"}
_PAIRED_AGGS = totals(RESOURCES, prefix="paired_", condition=has(*RESOURCES))


def best_hours(
    named_readings: DataFrame, measure: Measure, k: int = TOP_HOURS
) -> DataFrame:
    """The `k` readings with the highest value, in order. Ties go to the lower name, then time, then location."""
    order = F.desc(measure.column), "name", "timestamp_utc", "location_id"
    return named_readings.filter(has(measure)).orderBy(*order).limit(k)


def get_top_hours_from_peaks(
    locations: DataFrame,
    readings: DataFrame,
    peaks: DataFrame,
    measure: Measure,
    k: int = TOP_HOURS,
) -> DataFrame:
    """The `best_hours` of the known locations, given in `peaks` the maxima of disjoint parts of their readings.

    No best hour is below the k-th highest peak. That bound goes into the scan, which can then skip most of the
    data, and hardly any readings reach the join with the locations.
    """
    peak = f"max_{measure.label}"
    leading = peaks.orderBy(F.desc(peak)).limit(k)
    bound = leading.selectExpr(
        f"IF(count({peak}) = {k}, min({peak}), double('-Infinity'))"
    ).scalar()
    return best_hours(
        join_location_names(readings.filter(F.col(measure.column) >= bound), locations),
        measure,
        k,
    )


class Reports:
    """Each report as a lazy DataFrame that reads only the columns it needs."""

    def __init__(self, locations: DataFrame, readings: DataFrame):
        self.locations = locations
        self.readings = readings

    def _totals(
        self, aggregates: dict[str, str], condition: str = "true", by_hour: bool = False
    ) -> DataFrame:
        """Rows whose `aggregates` add up per location, or per location and `hour`. `condition` only saves work."""
        keys = alias_exprs(hour=times.LENIENT_HOUR) if by_hour else []
        return (
            self.readings.filter(condition)
            .groupBy("location_id", *keys)
            .agg(*alias_exprs(**aggregates))
        )

    def _means(self, measure: Measure, *keys: str) -> DataFrame:
        sums = join_location_names(
            self._totals(totals([measure]), has(measure), "hour" in keys),
            self.locations,
        )
        means = (
            sums.filter(f"n_{measure.label} > 0")
            .groupBy(*keys)
            .agg(*alias_exprs(**pooled_agg_exprs([measure])))
        )
        return means.selectExpr(*keys, measure.mean)

    def observation_counts(self) -> DataFrame:
        """`name` and `n_obs` of every location; 0 without readings. Namesakes stay separate rows."""
        counts = (
            self._totals(_COUNT_AGG)
            .groupBy("location_id")
            .agg(*alias_exprs(n_obs="sum(n_obs)"))
        )
        counted = select_location_names(self.locations).join(
            counts, "location_id", "left"
        )
        return counted.selectExpr("name", "coalesce(n_obs, 0) AS n_obs")

    def mean(self, measure: Measure) -> DataFrame:
        """The mean of a measure per name, highest first."""
        return self._means(measure, "name").orderBy(F.desc(measure.mean), "name")

    def diurnal_profile(self, measure: Measure) -> DataFrame:
        """The mean of a measure per name and UTC `hour`, ordered by both. Hours without a value are absent."""
        return self._means(measure, "name", "hour").orderBy("name", "hour")

    def top_hours(self, measure: Measure, k: int = TOP_HOURS) -> DataFrame:
        """The `k` highest readings of a measure over all known locations, with name and time, highest first."""
        peaks = join_location_names(
            self._totals(totals([measure]), has(measure)), self.locations
        )
        best = get_top_hours_from_peaks(
            self.locations, self.readings, peaks, measure, k
        )
        return best.selectExpr("name", "timestamp_utc", measure.column)

    def renewable_index(self, wind_weight: float = WIND_WEIGHT) -> DataFrame:
        """Mean solar plus `wind_weight` times mean wind per name, over readings that have both, highest first."""
        sums = join_location_names(
            self._totals(_PAIRED_AGGS, has(*RESOURCES)), self.locations
        ).filter("paired_n_solar > 0")
        means = sums.groupBy("name").agg(
            *alias_exprs(**pooled_agg_exprs(RESOURCES, "paired_"))
        )
        return (
            means.selectExpr("name", *index_columns(wind_weight))
            .drop("n_hours")
            .orderBy(F.desc(INDEX_COLUMN), "name")
        )


class ReportSuite(Reports):
    """All the reports from one shared pass over the readings, plus two short searches for the top hours."""

    def __init__(self, locations: DataFrame, readings: DataFrame):
        super().__init__(locations, readings)
        self._shared = materialize(
            super()._totals(_COUNT_AGG | totals(RESOURCES) | _PAIRED_AGGS, by_hour=True)
        )

    def _totals(
        self, aggregates: dict[str, str], condition: str = "true", by_hour: bool = False
    ) -> DataFrame:
        return self._shared

    def publish(self, folder: str) -> dict[str, DataFrame]:
        """Write each report to its own table in `folder`, in place of any earlier one. Returns them as written."""
        reports = {
            "observation_counts": self.observation_counts,
            "renewable_index": self.renewable_index,
        }
        for measure in (SOLAR, WIND):
            for report in (self.mean, self.top_hours, self.diurnal_profile):
                reports[f"{measure.label}_{report.__name__}"] = partial(report, measure)

        def write(name: str) -> DataFrame:
            return publish(reports[name](), f"{folder}/{name}")

        written = run_concurrently(
            self.readings.sparkSession, *(partial(write, name) for name in reports)
        )
        return dict(zip(reports, written))


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Reports in one long table: `report`, `name`, `hour`, `timestamp_utc` and the last column as `value`."""

    def long_form(label: str, report: DataFrame) -> DataFrame:
        optional = {"hour": "INT", "timestamp_utc": "STRING"}
        keys = [
            key if key in report.columns else f"CAST(NULL AS {kind}) AS {key}"
            for key, kind in optional.items()
        ]
        return report.selectExpr(
            f"'{label}' AS report",
            "name",
            *keys,
            f"double({report.columns[-1]}) AS value",
        )

    return reduce(
        DataFrame.union, (long_form(label, report) for label, report in reports.items())
    )
