"""Incremental updates of the published renewable index, without rescanning historical readings."""

from pyspark.sql import DataFrame, SparkSession

from heliovane import schemas
from heliovane.analytics.pooling import INDEX_COLUMN, join_location_names
from heliovane.functions import alias_exprs
from heliovane.functions.measures import RESOURCES, SOLAR, WIND, has, renewable_score
from heliovane.loading.offers import FEED_ORIGIN, find_new_readings
from heliovane.session import run_concurrently, materialize
from heliovane.sources.store import ReadingTable
from heliovane.sources.table import Table

_TOTALS = schemas.build_schema(
    location_id="long",
    n_hours="long",
    solar="double",
    wind="double",
    obs_month="integer",
)
_INDEX_SCHEMA = schemas.build_schema(
    name="string",
    n_hours="long",
    **dict.fromkeys([SOLAR.mean, WIND.mean, INDEX_COLUMN], "double"),
)


class IndexSummary:
    """Maintains the per-name `renewable_index` table and the per-location `monthly_totals` it is derived from."""

    def __init__(self, spark: SparkSession, folder: str, locations: DataFrame):
        self.totals = Table(
            spark,
            f"{folder}/monthly_totals",
            _TOTALS,
            key=["location_id"],
            partition="obs_month",
        )
        self.index = Table(spark, f"{folder}/renewable_index", _INDEX_SCHEMA)
        self._locations = locations

    def read(self) -> DataFrame:
        return self.index.read()

    def update(self, readings: DataFrame) -> None:
        """Upsert the monthly totals and rebuild the index.

        `readings` must be complete for each location and `obs_month` it covers. Totals are overwritten, so no
        reading is counted twice.
        """
        paired_filter = f"FILTER (WHERE {has(*RESOURCES)})"
        sums = {
            measure.label: f"sum({measure.column}) {paired_filter}"
            for measure in RESOURCES
        }
        self.totals.upsert(
            readings.groupBy("location_id", "obs_month").agg(
                *alias_exprs(n_hours=f"count(*) {paired_filter}", **sums)
            )
        )

        sums = {column: f"sum({column})" for column in ("n_hours", *sums)}
        by_location = (
            self.totals.read()
            .filter("n_hours > 0")
            .groupBy("location_id")
            .agg(*alias_exprs(**sums))
        )
        means = {
            measure.mean: f"sum({measure.label}) / sum(n_hours)"
            for measure in RESOURCES
        }
        by_name = (
            join_location_names(by_location, self._locations)
            .groupBy("name")
            .agg(*alias_exprs(n_hours="sum(n_hours)", **means))
        )
        self.index.replace(
            by_name.selectExpr("*", f"{renewable_score()} AS {INDEX_COLUMN}")
        )


def refresh_index(
    locations: DataFrame, readings: DataFrame, offers: DataFrame, folder: str
) -> DataFrame:
    """Update the summary in `folder` with a batch of `offers`, and return each name's index before and after.

    The first call aggregates `readings` under month 0. New readings are recorded in `added_readings`, so replayed
    or overlapping batches are not double-counted.
    """
    spark = readings.sparkSession
    summary = IndexSummary(spark, folder, locations)
    added_readings = ReadingTable(
        spark, f"{folder}/added_readings", schemas.ledger_schema()
    )
    for table in (summary.totals, summary.index, added_readings):
        table.compact()

    def snapshot_summary() -> DataFrame:
        if not summary.index.exists():
            summary.update(
                readings.selectExpr(*schemas.READINGS.names, "0 AS obs_month")
            )
        return materialize(
            summary.read().selectExpr(
                "name", "n_hours AS n_before", f"{INDEX_COLUMN} AS index_before"
            )
        )

    def append_new_readings() -> DataFrame:
        new_readings = materialize(
            find_new_readings(
                offers, readings, SOLAR.column, WIND.column
            ).withColumnRenamed("seq", "arrival")
        )
        added_readings.append(added_readings.absent(FEED_ORIGIN.label(new_readings)))
        return new_readings

    before, new_readings = run_concurrently(
        spark, snapshot_summary, append_new_readings
    )
    summary.update(added_readings.months_near(new_readings))
    after = materialize(summary.read())
    return after.join(before, "name", "left").selectExpr(
        "name",
        "coalesce(n_before, 0) AS n_before",
        "n_hours AS n_after",
        "index_before",
        f"{INDEX_COLUMN} AS index_after",
    )
