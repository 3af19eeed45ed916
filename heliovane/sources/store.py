"""The weather store: registered locations, readings partitioned by month, and quarantine tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliovane import schemas
from heliovane.functions import times
from heliovane.operators.keys import anti_join, deduplicate_by_key, highest, semi_join
from heliovane.operators.ordering import (
    cut_points,
    assign_range_partitions,
    with_ids_in_bulk,
)
from heliovane.operators.parcels import deal
from heliovane.schemas import READING_DAY, READING_KEY
from heliovane.session import (
    COMPACT_WRITE_OPTIONS,
    run_concurrently,
    materialize,
    stage,
)
from heliovane.sources.pruning import BatchExtent, is_small
from heliovane.sources.table import Table

# Sort key that increases with the reading's day. The fractional hash splits a large day across files by location.
_SORT_POSITION_EXPR = """100D * obs_month + IF(obs_month = 0, 0, try_cast(substr(timestamp_utc, 9, 2) AS INT))
                     + pmod(hash(location_id, substr(timestamp_utc, 1, 10)), 4096) / 4096"""
# Oversample range boundaries by this factor so that output files are evenly sized.
_RANGE_BOUNDS_PER_FILE = 8


def with_month(readings: DataFrame) -> DataFrame:
    """Add the parsed timestamp `observed_at` and the partition column `obs_month` (null and 0 if malformed)."""
    parsed = readings.withColumn("observed_at", F.expr(times.PARSED_TIMESTAMP))
    return parsed.withColumn(
        "obs_month", F.expr(f"coalesce({times.to_year_month('observed_at')}, 0)")
    )


def find_earlier_arrivals(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], *kept: str
) -> DataFrame:
    """Return incoming rows that arrived before the stored row with the same key, adding that row's `kept` columns."""
    stored_arrivals = stored.selectExpr(*key, *kept, "arrival AS stored_arrival")
    return incoming.join(stored_arrivals, list(key)).filter("arrival < stored_arrival")


class Origin(NamedTuple):
    """A data source that assigns each of its rows an `arrival` sequence number.

    Streaming sources are `unordered`: their batches can be processed out of order. To keep the earliest row per key,
    a late batch replaces rows from the same origin that have a higher `arrival`. All other rows are immutable.
    """

    name: str
    unordered: bool = False

    @property
    def is_source(self) -> Column:
        """Predicate matching the stored rows from this origin."""
        return F.col("origin") == self.name

    def label(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("origin", F.lit(self.name))

    def premature_rows(self, stored: DataFrame, batch: DataFrame) -> DataFrame | None:
        """Return this origin's rows that were stored out of order, ahead of a row in `batch`, or None if none were."""
        if not self.unordered:
            return None
        min_arrival = batch.selectExpr("min(arrival)").first()[0]
        out_of_order = stored.filter(self.is_source & (F.col("arrival") > min_arrival))
        return None if out_of_order.isEmpty() else out_of_order


class ReadingTable(Table):
    """Readings keyed by location and timestamp string, partitioned by month and clustered by day and location."""

    write_options = COMPACT_WRITE_OPTIONS

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, key=READING_KEY, partition="obs_month")

    def _conform(self, rows: DataFrame) -> DataFrame:
        return super()._conform(with_month(rows))

    def _layout(self) -> list[Column]:
        return list(
            map(F.expr, ["obs_month", "substr(timestamp_utc, 9, 2)", *READING_KEY])
        )

    def _dealt(
        self,
        rows: DataFrame,
        newer: DataFrame | None,
        n_rows: int,
        n_ranges: int,
        like: DataFrame | None,
    ) -> DataFrame:
        if n_ranges <= 1:
            return super()._dealt(rows, newer, n_rows, n_ranges, like)
        sample_source = rows if like is None else with_month(like)
        fine_bounds = cut_points(
            sample_source,
            _SORT_POSITION_EXPR,
            n_rows,
            n_ranges * _RANGE_BOUNDS_PER_FILE,
        )
        bounds = fine_bounds[_RANGE_BOUNDS_PER_FILE - 1 :: _RANGE_BOUNDS_PER_FILE]
        newer = (
            None
            if newer is None
            else assign_range_partitions(newer, _SORT_POSITION_EXPR, bounds)
        )
        return deal(
            assign_range_partitions(rows, _SORT_POSITION_EXPR, bounds),
            n_ranges,
            newer,
            READING_KEY,
        )

    def near(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that share a key with `batch`, pruning the scan where that is cheap."""
        stored = self.read()
        if is_small(stored):
            return stored
        extent = BatchExtent(with_month(batch))
        return extent.by_location(extent.in_times(self.read(extent.months)))

    def months_near(self, batch: DataFrame) -> DataFrame:
        """Return full months of readings, covering at least every (location, month) pair in `batch`."""
        extent = BatchExtent(with_month(batch))
        return extent.by_location(self.read(extent.months))

    def absent(self, readings: DataFrame) -> DataFrame:
        """Return the readings whose key is not in the table yet."""
        return anti_join(readings, self.near(readings), READING_KEY)

    def insert_first(
        self, incoming: DataFrame, origin: Origin, order: Sequence[str] = ("arrival",)
    ) -> DataFrame:
        """Append and return the earliest incoming row for each key that is not in the table yet.

        `incoming` must have valid timestamps and an `arrival` column.
        """
        projected = incoming.selectExpr(
            *(
                column
                for column in incoming.columns
                if column in (*self.schema.names, *order)
            )
        )
        stored = self.near(incoming)
        new_rows = stage(
            origin.label(
                deduplicate_by_key(
                    projected, READING_KEY, order, READING_DAY, known=stored
                )
            ),
            **COMPACT_WRITE_OPTIONS,
        )
        if (out_of_order := origin.premature_rows(stored, incoming)) is not None:
            deduplicated = origin.label(
                deduplicate_by_key(projected, READING_KEY, order, READING_DAY)
            )
            self.rewrite(
                materialize(
                    find_earlier_arrivals(
                        deduplicated,
                        out_of_order,
                        READING_KEY,
                        *{"id"} & set(stored.columns),
                    )
                )
            )
        self.append_new(new_rows, order)
        return new_rows

    def append_new(
        self, new_rows: DataFrame, order: Sequence[str] = ("arrival",)
    ) -> None:
        """Append materialized readings with new keys. The `order` columns define their arrival order."""
        self.append(new_rows)


class SurrogateKeyReadings(ReadingTable):
    """Readings with a unique, immutable surrogate key `id` that increases in arrival order.

    The maximum `id` and `location_id` are recorded in the small high-water mark table `marks` before each append, so
    loads don't have to scan the readings for them. A load interrupted between the two writes leaves a gap in the ids.
    """

    def __init__(self, spark: SparkSession, path: str, marks_path: str):
        super().__init__(spark, path, schemas.STORED_READINGS)
        self.marks = Table(
            spark, marks_path, schemas.build_schema(id="long", location_id="long")
        )

    def ids_in_use(self) -> DataFrame:
        """Return rows containing the high-water marks for `id` and `location_id`."""
        return self.marks.read() if self.marks.exists() else self.read()

    def append_new(
        self, new_rows: DataFrame, order: Sequence[str] = ("arrival",)
    ) -> None:
        stats = new_rows.selectExpr("count(*)", "max(location_id)")
        (n_rows, max_location_id), max_id = run_concurrently(
            self.spark, stats.first, lambda: highest(self.ids_in_use(), "id")
        )
        if n_rows:
            rows_with_ids, _ = run_concurrently(
                self.spark,
                lambda: with_ids_in_bulk(new_rows, n_rows, *order, after=max_id),
                lambda: self._mark(max_id + n_rows, max_location_id),
            )
            self.append(rows_with_ids, n_rows, like=new_rows)

    def append_numbered(self, new_rows: DataFrame) -> None:
        """Append readings with new keys and preassigned ids. Raise ValueError if an id is already in use."""
        n_rows, min_id, *high_water_marks = new_rows.selectExpr(
            "count(*)", "min(id)", "max(id)", "max(location_id)"
        ).first()
        if not n_rows:
            return
        if min_id <= highest(self.ids_in_use(), "id") and (
            conflict := semi_join(new_rows, self.read(), ["id"]).first()
        ):
            raise ValueError(f"The store uses id {conflict.id} for another reading.")
        self._mark(*high_water_marks)
        self.append(new_rows, n_rows)

    def _mark(self, id: int, location_id: int) -> None:
        mark_columns = F.lit(id).alias("id"), F.lit(location_id).alias("location_id")
        self.marks.append(self.spark.range(0, 1, 1, 1).select(*mark_columns), n_rows=1)


class CallLog(Table):
    """Raw API responses. Spark reads thousands of rows at a time, so small row groups limit memory for large bodies."""

    write_options = COMPACT_WRITE_OPTIONS


class WeatherStore:
    """The `locations` and `weather_hourly` tables, quarantine tables and API call log under one root directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)
        self.locations = Table(
            spark, f"{folder}/locations", schemas.STORED_LOCATIONS, key=["id"]
        )
        self.readings = SurrogateKeyReadings(
            spark, f"{folder}/weather_hourly", f"{folder}/highest_ids"
        )
        self.call_log = CallLog(spark, f"{folder}/archive_responses", schemas.RESPONSES)

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return Table(spark, f"{folder}/locations", schemas.STORED_LOCATIONS).exists()

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "WeatherStore":
        """Open an existing store. Raise if it is missing, so a mistyped path is not treated as an empty store."""
        if not cls.exists(spark, folder):
            raise FileNotFoundError(f"There is no store at {folder}.")
        return cls(spark, folder)

    def create(self) -> "WeatherStore":
        """Create the locations and readings tables if they don't exist. Existing rows are preserved."""
        run_concurrently(self.spark, self.locations.create, self.readings.create)
        return self

    def recover(self) -> "WeatherStore":
        """Commit any rewrites left pending by an interrupted job. Called at the start of every load."""
        for table in self.tables():
            table.finish_rewrite()
        return self

    def tables(self) -> list[Table]:
        """Return all tables that loads append to."""
        return [
            self.locations,
            self.readings,
            self.readings.marks,
            *map(self.quarantine, schemas.QUARANTINES),
        ]

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table `name`, as defined in `schemas.QUARANTINES`."""
        return Table(
            self.spark, f"{self.folder}/quarantine/{name}", schemas.QUARANTINES[name]
        )

    def set_aside(self, name: str, rows: DataFrame) -> DataFrame:
        """Quarantine and return the distinct `rows` that are not already in the quarantine table `name`."""
        table = self.quarantine(name)
        return table.add(rows.selectExpr(*table.schema.names).subtract(table.read()))

    def register_views(self) -> None:
        """Register the current rows as the temporary views `locations` and `weather_hourly`."""
        self.locations.read().createOrReplaceTempView("locations")
        self.readings.read().createOrReplaceTempView("weather_hourly")
