"""Readers for input files, all using explicit schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heliovane import schemas
from heliovane.sources.store import WeatherStore

# Maximum micro-batch size when a stream processes a backlog.
MAX_BATCH_BYTES = 256 * 2**30

_SITE_LIST_OPTIONS = {
    "csv": dict(
        header=True, multiLine=True, escape='"', enforceSchema=False, mode="FAILFAST"
    ),
    "json": dict(mode="FAILFAST"),
    "parquet": {},
}


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a site list (site_seq, name, lat, lon).

    The file extension selects CSV with a header or JSON Lines. Any other path is read as Parquet.
    """
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    file_format = suffix if suffix in _SITE_LIST_OPTIONS else "parquet"
    return spark.read.load(
        path, file_format, schemas.SITES, **_SITE_LIST_OPTIONS[file_format]
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving under `path` as a stream."""
    limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.schema(schema).options(**limit_options).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder that holds each input table as a Parquet file or folder named NAME.parquet.

    Locations and readings can also be read from a `WeatherStore` folder.
    """

    spark: SparkSession
    folder: str

    @property
    def sites(self) -> DataFrame:
        """The list of sites to load."""
        return self._read("sites", schemas.SITES)

    @property
    def responses(self) -> DataFrame:
        """The log of calls to the weather archive."""
        return self._read("archive_responses", schemas.RESPONSES)

    @property
    def offers(self) -> DataFrame:
        """Raw incoming readings, before validation and deduplication."""
        return self._read("raw_readings", schemas.OFFERS)

    @property
    def locations(self) -> DataFrame:
        """The sites registered by previous loads."""
        if self._store:
            return self._store.locations.read().selectExpr(*schemas.LOCATIONS.names)
        return self._read("locations", schemas.LOCATIONS)

    @property
    def readings(self) -> DataFrame:
        """The readings stored by previous loads, unique by location and timestamp string."""
        if self._store:
            return self._store.readings.read().selectExpr(*schemas.READINGS.names)
        return self._read("weather_hourly", schemas.READINGS)

    @property
    def response_stream(self) -> DataFrame:
        return self._stream("archive_responses", schemas.RESPONSES)

    @property
    def offer_stream(self) -> DataFrame:
        return self._stream("raw_readings", schemas.OFFERS)

    @cached_property
    def _store(self) -> WeatherStore | None:
        return (
            WeatherStore(self.spark, self.folder)
            if WeatherStore.exists(self.spark, self.folder)
            else None
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    def _stream(self, table: str, schema: StructType) -> DataFrame:
        # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or folder.
        return read_stream(self.spark, f"{self.folder}/{{{table}.parquet}}", schema)


def read_stored_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return (locations, readings) from an input folder, in the argument order of the analytics functions."""
    tables = Inputs(spark, folder)
    return tables.locations, tables.readings
