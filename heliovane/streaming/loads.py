"""Streaming ingestion jobs. They deduplicate against the store itself, so they need no Spark streaming state."""

from pyspark.sql import DataFrame

from heliovane.functions.measures import MEASURE_COLUMNS
from heliovane.loading.ingest import ingest, summarize_locations
from heliovane.loading.offers import load_offers
from heliovane.schemas import READING_KEY
from heliovane.sources.store import Origin, WeatherStore
from heliovane.sources.table import Table
from heliovane.streaming.job import StreamJob


class ResponseLoader(StreamJob):
    """Ingests archive API responses as they arrive and registers new sites. The result is a summary per location."""

    origin = Origin("archive_stream", unordered=True)

    def __init__(self, store: WeatherStore, sites: DataFrame):
        super().__init__(store.spark, f"{store.folder}/streams/{self.origin.name}")
        self.store, self.sites = store.create(), sites

    def tables(self) -> list[Table]:
        return self.store.tables()

    def absorb(self, batch: DataFrame) -> None:
        ingest(self.store, self.sites, batch, self.origin)

    def result(self) -> DataFrame:
        return summarize_locations(self.store)


class OfferLoader(StreamJob):
    """Loads offers into the store, deduplicated by location and timestamp. The result is the readings it inserted."""

    origin = Origin("feed_stream", unordered=True)

    def __init__(self, store: WeatherStore):
        super().__init__(store.spark, f"{store.folder}/streams/{self.origin.name}")
        self.store = store.create()

    def tables(self) -> list[Table]:
        return self.store.tables()

    def absorb(self, batch: DataFrame) -> None:
        load_offers(self.store, batch, self.origin)

    def result(self) -> DataFrame:
        inserted = self.store.readings.read().filter(self.origin.is_source)
        return inserted.selectExpr(*READING_KEY, "arrival AS seq", *MEASURE_COLUMNS)
