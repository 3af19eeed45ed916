"""Explicit schemas and keys for the input tables and the store. Schemas are never inferred from the data."""

from pyspark.sql.types import StructType


def build_schema(**columns: str) -> StructType:
    """Build a schema from column names and Spark type names."""
    schema = StructType()
    for name, type_name in columns.items():
        schema.add(name, type_name)
    return schema


SITE_KEY = ("name", "latitude", "longitude")
REQUEST_KEY = ("site_seq", "start_date", "end_date")
READING_KEY = ("location_id", "timestamp_utc")
# Key expressions that group readings by location and day.
READING_DAY = ("bigint(location_id)", "substr(timestamp_utc, 1, 10)")

_SITE_FIELDS = dict(site_seq="long", name="string", lat="double", lon="double")
_RESPONSE_FIELDS = dict(
    response_id="long",
    site_seq="long",
    start_date="date",
    end_date="date",
    fetched_at="timestamp_ntz",
    http_status="integer",
    body="string",
    error="string",
)
_LOCATION_FIELDS = dict(
    id="long", name="string", latitude="double", longitude="double", timezone="string"
)
_READING_FIELDS = dict(
    location_id="long",
    timestamp_utc="string",
    temperature_c="double",
    wind_speed_ms="double",
    solar_rad_wm2="double",
)
_OFFER_FIELDS = dict(
    seq="long", load_id="long", received_at="timestamp_ntz", **_READING_FIELDS
)
# Lineage of a stored row: the load type and the row's position in that load's arrival order.
_LINEAGE_FIELDS = dict(origin="string", arrival="long")

SITES = build_schema(**_SITE_FIELDS)
RESPONSES = build_schema(**_RESPONSE_FIELDS)
OFFERS = build_schema(**_OFFER_FIELDS)
LOCATIONS = build_schema(**_LOCATION_FIELDS)
READINGS = build_schema(id="long", **_READING_FIELDS)

STORED_LOCATIONS = build_schema(**_LOCATION_FIELDS, **_LINEAGE_FIELDS)
STORED_READINGS = build_schema(
    id="long",
    **_READING_FIELDS,
    **_LINEAGE_FIELDS,
    observed_at="timestamp_ntz",
    obs_month="integer"
)

# Quarantine tables hold each rejected row unchanged, along with the rejection reason.
QUARANTINES = {
    "refused_sites": build_schema(**_SITE_FIELDS, reason="string"),
    "failed_responses": build_schema(**_RESPONSE_FIELDS, reason="string"),
    "skipped_readings": build_schema(
        response_id="long", pos="integer", **_READING_FIELDS, reason="string"
    ),
    "rejected_offers": build_schema(**_OFFER_FIELDS, reason="string"),
    "malformed_readings": build_schema(id="long", **_READING_FIELDS, reason="string"),
}


def ledger_schema(**kept: str) -> StructType:
    """Build the schema of a ledger table that tracks which raw wind and solar readings a summary has counted."""
    key_fields = dict(location_id="long", timestamp_utc="string")
    return build_schema(
        **key_fields,
        wind_speed_ms="double",
        solar_rad_wm2="double",
        **kept,
        **_LINEAGE_FIELDS,
        obs_month="integer"
    )
