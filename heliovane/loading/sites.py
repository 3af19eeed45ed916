"""Validate the site list and register its entries as locations.

Sites are keyed by exact name, latitude and longitude, with no trimming, case normalization or coordinate tolerance.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from heliovane.functions import geo, is_number, alias_exprs
from heliovane.operators.keys import anti_join, highest, join_aggregates
from heliovane.operators.ordering import cut_points, with_ids
from heliovane.schemas import SITE_KEY
from heliovane.session import run_concurrently, materialize
from heliovane.sources.pruning import prune_by_key
from heliovane.sources.store import Origin, WeatherStore, find_earlier_arrivals
from heliovane.sources.table import publish

DEFAULT_TIMEZONE = "UTC"
SITE_LIST_ORIGIN = Origin("site_list")

HAS_COORDINATES = f"({is_number('lat')} AND {is_number('lon')})"
IS_COMPLETE = f"(name IS NOT NULL AND {HAS_COORDINATES})"


def filter_complete_entries(sites: DataFrame) -> DataFrame:
    """Return the entries that have all required values, using the column names of the locations table."""
    return sites.filter(IS_COMPLETE).selectExpr(
        "site_seq", "name", "lat AS latitude", "lon AS longitude"
    )


def filter_incomplete_entries(sites: DataFrame) -> DataFrame:
    """Return the entries that are missing a required value, with a `reason` column."""
    return sites.filter(f"NOT {IS_COMPLETE}").selectExpr(
        "*", "IF(name IS NULL, 'no_name', 'no_coordinates') AS reason"
    )


def validate_entries(sites: DataFrame) -> DataFrame:
    """Add `status` ('incomplete', 'off_globe', 'repeated' or 'ok') and `first_seq`, the site's first valid entry."""
    by_site = sites.filter(
        f"{IS_COMPLETE} AND {geo.is_on_globe('lat', 'lon')}"
    ).groupBy("name", "lat", "lon")
    status = f"""CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
                      WHEN first_seq IS NULL THEN 'off_globe'
                      WHEN first_seq < site_seq THEN 'repeated'
                      ELSE 'ok' END"""
    matched = join_aggregates(
        sites,
        by_site.agg(*alias_exprs(first_seq="min(site_seq)")),
        ["name", "lat", "lon"],
        "left",
    )
    return matched.selectExpr(*sites.columns, f"{status} AS status", "first_seq")


def publish_validated_sites(sites: DataFrame, output_dir: str) -> DataFrame:
    """Publish the validated entries as `accepted_sites` and `other_sites`, and return the union of both outputs."""
    validated = materialize(validate_entries(sites))
    accepted, rejected = run_concurrently(
        sites.sparkSession,
        lambda: publish(
            validated.filter("status = 'ok'"), f"{output_dir}/accepted_sites"
        ),
        lambda: publish(
            validated.filter("status != 'ok'"), f"{output_dir}/other_sites"
        ),
    )
    return accepted.unionByName(rejected)


def lookup_locations(entries: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the registered complete entries, with the `location_id` and `timezone` of their lowest-id match."""
    deduplicated = locations.groupBy(*SITE_KEY).agg(
        *alias_exprs(location_id="min(id)", timezone="min_by(timezone, id)")
    )
    return join_aggregates(entries, deduplicated, SITE_KEY)


def read_candidate_locations(store: WeatherStore, entries: DataFrame) -> DataFrame:
    """Read the stored locations, pruned to a superset of those that match `entries`."""
    return prune_by_key(store.locations.read(), entries, ["latitude", "longitude"])


def register(
    store: WeatherStore,
    incoming: DataFrame,
    origin: Origin,
    get_last_id: Callable[[], int],
) -> DataFrame:
    """Append the incoming sites that are not stored yet, and return the new locations.

    `incoming` has one row per site, with its `timezone`, its `arrival` and the `site_seq` that orders the new ids.
    New ids start after `get_last_id()`, which is only called if there are new sites.
    """
    existing = read_candidate_locations(store, incoming)
    new_sites = materialize(
        anti_join(incoming, existing.selectExpr(*SITE_KEY).distinct(), SITE_KEY)
    )
    if (premature := origin.premature_rows(existing, incoming)) is not None:
        store.locations.rewrite(
            materialize(
                origin.label(find_earlier_arrivals(incoming, premature, SITE_KEY, "id"))
            )
        )
    if not (n_new := new_sites.count()):
        return store.locations.read().limit(0)
    last_id, boundaries = run_concurrently(
        store.spark, get_last_id, lambda: cut_points(new_sites, "site_seq", n_new)
    )
    store.locations.append(
        origin.label(with_ids(new_sites, "site_seq", after=last_id, cuts=boundaries)),
        n_new,
    )
    return store.locations.read().filter(f"id > {last_id}")


def get_or_create(store: WeatherStore, sites: DataFrame) -> DataFrame:
    """Register new sites and return each `site_seq` with its `status`, `location_id` and `timezone`.

    The status is 'created' for the first entry of a new site, 'refused' for an incomplete entry, else 'found'.
    """
    entries = filter_complete_entries(sites)
    unique_sites = entries.groupBy(*SITE_KEY).agg(
        *alias_exprs(
            site_seq="min(site_seq)",
            arrival="min(site_seq)",
            timezone=f"'{DEFAULT_TIMEZONE}'",
        )
    )
    created = register(
        store.recover(),
        unique_sites,
        SITE_LIST_ORIGIN,
        lambda: highest(store.locations.read(), "id"),
    )
    resolved = lookup_locations(entries, read_candidate_locations(store, entries)).join(
        created.selectExpr("arrival AS site_seq", "'created' AS status"),
        "site_seq",
        "left",
    )
    rejected = filter_incomplete_entries(sites).selectExpr(
        "site_seq", "'refused' AS status"
    )
    accepted = resolved.selectExpr(
        "site_seq", "coalesce(status, 'found') AS status", "location_id", "timezone"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
