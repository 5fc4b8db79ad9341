"""Streaming distance checks on locations (location_id, latitude, longitude).

Both jobs keep the stored side of the join sorted by area, so a batch reads only the areas in range.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordfall.operators.geo.areas import prune_sites_by_area, with_area
from wordfall.operators.geo.closest import N_CLOSEST_PAIRS, update_closest_site_pairs
from wordfall.operators.geo.density import summarize_nearby_sites
from wordfall.operators.geo.grid import RadiusIndex
from wordfall.operators.geo.points import select_valid_locations
from wordfall.sources.store import TableStore
from wordfall.streaming.sink import ensure_tables, start_foreach_batch


def start_closest_pairs(
    locations: DataFrame,
    store: TableStore,
    every: str | None = None,
    k: int = N_CLOSEST_PAIRS,
) -> StreamingQuery:
    """Maintain the `k` closest pairs of distinct valid locations in the `closest_pairs` table.

    The `places` table accumulates the locations from all batches. Each batch is compared with
    itself and with nearby stored locations; pairs of stored locations are not recomputed.
    """

    def write_batch(batch: DataFrame) -> None:
        existing_sites = store.read("places")
        batch_sites = with_area(select_valid_locations(batch).distinct())
        new_sites = store.append("places", batch_sites, sort_by=["area"]).drop("area")
        get_nearby_sites = partial(prune_sites_by_area, existing_sites, new_sites)
        pairs = update_closest_site_pairs(
            store.read("closest_pairs"), get_nearby_sites, new_sites, k
        )
        store.replace("closest_pairs", pairs)

    ensure_tables(
        store,
        places="lat double, lon double, area bigint",
        closest_pairs="lat1 double, lon1 double, lat2 double, lon2 double, distance double",
    )
    return start_foreach_batch(locations, store, "closest_pairs", write_batch, every)


def start_location_matches(
    locations: DataFrame,
    store: TableStore,
    every: str | None = None,
    *,
    sites: DataFrame,
    radius_km: float = 1.0,
) -> StreamingQuery:
    """Append each location's count of `sites` within `radius_km` to the `matches` table.

    `distance` is measured to the nearest matching site. The sites are written to the `sites` table
    once, when the query first starts.
    """
    if "sites" not in store:
        with store.commit():
            store.append("sites", with_area(sites), sort_by=["area"])

    def write_batch(batch: DataFrame) -> None:
        candidates = prune_sites_by_area(
            store.read("sites"), select_valid_locations(batch), radius_km
        )
        store.append(
            "matches", summarize_nearby_sites(batch, RadiusIndex(candidates, radius_km))
        )

    ensure_tables(store, matches="location_id bigint, n_sites bigint, distance double")
    return start_foreach_batch(locations, store, "matches", write_batch, every)
