from tests.support import brute_force
from tests.support.compare import collect_rows
from tests.support.sessions import override_conf
from tests.support.tables import sites
from wordfall.operators.geo.areas import prune_sites_by_area, with_area
from wordfall.sources.store import TableStore


def test_pruning_retains_all_sites_within_radius(spark):
    existing_sites = brute_force.generate_edge_case_sites(1)
    query_sites = brute_force.generate_edge_case_sites(2)[::5]
    candidates = collect_rows(
        prune_sites_by_area(
            with_area(sites(spark, existing_sites)), sites(spark, query_sites), 80.0
        )
    )
    within_radius = {
        site
        for site in existing_sites
        if any(
            brute_force.haversine_distance(site, query_site) <= 80
            for query_site in query_sites
        )
    }
    assert within_radius and within_radius <= set(candidates) < set(existing_sites)


def test_single_point_lookup_skips_most_stored_rows(spark, tmp_path):
    global_grid_df = spark.range(20_000).selectExpr(
        "id % 100 * 1.7D - 85 AS lat", "id div 100 * 1.7D - 170 AS lon"
    )
    store = TableStore(spark, str(tmp_path))
    with override_conf(
        spark, {"spark.sql.files.maxRecordsPerFile": "1000"}
    ), store.commit():
        store.append("sites", with_area(global_grid_df), sort_by=["area"])
    candidates_df = prune_sites_by_area(
        store.read("sites"), sites(spark, [(17.0, 17.0)]), 1.0
    )
    assert candidates_df.collect()
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000
