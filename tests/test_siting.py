"""Areas and station sites of the test tables against plain searches over the eligible stops."""

from __future__ import annotations

import pytest

from accessgap.plans import analysis, siting
from accessgap.plans.pipeline import ACCESS_TABLE_SQL, UNDERSERVED_REPORT_SQL
from tests.helpers import duck, duck_rows, same_rows, spark_rows
from tests.test_within import km, plain_areas


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_areas_and_sites_of_the_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    stops = [r for r in analysis.eligible_stops(spark, data_dir).collect() if (r.lon, r.lat) != (0, 0)]
    points = [(r.stop_id, r.lon, r.lat, r.total_passengers or 0) for r in stops]

    areas = siting.underserved_areas(spark, data_dir).collect()
    expected = plain_areas(points, 0.5)
    assert {r.stop_id: r.area_id for r in areas} == expected
    for r in areas:
        members = [s for s in stops if expected[s.stop_id] == r.area_id]
        assert r.area_stops == len(members)
        assert (r.area_passengers or 0) == sum(s.total_passengers or 0 for s in members)

    sites = siting.new_station_sites(spark, data_dir).orderBy("site_no").collect()
    left = list(points)
    for n, site in enumerate(sites, 1):
        gains = [(-sum(q[3] for q in left if round(km(p, q), 2) < 1.0), p[0]) for p in points]
        assert (site.site_no, -site.served_passengers, site.stop_id) == (n, *min(gains))
        at = (site.stop_id, site.lon, site.lat)
        served = [q for q in left if round(km(at, q), 2) < 1.0]
        assert site.served_stops == len(served)
        left = [q for q in left if q not in served]
    assert len(sites) == 10 or not any(q[3] for q in left)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_with_the_new_stations(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    for when in ("before", "after"):
        con.execute(f"CREATE TABLE report_{when} AS {UNDERSERVED_REPORT_SQL}")
        con.execute(f"CREATE TABLE access_{when} AS {ACCESS_TABLE_SQL}")
        if when == "before":
            con.execute("CREATE TABLE stations AS SELECT BLDN_ID, LAT, LOT FROM rail_stations")
            sites = [(f"new {r.site_no}", r.lat, r.lon) for r in siting.new_station_sites(spark, data_dir).collect()]
            con.executemany("INSERT INTO stations VALUES (?, ?, ?)", sites)
            con.execute("CREATE OR REPLACE VIEW rail_stations AS SELECT * FROM stations")
    changes = siting.new_station_impact(spark, data_dir)
    columns, expected = duck_rows(con, """
        SELECT stop_id, a.stop_name, a.zone_name, a.total_passengers, r.rank AS rank_before, s.rank AS rank_after,
               a.distance_km AS distance_before, b.distance_km AS distance_after
        FROM report_before r FULL JOIN report_after s USING (stop_id)
        JOIN access_before a USING (stop_id) JOIN access_after b USING (stop_id)""")
    assert changes.columns == columns
    same_rows(spark_rows(changes), expected)
    assert any(r.distance_after < r.distance_before for r in changes.collect())
