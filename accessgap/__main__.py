"""Run one job from the command line.

    python -m accessgap JOB DATA_DIR [--out PATH] [--format parquet|csv]

The job's result is written to PATH (replacing earlier output) or, without
``--out``, its row count is printed.  Jobs that stage their own outputs
(``full_run`` and the ``*_job`` jobs) also write under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from accessgap.plans import analysis, audit, certainty, collection, coverage, landing, monthly, pipeline, profiles, siting
from accessgap.streaming import jobs as streaming

JOBS = {
    "full_run": pipeline.full_run,
    "stop_demand_job": pipeline.stop_demand_job,
    "zone_population_job": pipeline.zone_population_job,
    "zone_lonlat_job": pipeline.zone_lonlat_job,
    "access_table_job": pipeline.access_table_job,
    "underserved_report_job": pipeline.underserved_report_job,
    "dashboard_scenario_job": analysis.dashboard_scenario_job,
    "scenario_ranking": analysis.scenario_ranking,
    "report_scenario_sweep": analysis.report_scenario_sweep,
    "reproject_zones": pipeline.reproject_zones,
    "nearest_zone": pipeline.nearest_zone,
    "nearest_station": pipeline.nearest_station,
    "eligible_stops": analysis.eligible_stops,
    "scored_stops": analysis.scored_stops,
    "approx_scored_stops": analysis.approx_scored_stops,
    "approx_underserved_report": analysis.approx_underserved_report,
    "map_points": analysis.map_points,
    "zone_names": analysis.zone_names,
    "zone_listing": analysis.zone_listing,
    "zone_rollup": analysis.zone_rollup,
    "zone_rollup_all_stops": analysis.zone_rollup_all_stops,
    "distance_demand_correlation": analysis.distance_demand_correlation,
    "population_demand_correlation": analysis.population_demand_correlation,
    "access_correlations": analysis.access_correlations,
    "demand_regression": analysis.demand_regression,
    "far_zone_assignments": analysis.far_zone_assignments,
    "underserved_zone_concentration": analysis.underserved_zone_concentration,
    "stations_within_radius": siting.stations_within_radius,
    "underserved_areas": siting.underserved_areas,
    "new_station_sites": siting.new_station_sites,
    "new_station_impact": siting.new_station_impact,
    "underserved_feeder_links": siting.underserved_feeder_links,
    "underserved_zone_summary": siting.underserved_zone_summary,
    "dense_zones_without_rail": siting.dense_zones_without_rail,
    "crawl_to_report_job": collection.crawl_to_report_job,
    "refresh_report_job": collection.refresh_report_job,
    "persistent_underserved_stops": monthly.persistent_underserved_stops,
    "correlation_intervals": certainty.correlation_intervals,
    "report_clustering_test": certainty.report_clustering_test,
    "stop_key_coverage": coverage.stop_key_coverage,
    "population_coverage": coverage.population_coverage,
    "marginal_distributions": coverage.marginal_distributions,
    "row_counts": audit.row_counts,
    "hour_columns": audit.hour_columns,
    "repeated_row_counts": audit.repeated_row_counts,
    "ridership_row_totals": audit.ridership_row_totals,
    "stop_demand_totals": audit.stop_demand_totals,
    "zone_population_totals": audit.zone_population_totals,
    "unmatched_ridership_stops": audit.unmatched_ridership_stops,
    "unmatched_population_zones": audit.unmatched_population_zones,
    "coordinate_quarantine": audit.coordinate_quarantine,
    "stop_station_pairs": audit.stop_station_pairs,
    "stop_zone_pairs": audit.stop_zone_pairs,
    "access_csv_round_trip": audit.access_csv_round_trip,
    "land_stop_pages": landing.land_stop_pages,
    "land_station_pages": landing.land_station_pages,
    "land_zone_pages": landing.land_zone_pages,
    "land_ridership_pages": landing.land_ridership_pages,
    "land_population_pages": landing.land_population_pages,
    "land_all_pages": landing.land_all_pages,
    "page_fetch_audit": landing.page_fetch_audit,
    "crawl_followup_requests": landing.crawl_followup_requests,
    "monthly_stop_demand": profiles.monthly_stop_demand,
    "hourly_demand_profile": profiles.hourly_demand_profile,
    "peak_hour_stops": profiles.peak_hour_stops,
    "station_catchment": profiles.station_catchment,
    "zone_population_profile": profiles.zone_population_profile,
    "stream_stop_demand": streaming.stream_stop_demand,
    "stream_zone_population": streaming.stream_zone_population,
    "stream_land_pages": streaming.stream_land_pages,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="accessgap", description="Run one accessgap job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the result (replaced whole)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"accessgap-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
