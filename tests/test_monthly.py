"""Monthly reports against the yearly reference SQL over each month's rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from accessgap.operators.ranking import add_norms_within
from accessgap.plans import monthly
from accessgap.plans.pipeline import UNDERSERVED_REPORT_SQL
from tests.helpers import duck, same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stops_that_stay_underserved(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    places = defaultdict(list)
    for (month,) in con.execute("SELECT DISTINCT USE_YM FROM bus_ridership ORDER BY 1").fetchall():
        for name, of_month in (("bus_ridership", "USE_YM"), ("living_population", "left(STDR_DE_ID, 6)")):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet') WHERE {of_month} = '{month}'")
        for stop_id, stop_name, rank in con.execute(f"SELECT stop_id, stop_name, rank FROM ({UNDERSERVED_REPORT_SQL})").fetchall():
            places[stop_id, stop_name].append((month, rank))
    expected = [
        (*stop, len(seen), min(seen)[0], max(seen)[0], min(r for _, r in seen), max(r for _, r in seen)) for stop, seen in places.items()
    ]
    same_rows(spark_rows(monthly.persistent_underserved_stops(spark, data_dir)), expected)


def test_norms_within_groups(spark, monkeypatch):
    monkeypatch.setattr("accessgap.operators.ranking.ROWS_PER_BUCKET", 2)  # several buckets, also within a group
    rows = [("a", 1), ("a", 1), ("a", 5), ("a", None), ("b", 2), ("c", 3), ("c", 4), ("c", 4)]
    df = spark.createDataFrame(rows, "g string, v int")
    found = add_norms_within(df, "g", {"v": "norm"}).orderBy("g", F.asc_nulls_first("v")).collect()
    assert [(r.g, r.v, r.norm) for r in found] == [
        ("a", None, 0.0), ("a", 1, 1 / 3), ("a", 1, 1 / 3), ("a", 5, 1.0), ("b", 2, 0.0), ("c", 3, 0.0), ("c", 4, 0.5), ("c", 4, 0.5)
    ]
