"""Which texts count as numbers."""

from __future__ import annotations

from accessgap.functions.numeric import lenient_double, lenient_number


def test_only_decimal_numbers_parse(spark):
    texts = {"197736.5": 197736.5, " 12 ": 12.0, "-.5": -0.5, "1e3": 1000.0, "7.": 7.0}
    texts |= dict.fromkeys(["197736d", "12f", "0x1p3", "", "-", "NaN", "Infinity", "1e999", None])
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in rows.select("t", lenient_double("t").alias("v")).collect()} == texts
    whole = {r.t: r.v for r in rows.select("t", lenient_number("t", "decimal(18,4)").alias("v")).collect()}
    assert whole["12f"] is None and whole[""] is None and float(whole["197736.5"]) == 197736.5
