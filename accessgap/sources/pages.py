"""Landing the records of crawled open-data API pages.

A crawl stores one row per HTTP response: service, period, the 1-based
inclusive row range asked for, fetch time, status and body.  A data page's
body is ``{"<service>": {"list_total_count": n, "RESULT": {...}, "row": [...]}}``.

Which pages count, per service and period, read in ``start_idx`` order:

* only status-200 bodies that parse as JSON are successful fetches; a start
  fetched several times uses its latest successful fetch;
* capped services (stops, stations, zones) count starts below their cap, and
  the first page whose first top-level key holds no row list ends the data
  (that page and later starts are ignored);
* periodised services (ridership by month, population by day) end after the
  first page with fewer than 1,000 records (that page counts) or at the first
  page without the service key (it does not count); population counts starts
  below 12,000 only;
* a start before the end that never had a successful fetch, asked for or not, fails
  the job.

Bodies are parsed where they are read and aren't shuffled; the page choice works
on small per-page metadata with aggregates only, so no window or single task
ever sees a whole service.  Records keep their values as text; typed tables parse numbers
leniently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessgap.functions.numeric import lenient_number

PAGE_SIZE = 1000

STOPS_SERVICE = "busStopLocationXyInfo"
STATIONS_SERVICE = "subwayStationMaster"
ZONES_SERVICE = "TbgisAdstrdRelmW"
RIDERSHIP_SERVICE = "CardBusTimeNew"
POPULATION_SERVICE = "SPOP_LOCAL_RESD_DONG"


@dataclass(frozen=True)
class PageRule:
    periodised: bool
    cap: int | None  # starts must be below the cap; None: no cap


# Paging rules of the five services: capped scans end at the first page
# without a row list; periodised scans end on a short page or a missing
# service key.
PAGE_RULES = {
    STOPS_SERVICE: PageRule(periodised=False, cap=13000),
    STATIONS_SERVICE: PageRule(periodised=False, cap=2000),
    ZONES_SERVICE: PageRule(periodised=False, cap=1000),
    RIDERSHIP_SERVICE: PageRule(periodised=True, cap=None),
    POPULATION_SERVICE: PageRule(periodised=True, cap=12000),
}

RECORD = T.MapType(T.StringType(), T.StringType())
_SECTIONS = T.MapType(T.StringType(), T.StringType())
_SECTION = T.StructType([T.StructField("row", T.ArrayType(RECORD))])

HOURS = range(24)
RIDERSHIP_HOUR_FIELDS = [
    f"HR_{h}_GET_{side}_NOPE" for h in HOURS for side in ("ON", "OFF")
]
# Age bands of the population feed: 0-9, then five-year bands up to 70-74.
AGE_BANDS = ["F0T9"] + [f"F{a}T{a + 4}" for a in range(10, 75, 5)]
POPULATION_BAND_FIELDS = [
    f"{sex}_{band}_LVPOP_CO" for sex in ("MALE", "FEMALE") for band in AGE_BANDS
]


class PageFetchError(RuntimeError):
    """A page start needed for the data never had a successful fetch."""


def _rule_columns() -> tuple[Column, Column, Column]:
    """Per-service periodised flag and cap as columns (NULL for other services)."""
    periodised = F.lit(None).cast("boolean")
    cap = F.lit(None).cast("int")
    known = F.lit(False)
    for name, rule in PAGE_RULES.items():
        match = F.col("service") == F.lit(name)
        periodised = F.when(match, F.lit(rule.periodised)).otherwise(periodised)
        cap = F.when(match, F.lit(rule.cap).cast("int")).otherwise(cap)
        known = known | match
    return periodised, cap, known


#: A bare JSON number and everything before it since the last one; strings are stepped over whole.
_BARE_NUMBER = r'(\G(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def _numbers_as_text(body: Column) -> Column:
    """Quote the numbers of a JSON text, so that its reader keeps them as written."""
    return F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')


def _row_list(sections: Column, key: Column) -> Column:
    """The row list of one top-level key; NULL where the key is missing or holds none."""
    return F.from_json(F.try_element_at(sections, key), _SECTION)["row"]


def _first_key(sections: Column) -> Column:
    return F.try_element_at(F.map_keys(sections), F.lit(1))


def _page_rows(key: Column) -> Column:
    """The records of a body under ``key``, every value as the text it was written as."""
    return _row_list(F.from_json(_numbers_as_text(F.col("body")), _SECTIONS), key)


def page_metadata(pages: DataFrame, *, with_rows: bool = False) -> DataFrame:
    """Small per-page facts: success, whether it holds a row list, how many records.

    ``with_rows`` adds the page's records as ``rows``.
    """
    periodised, cap, known = _rule_columns()
    parsed = pages.select(
        "page_id",
        "service",
        "period",
        "start_idx",
        "fetched_at",
        "http_status",
        F.try_parse_json("body").isNotNull().alias("_json"),
        F.from_json("body", _SECTIONS).alias("_sections"),
        *(["body"] if with_rows else []),
    )
    key = F.when(periodised, F.col("service")).otherwise(_first_key(F.col("_sections")))
    rows = _row_list(F.col("_sections"), key)
    records = [_page_rows(key).alias("rows")] if with_rows else []
    return parsed.select(
        "page_id",
        "service",
        "period",
        F.coalesce(F.col("period"), F.lit("")).alias("_pkey"),
        "start_idx",
        "fetched_at",
        "http_status",
        ((F.col("http_status") == 200) & F.col("_json")).alias("ok"),
        rows.isNotNull().alias("has_rows"),
        F.coalesce(F.size(rows), F.lit(0)).alias("n_rows"),
        periodised.alias("periodised"),
        cap.alias("cap"),
        known.alias("known"),
        *records,
    )


def page_choice(meta: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decide which fetched pages count.

    Returns (accepted pages, per-group end facts, starts that never
    succeeded but are needed).  Groups are (service, period).
    """
    in_cap = F.col("cap").isNull() | (F.col("start_idx") < F.col("cap"))
    scoped = meta.where(F.col("known") & in_cap)
    latest = (
        scoped.where("ok")
        .groupBy("service", "_pkey", "start_idx")
        .agg(
            F.max_by(
                F.struct("page_id", "fetched_at", "period", "has_rows", "n_rows", "periodised"),
                F.struct("fetched_at", "page_id"),
            ).alias("_p")
        )
        .select("service", "_pkey", "start_idx", "_p.*")
    )
    no_rows_start = F.when(~F.col("has_rows"), F.col("start_idx"))
    short_start = F.when(
        F.col("periodised") & F.col("has_rows") & (F.col("n_rows") < PAGE_SIZE), F.col("start_idx")
    )
    ends = latest.groupBy("service", "_pkey").agg(
        F.min(no_rows_start).alias("stop_at"),
        F.min(short_start).alias("last_at"),
        F.max("start_idx").alias("seen_to"),
    )
    # A start counts when it lies before the first page without rows and at
    # or before the first short page.
    before_end = (F.col("stop_at").isNull() | (F.col("start_idx") < F.col("stop_at"))) & (
        F.col("last_at").isNull() | (F.col("start_idx") <= F.col("last_at"))
    )
    # One row per service and period: a few hundred per crawled year however
    # many regions a period's pages cover, so it is broadcast and a period
    # holding most of the pages causes no skew.
    ends = F.broadcast(ends)
    accepted = latest.join(ends, ["service", "_pkey"]).where(before_end)
    fetched_starts = scoped.select("service", "_pkey", "start_idx").distinct()
    missing = (
        fetched_starts.join(latest.select("service", "_pkey", "start_idx"), ["service", "_pkey", "start_idx"], "left_anti")
        .join(ends, ["service", "_pkey"], "left")
        .where(before_end)
        .select("service", "_pkey", "start_idx")
    )
    # Starts that the crawl never asked for, though the data goes on behind them.
    needed_to = F.least("last_at", F.col("stop_at") - 1, "seen_to")
    skipped = (
        ends.where(needed_to >= 1)
        .select(
            "service",
            "_pkey",
            F.explode(F.sequence(F.lit(1), needed_to.cast("int"), F.lit(PAGE_SIZE))).alias("start_idx"),
        )
        .join(latest.select("service", "_pkey", "start_idx"), ["service", "_pkey", "start_idx"], "left_anti")
    )
    missing = missing.unionByName(skipped).distinct()
    return accepted, ends, missing


def check_missing(missing: DataFrame) -> None:
    """Fail when a page start that the data needs was never fetched successfully."""
    bad = missing.select("service", "_pkey", "start_idx").limit(5).collect()
    if bad:
        where = ", ".join(f"{r['service']}/{r['_pkey'] or '-'}@{r['start_idx']}" for r in bad)
        raise PageFetchError(f"page starts never fetched successfully: {where}")


#: So many page ids, 16 bytes each, are sent to every task at most.
MAX_SENT_PAGES = 1_000_000


def keep_accepted(pages: DataFrame, meta: DataFrame, accepted: DataFrame) -> DataFrame:
    """The rows of ``pages`` that were accepted; ``meta`` has the facts of the same pages.

    Nearly every page of a crawl is accepted, so the few others (failed, repeated or
    behind the end of the data) are left out while reading and the bodies stay
    where they are.  Only a crawl with more than ``MAX_SENT_PAGES`` of those joins its
    pages by a shuffle.
    """
    # Crawls of the same requests share page ids; the fetch time tells them apart.
    key = ["page_id", "fetched_at"]
    others = meta.select(*key).join(accepted.select(*key), key, "left_anti").persist()
    if others.limit(MAX_SENT_PAGES + 1).count() > MAX_SENT_PAGES:
        return pages.join(accepted.select(*key), key, "left_semi")
    return pages.join(F.broadcast(others), key, "left_anti")


def explode_rows(pages: DataFrame) -> DataFrame:
    """One row per record of ``pages`` (service, period, start_idx, rows), numbered from 1."""
    return pages.select(
        "service",
        "period",
        F.col("start_idx").cast("int").alias("start_idx"),
        F.posexplode("rows").alias("_pos", "record"),
    ).select(
        "service",
        "period",
        "start_idx",
        (F.col("_pos") + 1).cast("int").alias("row_pos"),
        "record",
    )


def land_records(pages: DataFrame, services: list[str] | None = None, *, check: bool = True) -> DataFrame:
    """One row per record of every accepted page: service, period, start_idx, row_pos, record.

    ``record`` maps each field name to its value as text (JSON strings
    unquoted, JSON null as NULL).  Repeated records of different pages stay
    separate rows.
    """
    scoped = pages if services is None else pages.where(F.col("service").isin(services))
    # Per-page facts are small; keeping them saves parsing every body again
    # for the failure check.
    meta = page_metadata(scoped).persist()
    accepted, _, missing = page_choice(meta)
    if check:
        check_missing(missing)
    periodised, _, _ = _rule_columns()
    first_key = _first_key(F.from_json("body", _SECTIONS))
    key = F.when(periodised, F.col("service")).otherwise(first_key)
    return explode_rows(
        keep_accepted(scoped, meta, accepted).select("service", "period", "start_idx", _page_rows(key).alias("rows"))
    )


def _text(name: str) -> Column:
    return F.col("record")[name].alias(name)


def _number(name: str, type_name: str) -> Column:
    return lenient_number(F.col("record")[name], type_name).alias(name)


def typed_stops(records: DataFrame) -> DataFrame:
    return records.select(
        "start_idx",
        "row_pos",
        _text("STOPS_NO"),
        _text("STOPS_NM"),
        _number("XCRD", "double"),
        _number("YCRD", "double"),
        _text("NODE_ID"),
        _text("STOPS_TYPE"),
    )


def typed_stations(records: DataFrame) -> DataFrame:
    return records.select(
        "start_idx",
        "row_pos",
        _text("BLDN_ID"),
        _text("BLDN_NM"),
        _text("ROUTE"),
        _number("LAT", "double"),
        _number("LOT", "double"),
    )


def typed_zones(records: DataFrame) -> DataFrame:
    return records.select(
        "start_idx",
        "row_pos",
        _text("ADSTRD_CD"),
        _text("ADSTRD_NM"),
        _text("XCNTS_VALUE"),
        _text("YDNTS_VALUE"),
        _number("RELM_AR", "double"),
    )


def _long(name: str) -> Column:
    text = F.col("record")[name]
    return lenient_number(text, "decimal(38,8)").cast("long").alias(name)


def typed_ridership(records: DataFrame) -> DataFrame:
    return records.select(
        "period",
        "start_idx",
        "row_pos",
        _text("USE_YM"),
        _text("RTE_ID"),
        _text("RTE_NO"),
        _text("STOPS_ID"),
        _text("STOPS_ARS_NO"),
        _text("SBWY_STNS_NM"),
        *[_long(c) for c in RIDERSHIP_HOUR_FIELDS],
        _text("JOB_YMD"),
    )


def typed_population(records: DataFrame) -> DataFrame:
    hour = F.col("record")["TMZON_PD_SE"]
    return records.select(
        "period",
        "start_idx",
        "row_pos",
        _text("STDR_DE_ID"),
        F.when(F.length(hour) == 1, F.lpad(hour, 2, "0")).otherwise(hour).alias("TMZON_PD_SE"),
        _text("ADSTRD_CODE_SE"),
        _number("TOT_LVPOP_CO", "decimal(18,4)"),
        *[_number(c, "double") for c in POPULATION_BAND_FIELDS],
    )


def fetch_audit(pages: DataFrame) -> DataFrame:
    """Per (service, period): fetches, failures, repeats, records kept, whether data ended.

    ``ended`` is true when an end-of-data page of that service's rule was
    reached below the cap.  Services outside the five get 0 records and
    ``ended`` false.
    """
    meta = page_metadata(pages).persist()
    accepted, ends, _ = page_choice(meta)
    counts = meta.groupBy("service", "_pkey").agg(
        F.first("period", ignorenulls=True).alias("period"),
        F.count(F.lit(1)).cast("long").alias("fetches"),
        F.sum(F.when(~F.col("ok"), 1).otherwise(0)).cast("long").alias("failed"),
        (
            F.sum(F.when(F.col("ok"), 1).otherwise(0))
            - F.countDistinct(F.when(F.col("ok"), F.col("start_idx")))
        ).cast("long").alias("repeated"),
    )
    records = accepted.groupBy("service", "_pkey").agg(F.sum("n_rows").cast("long").alias("records"))
    ended = ends.select(
        "service",
        "_pkey",
        (F.col("stop_at").isNotNull() | F.col("last_at").isNotNull()).alias("ended"),
    )
    return (
        counts.join(records, ["service", "_pkey"], "left")
        .join(ended, ["service", "_pkey"], "left")
        .select(
            "service",
            "period",
            "fetches",
            "failed",
            "repeated",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("ended", F.lit(False)).alias("ended"),
        )
    )


def followup_requests(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Requests a follow-up crawl still has to make, per the paging rules.

    'never_succeeded': a start before the end of the data whose every fetch
    failed.  'not_ended': the next start after the last page read, for a
    service and period whose data has not reached an end page (and that is
    below the cap).  Columns: service, period, start_idx, end_idx, reason.
    """
    meta = page_metadata(pages).where("known")
    accepted, ends, missing = page_choice(meta)
    failed = missing.select(
        "service",
        "_pkey",
        "start_idx",
        F.lit("never_succeeded").alias("reason"),
    )
    caps = meta.select("service", "cap").distinct()
    last = accepted.groupBy("service", "_pkey").agg(F.max("start_idx").alias("last_start"))
    open_groups = (
        ends.where(F.col("stop_at").isNull() & F.col("last_at").isNull())
        .join(last, ["service", "_pkey"])
        .join(caps, "service")
        .select(
            "service",
            "_pkey",
            (F.col("last_start") + F.lit(page_size)).cast("int").alias("start_idx"),
            "cap",
        )
        .where(F.col("cap").isNull() | (F.col("start_idx") < F.col("cap")))
        .select("service", "_pkey", "start_idx", F.lit("not_ended").alias("reason"))
    )
    both = failed.unionByName(open_groups)
    return both.select(
        "service",
        F.when(F.col("_pkey") == "", F.lit(None).cast("string")).otherwise(F.col("_pkey")).alias("period"),
        F.col("start_idx").cast("int").alias("start_idx"),
        (F.col("start_idx") + F.lit(page_size - 1)).cast("int").alias("end_idx"),
        "reason",
    )
