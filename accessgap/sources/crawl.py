"""Crawling the paged open-data API on executors.

The request plan is a DataFrame: page ranges (1-based, inclusive, 1,000 rows
wide) for capped services, and calendar keys (12 months or 365 days of a
year) for periodised ones.  Fetching runs in ``mapInPandas`` on the
executors through a fetch function given by the caller, so the plan's
partitioning sets the request rate and tests need no server:

* ``fetch_pages`` requests every page range below the cap in parallel; pages
  after the end of the data come back empty and the landing rules ignore them;
* ``fetch_series`` pages through each service, or each period of it, in order
  and stops where its data ends.  Several series are fetched at a time.

A request fails when its status is not 200 or its body is no JSON.  It is
retried; its failed responses are kept as rows, so the
crawl table records every fetch exactly as ``api_pages`` does, and the
landing rules pick the latest successful fetch.  Rows come out in the
``api_pages`` layout; land them once and read the landed table, since a
task retry fetches again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.sources.pages import PAGE_RULES, PAGE_SIZE

# fetch(service, period, start_idx, end_idx) -> (http_status, body)
Fetch = Callable[[str, str | None, int, int], tuple[int, str]]

PAGES_SCHEMA = (
    "page_id bigint, service string, period string, start_idx int, end_idx int, "
    "fetched_at timestamp, http_status int, body string"
)


def month_keys(spark: SparkSession, year: int) -> DataFrame:
    """The 12 months of a year as ``yyyyMM`` text, one row each."""
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                F.make_date(F.lit(year), F.lit(12), F.lit(1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("d")
    ).select(F.date_format("d", "yyyyMM").alias("period"))


def day_keys(spark: SparkSession, year: int, days: int | None = None) -> DataFrame:
    """The days of a year (or its first ``days`` days) as ``yyyyMMdd`` text."""
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    last = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    if days is not None:
        last = F.date_add(first, days - 1)
    return spark.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("d")
    ).select(F.date_format("d", "yyyyMMdd").alias("period"))


def page_ranges(spark: SparkSession, service: str, cap: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Requests of a capped service: starts 1, 1001, ... below ``cap``, ends start + 999."""
    return spark.range(1, cap, page_size).select(
        F.lit(service).alias("service"),
        F.lit(None).cast("string").alias("period"),
        F.col("id").cast("int").alias("start_idx"),
        (F.col("id") + F.lit(page_size - 1)).cast("int").alias("end_idx"),
    )


def period_requests(periods: DataFrame, service: str) -> DataFrame:
    """One series per period of a periodised service."""
    return periods.select(F.lit(service).alias("service"), "period")


def request_path(service: str, period: str | None, start: int, end: int) -> str:
    """The API path of one request; the key is added by the fetch function."""
    tail = f"/{period}" if period else ""
    return f"json/{service}/{start}/{end}{tail}"


def _json(status: int, body: str):
    """The parsed body of a successful response, else None."""
    try:
        return json.loads(body) if status == 200 else None
    except ValueError:
        return None


def _rows_in(doc, service: str) -> int | None:
    """Records in a page, or None when it ends the data.

    Periodised services name their records' key; the others use the first one.
    """
    rule = PAGE_RULES.get(service)
    key = service if rule is None or rule.periodised or not doc else next(iter(doc))
    part = doc.get(key) if isinstance(doc, dict) else None
    rows = part.get("row") if isinstance(part, dict) else None
    return len(rows) if isinstance(rows, list) else None


def _responses(fetch: Fetch, retries: int, pause_s: float, service, period, start, end):
    """Fetch until a success or until the attempts run out: one (row, parsed body) per response."""
    for attempt in range(retries + 1):
        status, body = fetch(service, period, start, end)
        at, doc = dt.datetime.now(dt.timezone.utc), _json(int(status), body)
        yield (_page_id(service, period, start, attempt), service, period, start, end, at, int(status), body), doc
        time.sleep(pause_s)
        if doc is not None:
            return


def _frame(row: tuple) -> pd.DataFrame:
    return pd.DataFrame([row], columns=[c.split()[0] for c in PAGES_SCHEMA.split(", ")])


def _page_id(service: str, period: str | None, start: int, attempt: int) -> int:
    """A stable id from the request and attempt, so a re-run gives the same ids."""
    base = zlib.crc32(f"{service}|{period or ''}".encode("utf-8")) & 0x3FFFFF
    return (base << 40) | ((start // PAGE_SIZE) << 8) | (attempt & 0xFF)


def fetch_pages(requests: DataFrame, fetch: Fetch, *, retries: int = 2, pause_s: float = 0.0) -> DataFrame:
    """Fetch capped-service requests (one request per row) on the executors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                for row, _ in _responses(fetch, retries, pause_s, r.service, r.period, int(r.start_idx), int(r.end_idx)):
                    yield _frame(row)

    return requests.mapInPandas(run, PAGES_SCHEMA)


def fetch_series(
    series: DataFrame,
    fetch: Fetch,
    *,
    retries: int = 2,
    page_size: int = PAGE_SIZE,
    pause_s: float = 0.0,
    at_once: int = 16,
) -> DataFrame:
    """Page through each row's service and period in order, on the executors.

    A series ends at the service's cap, at a page without records, in periodised
    services also at one with fewer than ``page_size``, and at a request that still
    fails after its retries.  ``at_once`` tasks share the series and each waits
    ``pause_s`` seconds after a request, which together bound the load on the API.
    Responses are passed on one at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                rule = PAGE_RULES.get(r.service)
                start, cap = 1, rule.cap if rule else None
                while cap is None or start < cap:
                    doc = None
                    for row, doc in _responses(fetch, retries, pause_s, r.service, r.period, start, start + page_size - 1):
                        yield _frame(row)
                    n = None if doc is None else _rows_in(doc, r.service)
                    if n is None or (n < page_size and (rule is None or rule.periodised)):
                        break
                    start += page_size

    return series.repartition(at_once, "service", "period").mapInPandas(run, PAGES_SCHEMA)


def http_fetcher(base_url: str, api_key: str, timeout_s: float = 30.0) -> Fetch:
    """A fetch function for the API at ``base_url``; the key goes only into the request.

    Errors come back as status 599 with an empty body, never with the URL,
    so the key stays out of rows, plans and messages.
    """

    def fetch(service: str, period: str | None, start: int, end: int) -> tuple[int, str]:
        url = f"{base_url.rstrip('/')}/{api_key}/{request_path(service, period, start, end)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, ""
        except (urllib.error.URLError, OSError, ValueError):
            return 599, ""

    return fetch


def crawl_plan(spark: SparkSession, year: int, *, days: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The study's crawl: (capped-service requests, periodised-service tasks)."""
    capped = None
    for service, rule in PAGE_RULES.items():
        if rule.periodised:
            continue
        part = page_ranges(spark, service, rule.cap)
        capped = part if capped is None else capped.unionByName(part)
    periodic = None
    for service, rule in PAGE_RULES.items():
        if not rule.periodised:
            continue
        keys = month_keys(spark, year) if rule.cap is None else day_keys(spark, year, days)
        part = period_requests(keys, service)
        periodic = part if periodic is None else periodic.unionByName(part)
    return capped, periodic


def crawl_series(spark: SparkSession, year: int) -> DataFrame:
    """All series of the study's crawl: each service once, or once per period of the year."""
    capped, periodic = crawl_plan(spark, year)
    return capped.select("service", "period").distinct().unionByName(periodic)


def crawl(spark: SparkSession, year: int, fetch: Fetch, *, retries: int = 2, pause_s: float = 0.0, at_once: int = 16) -> DataFrame:
    """Every response of the study's crawl for ``year``, in the ``api_pages`` layout."""
    return fetch_series(crawl_series(spark, year), fetch, retries=retries, pause_s=pause_s, at_once=at_once)
