"""A brute-force pandas/numpy model of the study, for checking the Spark jobs.

Everything here is computed directly and slowly on one machine: every stop
against every zone and station, ranks by counting, sums with Python
decimals.  It is only ever run on the small test tables.
"""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from accessgap.functions.geo import KOREA_CENTRAL_GRID

HOURS = [f"HR_{h}_GET_{s}_NOPE" for h in range(24) for s in ("ON", "OFF")]


def read(data_dir: str, name: str) -> pd.DataFrame:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return pd.DataFrame({c: table.column(c).to_pylist() for c in table.column_names})


def finite(v) -> bool:
    return v is not None and not (isinstance(v, float) and (math.isnan(v) or math.isinf(v)))


def parse_text(v):
    if v is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", v)
    try:
        x = float(t)
    except ValueError:
        return None
    return x if finite(x) else None


def distance(lon1, lat1, lon2, lat2):
    return np.sqrt(((lat1 - lat2) * 111.0) ** 2 + ((lon1 - lon2) * 88.0) ** 2)


def reproject(x: float, y: float) -> tuple[float, float]:
    g = KOREA_CENTRAL_GRID
    radius, arc, beta, delta = g._coefficients()
    xi = (y - g.false_northing_m + arc) / radius
    eta = (x - g.false_easting_m) / radius
    xp = xi - sum(b * math.sin(2 * j * xi) * math.cosh(2 * j * eta) for j, b in enumerate(beta, 1))
    ep = eta - sum(b * math.cos(2 * j * xi) * math.sinh(2 * j * eta) for j, b in enumerate(beta, 1))
    chi = math.asin(math.sin(xp) / math.cosh(ep))
    phi = chi + sum(d * math.sin(2 * j * chi) for j, d in enumerate(delta, 1))
    lon = g.origin_lon_deg + math.degrees(math.atan2(math.sinh(ep), math.cos(xp)))
    return lon, math.degrees(phi)


def _key(v):
    return (v is not None, v if v is not None else "")


def one_stop_per_node(stops: pd.DataFrame) -> pd.DataFrame:
    rows = {}
    for r in stops.itertuples(index=False):
        if r.NODE_ID is None:
            continue
        k = (_key(r.STOPS_NO), _key(r.STOPS_NM), _key(r.XCRD), _key(r.YCRD), _key(r.STOPS_TYPE))
        if r.NODE_ID not in rows or k < rows[r.NODE_ID][0]:
            rows[r.NODE_ID] = (k, r)
    return pd.DataFrame(
        [
            {"stop_id": n, "stop_no": r.STOPS_NO, "stop_name": r.STOPS_NM, "lon": r.XCRD, "lat": r.YCRD}
            for n, (_, r) in rows.items()
        ]
    )


def demand(ridership: pd.DataFrame) -> dict:
    totals: dict = {}
    for rec in ridership[["STOPS_ID", *HOURS]].itertuples(index=False):
        vals = rec[1:]
        t = None if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals) else int(sum(vals))
        if rec[0] not in totals:
            totals[rec[0]] = None
        if t is not None:
            totals[rec[0]] = (totals[rec[0]] or 0) + t
    return totals


def population(pop: pd.DataFrame) -> dict:
    totals: dict = {}
    for code, v in zip(pop["ADSTRD_CODE_SE"], pop["TOT_LVPOP_CO"]):
        if code not in totals:
            totals[code] = None
        if v is not None:
            totals[code] = (totals[code] or Decimal(0)) + Decimal(v)
    return totals


class Study:
    """The whole study computed by brute force over one folder of tables."""

    def __init__(self, data_dir: str):
        stops = read(data_dir, "bus_stops")
        ridership = read(data_dir, "bus_ridership")
        zones = read(data_dir, "admin_zones")
        pop = read(data_dir, "living_population")
        stations = read(data_dir, "rail_stations")

        dem = demand(ridership)
        self.stops = one_stop_per_node(stops)
        self.stop_demand = self.stops[self.stops["stop_id"].isin(list(dem))].copy()
        self.stop_demand["total_passengers"] = [dem[s] for s in self.stop_demand["stop_id"]]

        ptot = population(pop)
        zl = []
        self.all_zones = []
        for r in zones.itertuples(index=False):
            x, y = parse_text(r.XCNTS_VALUE), parse_text(r.YDNTS_VALUE)
            if x is None or y is None:
                continue
            lon, lat = reproject(x, y)
            self.all_zones.append((r.ADSTRD_CD, lon, lat))
            if r.ADSTRD_CD in ptot:
                zl.append((r.ADSTRD_CD, r.ADSTRD_NM, ptot[r.ADSTRD_CD], lon, lat))
        self.zones = zl
        self.stations = [
            (r.BLDN_ID, r.LOT, r.LAT)
            for r in stations.itertuples(index=False)
            if finite(r.LOT) and finite(r.LAT)
        ]
        self.access = self._access()

    @staticmethod
    def _nearest(lon, lat, targets):
        best = None
        for t in targets:
            d = float(distance(lon, lat, t[-2], t[-1]))
            if best is None or (d, t[0]) < (best[0], best[1][0]):
                best = (d, t)
        return best

    def _access(self) -> pd.DataFrame:
        out = []
        if not self.zones or not self.stations:
            return pd.DataFrame(columns=["stop_id"])
        for r in self.stop_demand.itertuples(index=False):
            if not (finite(r.lon) and finite(r.lat)):
                continue
            zd, z = self._nearest(r.lon, r.lat, self.zones)
            sd = min(float(distance(r.lon, r.lat, s[1], s[2])) for s in self.stations)
            out.append(
                {
                    "stop_id": r.stop_id,
                    "stop_name": r.stop_name,
                    "zone_code": z[0],
                    "zone_name": z[1],
                    "lon": r.lon,
                    "lat": r.lat,
                    "total_population": None if z[2] is None else int(z[2]),
                    "zone_distance_km": zd,
                    "distance_km": float(Decimal(repr(sd)).quantize(Decimal("0.01"), ROUND_HALF_UP)),
                    "total_passengers": r.total_passengers,
                }
            )
        return pd.DataFrame(out)

    def scored(self, min_km: float = 1.0) -> pd.DataFrame:
        acc = self.access
        el = acc[acc["distance_km"].map(lambda d: round(d, 2) >= min_km)].copy()
        n = len(el)
        for col, name in (("total_population", "p_norm"), ("total_passengers", "b_norm"), ("distance_km", "d_norm")):
            vals = [None if pd.isna(v) else v for v in el[col]]
            norms = []
            for v in vals:
                if v is None:
                    smaller = 0
                else:
                    smaller = sum(1 for w in vals if w is None or w < v)
                norms.append(0.0 if n <= 1 else smaller / (n - 1))
            el[name] = norms
        el["robust_score"] = [
            0.3 * p + 0.4 * b + 0.3 * d for p, b, d in zip(el["p_norm"], el["b_norm"], el["d_norm"])
        ]
        el = el.sort_values(["robust_score", "stop_id"], ascending=[False, True]).reset_index(drop=True)
        el["rank"] = range(1, len(el) + 1)
        el["n_eligible"] = n
        return el

    def report(self, k: int = 100) -> pd.DataFrame:
        return self.scored().head(k)
