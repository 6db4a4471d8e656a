"""Coordinate column functions: validity, planar distance and reprojection.

Everything here returns a native Spark ``Column`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Planar distance factors of the study: kilometres per degree of latitude and
# of longitude at Seoul's latitude.
KM_PER_DEG_LAT = 111.0
KM_PER_DEG_LON = 88.0

_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True when the value is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def valid_point(lon: str | Column, lat: str | Column) -> Column:
    """True when both coordinates of a point are usable numbers."""
    return is_finite(lon) & is_finite(lat)


def planar_km(
    lon1: str | Column,
    lat1: str | Column,
    lon2: str | Column,
    lat2: str | Column,
    km_per_deg_lat: float = KM_PER_DEG_LAT,
    km_per_deg_lon: float = KM_PER_DEG_LON,
) -> Column:
    """Planar distance in km: sqrt(((lat1-lat2)*111)^2 + ((lon1-lon2)*88)^2)."""
    dlat = (_col(lat1) - _col(lat2)) * F.lit(km_per_deg_lat)
    dlon = (_col(lon1) - _col(lon2)) * F.lit(km_per_deg_lon)
    return F.sqrt(F.pow(dlat, 2) + F.pow(dlon, 2))


def grid_cell(degrees: str | Column, km_per_deg: float, side_km: float) -> Column:
    """Number of the cell, ``side_km`` wide, that a coordinate lies in; far outliers share the last ones."""
    cell = _col(degrees) * F.lit(km_per_deg / side_km)
    return F.floor(F.greatest(F.lit(-1e12), F.least(F.lit(1e12), cell))).cast("long")


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator grid on an ellipsoid, inverted with Krueger's series.

    The series coefficients come from the ellipsoid's third flattening
    (Karney, "Transverse Mercator with an accuracy of a few nanometers",
    J. Geodesy 85, 2011), to fourth order, which is accurate to well below a
    millimetre over a city-sized grid.
    """

    semi_major_m: float
    inverse_flattening: float
    origin_lat_deg: float
    origin_lon_deg: float
    scale: float
    false_easting_m: float
    false_northing_m: float

    def _coefficients(self):
        f = 1.0 / self.inverse_flattening
        n = f / (2.0 - f)
        n2, n3, n4 = n * n, n ** 3, n ** 4
        rectifying_radius = self.semi_major_m / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0)
        alpha = (
            n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180,
            13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440,
            61 * n3 / 240 - 103 * n4 / 140,
            49561 * n4 / 161280,
        )
        beta = (
            n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360,
            n2 / 48 + n3 / 15 - 437 * n4 / 1440,
            17 * n3 / 480 - 37 * n4 / 840,
            4397 * n4 / 161280,
        )
        delta = (
            2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45,
            7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45,
            56 * n3 / 15 - 136 * n4 / 35,
            4279 * n4 / 630,
        )
        # Meridian arc from the equator to the origin latitude, through the
        # conformal latitude and the forward series on the central meridian.
        e = math.sqrt(f * (2.0 - f))
        phi0 = math.radians(self.origin_lat_deg)
        s = math.sin(phi0)
        chi0 = math.atan(math.sinh(math.atanh(s) - e * math.atanh(e * s)))
        xi0 = chi0 + sum(a * math.sin(2 * (j + 1) * chi0) for j, a in enumerate(alpha))
        origin_arc = rectifying_radius * xi0
        return rectifying_radius, origin_arc, beta, delta

    def add_lonlat(
        self, df: DataFrame, x: str, y: str, lon: str = "lon", lat: str = "lat"
    ) -> DataFrame:
        """Append ``lon``/``lat`` in degrees for grid easting ``x``/northing ``y`` in metres.

        Built as a chain of narrow projections, each series term computed
        once, so the generated code stays small.
        """
        radius, origin_arc, beta, delta = self._coefficients()
        k_a = self.scale * radius
        xi = (_col(y) - F.lit(self.false_northing_m) + F.lit(self.scale * origin_arc)) / F.lit(k_a)
        eta = (_col(x) - F.lit(self.false_easting_m)) / F.lit(k_a)
        out = df.withColumns({"_tm_xi": xi, "_tm_eta": eta})
        xi, eta = F.col("_tm_xi"), F.col("_tm_eta")
        terms = {}
        for j in range(1, len(beta) + 1):
            terms[f"_tm_s{j}"] = F.sin(xi * (2 * j))
            terms[f"_tm_c{j}"] = F.cos(xi * (2 * j))
            terms[f"_tm_sh{j}"] = F.sinh(eta * (2 * j))
            terms[f"_tm_ch{j}"] = F.cosh(eta * (2 * j))
        out = out.withColumns(terms)
        xi_p, eta_p = xi, eta
        for j, b in enumerate(beta, start=1):
            xi_p = xi_p - F.lit(b) * F.col(f"_tm_s{j}") * F.col(f"_tm_ch{j}")
            eta_p = eta_p - F.lit(b) * F.col(f"_tm_c{j}") * F.col(f"_tm_sh{j}")
        out = out.withColumns({"_tm_xip": xi_p, "_tm_etap": eta_p})
        xi_p, eta_p = F.col("_tm_xip"), F.col("_tm_etap")
        out = out.withColumns(
            {
                "_tm_chi": F.asin(F.sin(xi_p) / F.cosh(eta_p)),
                lon: F.lit(self.origin_lon_deg) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p))),
            }
        )
        chi = F.col("_tm_chi")
        phi = chi
        for j, d in enumerate(delta, start=1):
            phi = phi + F.lit(d) * F.sin(chi * (2 * j))
        out = out.withColumn(lat, F.degrees(phi))
        return out.drop(*[c for c in out.columns if c.startswith("_tm_")])


# The metre grid of the zone table (EPSG:5181): GRS80 ellipsoid, origin
# 38N 127E, scale 1, false easting 200,000 m, false northing 500,000 m.
KOREA_CENTRAL_GRID = TransverseMercator(
    semi_major_m=6378137.0,
    inverse_flattening=298.257222101,
    origin_lat_deg=38.0,
    origin_lon_deg=127.0,
    scale=1.0,
    false_easting_m=200000.0,
    false_northing_m=500000.0,
)


def add_grid_lonlat(
    df: DataFrame,
    x: str = "x",
    y: str = "y",
    lon: str = "lon",
    lat: str = "lat",
    grid: TransverseMercator = KOREA_CENTRAL_GRID,
) -> DataFrame:
    """Append longitude and latitude in degrees reprojected from metre-grid points."""
    return grid.add_lonlat(df, x, y, lon, lat)
