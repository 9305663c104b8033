"""Positions on the sphere as plain longitude/latitude double columns.

Everything here is a built-in column expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance in the package, in metres.
EARTH_RADIUS_M = 6371008.8
# Match-up half-width in degrees: 100 km at 1856 m per arc-minute, used for both
# latitude and longitude, with no wrap at +-180 and no latitude correction.
MATCHUP_RADIUS_M = 100000.0
METRES_PER_ARC_MINUTE = 1856.0


def degrees_window(radius_m: float = MATCHUP_RADIUS_M) -> float:
    """Half-width of the match-up box in degrees for a radius in metres."""
    return radius_m / METRES_PER_ARC_MINUTE / 60.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; NULL if any coordinate is NULL."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding overshoot above 1.  ``least`` would skip a NULL and turn a
    # missing position into half the globe, so clamp with CASE instead.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def _unit(lon_deg: float, lat_deg: float):
    lon, lat = math.radians(lon_deg), math.radians(lat_deg)
    return (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def _dot(a, b):
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


class SphericalPolygon:
    """A convex polygon on the sphere whose edges are shortest great-circle arcs.

    A point is covered when it lies on the inner side of every edge's great
    circle (or on it, within ``tolerance``).  The bounding box includes the
    poleward bulge of the arcs, so it can be pushed to the scan as a plain
    range filter before the exact test.
    """

    def __init__(self, vertices, tolerance: float = 1e-12):
        if len(vertices) < 3:
            raise ValueError("a polygon needs at least three vertices")
        self.vertices = [tuple(map(float, v)) for v in vertices]
        units = [_unit(lon, lat) for lon, lat in self.vertices]
        normals = [_cross(units[i], units[(i + 1) % len(units)]) for i in range(len(units))]
        centre = tuple(sum(u[k] for u in units) for k in range(3))
        signs = [math.copysign(1.0, _dot(n, centre)) for n in normals]
        if len(set(signs)) != 1:
            raise ValueError("vertices must describe a convex polygon")
        self.normals = []
        for n in normals:
            norm = math.sqrt(_dot(n, n))
            self.normals.append(tuple(signs[0] * x / norm for x in n))
        self.tolerance = tolerance
        self.bbox = self._bbox(units)

    def _bbox(self, units):
        lats, lons = [], []
        for i in range(len(units)):
            a, b = units[i], units[(i + 1) % len(units)]
            for k in range(201):
                t = k / 200.0
                p = tuple(a[j] * (1 - t) + b[j] * t for j in range(3))
                r = math.sqrt(_dot(p, p))
                lats.append(math.degrees(math.asin(p[2] / r)))
                lons.append(math.degrees(math.atan2(p[1], p[0])))
        margin = 0.01
        return (min(lons) - margin, max(lons) + margin, min(lats) - margin, max(lats) + margin)

    def covers(self, lon, lat) -> Column:
        """Column: TRUE when (lon, lat) is covered; FALSE for NULL or out-of-range input."""
        lon, lat = _col(lon), _col(lat)
        lo_lon, hi_lon, lo_lat, hi_lat = self.bbox
        valid = (lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
                 & lat.between(lo_lat, hi_lat) & lon.between(lo_lon, hi_lon))
        rl, rp = F.radians(lon), F.radians(lat)
        x, y, z = F.cos(rp) * F.cos(rl), F.cos(rp) * F.sin(rl), F.sin(rp)
        inside = valid
        for nx, ny, nz in self.normals:
            inside = inside & ((x * nx + y * ny + z * nz) >= -self.tolerance)
        return F.coalesce(inside, F.lit(False))

    def bbox_filter(self, lon, lat) -> Column:
        """Plain range predicate that Parquet can use to skip row groups."""
        lo_lon, hi_lon, lo_lat, hi_lat = self.bbox
        return _col(lat).between(lo_lat, hi_lat) & _col(lon).between(lo_lon, hi_lon)


# Tropical Atlantic region: corners (longitude, latitude) in edge order.
TROPICAL_ATLANTIC = SphericalPolygon([(20, -23), (20, 23), (-70, 23), (-70, -23)])


def plain_decimal(c) -> Column:
    """Decimal text of a double without exponent, reading back to the same value.

    Starts from Spark's shortest text for the double (``d.dddE±n`` for large or
    small magnitudes) and moves the decimal point by the exponent; NaN and
    infinities keep their names.
    """
    text = _col(c).cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.concat(F.regexp_extract(text, pattern, 2),
                      F.regexp_replace(F.regexp_extract(text, pattern, 3), "0+$", ""))
    exp = F.regexp_extract(text, pattern, 4).try_cast("int")
    width = F.length(digits)
    whole = F.rpad(digits, F.greatest(exp + 1, width), "0")
    big = F.concat(F.substring(whole, 1, exp + 1),
                   F.when(width > exp + 1, F.concat(F.lit("."), F.substring(digits, exp + 2, 1000)))
                   .otherwise(F.lit("")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    plain = F.regexp_replace(text, r"\.0$", "")
    return F.when(text.rlike(pattern), expanded).otherwise(plain)


def point_wkt(lon, lat) -> Column:
    """``POINT(lon lat)`` text, NULL when either coordinate is NULL."""
    return F.concat(F.lit("POINT("), plain_decimal(lon), F.lit(" "), plain_decimal(lat), F.lit(")"))


def wkt_x(wkt) -> Column:
    return F.regexp_extract(_col(wkt), r"^POINT\((\S+) (\S+)\)$", 1).try_cast("double")


def wkt_y(wkt) -> Column:
    return F.regexp_extract(_col(wkt), r"^POINT\((\S+) (\S+)\)$", 2).try_cast("double")
