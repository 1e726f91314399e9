"""Polygon tests as Spark higher-order-function expressions.

Polygons are ``ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>``: polygons, rings (outer first, then
holes), vertices, ``[lon, lat]``. A point is inside a feature when, for one of its
polygons, it is inside the outer ring and inside none of the holes, by the even-odd
rule. Everything is a built-in expression (``aggregate``, ``exists``, ``transform``), so
the test runs in the JVM next to the join that produces the candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_SCHEMA = "array<array<array<double>>>"
MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"


def parse_polygons(geom_type: Column, coordinates: Column) -> Column:
    """GeoJSON coordinates text to a list of polygons (a Polygon becomes a list of one)."""
    return (F.when(geom_type == "Polygon", F.array(F.from_json(coordinates, POLYGON_SCHEMA)))
            .when(geom_type == "MultiPolygon", F.from_json(coordinates, MULTIPOLYGON_SCHEMA)))


def ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Even-odd test of point ``(x, y)`` against one ring (closed or not)."""
    n = F.size(ring)

    def crossing(i: Column) -> Column:
        p = ring[i]
        q = ring[(i + 1) % n]
        xi, yi, xj, yj = p[0], p[1], q[0], q[1]
        straddles = (yi > y) != (yj > y)
        # The edge is not horizontal whenever it straddles the point's latitude.
        left_of = F.when(straddles, x < (xj - xi) * (y - yi) / (yj - yi) + xi).otherwise(False)
        return F.when(left_of, 1).otherwise(0)

    count = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda acc, i: acc + crossing(i))
    return F.when(n >= 3, (count % 2) == 1).otherwise(False)


def polygon_contains(polygon: Column, x: Column, y: Column) -> Column:
    """Inside the outer ring and inside none of the holes."""
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
    return ring_contains(polygon[0], x, y) & ~F.exists(holes, lambda h: ring_contains(h, x, y))


def polygons_contain(polygons: Column, x: Column, y: Column) -> Column:
    """Inside any of the feature's polygons."""
    return F.coalesce(F.exists(polygons, lambda p: polygon_contains(p, x, y)), F.lit(False))


def bounding_box(polygons: Column) -> list[Column]:
    """``min_lon, min_lat, max_lon, max_lat`` over all outer-ring vertices."""
    outer = F.flatten(F.transform(polygons, lambda p: p[0]))
    lons = F.transform(outer, lambda v: v[0])
    lats = F.transform(outer, lambda v: v[1])
    return [F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
            F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat")]
