"""Geometry on a sphere: great-circle distance, region boxes and grid cells."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every great-circle distance.
EARTH_RADIUS_M = 6_371_008.8


@dataclass(frozen=True)
class Box:
    """An inclusive latitude/longitude box in degrees."""

    min_lat: float
    max_lat: float
    min_lng: float
    max_lng: float

    def contains(self, lat: Column, lng: Column) -> Column:
        """True for non-null coordinates inside the box, edges included."""
        return (
            lat.isNotNull()
            & lng.isNotNull()
            & lat.between(F.lit(self.min_lat), F.lit(self.max_lat))
            & lng.between(F.lit(self.min_lng), F.lit(self.max_lng))
        )


# The region covered by the latitude-band place lookup.
REGION_BOX = Box(50.5, 53.8, 3.0, 7.5)


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
