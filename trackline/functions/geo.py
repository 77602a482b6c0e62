"""Great-circle distance as a native column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the daily speed figure.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    NULL if any input is NULL and NaN if any is NaN. Rounding can push the
    haversine term a hair above 1, which is read as 1 (antipodes); NaN is
    left alone because Spark orders NaN above every number.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    d_phi = phi2 - phi1
    d_lambda = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(d_phi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2)
    h = F.when((h > 1) & ~F.isnan(h), F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))
