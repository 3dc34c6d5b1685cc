"""SQL functions for GEOGRAPHY columns containing WKT points: ``POINT(longitude latitude)``."""

from __future__ import annotations

from pyspark.sql import SparkSession

EARTH_RADIUS_METERS = 6_371_008.8

_WKT_POINT_PATTERN = r"(?i)\A\s*POINT\s*\(\s*(\S+)\s+([^\s)]+)\s*\)\s*\z"

# Spark inlines SQL functions into the query plan, so they add no call overhead.
_SQL_FUNCTIONS = (
    f"""st_x(point STRING) RETURNS DOUBLE
        RETURN try_cast(regexp_extract(point, r'{_WKT_POINT_PATTERN}', 1) AS DOUBLE)""",
    f"""st_y(point STRING) RETURNS DOUBLE
        RETURN try_cast(regexp_extract(point, r'{_WKT_POINT_PATTERN}', 2) AS DOUBLE)""",
    """st_geogpoint(longitude DOUBLE, latitude DOUBLE) RETURNS STRING
        RETURN concat('POINT(', longitude, ' ', latitude, ')')""",
    f"""great_circle_meters(lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE) RETURNS DOUBLE
        RETURN 2 * {EARTH_RADIUS_METERS} * asin(sqrt(
            pow(sin(radians(lat2 - lat1) / 2) * cos(radians(lon2 - lon1) / 2), 2)
          + pow(cos(radians(lat2 + lat1) / 2) * sin(radians(lon2 - lon1) / 2), 2)))""",
    """st_distance(a STRING, b STRING) RETURNS DOUBLE
        RETURN great_circle_meters(st_x(a), st_y(a), st_x(b), st_y(b))""",
)


def register_geography(spark: SparkSession) -> None:
    """Register ``st_x``, ``st_y``, ``st_geogpoint`` and ``st_distance`` (meters) in the session.

    To compare one point with many, parse it once and call ``great_circle_meters`` on coordinates.
    """
    for definition in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
