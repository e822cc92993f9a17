"""Great-circle distances and a spatial grid index for point-in-circle joins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asin,
    cos,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    transform,
    when,
)

EARTH_RADIUS_KM = 6371.0

_CELL_DEGREES = 2
_GRID_COLUMNS = 360 // _CELL_DEGREES
_MARGIN_DEGREES = 1e-4


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_km(
    lat: Column, lon: Column, centre_lat: Column, centre_lon: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    sin_half_dlat = sin(radians(lat - centre_lat) / 2)
    sin_half_dlon = sin(radians(lon - centre_lon) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(lat)) * cos(radians(centre_lat)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(F.abs(haversine), lit(1.0))))


def grid_cell(lat: Column, lon: Column) -> Column:
    """Return the id of the grid cell containing a point."""
    return _cell_id(_grid_index(lat), _grid_index(lon))


def covering_cells(lat: Column, lon: Column, radius_km: Column) -> Column:
    """Return all grid cells a circle may intersect, including across the antimeridian or a pole."""
    # Normalize an out-of-range centre to the equivalent point on the sphere.
    is_past_pole = cos(radians(lat)) < 0
    lon = pmod(when(is_past_pole, lon + 180).otherwise(lon), lit(360.0))
    lat = F.degrees(asin(sin(radians(lat))))

    lat_delta = least(
        F.degrees(radius_km / EARTH_RADIUS_KM) + _MARGIN_DEGREES, lit(180.0)
    )
    lon_delta = when(
        F.abs(lat) + lat_delta < 90,
        F.degrees(asin(sin(radians(lat_delta)) / cos(radians(lat)))),
    ).otherwise(180.0)
    min_lat = greatest(lat - lat_delta, lit(-90.0))
    max_lat = least(lat + lat_delta, lit(90.0))
    rows = sequence(_grid_index(min_lat), _grid_index(max_lat))
    columns = sequence(_grid_index(lon - lon_delta), _grid_index(lon + lon_delta))
    cells = transform(
        rows, lambda row: transform(columns, lambda column: _cell_id(row, column))
    )
    return array_distinct(flatten(cells))


def _grid_index(degrees: Column) -> Column:
    return floor(degrees / _CELL_DEGREES)


def _cell_id(row: Column, column: Column) -> Column:
    return row * _GRID_COLUMNS + pmod(column, lit(_GRID_COLUMNS))
