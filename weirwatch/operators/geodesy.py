"""National grid coordinates to latitude and longitude, as generated JVM arithmetic.

Each formula is a stage of named columns, so shared terms are computed once per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Semi-major and semi-minor axes in metres.
AIRY_1830 = (6377563.396, 6356256.909)
WGS84 = (6378137.0, 6356752.314245)
EARTH_RADIUS_KM = 6371.0088

# The British National Grid: scale on the central meridian, true origin in degrees and in metres.
GRID_SCALE = 0.9996012717
ORIGIN_LATITUDE, ORIGIN_LONGITUDE = 49.0, -2.0
ORIGIN_EASTING = 400_000
ORIGIN_NORTHING = -100_000

# Helmert parameters from the grid's datum to WGS84: metres, a factor and arc seconds.
DATUM_SHIFT = (446.448, -125.157, 542.060)
DATUM_SCALE = 1 - 20.4894e-6
DATUM_ROTATION = (0.1502, 0.2470, 0.8421)


def _eccentricity_squared(ellipsoid: tuple[float, float]) -> float:
    major, minor = ellipsoid
    return 1 - (minor / major) ** 2


def _apply_stages(rows: DataFrame, stages: Iterable[Mapping[str, str]]) -> DataFrame:
    """Apply stages of SQL formulas in turn. Columns named with a leading underscore are dropped."""
    working = set()
    for stage in stages:
        rows = rows.withColumns(
            {name: F.expr(formula) for name, formula in stage.items()}
        )
        working.update(name for name in stage if name.startswith("_"))
    return rows.drop(*working)


def _footpoint_stages() -> list[dict[str, str]]:
    """Solve for ``_foot``, the latitude at which the central meridian reaches ``_north``.

    The meridian arc is proportional to the latitude plus three small sine terms. Lagrange's
    reversion of that series gives the latitude directly, to 1e-13 radians and without iterating.
    """
    major, minor = AIRY_1830
    n = (major - minor) / (major + minor)
    linear = 1 + n + 5 / 4 * (n**2 + n**3)
    a = -(3 * (n + n**2) + 21 / 8 * n**3) / (2 * linear)
    b = 15 / 8 * (n**2 + n**3) / (2 * linear)
    c = -35 / 24 * n**3 / (2 * linear)
    reverted = {
        2: -a - a * b + a**3 / 2,
        4: -b + a**2 - 2 * a * c + 4 * a**2 * b - 4 / 3 * a**4,
        6: -c + 3 * a * b - 3 / 2 * a**3,
        8: 2 * b**2 + 4 * a * c - 8 * a**2 * b + 8 / 3 * a**4,
    }
    origin = math.radians(ORIGIN_LATITUDE)
    origin_arc = origin + sum(
        size * math.sin(k * origin) for k, size in ((2, a), (4, b), (6, c))
    )
    arc = f"{origin_arc}D + (_north - ({ORIGIN_NORTHING})) / {minor * GRID_SCALE * linear}D"
    terms = " + ".join(f"{size}D * sin({k} * _arc)" for k, size in reverted.items())
    return [{"_arc": arc}, {"_foot": f"_arc + {terms}"}]


def with_lat_lon(rows: DataFrame, easting: Column, northing: Column) -> DataFrame:
    """Add ``latitude`` and ``longitude`` in degrees on the grid's own ellipsoid, Airy 1830.

    This is the inverse transverse Mercator series up to the seventh power, in Horner form. There
    is no datum shift: for web maps, follow it with :func:`shift_to_wgs84`.
    """
    e2 = _eccentricity_squared(AIRY_1830)
    radius = AIRY_1830[0] * GRID_SCALE
    series = [
        {"_tan": "tan(_foot)", "_bend": f"1 - {e2}D * pow(sin(_foot), 2)"},
        {
            "_t": "_tan * _tan",
            "_radii": f"_bend / {1 - e2}D",
            "_angle": f"(_east - {ORIGIN_EASTING}) * sqrt(_bend) / {radius}D",
        },
        {"_q": "_angle * _angle"},
        {
            "latitude": """degrees(_foot - _tan * _radii * _q * (0.5D - _q * (
                (5 + 3 * _t + (_radii - 1) * (1 - 9 * _t)) / 24
                - _q * (61 + _t * (90 + 45 * _t)) / 720)))""",
            "longitude": f"""{ORIGIN_LONGITUDE}D + degrees(_angle / cos(_foot) * (1 - _q * (
                (_radii + 2 * _t) / 6 - _q * ((5 + _t * (28 + 24 * _t)) / 120
                - _q * (61 + _t * (662 + _t * (1320 + 720 * _t))) / 5040))))""",
        },
    ]
    grid = rows.withColumns({"_east": easting, "_north": northing})
    return _apply_stages(grid, _footpoint_stages() + series).drop("_east", "_north")


def shift_to_wgs84(rows: DataFrame) -> DataFrame:
    """Move ``latitude`` and ``longitude`` from Airy 1830, at height 0, to the satellite datum.

    The way back from earth-centred coordinates is Bowring's closed formula, which is exact to far
    below a millimetre this close to the surface.
    """
    airy_e2 = _eccentricity_squared(AIRY_1830)
    e2 = _eccentricity_squared(WGS84)
    (major, minor), (tx, ty, tz), k = WGS84, DATUM_SHIFT, DATUM_SCALE
    rx, ry, rz = (math.radians(seconds / 3600) for seconds in DATUM_ROTATION)
    stages = [
        {"_lat": "radians(latitude)", "_lon": "radians(longitude)"},
        {"_normal": f"{AIRY_1830[0]}D / sqrt(1 - {airy_e2}D * pow(sin(_lat), 2))"},
        {
            "_x": "_normal * cos(_lat) * cos(_lon)",
            "_y": "_normal * cos(_lat) * sin(_lon)",
            "_z": f"_normal * {1 - airy_e2}D * sin(_lat)",
        },
        {
            "_x": f"{tx}D + {k}D * _x - {rz}D * _y + {ry}D * _z",
            "_y": f"{ty}D + {rz}D * _x + {k}D * _y - {rx}D * _z",
            "_z": f"{tz}D - {ry}D * _x + {rx}D * _y + {k}D * _z",
        },
        {"_axial": "sqrt(_x * _x + _y * _y)"},
        {"_reduced": f"atan2(_z * {major}D, _axial * {minor}D)"},
        {
            "latitude": f"""degrees(atan2(_z + {e2 / (1 - e2) * minor}D * pow(sin(_reduced), 3),
                _axial - {e2 * major}D * pow(cos(_reduced), 3)))""",
            "longitude": "degrees(atan2(_y, _x))",
        },
    ]
    return _apply_stages(rows, stages)


def distance_km(first: tuple[str, str], second: tuple[str, str]) -> Column:
    """The great-circle distance between two pairs of latitude and longitude columns."""
    (lat1, lon1), (lat2, lon2) = (map(F.radians, point) for point in (first, second))
    north, east = (F.pow(F.sin(angle / 2), 2) for angle in (lat2 - lat1, lon2 - lon1))
    haversine = north + F.cos(lat1) * F.cos(lat2) * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))
