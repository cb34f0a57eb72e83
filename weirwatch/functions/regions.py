"""Producer regions and ten-kilometre grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirwatch.functions.text import to_column

# Regions identified by a station code prefix, and the default region for all other stations.
PREFIXED_REGIONS = ("AN", "SO", "SW", "NW")
DEFAULT_REGION = "MD"
PRODUCER_REGIONS = (*PREFIXED_REGIONS, DEFAULT_REGION)

GRID_CELL_METRES = 10_000


def producer_region(notation: Column | str) -> Column:
    """Return a station's producer region, based on an exact match of its code prefix."""
    prefixes = [f"{region}-" for region in PREFIXED_REGIONS]
    has_region_prefix = F.substring(notation, 1, 3).isin(prefixes)
    return F.when(has_region_prefix, F.substring(notation, 1, 2)).otherwise(
        DEFAULT_REGION
    )


def floor_to_grid_cell(metres: Column | str) -> Column:
    """Truncate a coordinate to whole metres, then round down to its grid cell boundary."""
    whole_metres = to_column(metres).cast("long")
    return whole_metres - F.pmod(whole_metres, F.lit(GRID_CELL_METRES))


def grid_cell(easting: Column | str, northing: Column | str) -> Column:
    """Return the grid cell code, such as ``E480000_N240000``, or null if a coordinate is null."""
    east = floor_to_grid_cell(easting).cast("string")
    north = floor_to_grid_cell(northing).cast("string")
    return F.concat(F.lit("E"), east, F.lit("_N"), north)
