"""Nearest-neighbour search for donor sites, using an adaptive grid to avoid all-pairs comparisons.

Sites are converted to 3D Cartesian points and bucketed into cubic cells. Each site is compared with
at most `MAX_DONORS_PER_CELL` donors per neighbouring cell. A cell that reaches this limit, and is no
farther away than the best donor so far, is subdivided and searched again. Chord distance is a lower
bound on great-circle distance, so no nearer donor is missed, and the work per site stays the same
regardless of fleet density.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.operators.joins import lookup_join
from solarcast.operators.revisions import newest
from solarcast.scratch import stage

EARTH_RADIUS_KM = 6371.0
MAX_DONORS_PER_CELL = 32
SPLITS_PER_AXIS = 4

# Distances are compared to this many decimals. Ties are broken by the lowest donor id.
TIE_DECIMALS = 6

AXES = ("x", "y", "z")
CELL_COLUMNS = tuple(f"cube_{axis}" for axis in AXES)


def find_nearest_donors(
    sites: DataFrame, donors: DataFrame, radius_km: float
) -> DataFrame:
    """Return `site_id`, `donor_site_id` and `distance_km` for each site with a donor within the radius.

    Both inputs must have `site_id`, `latitude` and `longitude`.
    """
    donor_locations = stage(_deduplicate_donor_locations(donors))
    cell_size = float(radius_km)
    candidate_cells = (
        _to_cartesian(sites)
        .withColumns(_cell_coordinates("", cell_size))
        .withColumn("reach", F.lit(cell_size))
    )
    candidate_cells = _expand_candidate_cells(
        candidate_cells, 1, range(-1, 2), cell_size
    )
    matches_by_level = []
    while True:
        matches = stage(_search_cells(candidate_cells, donor_locations, cell_size))
        matches_by_level.append(matches.select("site_id", "best"))
        dense_cells = matches.where(F.col("crowded") & _is_cell_in_range(cell_size))
        if dense_cells.isEmpty():
            break
        cell_size /= SPLITS_PER_AXIS
        candidate_cells = _expand_candidate_cells(
            dense_cells, SPLITS_PER_AXIS, range(SPLITS_PER_AXIS), cell_size
        )
    return (
        reduce(DataFrame.union, matches_by_level)
        .where(F.col("best.distance_km") <= radius_km)
        .groupBy("site_id")
        .agg(F.min("best").alias("best"))
        .select("site_id", "best.donor_site_id", "best.distance_km")
    )


def _to_cartesian(sites: DataFrame) -> DataFrame:
    """Convert to Earth-centred coordinates in km, rounded so that each pole maps to a single point."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    coordinates = (
        F.round(EARTH_RADIUS_KM * component, 11).alias(axis)
        for axis, component in zip(AXES, unit_vector)
    )
    return sites.select("site_id", *coordinates)


def _deduplicate_donor_locations(donors: DataFrame) -> DataFrame:
    """Keep the lowest donor id per location, since co-located donors always tie and subdivision cannot separate them."""
    location_cols = [F.col(axis).alias(f"donor_{axis}") for axis in AXES]
    return (
        _to_cartesian(donors)
        .groupBy(*location_cols)
        .agg(F.min("site_id").alias("donor_site_id"))
    )


def _cell_coordinates(prefix: str, cell_size: float) -> dict[str, Column]:
    return {f"cube_{axis}": F.floor(F.col(prefix + axis) / cell_size) for axis in AXES}


def _is_cell_in_range(cell_size: float) -> Column:
    """Return whether the row's cell is within the site's search radius (`reach`), with a tolerance for ties."""
    axis_distances = (
        f"greatest(cube_{axis} * {cell_size}D - {axis}, {axis} - (cube_{axis} + 1) * {cell_size}D, 0D)"
        for axis in AXES
    )
    distance = F.sqrt(
        F.expr(
            " + ".join(f"pow({axis_distance}, 2)" for axis_distance in axis_distances)
        )
    )
    return distance <= F.col("reach") + 2 * 10.0**-TIE_DECIMALS


def _expand_candidate_cells(
    candidate_cells: DataFrame, splits: int, offsets: range, cell_size: float
) -> DataFrame:
    """Replace each cell with the cells at `cell * splits + offset`, pruning those out of range."""
    offsets_sql = ", ".join(
        f"array({x}, {y}, {z})" for x, y, z in product(offsets, repeat=3)
    )
    cell_cols = {
        name: F.col(name) * splits + F.col("move")[i]
        for i, name in enumerate(CELL_COLUMNS)
    }
    expanded = candidate_cells.withColumn(
        "move", F.expr(f"explode(array({offsets_sql}))")
    ).withColumns(cell_cols)
    return expanded.where(_is_cell_in_range(cell_size)).select(
        "site_id", *AXES, *CELL_COLUMNS, "reach"
    )


def _search_cells(
    candidate_cells: DataFrame, donor_locations: DataFrame, cell_size: float
) -> DataFrame:
    """Find the nearest candidate donor (`best`) per site and cell.

    Cells that reach the donor limit are flagged as `crowded`, and each site's search radius (`reach`)
    is narrowed to its best distance so far.
    """
    candidate_donors = newest(
        donor_locations.withColumns(_cell_coordinates("donor_", cell_size)),
        CELL_COLUMNS,
        ["donor_site_id"],
        MAX_DONORS_PER_CELL,
    )
    chord = F.sqrt(
        F.expr(" + ".join(f"pow({axis} - donor_{axis}, 2)" for axis in AXES))
    )
    arc = (
        2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
    sort_key = F.struct(
        F.round("distance_km", TIE_DECIMALS).alias("tie"),
        "donor_site_id",
        "distance_km",
    )
    min_distance = F.min("best.distance_km").over(Window.partitionBy("site_id"))
    return (
        lookup_join(candidate_cells, candidate_donors, CELL_COLUMNS)
        .withColumn("distance_km", arc)
        .groupBy(*candidate_cells.columns)
        .agg(
            F.min(sort_key).alias("best"),
            (F.count("*") == MAX_DONORS_PER_CELL).alias("crowded"),
        )
        .withColumn("reach", F.least("reach", min_distance))
    )
