"""Exact neighbour counts and nearest neighbours within a great-circle radius.

Points with the same coordinates are grouped into one site. Sites are assigned to cubic grid cells as wide as the
radius. Based on their bounding boxes, each pair of adjacent cells is then

* pruned, if the cells are entirely out of range of each other;
* counted in bulk, if they are entirely within range and cannot yield a nearest neighbour;
* compared site by site, if that takes few comparisons;
* or else split into smaller cells, which are classified in the same way.

The cost of a dense city therefore scales with its boundary cases rather than quadratically with its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    shiftright,
    struct,
    transform,
    when,
)

from playmart.concurrency import get_target_parallelism
from playmart.functions import geo
from playmart.operators.joins import lookup, union_all
from playmart.operators.ranking import top_rows
from playmart.workspace import materialize

_SITE_KEY = ["latitude", "longitude"]
# Each level divides the cell width by four, so a 50 km cell shrinks to 3 mm at the finest level.
_MAX_GRID_LEVEL = 12
# Pairs within this tolerance of the radius fall back to the exact distance.
_MARGIN_KM = 1e-6


def neighbours_within(
    points: DataFrame, radius_km: float, max_comparisons: int = 16_384
) -> DataFrame:
    """Return (id, neighbours, nearest_id, nearest_km) for points of (id, latitude, longitude) with unique ids.

    Ties are broken by smallest id; the last two columns are null for points without neighbours. Two cells are compared
    site by site if that takes at most ``max_comparisons``.
    """
    points = points.toDF("id", *_SITE_KEY).withColumn(
        "longitude",
        expr(
            "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END"
        ),
    )
    sites = materialize(_aggregate_sites(points), "sites")
    partials = union_all(_search_neighbours(sites, radius_km, max_comparisons))
    per_site = partials.groupBy(*_SITE_KEY).agg(
        F.sum("within").alias("within"), F.min("nearest").alias("nearest")
    )
    return lookup(points, sites.join(per_site, _SITE_KEY), _SITE_KEY).selectExpr(
        "id",
        "within - 1 AS neighbours",
        "CASE WHEN points = 1 THEN nearest.id WHEN id = first_id THEN second_id ELSE first_id END AS nearest_id",
        "IF(points = 1, nearest.km, 0D) AS nearest_km",
    )


def nearest_within(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    max_comparisons: int = 16_384,
) -> DataFrame:
    """Find the nearest target of the same kind within the radius for each distinct point that has one.

    Points are (kind, latitude, longitude), and targets have ``target`` as a fourth column. The result is
    (kind, latitude, longitude, km, target), with ties broken by smallest target. Cell pairs are refined as described
    in the module docstring, and pruned once another cell is guaranteed to contain a nearer target.
    """
    site_key = ["kind", *_SITE_KEY]
    chord_km = geo.chord_km(radius_km)
    target_sites = (
        targets.toDF(*site_key, "target")
        .groupBy(*site_key)
        .agg(F.min("target").alias("target"))
    )
    deduplicated = (
        side.withColumn("points", lit(1))
        for side in (points.toDF(*site_key).distinct(), target_sites)
    )
    sides = [
        materialize(side.withColumns(geo.cartesian_km(*_SITE_KEY)), "sites")
        for side in deduplicated
    ]
    candidates, pending = [], None
    for level in range(_MAX_GRID_LEVEL + 1):
        levels = {"cell": level, "parent": level - 1}
        cell_cols = {
            name: _grid_cell(chord_km, lvl).withField("kind", col("kind"))
            for name, lvl in levels.items()
        }
        point_grid, target_grid = (side.withColumns(cell_cols) for side in sides)
        boxes = _bounding_boxes(point_grid), _bounding_boxes(target_grid)
        pairs = _with_distance_bounds(
            _adjacent_pairs(*boxes)
            if pending is None
            else _child_pairs(pending, *boxes)
        )
        upper_bound = least(
            F.min("farthest").over(Window.partitionBy("cell")), lit(chord_km)
        )
        is_small = expr(f"double(a.sites) * b.sites <= {max_comparisons}") | lit(
            level == _MAX_GRID_LEVEL
        )
        is_candidate = col("closest") <= upper_bound + _MARGIN_KM
        classified = pairs.select(
            "cell", "other", is_small.alias("few"), is_candidate.alias("open")
        )
        classified = materialize(classified.filter("open"), "cell_pairs")
        right = target_grid.select("cell", *_SITE_KEY, "target").toDF(
            "other", "other_latitude", "other_longitude", "target"
        )
        left = lookup(point_grid, classified.filter("few"), ["cell"]).repartition(
            get_target_parallelism(points.sparkSession)
        )
        candidates.append(lookup(left, right, ["other"]))
        pending = classified.filter("NOT few")
        if pending.isEmpty():
            break
    km = geo.great_circle_km(
        *map(col, (*_SITE_KEY, "other_latitude", "other_longitude"))
    ).alias("km")
    in_range = union_all(candidates).filter(km <= radius_km)
    return (
        in_range.groupBy(*site_key)
        .agg(F.min(struct(km, "target")).alias("nearest"))
        .select(*site_key, "nearest.*")
    )


def _aggregate_sites(points: DataFrame) -> DataFrame:
    """Return one row per distinct position, with its point count and two smallest ids."""
    first_two = top_rows(points, _SITE_KEY, ["id"], 2)
    ids = first_two.groupBy(*_SITE_KEY).agg(
        F.min("id").alias("first_id"), F.max("id").alias("second_id")
    )
    point_counts = points.groupBy(*_SITE_KEY).agg(count("*").alias("points"))
    return point_counts.join(ids, _SITE_KEY).withColumns(geo.cartesian_km(*_SITE_KEY))


def _search_neighbours(
    sites: DataFrame, radius_km: float, max_comparisons: int
) -> list[DataFrame]:
    """Return partial (site, within, nearest) results that together cover every site in range of each site once."""
    chord_km = geo.chord_km(radius_km)
    partials = []
    pending = None
    for level in range(_MAX_GRID_LEVEL + 1):
        site_grid = sites.withColumns(
            {
                "cell": _grid_cell(chord_km, level),
                "parent": _grid_cell(chord_km, level - 1),
            }
        )
        cells = materialize(_bounding_boxes(site_grid), "cells")
        pairs = (
            _adjacent_pairs(cells, cells)
            if pending is None
            else _child_pairs(pending, cells, cells)
        )
        is_small = expr(f"double(a.sites) * b.sites <= {max_comparisons}") | lit(
            level == _MAX_GRID_LEVEL
        )
        classified = materialize(
            _classify_cell_pairs(pairs, chord_km, is_small), "cell_pairs"
        )
        verdicts = {
            row.verdict for row in classified.select("verdict").distinct().collect()
        }
        if "whole" in verdicts:
            counts = (
                classified.filter("verdict = 'whole'")
                .groupBy("cell")
                .agg(F.sum("other_points").alias("within"))
            )
            partials.append(
                lookup(site_grid, counts, ["cell"]).select(*_SITE_KEY, "within")
            )
        if "compare" in verdicts or not verdicts:
            partials.append(
                _compare_sites(
                    classified.filter("verdict = 'compare'"), site_grid, radius_km
                )
            )
        if "split" not in verdicts:
            break
        pending = classified.filter("verdict = 'split'")
    return partials


def _grid_cell(chord_km: float, level: int) -> Column:
    min_width = (chord_km + _MARGIN_KM) / 4**_MAX_GRID_LEVEL
    shift_bits = 2 * (_MAX_GRID_LEVEL - level)
    return struct(
        *(
            shiftright(floor(col(axis) / min_width), shift_bits).alias(axis)
            for axis in geo.AXES
        )
    )


def _bounding_boxes(site_grid: DataFrame) -> DataFrame:
    bounds = ", ".join(
        f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}" for axis in geo.AXES
    )
    box = expr(f"struct(count(*) AS sites, sum(points) AS points, {bounds}) AS box")
    return site_grid.groupBy("parent", "cell").agg(box)


def _adjacent_pairs(cells: DataFrame, other_cells: DataFrame) -> DataFrame:
    neighbour = col("cell")
    for axis in geo.AXES:
        neighbour = neighbour.withField(axis, col(f"cell.{axis}") + col(f"d{axis}"))
    adjacent = (
        cells.select("cell", "box", geo.explode_neighbour_offsets())
        .select("cell", "box", neighbour)
        .toDF("cell", "a", "other")
    )
    return adjacent.join(other_cells.selectExpr("cell AS other", "box AS b"), "other")


def _child_pairs(
    parent_pairs: DataFrame, cells: DataFrame, other_cells: DataFrame
) -> DataFrame:
    parents = parent_pairs.selectExpr("cell AS parent", "other AS other_parent")
    return (
        parents.join(cells.toDF("parent", "cell", "a"), "parent")
        .repartition(get_target_parallelism(cells.sparkSession), "cell")
        .join(other_cells.toDF("other_parent", "other", "b"), "other_parent")
    )


def _with_distance_bounds(pairs: DataFrame) -> DataFrame:
    """Add the minimum (``closest``) and maximum (``farthest``) distance between bounding boxes ``a`` and ``b``."""
    gaps = [
        f"pow(greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0), 2)"
        for axis in geo.AXES
    ]
    spans = [
        f"pow(greatest(a.high_{axis} - b.low_{axis}, b.high_{axis} - a.low_{axis}), 2)"
        for axis in geo.AXES
    ]
    return pairs.selectExpr(
        "*",
        f"sqrt({' + '.join(gaps)}) AS closest",
        f"sqrt({' + '.join(spans)}) AS farthest",
    )


def _classify_cell_pairs(
    pairs: DataFrame, chord_km: float, is_small: Column
) -> DataFrame:
    """Prune out-of-range cell pairs and label the rest with a ``verdict`` of whole, compare or split."""
    in_range = (
        _with_distance_bounds(pairs)
        .select(
            "cell",
            "other",
            col("b.points").alias("other_points"),
            is_small.alias("few"),
            "closest",
            "farthest",
        )
        .filter(col("closest") <= chord_km + _MARGIN_KM)
    )
    # Upper bound on the nearest-neighbour distance of every site in the cell.
    upper_bound = F.min(
        expr("IF(cell != other OR other_points > 1, farthest, NULL)")
    ).over(Window.partitionBy("cell"))
    can_bulk_count = (col("farthest") < chord_km - _MARGIN_KM) & (
        col("closest") > upper_bound + _MARGIN_KM
    )
    verdict = (
        when(can_bulk_count, "whole").when(col("few"), "compare").otherwise("split")
    )
    return in_range.select("cell", "other", "other_points", verdict.alias("verdict"))


def _compare_sites(
    pairs: DataFrame, site_grid: DataFrame, radius_km: float
) -> DataFrame:
    """Return each site's in-range point count and nearest neighbour per cell pair, using exact pairwise distances."""
    sites_by_cell = (
        lookup(
            site_grid,
            pairs.selectExpr("explode(array(cell, other)) AS cell").distinct(),
            ["cell"],
        )
        .groupBy("cell")
        .agg(collect_list(struct(*_SITE_KEY, "first_id", "points")).alias("sites"))
    )

    def distance_to(other: Column) -> Column:
        km = geo.great_circle_km(
            col("latitude"), col("longitude"), other.latitude, other.longitude
        )
        return struct(
            km.alias("km"), other.first_id.alias("id"), other.points.alias("points")
        )

    return (
        lookup(pairs, sites_by_cell, ["cell"])
        .transform(lookup, sites_by_cell.toDF("other", "others"), ["other"])
        # Cell pairs are compute-heavy, so repartition them across all tasks regardless of their size in bytes.
        .repartition(get_target_parallelism(site_grid.sparkSession), "cell", "other")
        .select(inline("sites"), "others")
        .withColumn(
            "near",
            F.filter(
                transform("others", distance_to), lambda other: other.km <= radius_km
            ),
        )
        .selectExpr(
            *_SITE_KEY,
            "aggregate(near, 0L, (total, site) -> total + site.points) AS within",
            "array_min(filter(near, site -> site.id != first_id)) AS nearest",
        )
    )
