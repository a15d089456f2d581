"""Exact density-based clustering (DBSCAN) of points with integer coordinates.

Implements the grid method of Gunawan (2013) and of Gan and Tao (2015). Cells are small enough that
all points in a cell are neighbours, so the points of a dense cell are core points of the same
cluster and need no distance computation. Only the few points in sparse cells need a neighbour
search, and cells are compared using only their boundary points. The cost is linear in the number
of points, regardless of local density.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.operators.components import find_connected_components
from casework.sources.storage import checkpoint

CORE, BORDER, NOISE = "core", "border", "noise"

_CELL_COLUMNS = ["cell_x", "cell_y"]
_POINT_COLUMNS = ["id", "x", "y", "points", *_CELL_COLUMNS]
_BOX_SIDES = ("left", "right", "bottom", "top")


@dataclass(frozen=True)
class _Grid:
    radius: int

    @property
    def side(self) -> int:
        return math.isqrt(self.radius**2 // 2) + 1

    def steps(self) -> list[list[int]]:
        """Return offsets to other cells that may contain a neighbour, one per symmetric pair."""
        max_offset = math.ceil(self.radius / self.side)
        offsets = range(-max_offset, max_offset + 1)
        gap = {offset: max(0, (abs(offset) - 1) * self.side + 1) for offset in offsets}
        forward_offsets = [[x, y] for x in offsets for y in offsets if (x, y) > (0, 0)]
        return [
            [x, y]
            for x, y in forward_offsets
            if gap[x] ** 2 + gap[y] ** 2 <= self.radius**2
        ]

    def is_within(self, dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy <= self.radius**2

    def are_near(self, box_a: Column, box_b: Column) -> Column:
        """Return whether two bounding boxes are within the radius of each other."""
        gaps = [
            F.greatest(box_a[low] - box_b[high], box_b[low] - box_a[high], F.lit(0))
            for low, high in (("left", "right"), ("bottom", "top"))
        ]
        return self.is_within(*gaps)


def _bounding_box(*sides: Column) -> Column:
    return F.struct(*[side.alias(name) for side, name in zip(sides, _BOX_SIDES)])


def assign_density_clusters(
    locations: DataFrame, radius: int, min_points: int
) -> DataFrame:
    """Add a DBSCAN `role` and `cluster` to each location.

    `locations` has distinct non-negative `x`, `y` coordinates, a `points` count and an `id`.

    A location is core if at least `min_points` points, including its own, lie within `radius`.
    Core locations connected by hops of at most `radius` form a cluster, labelled with their
    smallest id. A non-core location is border if it has core neighbours, and takes their lowest
    cluster id; otherwise it is noise.
    """
    if radius < 1:
        raise ValueError("the radius must be at least 1")
    grid = _Grid(radius)
    gridded = checkpoint(
        locations.withColumns(
            {f"cell_{axis}": F.floor(F.col(axis) / grid.side) for axis in "xy"}
        )
        .withColumn(
            "is_core",
            F.sum("points").over(Window.partitionBy(*_CELL_COLUMNS)) >= min_points,
        )
        .select(*_POINT_COLUMNS, "is_core")
    )
    sparse = checkpoint(
        _join_neighbours(gridded.where(~F.col("is_core")), gridded, "points", grid)
        .groupBy(*_POINT_COLUMNS)
        .agg((F.sum("of_neighbour") >= min_points).alias("is_core"))
    )
    core = gridded.where("is_core").unionByName(sparse.where("is_core")).drop("is_core")
    core = checkpoint(core.join(_cluster_core_cells(core, grid), _CELL_COLUMNS))

    non_core = sparse.where(~F.col("is_core")).drop("is_core")
    non_core = (
        _join_neighbours(non_core, core, "cluster", grid)
        .unionByName(non_core, allowMissingColumns=True)
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min("of_neighbour").alias("cluster"))
        .withColumn("role", F.when(F.isnull("cluster"), NOISE).otherwise(BORDER))
    )
    return non_core.unionByName(core.withColumn("role", F.lit(CORE))).drop(
        *_CELL_COLUMNS
    )


def _join_neighbours(
    sparse: DataFrame, others: DataFrame, column: str, grid: _Grid
) -> DataFrame:
    """Join sparse-cell locations to their neighbours in `others`, adding the neighbour's `column`.

    The join key is a block twice as wide as the radius, so each neighbourhood overlaps four
    blocks. A sparse cell has fewer than `min_points` locations, which bounds the join fan-out
    for each row of `others`.
    """

    def block_index(coord: Column) -> Column:
        return F.floor(coord / (2 * grid.radius))

    for axis in "xy":
        blocks = [
            block_index(F.col(axis) + offset) for offset in (-grid.radius, grid.radius)
        ]
        sparse = sparse.withColumn(f"block_{axis}", F.explode(F.array(*blocks)))
    candidates = others.select(
        block_index(F.col("x")), block_index(F.col("y")), "x", "y", column
    ).toDF("block_x", "block_y", "other_x", "other_y", "of_neighbour")
    return (
        sparse.join(candidates, ["block_x", "block_y"])
        .where(
            grid.is_within(F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y"))
        )
        .select(*_POINT_COLUMNS, "of_neighbour")
    )


def _cluster_core_cells(core: DataFrame, grid: _Grid) -> DataFrame:
    """Assign a `cluster` to every cell that contains core locations."""
    cells = checkpoint(_compute_cell_boundaries(core))
    source_cells = cells.withColumn("step", F.explode(F.lit(grid.steps()))).withColumns(
        {
            "to_x": F.col("cell_x") + F.col("step")[0],
            "to_y": F.col("cell_y") + F.col("step")[1],
        }
    )
    target_cells = cells.toDF("to_x", "to_y", "to_node", "other_box", "other_outline")

    def is_near_target(point: Column) -> Column:
        x, y = point["x"], point["y"]
        return grid.are_near(_bounding_box(x, x, y, y), F.col("other_box")) & F.exists(
            "other_outline",
            lambda other: grid.is_within(x - other["x"], y - other["y"]),
        )

    edges = (
        source_cells.join(target_cells, ["to_x", "to_y"])
        .where(
            grid.are_near(F.col("box"), F.col("other_box"))
            & F.exists("outline", is_near_target)
        )
        .select("node", *_CELL_COLUMNS, "to_node", "to_x", "to_y")
        .toDF("from_node", "from_x", "from_y", "to_node", "to_x", "to_y")
    )
    return cells.join(find_connected_components(edges), "node", "left").select(
        *_CELL_COLUMNS, F.coalesce("root", "node").alias("cluster")
    )


def _compute_cell_boundaries(core: DataFrame) -> DataFrame:
    """Compute each cell's smallest id (`node`), bounding `box` and boundary points (`outline`).

    The boundary points are the first and last location in every grid row and column, at most four
    per unit of cell width. They always include the location nearest to any point outside the cell.
    """

    def is_outermost(axis: str, fixed_axis: str) -> Column:
        window = Window.partitionBy(*_CELL_COLUMNS, fixed_axis)
        return (F.col(axis) == F.min(axis).over(window)) | (
            F.col(axis) == F.max(axis).over(window)
        )

    return (
        core.repartition(*_CELL_COLUMNS)
        .withColumn("on_outline", is_outermost("x", "y") | is_outermost("y", "x"))
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.min("id").alias("node"),
            _bounding_box(F.min("x"), F.max("x"), F.min("y"), F.max("y")).alias("box"),
            F.collect_list(F.when(F.col("on_outline"), F.struct("x", "y"))).alias(
                "outline"
            ),
        )
    )
