"""Exact fixed-radius neighbour aggregation that avoids all-pairs comparison in dense clusters.

Space is divided into cubic cells, and each pair of cells is classified by their bounding boxes:

* pairs farther apart than the radius are dropped;
* pairs with few points are compared point by point;
* pairs entirely within the radius add each cell's total to every point in the other cell;
* all other pairs are halved along every axis and their child cells are classified recursively.

Dense clusters are therefore only subdivided along the boundary of the search radius. Typical data
needs no subdivision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
)

from hopyard.functions.sphere import (
    AXES,
    chord_km,
    chord_distance_to,
    grid_cell,
    squared_length,
)
from hopyard.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Level-0 cells are joined to neighbours up to two cells away, using blocks of 2^3 cells per axis.
_SEARCH_RADIUS_CELLS = 2
_BLOCK_BITS = 3
_MAX_SUBDIVISIONS = 30


def _grid_cell(chord_radius: float, level: int) -> Column:
    """Return the row's grid cell.

    At level 0 the cell diagonal equals ``chord_radius``, so all points in a cell are neighbours.
    """
    return grid_cell(chord_radius / math.sqrt(3) / 2**level).withField(
        "level", lit(level)
    )


def _build_bounding_boxes(
    sites: DataFrame, chord_radius: float, level: int
) -> DataFrame:
    """Return one ``box`` per non-empty cell, holding the cell, parent, site count and extent."""
    cell = _grid_cell(chord_radius, level)
    parent = _grid_cell(chord_radius, level - 1)
    extents = sites.groupBy(cell.alias("cell"), parent.alias("parent")).agg(
        count("*").alias("sites"),
        *(F.min(axis).alias(f"{axis}_low") for axis in AXES),
        *(F.max(axis).alias(f"{axis}_high") for axis in AXES),
    )
    return extents.select(struct("*").alias("box"))


def _find_adjacent_boxes(boxes: DataFrame) -> DataFrame:
    """Return candidate pairs of ``box`` and ``other`` that may be within the radius.

    The join key is the block, whose fixed number of cells bounds the rows per key.
    """

    def get_block_index(box_col: str, axis: str, offset: int = 0) -> Column:
        return shiftright(col(box_col)["cell"][axis] + offset, _BLOCK_BITS)

    query_boxes = boxes
    for axis in AXES:
        min_block, max_block = (
            get_block_index("box", axis, sign * _SEARCH_RADIUS_CELLS)
            for sign in (-1, 1)
        )
        query_boxes = query_boxes.withColumn(
            axis, explode(sequence(min_block, max_block))
        )
    indexed_boxes = boxes.toDF("other").withColumns(
        {axis: get_block_index("other", axis) for axis in AXES}
    )
    return query_boxes.join(indexed_boxes, list(AXES))


def _subdivide_box_pairs(unresolved_links: DataFrame, boxes: DataFrame) -> DataFrame:
    """Expand ``unresolved_links`` into pairs of child boxes, with up to eight children per cell."""
    return unresolved_links.join(
        boxes.withColumn("cell", col("box.parent")), "cell"
    ).join(
        boxes.toDF("other").withColumn("other_cell", col("other.parent")), "other_cell"
    )


def _classify_box_pairs(
    pairs: DataFrame, chord_radius: float, compare_below: float
) -> DataFrame:
    box, other = col("box"), col("other")

    def compute_box_distance(bound: str, opposite_bound: str) -> Column:
        offsets = (
            greatest(
                box[f"{axis}_{bound}"] - other[f"{axis}_{opposite_bound}"],
                other[f"{axis}_{bound}"] - box[f"{axis}_{opposite_bound}"],
                lit(0.0),
            )
            for axis in AXES
        )
        return sqrt(squared_length(offsets))

    is_small_pair = box["sites"].cast("double") * other["sites"] < compare_below
    all_within_radius = compute_box_distance("high", "low") <= chord_radius
    return pairs.filter(compute_box_distance("low", "high") <= chord_radius).select(
        box["cell"].alias("cell"),
        other["cell"].alias("other_cell"),
        when(is_small_pair, "compare")
        .when(all_within_radius, "whole")
        .otherwise("halve")
        .alias("kind"),
        when(all_within_radius, least(box["sites"], other["sites"]))
        .otherwise(0)
        .alias("assured"),
    )


def _prune_redundant_links(links: DataFrame, level: int, enough: int) -> DataFrame:
    """Keep only links that guarantee ``enough`` neighbours, for clique pairs that have any."""
    clique_pair_window = Window.partitionBy(
        *(
            shiftright(f"{cell_col}.{axis}", level)
            for cell_col in ("cell", "other_cell")
            for axis in AXES
        )
    )
    meets_threshold = col("assured") >= enough
    flagged_links = links.withColumn(
        "needed", meets_threshold | ~F.max(meets_threshold).over(clique_pair_window)
    )
    return flagged_links.filter("needed").drop("needed")


def _sum_weights(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("weight").alias("weight"))


@dataclass(frozen=True)
class Neighbourhoods:
    """Spatial index in which exactly one cell link covers each pair of sites within the radius."""

    reach: float
    links: DataFrame
    levels: int
    has_whole_links: bool

    @classmethod
    def of(
        cls,
        sites: DataFrame,
        radius_km: float,
        enough: int | None = None,
        compare_below: int = 4096,
    ) -> Neighbourhoods:
        """Build the index for ``sites``, a materialized table of ``x``, ``y``, ``z`` points.

        Two cells are compared site by site if that takes fewer than ``compare_below`` comparisons.

        Pass ``enough`` if you only need to know whether a site has that many neighbours and which
        cliques are connected. This prunes links that affect neither result, which in a dense
        cluster is most of them.
        """
        chord_radius = chord_km(radius_km)
        pairs = _find_adjacent_boxes(_build_bounding_boxes(sites, chord_radius, 0))
        links_by_level, has_whole_links = [], False
        while True:
            comparison_limit = (
                compare_below if len(links_by_level) < _MAX_SUBDIVISIONS else math.inf
            )
            links = _classify_box_pairs(pairs, chord_radius, comparison_limit)
            if links_by_level and enough is not None:
                links = _prune_redundant_links(links, len(links_by_level), enough)
            links, metrics = materialize_with_metrics(
                links.drop("assured"), "cell-links", kinds=collect_set("kind")
            )
            links_by_level.append(links)
            has_whole_links |= "whole" in metrics["kinds"]
            if "halve" not in metrics["kinds"]:
                return cls(
                    chord_radius,
                    reduce(DataFrame.union, links_by_level),
                    len(links_by_level),
                    has_whole_links,
                )
            unresolved_links = links.filter(col("kind") == "halve")
            if len(links_by_level) == 1:
                dense_cells = materialize(
                    unresolved_links.select("cell").distinct(), "crowded-cells"
                )
                dense_sites = sites.select(
                    *AXES, _grid_cell(chord_radius, 0).alias("cell")
                ).join(dense_cells, "cell")
                sites = materialize(dense_sites.select(*AXES), "crowded-sites")
            pairs = _subdivide_box_pairs(
                unresolved_links,
                _build_bounding_boxes(sites, chord_radius, len(links_by_level)),
            )

    def clique(self) -> Column:
        """Return the row's level-0 cell, in which all points are neighbours of each other."""
        return _grid_cell(self.reach, 0)

    def sum_nearby(
        self, centres: DataFrame, weights: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Sum ``weight`` within the radius of each row of ``centres``, including its own weight.

        Both inputs must contain distinct rows whose points are among the indexed sites. Only
        weights that match the centre on the ``on`` columns are included. Any additional columns in
        ``weights`` become grouping keys.
        """
        group_cols = [
            name for name in weights.columns if name not in (*AXES, *on, "weight")
        ]
        nearby_weights = self._compare_one_by_one(centres, weights, on, group_cols)
        if self.has_whole_links:
            nearby_weights = nearby_weights.unionByName(
                self._add_whole_cells(centres, weights, on, group_cols)
            )
        return _sum_weights(nearby_weights, *centres.columns, *group_cols)

    def _compare_one_by_one(
        self,
        centres: DataFrame,
        weights: DataFrame,
        on: Sequence[str],
        group_cols: Sequence[str],
    ) -> DataFrame:
        """Return centre-weight pairs within the radius, shuffling whole cells rather than pairs."""
        other = col("other")
        return (
            self._links_of("compare")
            .join(self._packed(weights, "other_cell", on, "weights"), "other_cell")
            # Comparisons cost far more than the input size suggests, so force full parallelism.
            .repartition(get_shuffle_partitions(centres.sparkSession), "cell", *on)
            .join(self._packed(centres, "cell", on, "centres"), ["cell", *on])
            .select(*on, "weights", inline("centres"))
            .withColumn("other", explode("weights"))
            .filter(chord_distance_to(other) <= self.reach)
            .select(
                *centres.columns,
                *(other[name].alias(name) for name in ("weight", *group_cols)),
            )
        )

    def _add_whole_cells(
        self,
        centres: DataFrame,
        weights: DataFrame,
        on: Sequence[str],
        group_cols: Sequence[str],
    ) -> DataFrame:
        """Return the total weight from ``whole`` links for each centre and enclosing cell."""
        cell_weights = _sum_weights(
            self._in_cells(weights, "other_cell"), "other_cell", *on, *group_cols
        )
        linked_weights = self._links_of("whole").join(cell_weights, "other_cell")
        cell_totals = materialize(
            _sum_weights(linked_weights, "cell", *on, *group_cols), "cell-totals"
        )
        return (
            self._in_cells(centres, "cell")
            .join(cell_totals, ["cell", *on])
            .drop("cell")
        )

    def _packed(
        self, points: DataFrame, cell_col: str, on: Sequence[str], output_col: str
    ) -> DataFrame:
        """Collect points into an array per cell on a ``compare`` link; such cells are small."""
        cell_points = self._in_cells(points, cell_col)
        if self.levels > 1 or self.has_whole_links:
            small_cells = materialize(
                self._links_of("compare").select(cell_col).distinct(), "small-cells"
            )
            cell_points = materialize(
                cell_points.join(small_cells, cell_col, "left_semi"), "cell-members"
            )
        point = struct(*(column for column in points.columns if column not in on))
        return cell_points.groupBy(cell_col, *on).agg(
            collect_list(point).alias(output_col)
        )

    def _links_of(self, kind: str) -> DataFrame:
        return self.links.filter(col("kind") == kind).drop("kind")

    def _in_cells(self, points: DataFrame, cell_col: str) -> DataFrame:
        """Explode each point into one row per level, with that level's cell in ``cell_col``."""
        cells = array(*(_grid_cell(self.reach, level) for level in range(self.levels)))
        return points.withColumn(cell_col, explode(cells))
