"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

If a source's target is 1.4 times its size, each document gets one copy, plus a second with
probability 0.4. Independent sampling would miss the target by a random amount. Pivotal sampling
instead randomly shifts inclusion probability between two undecided documents until one reaches 0
or 1. Each step preserves both marginal probabilities and the pair's expected word count, so a
source misses its target by less than one document.

Sampling runs as a tree reduction: each node processes a few dozen documents and passes the
remaining undecided one to its parent. It is implemented entirely with DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hopyard.llm.frames import unique_column_name, with_offsets
from hopyard.session import frees_scratch, materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [when(col("source").eqNullSafe(name), w) for name, w in weights.items()]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_offsets(sources, asc_nulls_last("source"), lit(1), "place")
        cycle = array(*(lit(float(weight)) for weight in weights))
        return ranked.withColumn("weight", cycle[col("place") % len(weights)]).drop(
            "place"
        )

    return assign_weights


@dataclass(frozen=True)
class SourceMixer:
    """Resamples sources by weight to ``volume`` times the total word count, capping each at
    ``most_repeats`` times its own size. Each reduction tree node has about ``fan_in`` children.

    Null is treated as a separate source, and sources with weight 0 are excluded. A null or empty
    text has size 0 and is sampled at its source's rate. Rows with the same id, source and text form
    one sampling unit and get the same copy count. The result depends only on the rows and ``seed``.
    """

    weights: Weights
    volume: float = 1.0
    most_repeats: float = 4.0
    seed: int = 0
    fan_in: int = 64
    key: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def __post_init__(self) -> None:
        if self.volume < 0 or self.most_repeats <= 0 or self.fan_in < 2:
            raise ValueError(
                "A mix needs volume >= 0, most_repeats > 0 and fan_in >= 2"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id, ``size`` in words, ``source_size``, source ``target``,
        sampled word count (``taken``), ``copies`` and ``source``. Other columns are ignored.
        """
        sizes = self._sizes(docs)
        return sizes.join(self._decide(sizes), ["origin", "unit"]).select(
            col("id").alias(self.key),
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "copies",
            "origin.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: the planned number of copies of each row, with all columns."""
        origin_col, unit_col, copies_col = (
            unique_column_name(docs, name) for name in ("origin", "unit", "copies")
        )
        copy_counts = self._decide(self._sizes(docs)).select("origin", "unit", "copies")
        sampled = copy_counts.filter("copies > 0").toDF(
            origin_col, unit_col, copies_col
        )
        return (
            docs.withColumns({origin_col: self._origin(), unit_col: self._unit()})
            .join(sampled.hint("shuffle_hash"), [origin_col, unit_col])
            .withColumn(copies_col, explode(sequence(lit(1), copies_col)))
            .drop(origin_col, unit_col, copies_col)
        )

    def _origin(self) -> Column:
        # Wrap the source in a struct to make the join key null-safe.
        return struct(col(self.source).cast("string").alias("source"))

    def _unit(self) -> Column:
        return xxhash64(lit(self.seed), self.key, self.text)

    def _sizes(self, docs: DataFrame) -> DataFrame:
        n_words = coalesce(regexp_count(self.text, lit(WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        columns = (col(self.key), self._origin(), self._unit(), n_words)
        return materialize(
            docs.select(*columns).toDF("id", "origin", "unit", "size"), "sizes"
        )

    @frees_scratch
    def _decide(self, sizes: DataFrame) -> DataFrame:
        """Return ``copies`` for each sampling unit, along with its source's size and target."""
        sources, max_rows = self._targets(sizes)
        unit_sizes = sizes.groupBy("origin", "unit").agg(F.sum("size").alias("size"))
        units = materialize(unit_sizes.join(sources, "origin"), "units")
        candidates = units.select(
            "origin",
            pmod("unit", ceil(col("rows") / self.fan_in)).alias("node"),
            _candidate_struct(
                col("unit"), col("size").cast("double"), col("rate") % 1
            ).alias("stake"),
        ).filter("stake.chance > 0")
        selected = _reduce_tree(candidates, max_rows, self.fan_in).withColumn(
            "extra", lit(1)
        )
        copies = floor("rate") + coalesce("extra", lit(0))
        return units.join(selected, ["origin", "unit"], "left").select(
            "origin",
            "unit",
            "source_size",
            "target",
            copies.cast("int").alias("copies"),
        )

    def _targets(self, sizes: DataFrame) -> tuple[DataFrame, int]:
        """Return per-source ``target`` and sampling ``rate``, and the maximum source row count."""
        totals = sizes.groupBy("origin.source").agg(
            F.sum("size").alias("source_size"), count("*").alias("rows")
        )
        ceiling = col("source_size") * float(self.most_repeats)
        sources, metrics = materialize_with_metrics(
            self.weights(totals).withColumn("ceiling", ceiling),
            "sources",
            words=F.sum("source_size"),
            most_rows=F.max("rows"),
        )
        level = _words_per_weight(sources, self.volume * (metrics["words"] or 0))
        target = least("ceiling", greatest("weight", lit(0.0)) * level)
        rate = least(try_divide(target, "source_size"), lit(float(self.most_repeats)))
        targets = sources.select(
            struct("source").alias("origin"),
            "source_size",
            "rows",
            target.alias("target"),
            when(target > 0, rate).otherwise(0.0).alias("rate"),
        )
        return targets, metrics["most_rows"] or 0


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit of weight by water-filling, reallocating capped sources' excess."""
    level = 0.0
    while True:
        is_capped = col("ceiling") <= col("weight") * level
        capped_words, uncapped_weight, next_cap_level = (
            sources.filter("weight > 0")
            .agg(
                F.sum(when(is_capped, col("ceiling")).otherwise(0.0)),
                F.sum(when(~is_capped, col("weight"))),
                F.min(when(~is_capped, col("ceiling") / col("weight"))),
            )
            .first()
        )
        if not uncapped_weight:
            return level
        new_level = (budget - capped_words) / uncapped_weight
        if new_level <= max(next_cap_level, level):
            return new_level
        level = new_level


def _reduce_tree(candidates: DataFrame, max_rows: int, fan_in: int) -> DataFrame:
    """Return the ``origin`` and ``unit`` of candidates whose probability is rounded up to 1."""
    selected, n_nodes = [], max(max_rows, 2)
    while n_nodes > 1:
        n_nodes = -(-n_nodes // fan_in)
        outcome = _pivotal_sample(
            sort_array(collect_list("stake")), level=len(selected)
        )
        reduced = candidates.groupBy("origin", "node").agg(outcome.alias("outcome"))
        reduced = materialize(reduced, "trades")
        selected.append(reduced.select("origin", explode("outcome.won").alias("unit")))
        candidates = reduced.selectExpr(
            "origin", f"node DIV {fan_in} AS node", "outcome.stake"
        )
    is_selected = _uniform(col("stake.unit"), len(selected)) < col("stake.chance")
    return reduce(
        DataFrame.union,
        selected,
        candidates.filter(is_selected).select("origin", "stake.unit"),
    )


def _pivotal_sample(candidates: Column, level: int) -> Column:
    """Sample one node, returning selected units (``won``) and the undecided one (``stake``)."""

    def pivot_step(acc: Column, current: Column) -> Column:
        pivot = acc["stake"]
        mass = pivot["size"] * pivot["chance"] + current["size"] * current["chance"]
        # Move the current candidate's mass (expected word count) to its lower or upper bound,
        # with probabilities that preserve its expectation.
        low = greatest(mass - pivot["size"], lit(0.0))
        high = least(mass, current["size"])
        draw = _uniform(current["unit"], level)
        moves_up = draw * (high - low) < current["size"] * current["chance"] - low

        def next_state(
            candidate: Column, selected_unit: Column | None = None
        ) -> Column:
            selected = (
                acc["won"]
                if selected_unit is None
                else concat(acc["won"], array(selected_unit))
            )
            return struct(selected.alias("won"), candidate.alias("stake"))

        def with_mass(candidate: Column, new_mass: Column) -> Column:
            return _candidate_struct(
                candidate["unit"], candidate["size"], new_mass / candidate["size"]
            )

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            saturated = next_state(
                with_mass(donor, mass - receiver["size"]), receiver["unit"]
            )
            return when(mass >= receiver["size"], saturated).otherwise(
                next_state(with_mass(receiver, mass))
            )

        def sample_independently(empty: Column, other: Column) -> Column:
            is_selected = draw < empty["chance"]
            return when(is_selected, next_state(other, empty["unit"])).otherwise(
                next_state(other)
            )

        return (
            when(pivot["size"] == 0, sample_independently(pivot, current))
            .when(current["size"] == 0, sample_independently(current, pivot))
            .when(moves_up, transfer_mass(current, pivot))
            .otherwise(transfer_mass(pivot, current))
        )

    sentinel = _candidate_struct(lit(0).cast("long"), lit(0.0), lit(0.0))
    initial_state = struct(
        array().cast("array<long>").alias("won"), sentinel.alias("stake")
    )
    return aggregate(candidates, initial_state, pivot_step)


def _candidate_struct(unit: Column, size: Column, probability: Column) -> Column:
    return struct(unit.alias("unit"), size.alias("size"), probability.alias("chance"))


def _uniform(unit: Column, level: int) -> Column:
    """Return a deterministic uniform draw from [0, 1) for a unit and tree level."""
    return shiftrightunsigned(xxhash64(unit, lit(level)), 11) / float(1 << 53)
