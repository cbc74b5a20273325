"""Mix overlapping sources to target sizes using min-cost flow.

Documents are grouped by *source combination*, the set of sources they belong to. The flow allocates
each combination's size to the source quotas at a cost that increases with the combination's
utilisation, so nothing is repeated while a quota can be met with unused text. Documents are then
sampled in a seeded order.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    nvl,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from seafret.llm.tables import materialise
from seafret.session import create_local_dataframe

Source = str | None
SourceCombination = tuple[Source, ...]

MAX_EPOCHS = 3
MAX_SOURCE_COMBINATIONS = 1_000_000
BUCKET_ROWS = 4096

# Number of equal increments in unit cost during one epoch over a source combination.
_STEPS_PER_EPOCH = 8
_ALLOCATION_SCHEMA = "sources array<string>, total long, n_buckets long, takers array<string>, ends array<long>"


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int = MAX_EPOCHS,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` of a source."""
    targets = dict.fromkeys(sizes, 0.0)
    weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(weights.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        target = min(
            remaining * weights[source] / remaining_weight, max_epochs * sizes[source]
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_epochs: int = MAX_EPOCHS,
) -> dict[SourceCombination, dict[Source, int]]:
    """Return the min-cost maximum flow from each source combination to each of its sources.

    Only the arcs into the combinations have costs, and those costs are convex. The successive
    shortest path algorithm therefore reduces to raising their capacity in steps and augmenting as
    far as each step allows.
    """
    flow = {combo: dict.fromkeys(combo, 0) for combo in sizes}
    demand = defaultdict(int, quotas)
    suppliers = defaultdict(list)
    for combo in sizes:
        for source in combo:
            suppliers[source].append(combo)

    def augment(start: SourceCombination, supply: int) -> int:
        """Push flow along a shortest augmenting path, rerouting other combinations as needed."""
        paths = {source: [(start, source)] for source in start}
        queue = list(paths)
        for source in queue:
            path = paths[source]
            if demand[source] > 0:
                reverse_arcs = [
                    (supplier, dest) for (_, dest), (supplier, _) in zip(path, path[1:])
                ]
                amount = min(
                    supply,
                    demand[source],
                    *(flow[supplier][s] for supplier, s in reverse_arcs),
                )
                for sign, arcs in ((1, path), (-1, reverse_arcs)):
                    for supplier, dest in arcs:
                        flow[supplier][dest] += sign * amount
                demand[source] -= amount
                return amount
            for supplier in suppliers[source]:
                for neighbour in supplier if flow[supplier][source] else ():
                    if neighbour not in paths:
                        paths[neighbour] = [*path, (supplier, neighbour)]
                        queue.append(neighbour)
        return 0

    def try_saturate(combo: SourceCombination, step: int) -> bool:
        supply = sizes[combo] * step // _STEPS_PER_EPOCH - sum(flow[combo].values())
        while supply and (pushed := augment(combo, supply)):
            supply -= pushed
        return not supply

    # A combination with no path to an unmet quota never regains one, so it can be dropped.
    active_combos = list(sizes)
    for step in range(1, max_epochs * _STEPS_PER_EPOCH + 1):
        active_combos = [combo for combo in active_combos if try_saturate(combo, step)]
    return flow


@dataclass(frozen=True)
class Inventory:
    """Corpus sizes by source combination, used to sample data mixes."""

    _rows: DataFrame
    _units: DataFrame
    _n_units: dict[SourceCombination, int]
    pattern_sizes: dict[SourceCombination, int]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        sources: Column,
        size: Column,
        max_combinations: int = MAX_SOURCE_COMBINATIONS,
    ) -> "Inventory":
        """Build an inventory from ``docs`` with a doc_id, a ``sources`` array and a ``size``.

        A null array element is treated as a regular source; a null array means no sources. A null
        or negative size counts as 0. The flow is solved on the driver, so more than
        ``max_combinations`` source combinations raise ``ValueError``.
        """
        source_set = array_sort(array_distinct(sources.cast("array<string>")))
        size = greatest(size.cast("long"), lit(0))
        unit = struct(
            "doc_id", nvl(source_set, array()).alias("sources"), size.alias("size")
        )
        rows = docs.select(unit.alias("unit"), struct("*").alias("row"))
        units = materialise(rows.groupBy("unit").agg(F.sum("unit.size").alias("size")))
        stats_df = units.groupBy("unit.sources").agg(F.sum("size"), F.count("*"))
        stats = stats_df.orderBy("sources").limit(max_combinations + 1).collect()
        if len(stats) > max_combinations:
            raise ValueError(
                f"the documents have more than {max_combinations} sets of sources"
            )
        n_units = {tuple(combo): count for combo, _, count in stats}
        return cls(
            rows, units, n_units, {tuple(combo): total for combo, total, _ in stats}
        )

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Total document size per source."""
        sizes = defaultdict(int)
        for combo, size in self.pattern_sizes.items():
            for source in combo:
                sizes[source] += size
        return dict(sizes)

    def draw(
        self,
        targets: Mapping[Source, float],
        *,
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
        bucket_rows: int = BUCKET_ROWS,
    ) -> DataFrame:
        """Return each document as a ``row`` struct, with one ``drawn_for`` source per sampled copy.

        A combination's documents are arranged in a seeded cyclic order, and its sources are
        assigned consecutive ranges. Documents are sampled whole and at most ``max_epochs`` times;
        those that are empty or have no source are never sampled. Rows with the same id (including
        null), sources and size are sampled together. The result does not depend on partitioning.
        """
        quotas = {source: round(target) for source, target in targets.items()}
        allocations = [
            (
                list(combo),
                self.pattern_sizes[combo],
                math.ceil(self._n_units[combo] / bucket_rows),
                list(allocation),
                np.cumsum(list(allocation.values())).tolist(),
            )
            for combo, allocation in solve_min_cost_flow(
                self.pattern_sizes, quotas, max_epochs
            ).items()
            if any(allocation.values())
        ]
        allocations = broadcast(
            create_local_dataframe(
                self._rows.sparkSession, allocations, _ALLOCATION_SCHEMA
            )
        )
        units = (
            self._units.filter(col("size") > 0)
            .select("*", "unit.sources", xxhash64("unit", lit(seed)).alias("turn"))
            .join(allocations.select("sources", "n_buckets"), "sources")
            .withColumn("bucket", pmod("turn", "n_buckets"))
        )
        bucket_window = Window.partitionBy("sources").orderBy("bucket")
        bucket_ranges = materialise(
            units.groupBy("sources", "bucket")
            .agg(F.sum("size").alias("size"))
            .withColumn("start", F.sum("size").over(bucket_window) - col("size"))
            .join(allocations, "sources")
        )
        schema = StructType([units.schema["unit"]]).add(
            "drawn_for", ArrayType(StringType())
        )
        sampled = (
            units.groupBy("sources", "bucket")
            .cogroup(bucket_ranges.groupBy("sources", "bucket"))
            .applyInArrow(_sample_bucket, schema)
        )
        return self._rows.join(sampled, "unit", "left").select(
            "row", coalesce("drawn_for", array()).alias("drawn_for")
        )


def explode_sampled_docs(sampled: DataFrame) -> DataFrame:
    """Return one row per sampled copy of each document, with its original columns."""
    return sampled.select("row", explode("drawn_for")).select("row.*")


def _sample_bucket(units: pa.Table, stretches: pa.Table) -> pa.Table:
    (bucket_range,) = stretches.to_pylist()
    units = units.sort_by("turn")
    sizes = units["size"].to_pylist()
    assigned_sources = [[] for _ in sizes]
    for start in range(
        bucket_range["start"], bucket_range["ends"][-1], bucket_range["total"]
    ):
        candidates, cursor = range(len(sizes)), start
        for source, end in zip(bucket_range["takers"], bucket_range["ends"]):
            end = min(end, start + bucket_range["size"])
            if end > cursor:
                selected, candidates = _fill_budget(sizes, candidates, end - cursor)
                cursor = end
                for row in selected:
                    assigned_sources[row].append(source)
    return pa.table(
        {
            "unit": units["unit"],
            "drawn_for": pa.array(assigned_sources, pa.list_(pa.string())),
        }
    )


def _fill_budget(
    sizes: list[int], candidates: range | list[int], budget: int
) -> tuple[list[int], list[int]]:
    """Greedily select rows that fit, plus one more if it brings the total closer to ``budget``."""
    selected, remaining = [], []
    for row in candidates:
        if sizes[row] <= budget:
            selected.append(row)
            budget -= sizes[row]
        else:
            remaining.append(row)
    if (
        remaining
        and sizes[smallest := min(remaining, key=sizes.__getitem__)] < 2 * budget
    ):
        remaining.remove(smallest)
        selected.append(smallest)
    return selected, remaining
