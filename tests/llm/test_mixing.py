"""Tests for source mixing: target sizes, min-cost flow allocation and sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from seafret.llm.mixing import (
    Inventory,
    compute_capped_targets,
    solve_min_cost_flow,
    explode_sampled_docs,
)
from seafret.session import create_local_dataframe

SCHEMA = "doc_id long, sources array<string>, size long"


def test_excess_over_three_epoch_cap_is_redistributed_iteratively():
    sizes = {"a": 10, "b": 100, None: 890, "e": 0}
    weights = {"a": 5, "b": 2, None: 1, "e": 5}
    assert compute_capped_targets(sizes, weights, 1000) == {
        "a": 30,
        "b": 300,
        None: 670,
        "e": 0,
    }


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    source_sets = [("a", "b"), ("a",), ("b",)]
    quotas = {"a": rng.randint(0, 40), "b": rng.randint(0, 40)}

    def compute_objective(shared_to_a, shared_to_b, only_a, only_b):
        usage = (shared_to_a + shared_to_b, only_a, only_b)
        is_feasible = (
            max(usage) <= 16
            and shared_to_a + only_a <= quotas["a"]
            and shared_to_b + only_b <= quotas["b"]
        )
        return (-sum(usage), sum(n * n for n in usage)) if is_feasible else (1, 0)

    flow = solve_min_cost_flow(dict.fromkeys(source_sets, 8), quotas, max_epochs=2)
    actual = [
        amount for source_set in source_sets for amount in flow[source_set].values()
    ]
    assert compute_objective(*actual) == min(
        compute_objective(*amounts) for amounts in product(range(17), repeat=4)
    )


def test_sample_meets_overlapping_targets_regardless_of_partitioning(spark):
    rng = random.Random(7)
    source_lists = [
        ["web"],
        ["web"],
        ["books", "web"],
        ["web", "books", "web"],
        ["books"],
        [None],
        ["x"],
    ]
    rows = [
        (n, rng.choice(source_lists), rng.choice((1, 7, 30, 400))) for n in range(1200)
    ]
    docs = create_local_dataframe(spark, rows, SCHEMA).withColumn("drawn_for", lit(1))
    targets = {"web": 20_000, "books": 120_000, None: 10**9}

    def sample_docs(docs, seed):
        inventory = Inventory.of(docs, col("sources"), col("size"))
        return sorted(
            inventory.draw(targets, seed=seed, bucket_rows=100).collect(),
            key=lambda r: r.row[0],
        )

    sampled_rows = sample_docs(docs, 1)
    sampled_sizes = Counter()
    for row, sources in sampled_rows:
        assert len(sources) <= 3 and set(sources) <= set(row.sources)
        assert len(sources) <= 1 or row.sources != ["web"]
        for source in sources:
            sampled_sizes[source] += row.size
    null_source_cap = 3 * sum(size for _, sources, size in rows if sources == [None])
    assert sampled_sizes == pytest.approx(targets | {None: null_source_cap}, abs=200)
    assert sampled_rows == sample_docs(docs.repartition(5), 1) != sample_docs(docs, 2)


def test_handles_nulls_empty_documents_and_duplicate_rows(spark):
    eligible_rows = [(1, ["a"], 5), (1, ["a"], 5), (None, ["a"], 10**12)]
    docs = create_local_dataframe(
        spark,
        [*eligible_rows, (2, None, 5), (3, [], 5), (4, ["a"], None), (5, ["b"], 0)],
        SCHEMA,
    )
    inventory = Inventory.of(docs, col("sources"), col("size"))
    assert inventory.source_sizes == {"a": 10**12 + 10, "b": 0}
    mixed_df = explode_sampled_docs(
        inventory.draw({"a": 2 * (10**12 + 10), "b": 7, "absent": 7})
    )
    assert sorted(map(tuple, mixed_df.collect()), key=str) == sorted(
        eligible_rows * 2, key=str
    )
