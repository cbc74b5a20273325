"""Tests for the Jaccard similarity join and its inverted index search against brute force."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from seafret.llm.divide_skip import InvertedIndex
from seafret.llm.jaccard_join import (
    drop_near_duplicates,
    count_near_duplicates,
    find_near_duplicate_groups,
)
from seafret.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    connected_components,
    words_of,
)
from tests.stages import recorded_stages


def build_sets_and_edges(texts):
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in map(words_of, texts)
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    return shingles, edges


def brute_force_clusters(texts):
    shingles, edges = build_sets_and_edges(texts)
    return [
        (n, len(shingles[n]), root)
        for n, root in connected_components(range(len(shingles)), edges).items()
    ]


def generate_adversarial_texts():
    rng = random.Random(5)

    def apply_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
        return " ".join(words)

    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 5000)
    chain = [generate_text(rng, 60)]
    for _ in range(12):
        chain.append(apply_edits(chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *(apply_edits(base, rng.choice((1, 2, 3, 3, 4))) for _ in range(120)),
        passage,
        *(f"{passage} {generate_text(rng, rng.randrange(12, 25))}" for _ in range(60)),
        *(" ".join(rng.choices("ab", k=rng.randrange(5, 60))) for _ in range(60)),
        long_text,
        apply_edits(long_text, 100),
        # Sharing 3 of 4 shingles is a match; texts sharing 3 of 5 can only be grouped transitively.
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "t u v w x y z",
        "t u v w x y z 8 9",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("chunk_shingles", [750_000, 12_000])
def test_groups_match_brute_force_regardless_of_chunk_size(spark, chunk_shingles):
    texts = generate_adversarial_texts()
    docs = make_documents(spark, texts).withColumns(
        {"node": lit(1), "component_id": lit("x")}
    )
    groups = find_near_duplicate_groups(docs, chunk_shingles=chunk_shingles)
    assert sorted(groups.collect()) == brute_force_clusters(texts)


@pytest.mark.parametrize("chunk_shingles", [750_000, 30_000])
def test_counts_each_pair_once_regardless_of_chunk_size(spark, chunk_shingles):
    texts = generate_adversarial_texts()
    texts += texts[:40]
    degrees = Counter(node for edge in build_sets_and_edges(texts)[1] for node in edge)
    docs = make_documents(spark, texts).withColumns(
        {"copies": lit(1), "n_links": lit("x")}
    )
    counts = count_near_duplicates(docs, chunk_shingles=chunk_shingles)
    assert sorted(counts.collect()) == [(n, degrees[n]) for n in range(len(texts))]


@pytest.mark.parametrize(
    "rows", [[], [(None, "a b", 2), (1, "A b", 2), (1, "A b", 2), (2, "", 0)]]
)
def test_count_handles_empty_input_null_ids_and_duplicate_rows(spark, rows):
    docs = create_local_dataframe(spark, rows, "doc_id long, text string, n_links long")
    assert Counter(count_near_duplicates(docs).collect()) == Counter(
        docs.drop("text").collect()
    )


def test_dedup_keeps_one_row_per_group_with_null_ids_and_duplicate_rows(spark):
    expected = [
        (1, "a b", "k"),
        (None, "alone", "k"),
        (4, None, "k"),
        (5, "", "k"),
        (1, "c", "k"),
    ]
    duplicates = [(1, "a b", "k"), (2, "A  B", "k"), (None, "a b", "k"), (4, None, "k")]
    docs = create_local_dataframe(
        spark, expected + duplicates, "doc_id long, text string, key string"
    )
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        expected
    )


def test_dedup_does_not_shuffle_retained_documents(spark):
    texts = [f"text number {n}" for n in range(200)]
    deduplicated_df = drop_near_duplicates(make_documents(spark, texts + texts[:3]))
    with recorded_stages(spark) as stages:
        rows = deduplicated_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(200))
    assert stages and sum(stage.shuffleWriteRecords() for stage in stages) <= 3


@pytest.mark.parametrize("seed", range(20))
def test_search_returns_exactly_the_records_meeting_min_overlap(seed):
    rng = np.random.default_rng(seed)
    incidence = rng.random((60, 200)) < rng.random((60, 1)) ** 0.5
    incidence[:, 0] = True
    query = np.flatnonzero(rng.random(60) < 0.8)
    candidates = np.flatnonzero(rng.random(200) < 0.7)
    overlaps = incidence[query].sum(0)
    min_overlaps = int(np.median(overlaps)) + rng.integers(0, 4, 200)
    matches = InvertedIndex(*np.nonzero(incidence), 200).search(
        query, candidates, min_overlaps
    )
    assert list(matches) == [
        record for record in candidates if overlaps[record] >= min_overlaps[record]
    ]


def test_candidates_below_min_overlap_are_pruned_before_merge():
    incidence = np.random.default_rng(0).random((400, 300)) < 0.85
    query = np.flatnonzero(incidence[:, 0])
    overlaps = incidence[incidence[:, 0]].sum(0)
    min_overlaps = np.full(300, np.sort(overlaps)[-5])
    index = InvertedIndex(*np.nonzero(incidence), 300)
    with mock.patch.object(index, "_merge_skip", wraps=index._merge_skip) as merge_spy:
        matches = list(index.search(query, np.arange(300), min_overlaps))
    assert (
        matches
        == list(merge_spy.call_args.args[2])
        == np.flatnonzero(overlaps >= min_overlaps).tolist()
    )


@pytest.mark.parametrize("seed", range(5))
def test_signature_bit_collisions_cause_no_false_negatives(seed):
    rng = np.random.default_rng(seed)
    incidence = rng.random((3000, 200)) < np.append(
        [0.5, 0.5, 0.5], np.full(197, 0.003)
    )
    query = np.flatnonzero(incidence[:, 0])
    overlaps = incidence[incidence[:, 0]].sum(0)
    matches = InvertedIndex(*np.nonzero(incidence), 200).search(
        query, np.arange(200), overlaps.clip(1)
    )
    assert list(matches) == np.flatnonzero(overlaps).tolist()
