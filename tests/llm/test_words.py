"""Tests for word splitting, word hashing and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seafret.llm.components import find_connected_components, merge_labels
from seafret.llm.words import Words, iter_slices_by_bytes
from seafret.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, connected_components, words_of


@settings(deadline=None, max_examples=50)
@given(st.lists(st.none() | st.text("aAbé \n\t\x00 ", max_size=150)))
def test_hashes_match_iff_words_are_equal(texts):
    texts += EDGE_CASE_TEXTS
    words = Words.of(pa.array(texts, pa.string()), lower=True)
    expected = [word for text in texts for word in words_of(text)]
    hashes = words.hashes().tolist()
    assert np.diff(words.offsets).tolist() == [len(words_of(text)) for text in texts]
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_slices_cover_all_texts_even_when_one_exceeds_byte_limit():
    texts = pa.array(["ab", None, "x" * 50, "", "abc", "abcdefgh", "z"])
    batches = [
        texts[batch_slice].to_pylist()
        for batch_slice in iter_slices_by_bytes(texts, 10)
    ]
    assert batches == [["ab", None, "x" * 50], ["", "abc", "abcdefgh"], ["z"]]


def generate_graph_edges():
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    star = [(rng.randrange(100, 200), 150) for _ in range(80)]
    sparse = [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    return [*zip(chain, chain[1:]), *star, *sparse, (7, 7), (90, 90)]


def test_finds_component_roots_in_chain_star_and_random_graphs(spark):
    edges = generate_graph_edges()
    expected = {
        node: root
        for node, root in connected_components(range(300), edges).items()
        if node != root
    }
    roots = find_connected_components(
        create_local_dataframe(spark, edges, "node long, root long")
    )
    assert sorted(roots.collect()) == sorted(expected.items())


def test_merge_labels_matches_connected_components():
    edges = generate_graph_edges()
    labels = merge_labels(np.arange(300), *np.array(edges).T)
    assert dict(enumerate(labels)) == connected_components(range(300), edges)
