"""Tests for quality metrics against a Python reference and the CRF against brute force."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from seafret.llm import line_quality
from seafret.llm.crf import ChainField
from seafret.llm.line_quality import (
    DEFAULT_CRF,
    Lines,
    remove_boilerplate,
    passes_quality_filter,
    compute_quality_metrics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, words_of


def plain_counts(text):
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices("aAé#|  \n\n\r", k=rng.randrange(60))) for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *[None] * 400,
    ]
    docs = make_documents(spark, texts).withColumn("n_words", lit("x"))
    actual = sorted(
        docs.select(
            "doc_id", compute_quality_metrics(col("text"), DEFAULT_CRF)
        ).collect()
    )
    assert [metrics[:5] for _, metrics in actual] == list(map(plain_counts, texts))


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = ChainField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    label_sequences = np.array(list(product((0, 1), repeat=7)))
    transition_scores = crf.transitions[
        label_sequences[:, :-1], label_sequences[:, 1:]
    ].sum(1)
    potentials = np.exp(label_sequences @ features @ crf.weights + transition_scores)
    decoded = crf.decode(np.vstack([features, features]), np.array([0, 7, 7, 14]))
    assert decoded.tolist() == label_sequences[potentials.argmax()].tolist() * 2
    np.testing.assert_allclose(
        crf.marginals(features[None])[0][0],
        potentials @ label_sequences / potentials.sum(),
    )


def test_quality_filter_uses_content_line_ratio(spark):
    rng = random.Random(2)

    def make_text(n_prose, n_menus):
        menus = [" | ".join(generate_text(rng, 30).split()) for _ in range(n_menus)]
        return "\n".join(
            [*(generate_text(rng, 30) for _ in range(n_prose)), "", *menus]
        )

    metrics = compute_quality_metrics(col("text"), DEFAULT_CRF)
    docs = make_documents(
        spark,
        [make_text(4, 2), make_text(1, 3), make_text(1, 0), generate_text(rng, 20) * 9],
    )
    actual = docs.select(
        "doc_id", passes_quality_filter(metrics), metrics["boilerplate_lines"]
    ).collect()
    assert [row[1:] for row in sorted(actual)] == [
        (True, [5, 6]),
        (False, [2, 3, 4]),
        (False, []),
        (False, []),
    ]


def test_removes_only_boilerplate_lines(spark):
    first, second = (generate_text(random.Random(seed), 30) for seed in (4, 5))
    menu = "HOME | NEWS | 2024 | >>"
    cases = {f"{menu}\n{first}\n\n{second}\n{menu}": f"{first}\n\n{second}", menu: ""}
    cases |= {text: text for text in (None, "", " \n", first)}
    content = remove_boilerplate(
        col("text"), compute_quality_metrics(col("text"), DEFAULT_CRF)
    )
    assert dict(make_documents(spark, cases).select("text", content).collect()) == cases


def test_trained_crf_detects_boilerplate_missed_by_default_crf():
    rng = random.Random(3)

    def make_text(is_content):
        lines = [generate_text(rng, 25) for _ in range(12)]
        keyword_lines = [
            " ".join(w for w in line.replace(".", "").split() if len(w) > 4)
            for line in lines
        ]
        return "\n".join(lines if is_content else keyword_lines)

    doc_labels = np.arange(200) % 2 == 0
    crf = line_quality.fit(pa.array(map(make_text, doc_labels)), doc_labels)
    held_out = Lines.of(pa.array(map(make_text, doc_labels)))
    line_labels = np.repeat(doc_labels, 12)
    assert (
        np.mean(DEFAULT_CRF.decode(held_out.features, held_out.offsets) == line_labels)
        < 0.6
    )
    assert (
        np.mean(crf.decode(held_out.features, held_out.offsets) == line_labels) > 0.99
    )
