"""Tests for the Bloom filter language model and unigram baseline against exact Python counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from seafret.llm import log_bloom
from seafret.llm.language_model import (
    FILTER_BROADCAST_BYTES,
    PRIOR_STRENGTH,
    BloomModel,
    UnigramBaseline,
)
from seafret.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, words_of

RNG = random.Random(8)
REPEATED_PHRASE = "the fog comes in on little cat feet"
TRAINING_TEXTS = [
    f"{generate_text(RNG, 60)} {REPEATED_PHRASE}" for _ in range(300)
] + EDGE_CASE_TEXTS[:6] * 2
SCORING_TEXTS = [
    REPEATED_PHRASE,
    " ".join(REPEATED_PHRASE.split()[::-1]),
    TRAINING_TEXTS[0],
    generate_text(RNG, 20_000),
    *EDGE_CASE_TEXTS,
]


def tokenize(text):
    return [*words_of(text), None]


def test_bloom_levels_are_never_underestimated_and_rarely_overestimated():
    rng = np.random.default_rng(1)
    keys = rng.choice(2**32, 40_000, replace=False).astype(np.uint32)
    counts = rng.zipf(1.5, 20_000)
    levels = log_bloom.probe(log_bloom.build(keys[:20_000], counts), keys)
    errors = levels - np.array(
        [int(count).bit_length() for count in counts] + [0] * 20_000
    )
    assert errors.min() == 0 and np.mean(errors > 0) < 0.015


def test_unigram_baseline_matches_exact_counts(spark):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    rows = [*enumerate(SCORING_TEXTS), (None, REPEATED_PHRASE), (None, REPEATED_PHRASE)]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").withColumn(
        "n_known", lit("x")
    )
    scored = (
        UnigramBaseline.train(make_documents(spark, TRAINING_TEXTS))
        .score(docs)
        .collect()
    )
    assert len(scored) == len(rows)
    for row in scored:
        token_counts = [counts[token] for token in tokenize(row.text)]
        expected = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(expected, rel=1e-12)


def test_trigram_scores_approximate_exact_scores_with_and_without_broadcast(spark):
    def extract_ngrams(text):
        padded = ["<start>", "<start>", *tokenize(text)]
        return [
            [tuple(padded[end - n : end]) for n in (1, 2, 3)]
            for end in range(3, len(padded) + 1)
        ]

    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def compute_log_prob(ngrams):
        probability = (counts[ngrams[0]] + 1) / (context_counts[()] + vocab_size + 1)
        for ngram in ngrams[1:]:
            probability = (counts[ngram] + PRIOR_STRENGTH * probability) / (
                context_counts[ngram[:-1]] + PRIOR_STRENGTH
            )
        return math.log10(probability)

    model = BloomModel.train(make_documents(spark, TRAINING_TEXTS), order=3)
    docs = make_documents(spark, SCORING_TEXTS).withColumns(
        {"score": lit("x"), "row": lit(1)}
    )
    scores = [row.score for row in sorted(model.score(docs).collect())]
    spark.conf.set(FILTER_BROADCAST_BYTES.key, 1)
    try:
        assert [row.score for row in sorted(model.score(docs).collect())] == scores
    finally:
        spark.conf.unset(FILTER_BROADCAST_BYTES.key)
    for text, score in zip(SCORING_TEXTS, scores):
        assert score == pytest.approx(
            sum(map(compute_log_prob, extract_ngrams(text))),
            abs=0.25 * len(tokenize(text)),
        )
    assert scores[0] > scores[1] + 10


@pytest.mark.parametrize("broadcast_bytes", [1, FILTER_BROADCAST_BYTES.default])
def test_model_and_baseline_share_one_document_shuffle(spark, broadcast_bytes):
    training_docs = make_documents(spark, TRAINING_TEXTS)
    docs = make_documents(spark, SCORING_TEXTS)
    model = BloomModel.train(training_docs)
    baseline = UnigramBaseline.train(training_docs)
    expected = sorted(baseline.score(model.score(docs)).collect())
    spark.conf.set(FILTER_BROADCAST_BYTES.key, broadcast_bytes)
    try:
        combined_df = model.score(docs, baseline=baseline)
        assert model.score(docs.limit(0), baseline=baseline).collect() == []
    finally:
        spark.conf.unset(FILTER_BROADCAST_BYTES.key)
    assert sorted(combined_df.collect()) == expected
    plan = (
        combined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("- Exchange hashpartitioning(shard") == 1
