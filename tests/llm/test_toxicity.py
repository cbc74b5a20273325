"""Tests for the string kernel and toxicity model. All insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from seafret.llm import toxicity
from seafret.llm.sampling import SampleLimits, sample_labelled_texts
from seafret.llm.spellings import Halves, readings
from seafret.llm.string_kernel import DECAY, MAX_SKIPPED, Nystroem
from seafret.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

INSULTS = ["dolthead", "numbwit", "grubface", "oafish"]


@pytest.fixture(scope="module")
def model():
    """Train a model on labelled sentences, where a third of the toxic ones are identical."""
    rng = random.Random(9)
    toxic_texts = [
        f"{generate_text(rng, 6)} {rng.choice(INSULTS)} {generate_text(rng, 6)}"
        for _ in range(100)
    ]
    texts = (
        toxic_texts
        + toxic_texts[:1] * 50
        + [generate_text(rng, 30) for _ in range(400)]
    )
    return toxicity.fit(pa.array(texts), np.arange(len(texts)) < 150, n_landmarks=128)


def test_nystroem_embeddings_reproduce_kernel_and_classifier_margins():
    def extract_features(word):
        word, weights = f"^{word}$", []
        for length, max_skipped in MAX_SKIPPED.items():
            for positions in combinations(range(len(word)), length):
                if (
                    skipped := positions[-1] - positions[0] + 1 - length
                ) <= max_skipped:
                    weights.append(
                        ("".join(word[pos] for pos in positions), DECAY**skipped)
                    )
        features = Counter()
        for subsequence, weight in weights:
            features[subsequence] += weight / math.hypot(
                *(weight for _, weight in weights)
            )
        return features

    words = ["fog", "foggy", "frog", "banana", "brûme", "a"]
    kernel = [
        [
            sum(w * extract_features(b)[f] for f, w in extract_features(a).items())
            for b in words
        ]
        for a in words
    ]
    nystroem = Nystroem(pa.array(words))
    embeddings = nystroem.coordinates(pa.array(words))
    coefficients = np.arange(6.0)
    np.testing.assert_allclose(embeddings @ embeddings.T, kernel, atol=1e-5)
    margins = nystroem.classifier(coefficients).margins(pa.array(words))
    np.testing.assert_allclose(margins, embeddings @ coefficients - 1, atol=1e-4)


@pytest.mark.parametrize(
    "insult",
    [
        *INSULTS,
        "NUMBWIT!!",
        "dolt-head",
        "d.o.l.t.h.e.a.d",
        "n u m b w i t",
        "grubxface",
        "dollthead",
        "oafxish",
        "well,numbwit!now",
        "d0lth3ad",
        "oaaaaafiiiish",
        "a n u m b w i t.",
        "o - a - f - i - s - h",
        "grub face",
    ],
)
def test_detects_obfuscated_insult_at_end_of_long_text(model, insult):
    filler = generate_text(random.Random(1), 20_000)
    clean_score, toxic_score = model.scores(pa.array([filler, f"{filler} {insult}"]))
    assert clean_score < toxicity.THRESHOLD < toxic_score


def test_spelling_variants_do_not_cross_texts_or_merge_ordinary_words():
    halves = Halves.of(["fog", "carpet"], pa.array(["car", "pet", "g"]))
    cases = {
        "Sea,FOG": {"seafog", "sea", "fog"},
        "f0g": {"fg", "fog"},
        "fooog": {"fooog", "foog", "fog"},
        "f o g": {"f", "o", "g", "fog", "fo", "og"},
        "fo g car pet": {"fo", "g", "fog", "car", "pet"},
        "fo": {"fo"},
        "g f": {"g", "f"},
        None: set(),
        "o 42": {"o"},
    }
    vocabulary, word_ids, text_indices = readings(pa.array(list(cases)), halves)
    actual = [
        set(vocabulary.take(word_ids[text_indices == n]).to_pylist())
        for n in range(len(cases))
    ]
    assert actual == list(cases.values())


def test_edge_case_texts_are_not_toxic(spark, model):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumn("score", lit("x"))
    scores = [
        row.score
        for row in docs.withColumn("score", model.score(col("text"))).collect()
    ]
    assert scores[:10] == scores[10:] and all(
        0 < score < toxicity.THRESHOLD for score in scores
    )


@pytest.mark.parametrize("toxic", [[], [False], [True], [True, False]])
def test_fit_handles_empty_and_tiny_training_sets(toxic):
    texts = pa.array(["dolthead", ""][: len(toxic)], pa.string())
    scores = toxicity.fit(texts, np.array(toxic, bool)).scores(
        pa.array(["dolthead", "fog"])
    )
    assert (scores >= toxicity.THRESHOLD).tolist() == [any(toxic), False]


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs = make_documents(
        spark, ["short"] * 20 + ["a longer text"] * 20 + [None, "odd", "odd"]
    )
    rows = [(n, n // 20) for n in range(40)] + [(40, 1), (41, None), (42, 7), (None, 1)]
    labels = create_local_dataframe(spark, rows * 2, "doc_id long, label int")
    texts, sampled_labels = sample_labelled_texts(
        docs.union(docs), labels, SampleLimits(rows=6, n_bytes=40)
    )
    assert Counter(zip(texts.to_pylist(), sampled_labels)) == {
        ("short", False): 6,
        ("a longer text", True): 3,
    }
