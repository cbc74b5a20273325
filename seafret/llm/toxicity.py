"""Toxicity scores from a subsequence-kernel support vector machine.

Word scores are max-pooled over sentences and documents, so one toxic word has the same effect
regardless of text length. Labels apply to whole sentences or documents. Training therefore first
attributes the toxic labels to individual words, then learns to separate those words from all words
in the clean texts.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from seafret.llm.blame import attribute_toxicity_to_words
from seafret.llm.sampling import SampleLimits, sample_labelled_texts
from seafret.llm.spellings import Halves, readings
from seafret.llm.string_kernel import Nystroem, Subsequences, WordClassifier, fit_svm
from seafret.llm.words import iter_slices_by_bytes

THRESHOLD = 0.5
LANDMARKS = 512

_SLOPE = 4.0
_COST = 10.0
# Words are weighted by capped document frequency; synthetic words get a weight of at least 0.5.
_MAX_WEIGHT = 30
_SYNTHETIC_WEIGHT = 0.5
# A toxic word's obfuscations share this fraction of its weight, as do its hard negatives.
_SYNTHETIC_FRACTION = 0.25
_MAX_SYNTHETIC_WORD_LENGTH = 20
_MINING_PASSES = 3
_WORDS_PER_PASS = 1500


@dataclass(frozen=True)
class ToxicityModel:
    """Scores each text by the maximum ``classifier`` margin over its words from ``readings``."""

    classifier: WordClassifier
    halves: Halves | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1. Nulls and texts without letters get the minimum, 0.018."""
        max_margins = np.full(len(texts), -1.0)
        for batch in iter_slices_by_bytes(texts, 8 << 20):
            vocabulary, word_ids, text_ids = readings(texts[batch], self.halves)
            np.maximum.at(
                max_margins[batch],
                text_ids,
                self.classifier.margins(vocabulary)[word_ids],
            )
        pa.default_memory_pool().release_unused()
        return 1 / (1 + np.exp(-_SLOPE * max_margins))

    def score(self, text: Column) -> Column:
        """Apply ``scores`` to a column. Each score depends only on that row's full text."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts))

        return toxicity(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    n_landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Fit a model on a sample of the labelled sentences or documents, capped by ``limits``.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (1 for toxic). Null ids, texts and
    labels are skipped, and rows are deduplicated. With no toxic examples, the model flags nothing.
    """
    return fit(*sample_labelled_texts(docs, labels, limits), n_landmarks)


def fit(
    texts: pa.Array, is_toxic: np.ndarray, n_landmarks: int = LANDMARKS
) -> ToxicityModel:
    """Fit a model on ``texts`` with iterative hard negative mining over the clean words."""
    rng = np.random.default_rng(0)
    vocabulary, word_ids, text_ids = readings(texts)
    pa.default_memory_pool().release_unused()
    attribution, n_clean = attribute_toxicity_to_words(
        vocabulary, word_ids, text_ids, is_toxic
    )
    if not attribution.any():
        return ToxicityModel(WordClassifier(np.empty(0, np.int64), np.empty(0)))
    is_clean = (n_clean > 0) & (attribution == 0)
    clean_words = vocabulary.filter(is_clean)
    n_clean = n_clean[is_clean]
    toxic_order = np.argsort(-attribution, kind="stable")[
        : np.count_nonzero(attribution)
    ]
    toxic_words, attribution = vocabulary.take(toxic_order), attribution[toxic_order]

    toxic_landmarks = toxic_words[: n_landmarks // 2]
    features, rows = Subsequences(toxic_landmarks).matrix()
    classifier = WordClassifier(features, rows.max(axis=0))
    candidates = np.argsort(-classifier.margins(clean_words), kind="stable")[
        : 4 * _WORDS_PER_PASS
    ]
    clean_landmarks = clean_words.take(
        rng.permutation(candidates)[: n_landmarks - len(toxic_landmarks)]
    )
    feature_map = Nystroem(pa.concat_arrays([toxic_landmarks, clean_landmarks]))

    seed_words = [
        word[:_MAX_SYNTHETIC_WORD_LENGTH]
        for word in toxic_words.filter(attribution >= 1).to_pylist()
    ]
    letters = list("".join(seed_words))
    obfuscations = _generate_synthetic_words(
        map(_generate_obfuscations, seed_words), attribution
    )
    hard_negatives = _generate_synthetic_words(
        (_generate_hard_negatives(word, letters, rng) for word in seed_words),
        attribution,
    )
    synthetic_words = pa.array([*obfuscations, *hard_negatives], pa.string())
    rows = feature_map.coordinates(pa.concat_arrays([toxic_words, synthetic_words]))
    labels = np.repeat(
        [1.0, -1.0], [len(rows) - len(hard_negatives), len(hard_negatives)]
    )
    weights = np.append(attribution, [*obfuscations.values(), *hard_negatives.values()])
    is_unused = np.ones(len(clean_words), bool)
    for _ in range(_MINING_PASSES):
        ranked = np.argsort(-classifier.margins(clean_words), kind="stable")
        mined_indices = ranked[is_unused[ranked]][:_WORDS_PER_PASS]
        is_unused[mined_indices] = False
        rows = np.vstack(
            [rows, feature_map.coordinates(clean_words.take(mined_indices))]
        )
        labels = np.concatenate([labels, -np.ones(len(mined_indices))])
        weights = np.concatenate([weights, n_clean[mined_indices]])
        costs = _COST * np.minimum(weights, _MAX_WEIGHT)
        classifier = feature_map.classifier(fit_svm(rows, labels, costs))
    return ToxicityModel(classifier, Halves.of(seed_words, clean_words))


def _generate_synthetic_words(
    variants: Iterable[list[str]], doc_freqs: np.ndarray
) -> dict[str, float]:
    """Weight the ``variants`` of the top toxic words by each source word's document frequency."""
    weighted = (
        (
            word,
            max(_SYNTHETIC_WEIGHT, _SYNTHETIC_FRACTION * doc_freq / len(word_variants)),
        )
        for word_variants, doc_freq in zip(variants, doc_freqs)
        for word in word_variants
    )
    return dict(islice(weighted, _WORDS_PER_PASS // 4))


def _generate_obfuscations(word: str) -> list[str]:
    """Generate positive examples by inserting ``*`` at each interior position of ``word``."""
    return [f"{word[:i]}*{word[i:]}" for i in range(1, len(word))]


def _generate_hard_negatives(
    word: str, letters: list[str], rng: np.random.Generator
) -> list[str]:
    """Generate words that share just a trigram with a toxic word, as unseen clean words may."""

    def sample_letters(length: int) -> str:
        return "".join(rng.choice(letters, length))

    trigrams = [word[i : i + 3] for i in range(len(word) - 2) if len(word) > 4]
    return trigrams + [
        sample_letters(i) + gram + sample_letters(len(word) - i - 3)
        for i, gram in enumerate(trigrams)
    ]
