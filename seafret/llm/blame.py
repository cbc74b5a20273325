"""Attribute document-level toxicity labels to individual words."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seafret.llm.string_kernel import encode_code_points
from seafret.llm.words import (
    hash_ngrams,
    sizes_to_offsets,
    offsets_to_segment_ids,
    offsets_to_positions,
    iter_slices_by_bytes,
    mix64,
)

_CHAR_NGRAM_LENGTHS = (3, 5, 16)
# A word or n-gram can indicate toxicity only if its toxic-to-clean count ratio exceeds this.
_MIN_ODDS = 4
# Documents explained by one stronger n-gram may be duplicates, so cap their count at this value.
_EXPLAINED_TEXTS = 2
_NO_EVIDENCE_SCORE = -50.0
_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class _ToxicNgram:
    """A character n-gram that is significantly overrepresented in toxic documents."""

    evidence: float
    n_rivals: int
    n_clean: float
    texts: set[int]
    words: np.ndarray


def attribute_toxicity_to_words(
    vocabulary: pa.Array,
    token_ids: np.ndarray,
    doc_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's attributed toxic document count and its clean document frequency.

    Occurrence ``i`` is word ``token_ids[i]`` in document ``doc_ids[i]``. A word that contains a toxic
    n-gram and appears in multiple toxic documents gets full attribution for each. In the remaining
    toxic documents, the top-scoring word gets a weight that grows with its margin over the others.
    """
    word_ids, doc_ids = _distinct_pairs(token_ids, doc_ids)
    n_toxic = np.bincount(word_ids[is_toxic[doc_ids]], minlength=len(vocabulary))
    n_clean = np.bincount(word_ids[~is_toxic[doc_ids]], minlength=len(vocabulary))
    is_candidate = (n_toxic > _MIN_ODDS * n_clean) & (
        pc.utf8_length(vocabulary).to_numpy() > 0
    )
    if not is_candidate.any():
        return np.zeros(len(vocabulary)), n_clean
    pair_mask = is_candidate[word_ids] & is_toxic[doc_ids]
    word_ids = word_ids[pair_mask]
    doc_ids = doc_ids[pair_mask]
    prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    scores, toxic_ngrams = _score_char_ngrams(
        vocabulary, n_clean, word_ids, doc_ids, prior
    )

    is_toxic_word = np.zeros(len(vocabulary), bool)
    for ngram in _select_independent_ngrams(toxic_ngrams, prior):
        is_toxic_word[ngram.words] = n_toxic[ngram.words] > 1
    attribution = np.where(is_toxic_word, n_toxic, 0.0)
    for doc_id in np.setdiff1d(doc_ids, doc_ids[is_toxic_word[word_ids]]):
        doc_words = word_ids[doc_ids == doc_id]
        odds = np.exp(scores[doc_words] - scores[doc_words].max())
        attribution[doc_words[odds == 1]] += odds.sum() ** -2
    return attribution, n_clean


def _score_char_ngrams(
    vocabulary: pa.Array,
    n_clean: np.ndarray,
    word_ids: np.ndarray,
    doc_ids: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, list[_ToxicNgram]]:
    """Return each word's highest character n-gram score and all n-grams with a positive score."""
    candidates, inverse = np.unique(word_ids, return_inverse=True)
    code_points, offsets = encode_code_points(vocabulary.take(candidates))
    sizes = np.diff(offsets)[inverse]
    char_word_ids = candidates[offsets_to_segment_ids(offsets)]
    char_indices = np.repeat(offsets[inverse], sizes) + offsets_to_positions(
        sizes_to_offsets(sizes)
    )
    best_scores = np.full(len(vocabulary), _NO_EVIDENCE_SCORE)
    toxic_ngrams = []
    for length in _CHAR_NGRAM_LENGTHS:
        hashes = hash_ngrams(mix64(code_points), offsets, length)
        hashes, ngram_ids = np.unique(hashes, return_inverse=True)
        doc_ngrams, doc_postings = _distinct_pairs(
            ngram_ids[char_indices], np.repeat(doc_ids, sizes)
        )
        word_ngrams, word_postings = _distinct_pairs(ngram_ids, char_word_ids)
        clean_counts = _count_in_clean_texts(hashes, length, vocabulary, n_clean)
        scores = _penalised_log_likelihood_ratio(
            np.bincount(doc_ngrams), clean_counts, len(hashes), prior
        )
        np.maximum.at(best_scores, char_word_ids, scores[ngram_ids])
        for ngram_id in np.flatnonzero(scores > 0):
            bounds = np.int32([ngram_id, ngram_id + 1])
            matched_docs = set(
                doc_postings[slice(*doc_ngrams.searchsorted(bounds))].tolist()
            )
            matched_words = word_postings[slice(*word_ngrams.searchsorted(bounds))]
            toxic_ngrams.append(
                _ToxicNgram(
                    scores[ngram_id],
                    len(hashes),
                    clean_counts[ngram_id],
                    matched_docs,
                    matched_words,
                )
            )
    return best_scores, toxic_ngrams


def _count_in_clean_texts(
    ngram_hashes: np.ndarray, length: int, vocabulary: pa.Array, n_clean: np.ndarray
) -> np.ndarray:
    """Count each n-gram in the words of clean documents. ``ngram_hashes`` must be ascending."""
    counts = np.zeros(len(ngram_hashes))
    for batch in iter_slices_by_bytes(vocabulary, _CHARS_PER_BATCH):
        code_points, offsets = encode_code_points(vocabulary[batch])
        hashes = hash_ngrams(mix64(code_points), offsets, length)
        indices = ngram_hashes[:-1].searchsorted(hashes)
        weights = np.repeat(n_clean[batch], np.diff(offsets)) * (
            ngram_hashes[indices] == hashes
        )
        counts += np.bincount(indices, weights, len(ngram_hashes))
    return counts


def _penalised_log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, n_candidates: int, prior: float
) -> np.ndarray:
    """Compute a log-likelihood ratio with a multiple-testing penalty for ``n_candidates`` n-grams."""
    toxic_rate = (n_toxic + prior / 10) / (n_toxic + n_clean + 1 / 10)
    llr = n_toxic * np.log(toxic_rate / prior) + n_clean * np.log(
        (1 - toxic_rate) / (1 - prior)
    )
    return np.where(
        n_toxic > _MIN_ODDS * n_clean, llr - math.log(n_candidates), _NO_EVIDENCE_SCORE
    )


def _select_independent_ngrams(
    ngrams: list[_ToxicNgram], prior: float
) -> list[_ToxicNgram]:
    """Drop n-grams that merely co-occur with a stronger one, e.g. rare words in duplicated text."""
    selected = []
    for ngram in sorted(ngrams, key=lambda ngram: -ngram.evidence):
        max_overlap = max(
            (len(ngram.texts & other.texts) for other in selected), default=0
        )
        n_docs = len(ngram.texts) - max(0, max_overlap - _EXPLAINED_TEXTS)
        if (
            _penalised_log_likelihood_ratio(
                n_docs, ngram.n_clean, ngram.n_rivals, prior
            )
            > 0
        ):
            selected.append(ngram)
    return selected


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = left.astype(np.int64) << 32
    pairs += right
    pairs.sort()
    pairs = np.append(pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]])
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
