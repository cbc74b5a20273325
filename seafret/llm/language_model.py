"""Score texts with an n-gram model backed by a log-frequency Bloom filter, or an exact baseline.

Both models train on the ``text`` column of every input row, without deduplication. Both score each
row (doc_id, text) using only its text, preserve the other columns and overwrite existing output
columns. A null or empty text consists of just the end token. If the training set is empty, every
token has probability 1.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from seafret.llm import log_bloom
from seafret.llm.gram_tables import (
    BucketCodec,
    GramTable,
    NgramLookup,
    look_up_by_broadcast,
    look_up_by_shuffle,
)
from seafret.llm.words import segment_sums
from seafret.settings import Setting

ORDER = 2

# Weight of the lower-order distribution, in pseudo-counts per context.
PRIOR_STRENGTH = 300.0

# Broadcast threshold for the Bloom filter. Larger filters are probed per bucket via a shuffle.
FILTER_BROADCAST_BYTES = Setting("spark.seafret.llm.filterBroadcastBytes", 128 << 20)


@dataclass(frozen=True)
class BloomModel:
    """An n-gram model with Dirichlet smoothing (MacKay and Peto, 1995) over quantised counts."""

    table: GramTable

    @classmethod
    def train(cls, docs: DataFrame, order: int = ORDER) -> "BloomModel":
        """Count all n-grams of up to ``order`` tokens and store them in a filter sized to fit."""
        codec = BucketCodec(np.uint32, np.uint8, log_bloom.build, log_bloom.probe)
        return cls(GramTable.count(docs, order, codec))

    def score(
        self,
        docs: DataFrame,
        prior_strength: float = PRIOR_STRENGTH,
        baseline: "UnigramBaseline | None" = None,
    ) -> DataFrame:
        """Add ``score``, each text's log10 probability, using a broadcast or shuffle lookup.

        If ``baseline`` is given, its columns are added too. Texts are still shuffled at most once.
        """
        n_texts = self.table.n_texts
        n_tokens = self.table.n_tokens
        n_types = self.table.n_types

        def compute_log_probs(
            levels: np.ndarray, offsets: np.ndarray
        ) -> dict[str, np.ndarray]:
            counts = np.minimum(log_bloom.expected_counts(levels[0]), n_tokens)
            probs = (counts + 1) / (n_tokens + n_types + 1)
            for ngram_levels in levels[1:]:
                context_counts = np.roll(counts, 1)
                context_counts[offsets[:-1]] = n_texts
                # An n-gram cannot outnumber its prefix or suffix; this removes many false positives.
                counts = np.minimum(
                    log_bloom.expected_counts(ngram_levels),
                    np.minimum(counts, context_counts),
                )
                probs = (counts + prior_strength * probs) / (
                    context_counts + prior_strength
                )
            return {"score": segment_sums(np.log10(probs), offsets)}

        model_lookup = NgramLookup(self.table, compute_log_probs, "score double")
        baseline_lookups = [baseline.lookup()] if baseline else []
        if self.table.n_bytes > FILTER_BROADCAST_BYTES.of(docs.sparkSession):
            return look_up_by_shuffle(docs, model_lookup, *baseline_lookups)
        scored = look_up_by_broadcast(docs, model_lookup)
        return (
            look_up_by_shuffle(scored, *baseline_lookups)
            if baseline_lookups
            else scored
        )


@dataclass(frozen=True)
class UnigramBaseline:
    """A baseline unigram model with exact token counts and add-one smoothing."""

    table: GramTable

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramBaseline":
        """Compute exact token counts over ``docs``."""
        codec = BucketCodec(
            np.uint64, np.uint64, _encode_exact_counts, _look_up_exact_counts
        )
        return cls(GramTable.count(docs, 1, codec))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``."""
        return look_up_by_shuffle(docs, self.lookup())

    def lookup(self) -> NgramLookup:
        """Return the lookup that computes the output columns of ``score`` from token counts."""
        denominator = self.table.n_tokens + self.table.n_types + 1

        def compute_scores(
            counts: np.ndarray, offsets: np.ndarray
        ) -> dict[str, np.ndarray]:
            return {
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(counts[0] > 0, offsets),
                "base_score": segment_sums(
                    np.log10((counts[0] + 1) / denominator), offsets
                ),
            }

        return NgramLookup(
            self.table, compute_scores, "n_tokens long, n_known long, base_score double"
        )


def _encode_exact_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    return keys.tobytes() + counts.tobytes()


def _look_up_exact_counts(listing: bytes, keys: np.ndarray) -> np.ndarray:
    stored_keys, counts = np.frombuffer(listing or bytes(16), np.uint64).reshape(2, -1)
    indices = stored_keys[:-1].searchsorted(keys)
    return counts[indices] * (stored_keys[indices] == keys)
