"""Score document quality by the share of text in content lines rather than boilerplate."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    lit,
    sequence,
    split,
    struct,
    transform,
)

from seafret.functions.expressions import let
from seafret.llm.crf import ChainField
from seafret.llm.sampling import SampleLimits, sample_labelled_texts
from seafret.llm.words import (
    Words,
    hash_ngrams,
    sizes_to_offsets,
    offsets_to_segment_ids,
    offsets_to_positions,
    iter_slices_by_bytes,
    segment_sums,
    mix64,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Line feature weights before training. Positive values favour content over boilerplate.
PRIOR_WEIGHTS = {
    "bias": 0.0,
    "log_words": 0.7,
    "ends_sentence": 1.5,
    "short_word_share": 1.0,
    "letterless_word_share": -10.0,
    "stutter_share": -6.0,
    "repeat_word_share": -1.0,
    "symbol_share": -20.0,
    "digit_share": -5.0,
    "capital_share": -5.0,
    "is_duplicate": -3.0,
}
DEFAULT_CRF = ChainField(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = b'.!?"'
_PRIOR_STRENGTH = 1.0
_RUN_LINES = 8
_CHAIN_LINES = 32
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " content_share double, boilerplate_lines array<long>"
)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts; the lines of text ``i`` start at ``offsets[i]``."""

    offsets: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split ``texts`` on line feeds and compute per-line counts and features."""
        words = Words.of(texts, lower=False)
        data, hashes = words.data, words.hashes()
        newlines = np.flatnonzero(data == ord("\n"))
        word_offsets = np.searchsorted(words.starts, newlines)
        non_blank = np.flatnonzero(np.diff(word_offsets))
        starts = newlines[non_blank] + 1
        ends = newlines[non_blank + 1]
        offsets = np.searchsorted(starts, words.text_starts)
        text_ids = offsets_to_segment_ids(offsets)

        def sum_per_line(word_values: np.ndarray) -> np.ndarray:
            return segment_sums(word_values, word_offsets)[non_blank]

        def count_bytes(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), newlines))[non_blank]

        word_sizes = words.ends - words.starts
        is_letter = _in_char_range(data | 0x20, "a", "z") | (data >= 0x80)
        has_letter = np.logical_or.reduceat(is_letter, words.starts)
        n_words = np.diff(word_offsets)[non_blank]
        counts = {
            "n_words": n_words,
            "word_chars": sum_per_line(word_sizes) - count_bytes(data >> 6 == 0b10),
            "n_symbols": count_bytes(
                np.isin(data, np.frombuffer(_SYMBOLS, np.uint8), kind="sort")
            ),
            "n_dup_lines": _flag_duplicates(data.tobytes(), text_ids, starts, ends),
            "n_repeat_words": sum_per_line(
                _in_repeated_trigrams(hashes, words.offsets)
            ),
        }
        last_bytes = data[words.ends[word_offsets[non_blank + 1] - 1] - 1]
        repeats_previous = (hashes == np.roll(hashes, 1)) & (
            offsets_to_positions(word_offsets) > 0
        )
        features = {
            "bias": np.ones(len(non_blank)),
            "log_words": np.log(np.minimum(n_words, 32)),
            "ends_sentence": np.isin(last_bytes, [*_SENTENCE_ENDS]),
            "short_word_share": sum_per_line(has_letter & (word_sizes <= 4)) / n_words,
            "letterless_word_share": sum_per_line(~has_letter) / n_words,
            "stutter_share": sum_per_line(repeats_previous) / n_words,
            "repeat_word_share": counts["n_repeat_words"] / n_words,
            "symbol_share": counts["n_symbols"] / counts["word_chars"],
            "digit_share": count_bytes(_in_char_range(data, "0", "9"))
            / counts["word_chars"],
            "capital_share": count_bytes(_in_char_range(data, "A", "Z"))
            / counts["word_chars"],
            "is_duplicate": counts["n_dup_lines"],
        }
        line_numbers = (
            non_blank - np.searchsorted(newlines, words.text_starts - 1)[text_ids]
        )
        return cls(
            offsets,
            line_numbers,
            counts,
            np.column_stack([features[name] for name in PRIOR_WEIGHTS]),
        )


def train(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ChainField:
    """Train the CRF on a sample of ``docs`` within ``limits``; ``labels`` marks good docs with 1.

    Null ids, texts and labels are skipped. Returns ``DEFAULT_CRF`` unless both classes are present.
    """
    return fit(*sample_labelled_texts(docs, labels, limits))


def fit(texts: pa.Array, is_good: np.ndarray) -> ChainField:
    """Fit the CRF, using each text's label for all of its lines.

    Short runs of lines from good and bad texts are shuffled into training chains, so that the CRF
    also sees transitions between content and boilerplate.
    """
    if is_good.all() or not is_good.any():
        return DEFAULT_CRF
    batches = [Lines.of(texts[chunk]) for chunk in iter_slices_by_bytes(texts)]
    line_counts = np.concatenate([np.diff(lines.offsets) for lines in batches])
    run_ids = np.cumsum(
        offsets_to_positions(sizes_to_offsets(line_counts)) % _RUN_LINES == 0
    )
    order = np.argsort(mix64(run_ids), kind="stable")
    chains = order[: len(order) - len(order) % _CHAIN_LINES].reshape(-1, _CHAIN_LINES)
    features = np.vstack([lines.features for lines in batches])
    labels = np.repeat(is_good, line_counts)
    return DEFAULT_CRF.refined(features[chains], labels[chains], _PRIOR_STRENGTH)


def compute_quality_metrics(text: Column, crf: ChainField) -> Column:
    """Return a struct of counts for ``text`` and metrics from the line labels ``crf`` predicts.

    - ``n_words`` and ``word_chars``: number of words, and of code points in those words
    - ``n_symbols``: number of characters from ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words inside a repeated trigram
    - ``content_share``: fraction of ``word_chars`` in content lines
    - ``boilerplate_lines``: zero-based line numbers of the remaining non-blank lines

    All metrics are zero for a null or blank text. The result depends only on the row's own text.
    """

    @arrow_udf(_METRICS_SCHEMA)
    def line_quality(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_metrics(texts[chunk], crf)
                for chunk in iter_slices_by_bytes(texts)
            ]
        )

    return line_quality(text)


def fails_base_rules(metrics: Column) -> Column:
    """Check ``compute_quality_metrics`` output for a text that is too short or too repetitive."""
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return (metrics["n_words"] < MIN_WORDS) | is_repetitive


def passes_quality_filter(
    metrics: Column, min_content_share: float = MIN_CONTENT_SHARE
) -> Column:
    """Check whether a text's ``metrics`` pass the base rules and meet ``min_content_share``."""
    return ~fails_base_rules(metrics) & (metrics["content_share"] >= min_content_share)


def remove_boilerplate(text: Column, metrics: Column) -> Column:
    """Remove the lines of ``text`` that ``metrics`` flags as boilerplate. Nulls are preserved."""
    lines = split(text, "\n").alias("lines")
    line_numbers = sequence(lit(0).cast("long"), array_size(lines) - 1)
    retained_numbers = array_except(line_numbers, metrics["boilerplate_lines"]).alias(
        "staying"
    )

    def select_retained_lines(doc: Column) -> Column:
        return transform(doc["staying"], lambda i: doc["lines"][i])

    return array_join(let(struct(lines, retained_numbers), select_retained_lines), "\n")


def _compute_batch_metrics(texts: pa.Array, crf: ChainField) -> pa.StructArray:
    lines = Lines.of(texts)
    is_content = crf.decode(lines.features, lines.offsets)
    columns = {
        name: segment_sums(counts, lines.offsets)
        for name, counts in lines.counts.items()
    }
    content_chars = segment_sums(lines.counts["word_chars"] * is_content, lines.offsets)
    columns["content_share"] = content_chars / np.maximum(columns["word_chars"], 1)
    list_offsets = sizes_to_offsets(segment_sums(~is_content, lines.offsets))
    columns["boilerplate_lines"] = pa.ListArray.from_arrays(
        list_offsets, lines.numbers[~is_content]
    )
    return pa.record_batch(columns).to_struct_array()


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _flag_duplicates(
    data: bytes, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    first_seen = {}
    lines = enumerate(zip(text_ids.tolist(), starts.tolist(), ends.tolist()))
    first_indices = [
        first_seen.setdefault((text_id, data[start:end]), i)
        for i, (text_id, start, end) in lines
    ]
    return np.array(first_indices, np.int64) < np.arange(len(first_indices))


def _in_repeated_trigrams(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    # Partial trigrams at the start of a text are unique within it, so they need no mask.
    salts = np.repeat(mix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    trigrams = hash_ngrams(hashes, offsets, 3) + salts
    _, inverse, counts = np.unique(trigrams, return_inverse=True, return_counts=True)
    is_repeat_end = counts[inverse] > 1
    return is_repeat_end | np.roll(is_repeat_end, -1) | np.roll(is_repeat_end, -2)
