"""Extract normalised words from text, along with variants that undo obfuscated spellings.

Each whitespace-delimited token is lower-cased and stripped of non-letters. The few tokens that look
obfuscated also produce variants, which are added without replacing any other form of the token.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seafret.llm.string_kernel import encode_code_points
from seafret.llm.words import offsets_to_segment_ids

# Digits and symbols used as substitutes for similar-looking letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_MIN_SPACED_LETTERS = 3

# Batches of word variants, with the position of each variant's source token in the token stream.
_VariantBatches = Iterator[tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class Halves:
    """Prefixes (``heads``) and suffixes (``tails``) of words split in two.

    ``ordinary`` holds the prefixes and suffixes that are also common words.
    """

    heads: pa.Array
    tails: pa.Array
    ordinary: pa.Array

    @classmethod
    def of(cls, words: list[str], common_words: pa.Array) -> "Halves":
        """Build the prefixes and suffixes from every two-way split of ``words``."""
        splits = [(word[:i], word[i:]) for word in words for i in range(1, len(word))]
        prefixes, suffixes = (
            pa.array(sorted({split[n] for split in splits}), pa.string())
            for n in (0, 1)
        )
        is_fragment = pc.is_in(common_words, pa.concat_arrays([prefixes, suffixes]))
        return cls(prefixes, suffixes, common_words.filter(is_fragment))


def readings(
    texts: pa.Array, halves: Halves | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of ``texts``, and the word index and text index of each occurrence.

    In addition to their normalised forms, "a,fog", "f0g", "fooog" and "f o g" all produce "fog". So
    does "fo g", if both parts are in ``halves`` and at least one is not a common word. A null text
    produces no words.
    """
    token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    tokens = pc.utf8_lower(encoded.dictionary)
    normalised = _strip_non_letters(tokens)
    codes = encoded.indices.to_numpy()
    has_letters = (pc.utf8_length(normalised).to_numpy() > 0)[codes]
    codes = codes[has_letters]
    text_ids = token_lists.value_parent_indices().to_numpy()[has_letters]
    variants, positions = zip(
        *_split_joined_words(tokens, codes),
        *_decode_leetspeak(tokens, codes),
        *_collapse_repeated_chars(normalised, codes),
        *_join_spaced_letters(normalised, codes, text_ids),
        *(_join_split_words(normalised, codes, text_ids, halves) if halves else ()),
    )
    encoded_words = pa.concat_arrays([normalised, *variants]).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    codes = np.concatenate([word_ids[codes], word_ids[len(normalised) :]])
    return (
        encoded_words.dictionary,
        codes,
        np.concatenate([text_ids, text_ids[np.concatenate(positions)]]),
    )


def _split_joined_words(tokens: pa.Array, codes: np.ndarray) -> _VariantBatches:
    positions = _find_marked_positions(
        pc.match_substring_regex(tokens, r"\pL\PL+\pL"), codes
    )
    parts = pc.split_pattern_regex(tokens.take(codes[positions]), r"[^\pL\pM\pN]+")
    yield _strip_non_letters(parts.flatten()), positions[
        parts.value_parent_indices().to_numpy()
    ]


def _decode_leetspeak(tokens: pa.Array, codes: np.ndarray) -> _VariantBatches:
    positions = _find_marked_positions(
        pc.match_substring_regex(tokens, f"[{''.join(_LEETSPEAK_MAP)}]"), codes
    )
    words = tokens.take(codes[positions])
    for symbol, letter in _LEETSPEAK_MAP.items():
        words = pc.replace_substring(words, symbol, letter)
    yield _strip_non_letters(words), positions


def _collapse_repeated_chars(
    normalised: pa.Array, codes: np.ndarray
) -> _VariantBatches:
    chars, offsets = encode_code_points(normalised)
    is_triple = (chars[2:] == chars[1:-1]) & (chars[2:] == chars[:-2])
    positions = _find_marked_positions(
        np.bincount(
            offsets_to_segment_ids(offsets)[2:][is_triple], minlength=len(normalised)
        )
        > 0,
        codes,
    )
    words = normalised.take(codes[positions]).dictionary_encode()
    for replacement in (r"\1", r"\1\1"):
        collapsed = [
            _REPEATED_CHAR_PATTERN.sub(replacement, word)
            for word in words.dictionary.to_pylist()
        ]
        yield pa.array(collapsed, pa.string()).take(words.indices), positions


def _join_spaced_letters(
    normalised: pa.Array, codes: np.ndarray, text_ids: np.ndarray
) -> _VariantBatches:
    """Join runs of single-letter tokens into words.

    Also yield variants without the first and/or last letter, which may be a real word such as "a".
    """
    positions = _find_marked_positions(pc.equal(pc.utf8_length(normalised), 1), codes)
    is_start = (np.diff(positions, prepend=-2) > 1) | (
        np.diff(text_ids[positions], prepend=-1) > 0
    )
    offsets = np.append(np.flatnonzero(is_start), len(positions))
    long_enough = np.diff(offsets) >= _MIN_SPACED_LETTERS
    runs = pa.ListArray.from_arrays(offsets, normalised.take(codes[positions])).filter(
        long_enough
    )
    words = pc.binary_join(runs, "")
    starts = positions[is_start][long_enough]
    for variants in (words, pc.utf8_slice_codeunits(words, 0, -1)):
        yield variants, starts
        yield pc.utf8_slice_codeunits(variants, 1), starts


def _join_split_words(
    normalised: pa.Array, codes: np.ndarray, text_ids: np.ndarray, halves: Halves
) -> _VariantBatches:
    is_suffix = np.asarray(pc.is_in(normalised, halves.tails))
    is_common = np.asarray(pc.is_in(normalised, halves.ordinary))
    positions = _find_marked_positions(pc.is_in(normalised, halves.heads), codes[:-1])
    prefixes = codes[positions]
    suffixes = codes[positions + 1]
    can_join = is_suffix[suffixes] & ~(is_common[prefixes] & is_common[suffixes])
    can_join &= text_ids[positions] == text_ids[positions + 1]
    words = pc.binary_join_element_wise(
        normalised.take(prefixes[can_join]), normalised.take(suffixes[can_join]), ""
    )
    yield words, positions[can_join]


def _find_marked_positions(
    mask: pa.Array | np.ndarray, codes: np.ndarray
) -> np.ndarray:
    return np.flatnonzero(np.asarray(mask)[codes])


def _strip_non_letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(words, r"\PL+", "")
