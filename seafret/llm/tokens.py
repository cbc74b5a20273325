"""Tokenise documents and split them into chunks of token ids."""

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from seafret.llm.parcels import pack
from seafret.llm.words import (
    split_batches_by_bytes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    offsets_to_positions,
)

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

_BATCH_BYTES = 8 << 20
_REMEMBERED_BYTES = 64 << 20
_TEXTS_PER_CALL = 256

# Latin-1 letters, optionally followed by a full stop or comma.
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_LETTERS = [letter for letter in map(chr, range(256)) if letter.isalpha()]
_WHITESPACE_PROBE = "  Fog's\tedge,\r\n\n 12  \x0bkm\x0coff . "


class Encoder:
    """A tokenizer with two fast paths, each enabled only if it gives the same ids on probe inputs.

    If whitespace between words does not affect the ids, each word is encoded once and cached. If
    preprocessing only lower-cases plain words and splits off their punctuation, they go directly to
    the model, bypassing the normaliser and pre-tokenizer regex that dominate the run time.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_only = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._model_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        full_text_ids = _ids(self._tokenizer, pa.array([_WHITESPACE_PROBE]))
        per_word_ids = _ids(self._tokenizer, pa.array(_WHITESPACE_PROBE.split()))
        self._by_word = full_text_ids.flatten() == per_word_ids.flatten()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            added + [f"{c}og{c}{end}" for c in _LETTERS for end in ("", ".", ",")]
        )
        self._has_plain_words = self._ids_by_kind(probe) == _ids(self._tokenizer, probe)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            encoded = _ids(self._tokenizer, texts)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        encoded = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.take(words.offsets).to_numpy(),
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Look up the cached words in the batch to avoid building a hash table of the larger cache.
        batch_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = (
            self._ids_by_kind(misses)
            if self._has_plain_words
            else _ids(self._tokenizer, misses)
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _ids_by_kind(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain = pc.utf8_lower(words.filter(is_plain))
        plain = pc.replace_substring(pc.replace_substring(plain, ".", " ."), ",", " ,")
        id_arrays = [
            _ids(self._tokenizer, words.filter(~is_plain)),
            _ids(self._model_only, plain),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), append ``end_id``, and split every ``max_tokens`` tokens.

    Each chunk has its doc_id, its index ``piece``, its ``start`` and ``length`` in the document,
    and ``token_ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only
    ``end_id``. Null ids are kept, rows are not deduplicated, and other columns are ignored.
    ``tokenizer_file`` uses the ``tokenizers`` format and is read only on the driver.
    """
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in state.value:
            state.value["encoder"] = Encoder(state.value["definition"])
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            ids, offsets = state.value["encoder"].encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            chunk_offsets = sizes_to_offsets(-(-doc_lengths // max_tokens))
            rows = offsets_to_segment_ids(chunk_offsets)
            chunk_indices = offsets_to_positions(chunk_offsets)
            lengths = np.minimum(
                max_tokens, doc_lengths[rows] - chunk_indices * max_tokens
            )
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_tokens,
                "length": lengths,
                "token_ids": pack(
                    np.insert(ids.astype("<u4"), offsets[1:], end_id), lengths
                ),
            }
            yield pa.record_batch(columns)
        # Release Arrow's pooled memory so that later tasks on this worker can use it.
        pa.default_memory_pool().release_unused()

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def _ids(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids, offsets = array("I"), [0]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = (
            texts.slice(start, _TEXTS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, np.asarray(ids))
