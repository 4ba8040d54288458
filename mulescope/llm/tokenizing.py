"""Tokenize full texts with the ``tokenizers`` library, caching each word's token ids per task."""

import os
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from mulescope.llm.tasks import split_text_batches
from mulescope.llm.text_arrays import RaggedArray

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_BYTES = 2**23
_MAX_CACHED_WORDS = 850_000
_WORDS_PER_CALL = 64

# A Unicode noncharacter that delimits the words within a single tokenizer call.
_WORD_SEPARATOR = chr(0xFDD0)

# Covers every kind of word boundary that texts are split on.
_PROBE_TEXT = (
    "One two,  three.\nIt's 4 5!\n\n Six?! seven:\N{NO-BREAK SPACE}  8 \t é à; "
    "x\N{COMBINING ACUTE ACCENT}.y \n"
)


@contextmanager
def portion_sized_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batches that Spark sends to Python at the tokenizer's batch size.

    Larger batches would only take up JVM and Python buffer memory on top of the word cache. The
    limit is a thread-local property, so other queries are unaffected. A limit set on the session
    takes precedence.
    """
    previous_limit = spark.sparkContext.getLocalProperty(_BATCH_BYTES_SETTING)
    spark.sparkContext.setLocalProperty(
        _BATCH_BYTES_SETTING, str(_TEXT_BATCH_BYTES * 15 // 16)
    )
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_BATCH_BYTES_SETTING, previous_limit)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the end id appended to every document."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, file_name: str, end_id: int, directory: str | None = None) -> Self:
        """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        """Yield size-limited batches with the token ids of each ``text``, end id appended."""
        encoder = None
        for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
            encoder = encoder or WordCache(self.definition)
            yield batch, self._ended(encoder.encode(batch["text"]))
        # The Python worker is reused for other tasks, so release the cache's memory.
        del encoder
        pa.default_memory_pool().release_unused()

    def _ended(self, ids: RaggedArray) -> RaggedArray:
        end = np.array(self.end_id, ID_TYPE).tobytes()
        return RaggedArray.of_binary(
            pc.binary_join_element_wise(ids.to_binary(), end, b""), ID_TYPE
        )


class WordCache:
    """A tokenizer wrapper that returns the same token ids from a bounded per-word cache.

    Texts are split only where common BPE pre-tokenizers also split them. If splitting changes the
    token ids of a probe text, the cache falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = _load_tokenizer_without_limits(definition)
        self._tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        self._words = self._ids = pa.array([], pa.binary())
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_words = True
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT])).values.tolist() == expected
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids without adding special tokens. Nulls count as empty."""
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        while (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > 2 * _TEXT_BATCH_BYTES
        ):
            n_retained = len(self._words) * 7 // 8
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        n_cached = len(self._words)
        encoded_words, text_offsets = self._number_words(texts)
        self._words = encoded_words.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(self._words[n_cached:]).to_binary()]
        )
        ids = RaggedArray.of_binary(
            self._ids.take(encoded_words.indices[n_cached:]), ID_TYPE
        )
        return RaggedArray(ids.values, ids.offsets[text_offsets])

    def _number_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Dictionary-encode cached words, then input words; also return each text's word offset."""
        text_bytes = RaggedArray.of_binary(texts)
        bounds = (
            _find_word_boundaries(text_bytes)
            if self._cuts_words
            else text_bytes.offsets
        )
        words = pa.concat_arrays(
            [self._words, RaggedArray(text_bytes.values, bounds).to_binary()]
        )
        return words.dictionary_encode(), np.searchsorted(bounds, text_bytes.offsets)

    def _tokenize(self, words: pa.Array) -> RaggedArray:
        words = words.cast(pa.string())
        if pc.any(pc.match_substring(words, _WORD_SEPARATOR)).as_py():
            texts = words.to_pylist()
            encodings = _load_tokenizer_without_limits(self._definition).encode_batch(
                texts, add_special_tokens=False
            )
            ids = np.array(
                [token for encoding in encodings for token in encoding.ids], ID_TYPE
            )
            return RaggedArray.of_lengths(ids, np.array(list(map(len, encodings))))
        bounds = [*range(0, len(words), _WORDS_PER_CALL), len(words)]
        word_batches = pa.ListArray.from_arrays(bounds, words)
        id_buffer = array("I")
        encode = self._tokenizer.encode_batch_fast
        for text in pc.binary_join(word_batches, _WORD_SEPARATOR).to_pylist():
            id_buffer.fromlist(
                encode([text + _WORD_SEPARATOR], add_special_tokens=False)[0].ids
            )
        ids = np.array(id_buffer, ID_TYPE)
        is_sep = ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        return RaggedArray.of_lengths(
            ids[~is_sep], np.diff(np.flatnonzero(is_sep), prepend=-1) - 1
        )


def _load_tokenizer_without_limits(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Splits fall before whitespace that follows visible ASCII or precedes a letter, and between a
    letter and any of ``.,;:!?``. A newline before a letter becomes its own word. Non-ASCII bytes
    never trigger a split, since they may be whitespace or combining characters. Neither does a
    symbol after whitespace, since it may start a special token.
    """
    data = texts.values
    is_visible = data - ord("!") <= ord("~") - ord("!")
    is_letter = (data | ord(" ")) - ord("a") <= ord("z") - ord("a")
    is_newline = data == ord("\n")
    is_space = is_newline | (data == ord(" "))
    is_punctuation = reduce(np.logical_or, (data == char for char in b".,;:!?"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    # Don't look ahead past the end of a text: the next byte belongs to a different one.
    is_letter[texts.offsets[texts.offsets < len(data)]] = False
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[1:-1] |= is_newline[:-1] & is_letter[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
