"""Batch tokenization using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split at boundaries shared by all common
pre-tokenizers, and each distinct word is encoded once and cached. If word-level encoding changes
the token ids of a probe text, the tokenizer falls back to encoding whole texts.
"""

import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siltbed.llm import arrays

BYTES_PER_BATCH = 4 << 20

_REMEMBERED_BYTES = 20 << 20
_WORDS_PER_CALL = 128
_PROBE_TEXT = (
    "It's 12.5% of\tthe text,\n\n  née \u0301x...\n(Done!)\r\nIn a-b 1 000   ΑΣ c. \n"
)


def tokenizer_path(name: str) -> str:
    """Return the path of file ``name`` in the directory set by the ``TOKENIZER_DIR`` variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without adding special tokens and appends ``end_id`` to each.

    The tokenizer file is only required on the driver.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        ids, offsets = self.without_ends(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def without_ends(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode text fragments like :meth:`__call__`, but without appending ``end_id``."""
        return _get_caching_tokenizer(self._definition).encode(
            *arrays.flatten_to_bytes(texts)
        )


class _CachingTokenizer:
    """A tokenizer that caches token ids by word and is reused across a worker's tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [_PROBE_TEXT, *(token.content for token in added_tokens), _PROBE_TEXT]
        )
        self._by_word = True
        word_level_ids, _ = self.encode(*arrays.flatten_to_bytes(pa.array([probe])))
        self._by_word = [word_level_ids.tolist()] == self._ask([probe.encode()])

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = (
            _find_word_starts(data, offsets) if self._by_word else np.unique(offsets)
        )
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        codes = words.indices.to_numpy().astype(np.intp)
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[codes]
        ids = self._ids[arrays.ranges(starts[codes], lengths)]
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._words = self._words[: len(self._words) // 2]
            self._bounds = self._bounds[: len(self._words) + 1]
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        ids = [self._ids[: self._bounds[-1]]]
        bounds = [self._bounds]
        for batch in batched(new_words.to_numpy(False), _WORDS_PER_CALL):
            encoded = self._ask(batch)
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            bounds.append(bounds[-1][-1] + np.cumsum(list(map(len, encoded))))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(bounds)
        return cache_indices[:-1]

    def _ask(self, words: Iterable[bytes]) -> list[list[int]]:
        texts = [word.decode(errors="replace") for word in words]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=1)
def _get_caching_tokenizer(tokenizer_json: str) -> _CachingTokenizer:
    return _CachingTokenizer(tokenizer_json)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Splits at text offsets, at unambiguous starts of whitespace runs, and where punctuation
    (``!`` through ``.``) follows an ASCII letter.
    """

    def between(values: np.ndarray, low: int, high: int) -> np.ndarray:
        return values - np.uint8(low) <= high - low

    is_split = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_split[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1 to E3.
    is_split[2:-1] &= data[:-2] != 0xC2
    is_split[3:-1] &= ~between(data[:-3], 0xE1, 0xE3)
    is_split[1:-1] |= between(before | 0x20, ord("a"), ord("z")) & between(
        after, ord("!"), ord(".")
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)
