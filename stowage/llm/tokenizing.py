"""Encode text as token ids using vocabulary files that are read once and broadcast to executors."""

from __future__ import annotations

import os
import string
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from stowage.errors import InvalidOption
from stowage.llm.frames import sanitize_text
from stowage.llm.workers import apply_in_batches

#: Bytes per token id, stored as a little-endian unsigned integer.
ID_BYTES = 4

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MAX_VOCABULARY_BYTES = 2**27

# Capacity of each worker's word-to-ids cache. Each entry takes about 40 bytes.
_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 20_000
_BATCH_BYTES = 5_000_000

# Words made of these letters and punctuation marks are unchanged by NFC and NFKC normalization.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[{_LATIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(_TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InvalidOption(
            f"Name the folder that holds {name}, or set {_TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


def broadcast_vocabulary(path: str) -> Broadcast:
    """Broadcast the bytes of a vocabulary file so that executors do not need a local copy."""
    if os.path.getsize(path) > _MAX_VOCABULARY_BYTES:
        raise InvalidOption(f"{path} is too large to be a tokenizer's vocabulary")
    return SparkSession.active().sparkContext.broadcast(Path(path).read_bytes())


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """Encode the full text to packed binary ids using a ``tokenizers`` file.

    No special tokens are added.
    """
    encode = partial(_encode_batch, broadcast_vocabulary(tokenizer_file))
    return apply_in_batches(encode, sanitize_text(text), "binary", _BATCH_BYTES)


def _encode_batch(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    ids, offsets = _get_encoder(vocabulary.value).encode(texts)
    buffers = [
        None,
        pa.py_buffer((offsets * ID_BYTES).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


class _Encoder:
    """A tokenizer wrapper that caches ids per distinct word if the tokenizer discards whitespace.

    If it also ignores case and splits off punctuation, "Word," reuses the ids of "word" and ",".
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        whitespace_probe = "One  word's\tend, , 1 2\n\n of 's the\r\x0b\x0cline "
        self._drops_spaces = self._splits(whitespace_probe, whitespace_probe.split())
        self._shares_stems = all(
            self._splits(f"QuÉs{m}", ["qués", m]) for m in _TRAILING_PUNCTUATION
        )
        # Preprocessing dominates the cost, so a-z words skip it if that gives the same ids.
        lowercase_probe = string.ascii_lowercase
        self._takes_bare_words = self._model_ids(lowercase_probe) == self._ids(
            lowercase_probe
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._drops_spaces:
            ids_per_text = [
                np.array(self._ids(text), "<u4") for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), np.cumsum([0, *map(len, ids_per_text)])
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        look_up = self._look_up_in_parts if self._shares_stems else self._look_up
        ids = look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]

    def _splits(self, text: str, parts: list[str]) -> bool:
        return self._ids(text) == [*chain(*map(self._ids, parts))]

    def _look_up_in_parts(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)), words
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN_LETTERS), "")
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        ids = self._look_up(
            pa.concat_arrays([stems, suffixes]).take(interleaved_indices)
        )
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2].copy(), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words = self._words[: _REMEMBERED_WORDS // 2]
            self._word_ids = self._word_ids[: _REMEMBERED_WORDS // 2]
        # Build the hash table on the small batch and probe it with the large cache to save memory.
        dict_encoded = words.dictionary_encode()
        cache_size = len(self._words)
        matches = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(
            cache_size, cache_size + len(new_words)
        )

        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = (
            self._encode_words(new_words[i : i + _WORDS_PER_CALL]) for i in batch_starts
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        def encode_word(word: str) -> list[int]:
            fast_path_eligible = (
                self._takes_bare_words and word.isascii() and word.isalpha()
            )
            return (
                self._model_ids(word)
                if fast_path_eligible and word.islower()
                else self._ids(word)
            )

        return pa.array(list(map(encode_word, words.to_pylist())), self._word_ids.type)


_get_encoder = lru_cache(maxsize=1)(_Encoder)
