"""Batch tokenization that minimizes calls to the ``tokenizers`` library.

A byte-level BPE tokenizer first splits text into pre-tokens (roughly words) and never merges
across them. This module splits at the same boundaries and encodes each distinct pre-token once.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 2 << 20
_CACHE_BYTES = 32 << 20
_PRE_TOKENS_PER_CALL = 64

_OTHER, _SPACE, _ALPHANUMERIC, _PUNCTUATION = range(4)
_KIND_OF = (
    dict.fromkeys(string.whitespace, _SPACE)
    | dict.fromkeys(string.ascii_letters + string.digits, _ALPHANUMERIC)
    | dict.fromkeys(string.punctuation, _PUNCTUATION)
)
_KINDS = bytes(_KIND_OF.get(chr(byte), _OTHER) for byte in range(256))
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, defaulting to the one in ``TOKENIZER_DIR``.

    A ``.model`` file is read as a SentencePiece model, and any other as ``tokenizers`` JSON.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to hold {DEFAULT_TOKENIZER}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = (
        file.read_bytes()
        if file.suffix == ".model"
        else file.read_text(encoding="utf-8")
    )
    return spark.sparkContext.broadcast({"definition": definition})


def get_worker_encoder(tokenizer_bc: Broadcast) -> Encoder:
    """Return this worker's encoder, stored on the broadcast so its cache persists across tasks."""
    if "encoder" not in tokenizer_bc.value:
        tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
    return tokenizer_bc.value["encoder"]


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of whole texts, about 2 MB each, to bound memory use during encoding."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


class Encoder:
    """Produces the same ids as the library, without added special tokens, truncation or padding.

    ``definition`` is a ``tokenizers`` JSON string or a serialized SentencePiece model.
    """

    def __init__(self, definition: str | bytes):
        config = json.loads(definition) if isinstance(definition, str) else None
        self._library = (
            _load_json(definition) if config else _load_sentencepiece(definition)
        )
        self._can_cut = config is not None and _splits_at_words(config)
        if self._can_cut:
            self._added = [
                token["content"].encode() for token in config["added_tokens"]
            ]
            self._token_bytes = _token_bytes(config)
        self._cache = _PreTokenCache()

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the offsets that delimit each text.

        Boundaries that depend on Unicode tables are left for the library to resolve. If the
        tokenizer uses unsupported pre-tokenization rules, texts are not split at all.
        """
        data, offsets = _to_bytes_and_offsets(texts)
        is_boundary = (
            self._boundaries(data) if self._can_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        return _split_at_offsets(data, splits).dictionary_encode(), np.searchsorted(
            splits, offsets
        )

    def ids(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct pre-tokens, calling the library on cache misses."""
        return self._cache.get(pre_tokens, self._ask_library)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the end offset of each text."""
        pre_tokens, offsets = self.pre_tokens(texts)
        ids = self.ids(pre_tokens.dictionary).take(pre_tokens.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets[1:]]

    def _ask_library(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Encode pre-tokens, concatenating those the library will re-split to cut call overhead."""
        data, offsets = _to_bytes_and_offsets(pre_tokens)
        call_offsets = offsets
        if self._can_cut:
            can_concat = self._boundaries(data)[offsets]
            can_concat[::_PRE_TOKENS_PER_CALL] = False
            call_offsets = offsets[~can_concat]
        encodings = self._library(_split_at_offsets(data, call_offsets).to_pylist())
        ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        if self._can_cut:
            id_offsets = np.cumsum(self._token_bytes[ids]).searchsorted(
                offsets, side="right"
            )
        else:
            id_offsets = np.cumsum([0, *map(len, encodings)])
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _boundaries(self, data: bytes) -> np.ndarray:
        """Return a mask of where whitespace starts or punctuation follows a letter or digit."""
        char_classes = np.frombuffer(data.translate(_KINDS), np.uint8)
        before = char_classes[:-1]
        after = char_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (after == _SPACE) & (before != _SPACE)
        ambiguous = np.flatnonzero(is_boundary[2:-1] & (before[1:] == _OTHER))
        is_boundary[ambiguous + 2] = ~np.isin(
            np.frombuffer(data, np.uint8)[ambiguous], _WIDE_SPACE_BYTES
        )
        is_boundary[1:-1] |= (after == _PUNCTUATION) & (before == _ALPHANUMERIC)
        for token in self._added:
            for match in (
                re.finditer(b"(?=%s)" % re.escape(token), data) if token in data else ()
            ):
                is_boundary[match.start() + 1 : match.start() + len(token)] = False
        return is_boundary


class _PreTokenCache:
    """LRU cache of token ids by pre-token. Evicts the least recently used half when full."""

    def __init__(self):
        self._keys = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._last_used = np.empty(0, np.int64)
        self._uses = 0

    @property
    def nbytes(self) -> int:
        return self._keys.nbytes + self._ids.nbytes

    def get(
        self, keys: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.LargeListArray:
        request_indices = pc.index_in(self._keys, keys)
        cache_indices = np.full(len(keys), -1)
        cache_indices[request_indices.drop_null()] = pc.indices_nonzero(
            request_indices.is_valid()
        )
        new_keys = keys.filter(cache_indices < 0).cast(pa.large_string())
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(len(new_keys))
        self._ids = pa.concat_arrays([self._ids, encode_fn(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._uses += 1
        self._last_used = np.pad(self._last_used, (0, len(new_keys)))
        self._last_used[cache_indices] = self._uses

        result = self._ids.take(cache_indices)
        while self.nbytes > _CACHE_BYTES:
            recent = np.argsort(-self._last_used, kind="stable")[: len(self._keys) // 2]
            self._keys, self._ids = self._keys.take(recent), self._ids.take(recent)
            self._last_used = self._last_used[recent]
        return result


def _load_json(definition: str) -> Callable[[list[str]], list[list[int]]]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return lambda texts: [encoding.ids for encoding in encode(texts)]


def _load_sentencepiece(model: bytes) -> Callable[[list[str]], list[list[int]]]:
    # Import lazily so executors only need the package when a SentencePiece model is used.
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_proto=model).encode
    return lambda texts: list(map(encode, texts))


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _split_at_offsets(data: bytes, edges: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
    )


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer covers all bytes and encodes each pre-token independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    context_flags = ("single_word", "lstrip", "rstrip")
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's byte length, indexed by id. The vocabulary has one character per byte."""
    lengths = {id_: len(token) for token, id_ in config["model"]["vocab"].items()}
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(id_, 0) for id_ in range(max(lengths) + 1)])
