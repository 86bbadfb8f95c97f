"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lendgauge.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

MAX_CACHED_FRAGMENTS = 1_000_000
MAX_CACHED_BYTES = 32 << 20
_FRAGMENTS_PER_TEXT = 64
_TEXTS_PER_CALL = 32
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Encodes texts to the same ids as tokenizing them in full, appending ``end_id`` to each.

    No special tokens are added, and special-token strings in the input are treated as plain text.

    A byte-level tokenizer never merges across words, so its input is split into fragments at
    guaranteed pre-tokenizer boundaries, and each worker caches the ids per fragment.
    Other tokenizers receive the full texts.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        if end_id < 0:
            raise ValueError("end_id must not be negative")
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_count = max(*tokenizer.get_vocab().values(), end_id) + 1
        self._end_id = end_id
        use_cache = _is_plain_byte_level_bpe(json.loads(tokenizer.to_str()))
        encode = (
            _FragmentCache(tokenizer).encode
            if use_cache
            else partial(_encode_each, tokenizer)
        )
        # Workers reuse their copy of a broadcast variable, so the cache stays warm across tasks.
        self._encode = spark.sparkContext.broadcast(encode)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text."""
        ids, offsets = self._encode.value(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _FragmentCache:
    """Bounded cache of token ids per fragment, in flat arrays. Cache state never affects results."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cached = pa.array([], pa.string())
        self._ids = np.empty(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text."""
        self._make_room()
        fragments, text_offsets = _split_fragments(texts)
        encoded = fragments.dictionary_encode()
        slots = self._slots(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _make_room(self) -> None:
        """Evict the newer half while over capacity, since frequent fragments tend to be seen first."""
        while (
            len(self._cached) > MAX_CACHED_FRAGMENTS
            or self._cached.nbytes + self._ids.nbytes > MAX_CACHED_BYTES
        ):
            new_size = len(self._cached) // 2
            self._cached, self._offsets = (
                self._cached[:new_size],
                self._offsets[: new_size + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]

    def _slots(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct fragment, encoding and inserting cache misses."""
        matches = pc.index_in(self._cached, fragments)
        slots = np.full(len(fragments), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = fragments.filter(slots < 0)
        slots[slots < 0] = len(self._cached) + np.arange(len(misses))
        ids, offsets = self._encode_joined(misses)
        self._cached = pa.concat_arrays([self._cached, misses])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return slots

    def _encode_joined(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated fragments to amortize per-text overhead, about the cost of one word.

        Fragments are joined only at pre-tokenizer boundaries, and ids are mapped back by byte offset.
        """
        content, offsets = flatten_bytes(fragments)
        is_boundary = ~_is_word_start(content)[offsets]
        is_boundary[::_FRAGMENTS_PER_TEXT] = True
        joined = to_binary_array(content, offsets[is_boundary]).view(pa.string())
        ids, _ = _encode_each(self._tokenizer, joined)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _encode_each(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    # Avoid oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.encode_special_tokens = True
    ids, lengths = [], []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
        batch_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.extend(chain.from_iterable(batch_ids))
        lengths.extend(map(len, batch_ids))
    return np.array(ids, "<u4"), lengths_to_offsets(lengths)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer applies only byte-level regex splitting and plain BPE merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in config["added_tokens"])
    )


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments, returning the flat fragment array and each text's offset in it.

    The byte-level regex always splits between an ASCII letter and a following ASCII non-letter, and
    before a space followed by a non-whitespace character.
    """
    content, offsets = flatten_bytes(texts)
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = _is_word_start(content)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(content, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _is_word_start(content: np.ndarray) -> np.ndarray:
    """Flag spaces known to precede non-whitespace, with one entry per byte plus the end offset."""
    is_non_whitespace = content > 0x20
    for lead_byte in _SPACE_LEAD_BYTES:
        is_non_whitespace &= content != lead_byte
    is_start = np.zeros(len(content) + 1, bool)
    is_start[:-2] = (content[:-1] == 0x20) & is_non_whitespace[1:]
    return is_start
