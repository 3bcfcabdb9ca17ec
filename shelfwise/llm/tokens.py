"""Encode text batches as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwise.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets
from shelfwise.llm.text import TextBatch
from shelfwise.llm.word_cache import WordCache

MAX_REMEMBERED_BYTES = 48 * 1024 * 1024
_CALL_SIZE = 2000
_JOINED_WORDS = 64
# Tokenizer steps that never depend on context beyond the whitespace after a word.
_LOCAL_NORMALIZERS = ("NFC", "NFD", "Lowercase")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WHITESPACE_PRE_TOKENIZERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int | None = None
    literal_specials: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        folder: str | None = None,
        *,
        end_id: int | None = None,
        literal_specials: bool = False,
    ) -> Vocabulary:
        """Load ``name`` from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable.

        With ``literal_specials``, special token strings in the input are encoded as ordinary text.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        return cls(path.read_text(encoding="utf-8"), end_id, literal_specials)

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: little-endian uint16 if every id fits, otherwise uint32."""
        return _get_encoder(self).id_type

    def encode(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text.

        No special tokens are added, except ``end_id`` after every text, including empty ones.
        """
        ids, offsets = _get_encoder(self).encode(batch)
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)


class _Encoder:
    """Encodes each distinct word once and caches the result across a worker's batches.

    This matches whole-text encoding only if no token can span two words. If the tokenizer
    definition doesn't guarantee that, it falls back to whole texts, which is several times slower.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = vocabulary.literal_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        definition = json.loads(vocabulary.definition)
        self._by_words = _preserves_word_boundaries(definition)
        token_to_id = self._tokenizer.get_vocab()
        max_id = max(*token_to_id.values(), vocabulary.end_id or 0)
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._widths = (
            _get_token_byte_lengths(definition, token_to_id) if self._by_words else None
        )
        self._cache = WordCache(self.id_type)

    def encode(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(batch.texts), np.uint8)
        text_offsets = lengths_to_offsets(batch.lengths)
        is_boundary = (
            _find_word_ends(data) if self._by_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(to_binary_array(data, boundaries))

        entries = self._entries(segments.dictionary)
        ids, offsets = self._cache.ids_of(entries, segments.indices.to_numpy())
        self._cache.shrink_to(MAX_REMEMBERED_BYTES)
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _entries(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any misses."""
        entries = self._cache.find(segments)
        if self._widths is not None:
            misses = np.flatnonzero(entries < 0)
            misses = misses[_can_be_joined(segments.take(misses))]
            words = segments.take(misses)
            entries[misses] = self._cache.add(words, *self._encode_joined(words))
        misses = np.flatnonzero(entries < 0)
        remaining = segments.take(misses)
        entries[misses] = self._cache.add(remaining, *self._encode_each(remaining))
        return entries

    def _encode_each(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = [segment.decode(errors="replace") for segment in segments.to_pylist()]
        encoded = [
            encoding.ids
            for start in range(0, len(texts), _CALL_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _CALL_SIZE], add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
        return ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words, then recover per-word offsets from token byte lengths."""
        data, offsets = from_binary_array(words)
        chunk_offsets = np.append(offsets[:-1:_JOINED_WORDS], offsets[-1])
        ids, _ = self._encode_each(to_binary_array(data, chunk_offsets))
        return ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)


def _can_be_joined(segments: pa.Array) -> np.ndarray:
    """Flag the segments that ``_find_word_ends`` would split apart again after concatenation.

    If any segment is invalid UTF-8, none are flagged.
    """
    data, offsets = from_binary_array(segments)
    try:
        segments.cast(pa.large_string())
    except pa.ArrowInvalid:
        return np.zeros(len(segments), bool)
    return (
        _is_separator(data[offsets[:-1]])
        & _ends_non_whitespace_char(data)[offsets[1:] - 1]
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the positions where a space or newline follows a known non-whitespace character."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = _ends_non_whitespace_char(data)[:-1] & _is_separator(data[1:])
    return is_end


def _ends_non_whitespace_char(data: np.ndarray) -> np.ndarray:
    mask = (data > 0x20) & (data < 0x7F)
    mask[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    mask[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xED)
    return mask


def _is_separator(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _get_token_byte_lengths(definition: dict, ids: dict[str, int]) -> np.ndarray | None:
    """Return each token id's byte length, or None if tokens may not map exactly to input bytes."""
    model = definition["model"]
    added_tokens = definition.get("added_tokens", ())
    if (
        definition.get("normalizer")
        or (definition["pre_tokenizer"]["type"], model.get("type"))
        != ("ByteLevel", "BPE")
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or not all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        or any(
            token["lstrip"] or not token["content"].isascii() for token in added_tokens
        )
    ):
        return None
    byte_lengths = np.zeros(max(ids.values()) + 1, np.int32)
    byte_lengths[list(ids.values())] = list(map(len, ids))
    return byte_lengths


def _preserves_word_boundaries(definition: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        step = definition.get(name)
        return step.get(sequence_key, [step]) if step else []

    def is_plain_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def splits_words(step: dict) -> bool:
        uses_regex = step == _WORD_PRE_TOKENIZER or (
            is_plain_byte_level(step) and step.get("use_regex", True)
        )
        return uses_regex or step["type"] in _WHITESPACE_PRE_TOKENIZERS

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and splits_words(pre_tokenizers[0])
        and all(map(is_plain_byte_level, pre_tokenizers[1:]))
        and all(
            step["type"] in _LOCAL_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in get_steps("normalizer", "normalizers")
        )
        and not definition["model"].get("dropout")
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in definition.get("added_tokens", ())
        )
    )
