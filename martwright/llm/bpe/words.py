"""Pre-tokenization: split texts into the words that BPE merges are applied to.

Words are normalized UTF-8. Each special token is encoded as a one-byte word, using a byte that is invalid in UTF-8.
"""

import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    change_mask,
    split_words,
    flatten_to_bytes,
    flatten_with_spaces,
    translate,
)

SPECIAL_BYTES = range(0xF8, 0xFF)

_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Normalizer and pre-tokenizer steps of tokenizer configs that lowercase text and drop whitespace.
_LOWER_CASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPACE, _LETTER, _SYMBOL, _ALONE, _WIDE = range(5)


def byte_alphabet() -> str:
    """Return the byte-level BPE alphabet. Visible bytes map to themselves, the rest to code points from U+0100 up."""
    placeholders = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(placeholders))
        for byte in range(256)
    )


def create_splitter(config: dict) -> "Splitter":
    """Create the fastest splitter compatible with the tokenizer config."""
    steps = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *config["pre_tokenizer"].get("pretokenizers", []),
    ]
    special_tokens = [token["content"] for token in config["added_tokens"]]
    # The tokenizers library is only used for normalization and pre-tokenization.
    config_without_model = {
        **config,
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    tokenizer = Tokenizer.from_str(json.dumps(config_without_model))
    return (LowerCaseSplitter if steps == _LOWER_CASE_NORMALIZERS else Splitter)(
        tokenizer, special_tokens
    )


class Splitter:
    """Splits texts one at a time using the normalizer and pre-tokenizer of any byte-level tokenizer."""

    def __init__(self, tokenizer: Tokenizer, special_tokens: list[str]):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_words = {
            token: bytes([byte]) for token, byte in zip(special_tokens, SPECIAL_BYTES)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        self._to_bytes = {ord(char): byte for byte, char in enumerate(byte_alphabet())}

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into a list of words."""
        return pa.array(
            [self._around_specials(text, self._words) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    def _around_specials(
        self, text: str, convert: Callable[[str], list[bytes]]
    ) -> list[bytes]:
        converted = []
        for index, part in enumerate(self._special.split(text)):
            converted += [self._special_words[part]] if index % 2 else convert(part)
        return converted

    def _normalise(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _words(self, text: str) -> list[bytes]:
        pre_tokens = self._pre_tokenizer.pre_tokenize_str(self._normalise(text))
        return [
            word.translate(self._to_bytes).encode("latin-1") for word, _ in pre_tokens
        ]


class LowerCaseSplitter(Splitter):
    """Splits whole batches into runs of letters, runs of symbols, single digits and English contractions.

    Each distinct character's class and normalization behavior are looked up in the tokenizer once and cached, so the
    result doesn't depend on the Unicode version of Python or Arrow.
    """

    def __init__(self, tokenizer: Tokenizer, special_tokens: list[str]):
        super().__init__(tokenizer, special_tokens)
        ascii_classes = bytes(self._kind(chr(byte)) for byte in range(128))
        self._byte_kinds = ascii_classes + bytes(
            _ALONE if byte in SPECIAL_BYTES else _WIDE for byte in range(128, 256)
        )
        self._kinds: dict[int, int] = {}
        self._plainness: dict[int, bool] = {}

    def split(self, texts: pa.Array) -> pa.ListArray:
        content, offsets = flatten_with_spaces(self._normalise_all(texts))
        char_classes = translate(content, self._byte_kinds)
        multibyte_indices = np.flatnonzero(char_classes == _WIDE)
        char_classes[multibyte_indices] = _map_characters_cached(
            content[multibyte_indices], self._kind, self._kinds
        )

        is_start = change_mask(char_classes) | (char_classes == _ALONE)
        is_start[multibyte_indices[content[multibyte_indices] < 0xC0]] = False
        for contraction in _CONTRACTION.finditer(content.data):
            apostrophe, end = contraction.span()
            if is_start[apostrophe]:
                is_start[apostrophe + 1], is_start[end] = False, True
        return split_words(content, offsets, is_start, char_classes != _SPACE)

    def _normalise_all(self, texts: pa.Array) -> pa.Array:
        """Lowercase the whole batch, falling back to the tokenizer's normalizer where lowercasing isn't enough."""
        content, offsets = flatten_to_bytes(texts)
        multibyte_indices = np.flatnonzero(content >= 0x80)
        fallback_indices = multibyte_indices[
            _map_characters_cached(
                content[multibyte_indices], self._is_plain, self._plainness
            )
            == 0
        ]
        needs_fallback = np.zeros(len(texts), bool)
        needs_fallback[np.searchsorted(offsets, fallback_indices, "right") - 1] = True
        for token in self._special_words:
            needs_fallback |= pc.match_substring_regex(
                texts, re.escape(token)
            ).to_numpy(zero_copy_only=False)
        normalized = [
            b"".join(
                self._around_specials(
                    text, lambda part: [self._normalise(part).encode()]
                )
            )
            for text in texts.filter(needs_fallback).to_pylist()
        ]
        lowercased = pc.utf8_lower(texts).cast(pa.binary())
        return pc.replace_with_mask(
            lowercased, needs_fallback, pa.array(normalized, pa.binary())
        )

    def _kind(self, char: str) -> int:
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        count_when_doubled = len(pre_tokenize(char + char))
        count_after_letter = len(pre_tokenize("a" + char))
        if count_when_doubled != 1:
            return _ALONE if count_when_doubled else _SPACE
        return _LETTER if count_after_letter == 1 else _SYMBOL

    def _is_plain(self, char: str) -> bool:
        """Return whether lowercasing is enough to normalize the character, regardless of adjacent characters."""
        is_hangul_jamo = "ᄀ" <= char <= "ᇿ"
        if is_hangul_jamo or unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn"):
            return False
        return self._normalise(char) in (" ", pc.utf8_lower(char).as_py())


def _map_characters_cached(
    content: np.ndarray, func: Callable[[str], int], cache: dict[int, int]
) -> np.ndarray:
    """Apply ``func`` to each multi-byte character and return one result per byte, memoizing in ``cache``."""
    code_points = np.frombuffer(
        content.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    encoded = pa.array(code_points).dictionary_encode()
    distinct = encoded.dictionary.to_pylist()
    cache.update(
        {
            code_point: func(chr(code_point))
            for code_point in distinct
            if code_point not in cache
        }
    )
    char_results = np.array([cache[code_point] for code_point in distinct], np.uint8)[
        encoded.indices.to_numpy()
    ]
    return char_results[np.cumsum(content >= 0xC0) - 1]
