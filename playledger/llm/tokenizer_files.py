"""Load JSON tokenizer files for the ``tokenizers`` library and encode batches of texts."""

import json
import os
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playledger.llm.ragged import RaggedArray
from playledger.llm.words import WordCache

# Split pattern for vocabularies with end-of-word markers: contractions, letters, a digit, symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that preserve word boundaries and letter-symbol boundaries.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition. ``directory`` defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver, so executors do not need access to it.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def _drops_whitespace(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0] == _WORD_PRETOKENIZER
        and all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
        and all(
            len(f"<{token['content']}>".split()) == 1
            for token in config["added_tokens"]
        )
    )


def _letter_symbol_boundary_pattern(config: dict) -> str:
    """Build a regex matching a Latin letter followed by a symbol not used in any added token."""
    reserved_chars = "".join(token["content"] for token in config["added_tokens"])
    symbols = "".join(
        f"\\{symbol}" for symbol in string.punctuation if symbol not in reserved_chars
    )
    return f"([A-Za-zà-öø-ÿ])([{symbols or ' '}])"


class LibraryEncoder:
    """Encoder using the ``tokenizers`` library, without added special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words, so each
    distinct word is encoded once and cached. Such tokenizers also split between letters and symbols,
    so "word" and "word," need no separate cache entries. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.definition = tokenizer_json
        self.by_word = _drops_whitespace(config)
        self.letter_then_sign = _letter_symbol_boundary_pattern(config)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, built lazily in the process that first uses it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encode_words(self) -> WordCache:
        return WordCache(self.packed_ids, np.int32)

    def packed_ids(self, text: str) -> bytes:
        """Encode one text and return its token ids as packed 32-bit integers."""
        return array(
            "i", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if self.by_word:
            spaced_texts = pc.replace_substring_regex(
                texts, self.letter_then_sign, r"\1 \2"
            )
            return self._encode_words(spaced_texts)
        return RaggedArray.of_buffers(
            [self.packed_ids(text) for text in texts.to_pylist()], np.int32
        )
