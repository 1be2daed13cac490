"""Transliteration and phonetic keys for fuzzy matching across accents, punctuation and scripts.

These are used only to find and describe candidate name matches, never as warehouse keys.
"""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

# The Unicode blocks of accented Latin, Cyrillic, hiragana and katakana.
_UNICODE_BLOCKS = (range(0x00C0, 0x0250), range(0x0400, 0x0460), range(0x3041, 0x30FB))
_LETTER_NAME_PATTERN = re.compile(
    r"(?:LATIN SMALL|CYRILLIC SMALL|HIRAGANA|KATAKANA) LETTER (.+?)(?: WITH .*)?"
)
# Letters that transliterations often add or omit, and consonants that they use interchangeably.
_IGNORED_LETTERS = "aeiouhwy"
_CONSONANT_EQUIVALENTS = {"c": "k", "q": "k", "j": "z", "l": "r", "x": "s"}


def _build_transliteration_map() -> dict[str, str]:
    """Map characters to Latin letters by Unicode name, e.g. EL to l, KA to k and IE to e."""
    mapping = {}
    for char in (chr(code_point) for block in _UNICODE_BLOCKS for code_point in block):
        match = _LETTER_NAME_PATTERN.fullmatch(unicodedata.name(char, ""))
        if match and not match[1].endswith("SIGN"):
            letter_name = match[1].split()[-1].lower()
            consonants = [letter for letter in letter_name if letter not in "aeiouy"]
            mapping[char] = consonants[0] if consonants else letter_name[-1]
    return mapping


_TRANSLITERATION_MAP = _build_transliteration_map()


def transliterate_name(key: Column | str) -> Column:
    """Transliterate a lower-case name to Latin, removing a leading "the" and non-alphanumerics."""
    latin = translate(
        key, "".join(_TRANSLITERATION_MAP), "".join(_TRANSLITERATION_MAP.values())
    )
    return regexp_replace(latin, r"^\s*the\s+|[^\p{L}\p{N}]", "")


def phonetic_key(transliterated_name: Column | str) -> Column:
    """Collapse repeated letters, normalise similar consonants, and drop vowels, h, w and y."""
    collapsed = regexp_replace(transliterated_name, r"(\p{L})\1+", "$1")
    return translate(
        collapsed,
        "".join(_CONSONANT_EQUIVALENTS) + _IGNORED_LETTERS,
        "".join(_CONSONANT_EQUIVALENTS.values()),
    )
