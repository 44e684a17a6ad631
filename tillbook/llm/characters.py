"""Character class counts for text in any script."""

import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from tillbook.llm.words import code_points, segment_ids

_FIRST_RARE_IDEOGRAPH = 0x20000
_IDEOGRAPH_RANGE_END = 0x323B0


class CharClass(IntEnum):
    """Character classes. `SMALL` covers lowercase letters and the letters of caseless scripts."""

    SMALL = 0
    CAPITAL = 1
    MARK = 2
    DIGIT = 3
    SPACE = 4
    LINE_BREAK = 5
    PUNCTUATION = 6
    EMPHASIS = 7
    SYMBOL = 8


_CHAR_CLASS_BY_CATEGORY = {
    "L": CharClass.SMALL,
    "M": CharClass.MARK,
    "N": CharClass.DIGIT,
    "P": CharClass.PUNCTUATION,
}


def _classify_char(character: str) -> CharClass:
    if character.isspace():
        return CharClass.LINE_BREAK if character == "\n" else CharClass.SPACE
    if character in "!?¡¿！？":
        return CharClass.EMPHASIS
    if character in "#%&*@\\_{}•":
        return CharClass.SYMBOL
    category = unicodedata.category(character)
    return (
        CharClass.CAPITAL
        if category == "Lu"
        else _CHAR_CLASS_BY_CATEGORY.get(category[0], CharClass.SYMBOL)
    )


@cache
def _build_char_class_table() -> np.ndarray:
    classes = [
        _classify_char(chr(codepoint)) for codepoint in range(_FIRST_RARE_IDEOGRAPH)
    ]
    return np.array(
        classes
        + [CharClass.SMALL] * (_IDEOGRAPH_RANGE_END - _FIRST_RARE_IDEOGRAPH)
        + [CharClass.SYMBOL],
        np.uint8,
    )


def classify_code_points(codepoints: np.ndarray) -> np.ndarray:
    """Return the `CharClass` of each code point."""
    return _build_char_class_table().take(codepoints, mode="clip")


def count_char_classes(texts: pa.Array) -> np.ndarray:
    """Count the characters of each class in each text. The result is indexed by `CharClass`, then by text."""
    codepoints, offsets = code_points(texts)
    flat_idx = segment_ids(np.diff(offsets)) * len(CharClass) + classify_code_points(
        codepoints
    )
    return (
        np.bincount(flat_idx, minlength=len(texts) * len(CharClass))
        .reshape(len(texts), len(CharClass))
        .T
    )
