"""Text normalization and fixed-width formatting."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    length,
    lit,
    lpad,
    rpad,
    translate,
    trim,
)

# The characters with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip_white_space(text: Column | str) -> Column:
    """Remove Unicode white space from both ends; `trim` removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A to Z only, so that the result has the same length in every locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column | str) -> Column:
    """Normalize text so that comparisons ignore surrounding spaces and ASCII case."""
    return lower_ascii(trim(text))


def align_left(value: Column, width: int) -> Column:
    """Right-pad to `width` code points. Longer values are not truncated."""
    text = value.cast("string")
    return rpad(text, greatest(length(text), lit(width)), " ")


def align_right(value: Column, width: int) -> Column:
    """Left-pad to `width` code points. Longer values are not truncated."""
    text = value.cast("string")
    return lpad(text, greatest(length(text), lit(width)), " ")
