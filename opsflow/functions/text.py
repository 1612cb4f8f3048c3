"""Whitespace, digit and file name helpers for text that mixes ASCII and full-width characters."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F; U+3000 is the highest such code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"
# Every visible ASCII character has a full-width equivalent, in the same code point order.
FULL_WIDTH_FORMS = "".join(map(chr, range(0xFF01, 0xFF5F)))
ASCII_FORMS = "".join(map(chr, range(0x21, 0x7F)))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace from `text`."""
    return F.btrim(text, F.lit(WHITESPACE))


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace from `text`."""
    return F.translate(text, WHITESPACE, "")


def normalize_text(text: Column | str) -> Column:
    """Lowercase `text`, convert full-width characters to ASCII and remove whitespace."""
    return F.lower(F.translate(text, FULL_WIDTH_FORMS + WHITESPACE, ASCII_FORMS))


def to_number(digits: Column | str, data_type: str = "bigint") -> Column:
    """Cast ASCII or full-width digits to `data_type`; null for other scripts or on overflow."""
    # A failed cast incurs an internal exception, so skip it for the common case of empty input.
    value = F.translate(digits, FULL_WIDTH_DIGITS, ASCII_DIGITS).try_cast(data_type)
    return F.when(F.octet_length(digits) > 0, value)


def create_literal_map(mapping: Mapping[str, str]) -> Column:
    """Build a map literal, hex-encoding keys and values so they can contain any character."""
    literals = (
        f"string(X'{text.encode().hex()}')" for pair in mapping.items() for text in pair
    )
    return F.expr(f"map({', '.join(literals)})")


def base_name(path: Column | str) -> Column:
    """Return the part of `path` after the last slash."""
    return F.substring_index(path, "/", -1)
