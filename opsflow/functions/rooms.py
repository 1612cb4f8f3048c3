"""Parse room numbers from free-text locations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsflow.functions.text import to_number

DIGITS_PATTERN = r"\p{Nd}+"


def room_text(location: Column | str) -> Column:
    """Extract the first sequence of Unicode digits verbatim; null if absent."""
    return F.regexp_substr(location, F.lit(DIGITS_PATTERN))


def extract_room_number(location: Column | str) -> Column:
    """Parse the first digit sequence: `教学楼0302` and `教学楼３０２` are both room 302."""
    return to_number(F.regexp_extract(location, DIGITS_PATTERN, 0))


def count_numbers(location: Column | str) -> Column:
    """Count the separate digit sequences in `location`."""
    return F.regexp_count(location, F.lit(DIGITS_PATTERN))


def format_rooms(rooms: Column) -> Column:
    """Format an array of rooms for an alert message, e.g. `{104, 302}` or `{}`."""
    return F.format_string("{%s}", F.array_join(rooms.cast("array<string>"), ", "))
