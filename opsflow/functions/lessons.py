"""Parse headers, dates, times and teachers from the cells of manually written timetables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsflow.functions.text import (
    strip,
    create_literal_map,
    to_number,
    remove_whitespace,
)

Headers = Mapping[str, Sequence[str]]

# Accepted header aliases for each required column. The first is the column's name in reports,
# and validation errors are reported in this order.
ROLE_HEADERS = {
    "date_text": ("日期", "日期时间"),
    "slot_text": ("时间", "时段", "上课时间"),
    "content": ("内容", "教学内容", "课程内容", "授课内容"),
    "teacher": ("主讲人", "教师", "讲师", "授课教师"),
    "title": ("职务职称", "职称", "职务", "身份"),
    "location": ("上课地点", "地点", "授课地点"),
}

# Patterns for morning, afternoon and evening with their lesson hours; the first match wins.
DAY_PERIODS = (
    ("上午|早", ("9:00", "11:00")),
    ("午", ("14:00", "16:00")),
    ("晚|夜", ("18:00", "20:00")),
)
DEFAULT_HOURS = ("9:00", "11:00")

# Import format labels: unnamed course, internal staff, external teacher and teaching form "none".
UNNAMED_COURSE = "未命名课程"
INTERNAL_AFFILIATION = "校内"
EXTERNAL_AFFILIATION = "校外"
TEACHING_FORM = "无"

# Month, trailing day and time range. Lookbehinds keep matching linear on long digit sequences.
MONTH_PATTERN = r"(?<!\p{Nd})(\p{Nd}++)月"
DAY_PATTERN = r"(?<!\p{Nd})(\p{Nd}++)[日号]?\z"
TIME_PATTERN = r"\p{Nd}{1,2}[:：]\p{Nd}{2}"
RANGE_SEPARATOR_PATTERN = "[-—～至]"
TIME_RANGE_PATTERN = TIME_PATTERN + RANGE_SEPARATOR_PATTERN + TIME_PATTERN


def resolve_headers(overrides: Headers | None) -> Headers:
    """Validate site-specific header `overrides` and merge them over `ROLE_HEADERS`."""
    for role, names in (overrides or {}).items():
        if role not in ROLE_HEADERS or isinstance(names, str) or not names:
            raise ValueError(
                f"{role} must be one of {[*ROLE_HEADERS]}, with a list of headers."
            )
    return {**ROLE_HEADERS, **(overrides or {})}


def match_header_role(
    header_cell: Column | str, headers: Headers = ROLE_HEADERS
) -> Column:
    """Map a header to its required column name, ignoring whitespace; null if unmatched."""
    roles = {
        "".join(name.split()): role for role, names in headers.items() for name in names
    }
    return F.try_element_at(create_literal_map(roles), remove_whitespace(header_cell))


def _extract_zero_padded(text: Column | str, pattern: str) -> Column:
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(F.length(digits) == 1, F.concat(F.lit("0"), digits)).when(
        digits != "", digits
    )


def extract_month(date_cell: Column | str) -> Column:
    """Extract the first number directly before 月, zero-padded to two digits; null if absent."""
    return _extract_zero_padded(date_cell, MONTH_PATTERN)


def extract_day(date_cell: Column | str) -> Column:
    """Extract the trailing number, before an optional 日 or 号, zero-padded; null if absent."""
    return _extract_zero_padded(date_cell, DAY_PATTERN)


def extract_time_range(content: Column | str) -> Column:
    """Extract the first time range as [start, end] with ASCII colons; null if absent."""
    return F.split(
        F.translate(F.regexp_substr(content, F.lit(TIME_RANGE_PATTERN)), "：", ":"),
        RANGE_SEPARATOR_PATTERN,
    )


def day_period_to_time_range(slot: Column) -> Column:
    """Map the day period in `slot` to its [start, end] times; null if unmatched."""
    return F.coalesce(
        *(F.when(slot.rlike(regex), F.lit([*hours])) for regex, hours in DAY_PERIODS)
    )


def make_lesson_timestamp(
    year: Column | int, month: Column | str, day: Column | str, time: Column | str
) -> Column:
    """Build a timestamp from its parts; null if it is invalid or the year is not four digits."""
    parts = [
        month,
        day,
        F.substring_index(time, ":", 1),
        F.substring_index(time, ":", -1),
    ]
    numbers = [to_number(part, "int") for part in parts]
    timestamp = F.try_make_timestamp_ntz(
        F.lit(year).try_cast("int"), *numbers, F.lit(0)
    )
    return F.when(F.lit(year).between(1000, 9999), timestamp)


def course_name(content: Column | str) -> Column:
    """Remove time ranges from the course text, falling back to `UNNAMED_COURSE` if left empty."""
    name = strip(F.regexp_replace(content, TIME_RANGE_PATTERN, ""))
    return F.when(name == "", UNNAMED_COURSE).otherwise(name)


def clean_teacher(cell: Column | str) -> Column:
    """Remove the spaces used to align short names. Expects trimmed input."""
    return F.translate(cell, " \u3000", "")


def clean_location(cell: Column | str) -> Column:
    """Remove the line breaks used to fit a location in a narrow column. Expects trimmed input."""
    return F.translate(cell, "\r\n", "")


def infer_affiliation(teacher: Column, title: Column) -> Column:
    """Classify teachers with a title as internal and others as external; empty if no teacher."""
    return (
        F.when(teacher == "", "")
        .when(title != "", INTERNAL_AFFILIATION)
        .otherwise(EXTERNAL_AFFILIATION)
    )
