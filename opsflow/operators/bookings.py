"""Derive booked rooms from the published schedule and the manually maintained ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.rooms import count_numbers, extract_room_number, room_text
from opsflow.operators.relational import latest

SCHEDULE_ROW_KEYS = ["site_id", "day", "source", "row_no"]
VERSION_ORDER = ["landed_at", "booking_id"]

DEFAULT_CLASS_IDS = ("c0", "c1")
# Published lessons are included only if their location contains this keyword ("teaching").
LOCATION_KEYWORD = "教学"


def get_latest_bookings(bookings: DataFrame) -> DataFrame:
    """Return the latest version of each schedule row. A correction replaces the entire row."""
    return latest(bookings, SCHEDULE_ROW_KEYS, VERSION_ORDER)


def filter_eligible_bookings(
    latest_bookings: DataFrame, class_ids: Sequence[str] = DEFAULT_CLASS_IDS
) -> DataFrame:
    """Keep all ledger rows, plus the published schedule's finalized rows for `class_ids`."""
    is_final = F.expr("source = 'published' AND published") & F.col("class_id").isin(
        *class_ids
    )
    return latest_bookings.filter(F.expr("source = 'ledger'") | is_final)


def extract_rooms(locations: DataFrame, keyword: str = LOCATION_KEYWORD) -> DataFrame:
    """Extract the distinct rooms per site, day and source, with a booking count for each."""
    return (
        locations.filter(
            F.expr("source = 'ledger'") | F.col("location").contains(keyword)
        )
        .groupBy(
            "site_id", "day", "source", extract_room_number("location").alias("room")
        )
        .agg(F.count("*").alias("n_bookings"))
        .filter("room IS NOT NULL")
    )


def booked_rooms(
    bookings: DataFrame,
    class_ids: Sequence[str] = DEFAULT_CLASS_IDS,
    keyword: str = LOCATION_KEYWORD,
) -> DataFrame:
    """Return the booked rooms per source, given all ingested versions of the schedule rows."""
    return extract_rooms(
        filter_eligible_bookings(get_latest_bookings(bookings), class_ids), keyword
    )


def audit_locations(
    latest_bookings: DataFrame, keyword: str = LOCATION_KEYWORD
) -> DataFrame:
    """Return each distinct location with its parsed room and a `verdict` on parse quality."""
    verdict = (
        F.when(F.isnull("room_text"), "no_digits")
        .when(F.isnull("room"), "unusable")
        .when(count_numbers("location") > 1, "several_numbers")
        .when(F.expr("room_text != string(room)"), "text_differs")
        .otherwise("plain")
    )
    return (
        latest_bookings.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("site_id").alias("n_sites"))
        .withColumns(
            {
                "room_text": room_text("location"),
                "room": extract_room_number("location"),
            }
        )
        .withColumns(
            {"verdict": verdict, "has_keyword": F.col("location").contains(keyword)}
        )
        .select(
            "location",
            "room_text",
            "room",
            "verdict",
            "has_keyword",
            "n_rows",
            "n_sites",
        )
    )
