"""Device command planning and schedule reconciliation for booked rooms.

A room is automatic if it is in the site's registry and not marked as denied. Booked rooms are
unique per day and source, so a join on the room matches at most two rows per calendar day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.rooms import format_rooms, room_text
from opsflow.functions.times import at_hour
from opsflow.operators.bookings import booked_rooms
from opsflow.operators.relational import skew_join, get_partition_count

SITE_DAY_KEYS = ["site_id", "day"]
ROOM_KEYS = ["site_id", "room"]
ROOM_DAY_KEYS = ["site_id", "day", "room"]
ROOMS_PER_SALT = 100

# Device protocol: the power operation code, its channel, and the on/off values and hours.
POWER_OPERATION, CHANNEL = "17", "0"
ON, OFF = "1", "0"
ON_HOUR, OFF_HOUR = 7, 22

# The subject reads "timetables disagree"; the body lists the campus system's rooms and the file's.
ALERT_SUBJECT = "课表不一致"
ALERT_BODY = "校园%s；\n文件%s"


def due_at() -> Column:
    """Return the timestamp at which a command is due, based on its `day` and on/off value `v`."""
    return at_hour(F.col("day"), F.expr(f"IF(v = '{ON}', {ON_HOUR}, {OFF_HOUR})"))


def get_available_rooms(
    booked_rooms: DataFrame, site_days: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return booked rooms for planned days and readable sources, with `address` and `is_auto`."""
    available_rooms = skew_join(booked_rooms, site_days, SITE_DAY_KEYS).filter(
        "IF(source = 'ledger', ledger_ok, published_ok)"
    )
    return available_rooms.join(registry, ROOM_KEYS, "left").selectExpr(
        *ROOM_DAY_KEYS, "source", "address", "denied IS FALSE AS is_auto"
    )


def match_rooms_as_text(locations: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up rooms like `get_available_rooms`, but by exact `room_text`: 0302 does not match 302."""
    room_texts = locations.select(
        *SITE_DAY_KEYS, "source", room_text("location").alias("room_text")
    )
    registry_with_text = registry.withColumn("room_text", F.col("room").cast("string"))
    return (
        room_texts.filter("room_text IS NOT NULL")
        .distinct()
        .join(registry_with_text, ["site_id", "room_text"], "left")
        .selectExpr(
            *ROOM_DAY_KEYS,
            "room_text",
            "source",
            "address",
            "denied IS FALSE AS is_auto",
        )
    )


def _collect_rooms(condition: str, alias: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(room) FILTER (WHERE {condition})) AS {alias}"
    )


def room_sets(rooms: DataFrame, site_days: DataFrame) -> DataFrame:
    """List the automatic and manual rooms from `get_available_rooms` per planned day and source."""
    room_lists = rooms.groupBy(*SITE_DAY_KEYS, "source").agg(
        _collect_rooms("is_auto", "auto_rooms"),
        _collect_rooms("NOT is_auto", "manual_rooms"),
    )
    sources = site_days.selectExpr(
        *SITE_DAY_KEYS,
        "stack(2, 'published', published_ok, 'ledger', ledger_ok) AS (source, available)",
    )
    return sources.join(room_lists, [*SITE_DAY_KEYS, "source"], "left").selectExpr(
        *sources.columns,
        "coalesce(auto_rooms, array()) AS auto_rooms",
        "coalesce(manual_rooms, array()) AS manual_rooms",
    )


def _as_commands(room_days: DataFrame, value: str) -> DataFrame:
    return room_days.selectExpr(
        *ROOM_DAY_KEYS,
        f"'{value}' AS v",
        "address",
        f"'{POWER_OPERATION}' AS o",
        f"'{CHANNEL}' AS id",
    ).withColumn("due_at", due_at())


def build_on_commands(rooms: DataFrame) -> DataFrame:
    """Build a morning power-on command for each automatic room, using only ledger bookings."""
    return _as_commands(rooms.filter("source = 'ledger' AND is_auto"), ON)


def expand_room_days(registry: DataFrame, site_days: DataFrame) -> DataFrame:
    """Cross join rooms and days within each site, salting large sites across several tasks."""
    salt_counts = registry.groupBy("site_id").agg(
        F.ceil(F.count("*") / ROOMS_PER_SALT).alias("n_salts")
    )

    def repartition_with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        salted = skew_join(df, salt_counts, ["site_id"]).withColumn(
            "salt", F.expr(salt_sql)
        )
        return salted.drop("n_salts").repartition(
            get_partition_count(df), "site_id", "salt"
        )

    days = repartition_with_salt(site_days, "explode(sequence(0L, n_salts - 1))")
    rooms = repartition_with_salt(registry, "pmod(hash(room), n_salts)")
    return rooms.join(days, ["site_id", "salt"]).drop("salt")


def build_off_commands(site_days: DataFrame, registry: DataFrame) -> DataFrame:
    """Build an evening power-off command per registered room, as any may be switched on manually."""
    return _as_commands(expand_room_days(registry, site_days), OFF)


def commands(rooms: DataFrame, site_days: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the power-on and power-off commands for the planned days."""
    return build_on_commands(rooms).unionByName(build_off_commands(site_days, registry))


def _reconciliation_status_sql(mismatch_condition: str) -> str:
    """Build the SQL for a planned day's `status` from a predicate for mismatched automatic rooms."""
    return f"""CASE WHEN NOT (published_ok AND ledger_ok) THEN 'source_unavailable'
                    WHEN {mismatch_condition} THEN 'mismatch' ELSE 'match' END AS status"""


def reconcile_schedules(rooms: DataFrame, site_days: DataFrame) -> DataFrame:
    """Compare both sources' automatic rooms per planned day, reporting status and differences."""
    room_lists = rooms.groupBy(*SITE_DAY_KEYS).agg(
        _collect_rooms("is_auto AND source = 'published'", "published"),
        _collect_rooms("is_auto AND source = 'ledger'", "ledger"),
    )
    diff_template = "IF(status = 'mismatch', array_except({0}_rooms, {1}_rooms), array()) AS only_{0}"
    return site_days.join(room_lists, SITE_DAY_KEYS, "left").selectExpr(
        *SITE_DAY_KEYS,
        "coalesce(published, array()) AS published_rooms",
        "coalesce(ledger, array()) AS ledger_rooms",
        _reconciliation_status_sql("published_rooms != ledger_rooms"),
        diff_template.format("published", "ledger"),
        diff_template.format("ledger", "published"),
    )


def summarise_days(rooms: DataFrame, site_days: DataFrame) -> DataFrame:
    """Return ledger room counts and reconciliation `status` per planned day, without room lists."""
    counts = (
        rooms.groupBy(*ROOM_DAY_KEYS, "is_auto")
        .agg(
            F.count("*").alias("n_sources"),
            F.expr("bool_or(source = 'ledger') AS in_ledger"),
        )
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            F.expr("count_if(in_ledger AND is_auto) AS n_auto"),
            F.expr("count_if(in_ledger AND NOT is_auto) AS n_manual"),
            F.expr("bool_or(is_auto AND n_sources = 1) AS differs"),
        )
    )
    return site_days.join(counts, SITE_DAY_KEYS, "left").selectExpr(
        *SITE_DAY_KEYS,
        "coalesce(n_auto, 0) AS n_auto_rooms",
        "coalesce(n_manual, 0) AS n_manual_rooms",
        _reconciliation_status_sql("differs"),
    )


def with_alert_text(reconciliation: DataFrame) -> DataFrame:
    """Add the `subject` and `body` of the alert; both are null where the schedules match."""
    needs_alert = F.expr("status != 'match'")
    room_lists = [
        format_rooms(F.col("published_rooms")),
        format_rooms(F.col("ledger_rooms")),
    ]
    return reconciliation.withColumns(
        {
            "subject": F.when(needs_alert, ALERT_SUBJECT),
            "body": F.when(needs_alert, F.format_string(ALERT_BODY, *room_lists)),
        }
    )


def alerts(reconciliation: DataFrame) -> DataFrame:
    """Return one alert per site and day whose schedules differ or could not be compared."""
    unmatched = with_alert_text(reconciliation).filter("status != 'match'")
    return unmatched.select(*SITE_DAY_KEYS, "status", "subject", "body")


def find_late_changes(
    bookings: DataFrame, site_days: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find automatic rooms that differ between the morning-run and final ledger snapshots."""
    ledger = bookings.filter("source = 'ledger'")
    morning_ledger = ledger.filter(F.col("landed_at") <= at_hour(F.col("day"), ON_HOUR))
    final_rooms = booked_rooms(ledger).withColumn("is_final", F.lit(True))
    morning_rooms = booked_rooms(morning_ledger).withColumn("is_final", F.lit(False))
    changed_rooms = (
        final_rooms.unionByName(morning_rooms)
        .groupBy(*ROOM_DAY_KEYS)
        .agg(F.count("*").alias("n_sets"), F.bool_or("is_final").alias("is_final"))
        .filter("n_sets = 1")
        .join(registry.filter("NOT denied"), ROOM_KEYS, "left_semi")
    )
    return skew_join(
        changed_rooms, site_days.filter("ledger_ok"), SITE_DAY_KEYS, "left_semi"
    ).selectExpr(*ROOM_DAY_KEYS, "IF(is_final, 'missed', 'needless') AS effect")


def compute_utilisation(
    booked_rooms: DataFrame, site_days: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute the fraction of readable ledger days booked, for each registered or booked room."""
    ledger_days = site_days.filter("ledger_ok")
    day_counts = ledger_days.groupBy("site_id").agg(F.count("*").alias("n_days"))
    usage = (
        skew_join(
            booked_rooms.filter("source = 'ledger'"),
            ledger_days,
            SITE_DAY_KEYS,
            "left_semi",
        )
        .groupBy(*ROOM_KEYS)
        .agg(F.count("*").alias("n_booked"), F.max("day").alias("last_booked"))
    )
    rooms = skew_join(
        usage.join(registry, ROOM_KEYS, "full"), day_counts, ["site_id"], "left"
    )
    return rooms.fillna(0, ["n_days", "n_booked"]).selectExpr(
        *ROOM_KEYS,
        "nvl2(denied, IF(denied, 'denied', 'auto'), 'unregistered') AS handling",
        "n_days",
        "n_booked",
        "try_divide(n_booked, n_days) AS share",
        "last_booked",
    )
