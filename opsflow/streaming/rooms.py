"""Incremental jobs for bookings, booking corrections and device acknowledgements."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.operators import bookings, devices, rooms
from opsflow.operators.bookings import DEFAULT_CLASS_IDS, LOCATION_KEYWORD
from opsflow.operators.relational import latest, skew_join
from opsflow.operators.rooms import ROOM_KEYS, SITE_DAY_KEYS
from opsflow.parallel import run_concurrently
from opsflow.scratch import materialize
from opsflow.sinks.changes import ChangeLog, KeyedTable, Keys
from opsflow.sources.tables import SCHEMAS, read_parquet
from opsflow.streaming.runner import IncrementalJob, MultiSourceJob, SideInputs

CURRENT_BOOKINGS_SCHEMA = (
    "site_id bigint, day date, source string, row_no bigint, booking_id bigint, class_id string, "
    "published boolean, location string, landed_at timestamp_ntz, first_landed_at timestamp_ntz"
)
COMMANDS_SCHEMA = (
    "site_id bigint, day date, room bigint, v string, address string, o string, id string, "
    "due_at timestamp_ntz"
)
OUTCOMES_SCHEMA = f"{COMMANDS_SCHEMA}, outcome string, n_acks bigint, response string, acked_at timestamp_ntz"
FINGERPRINTS_SCHEMA = "site_id bigint, day date, stamp bigint"
RECONCILIATION_SCHEMA = (
    "site_id bigint, day date, published_rooms array<bigint>, ledger_rooms array<bigint>, "
    "status string, only_published array<bigint>, only_ledger array<bigint>"
)
ALERTS_SCHEMA = "site_id bigint, day date, status string, subject string, body string"
RECENT_ACKS_SCHEMA = "site_id bigint, room bigint, acked_at timestamp_ntz, ack_id bigint, v string, ok boolean"
DEVICE_STATES_SCHEMA = (
    "site_id bigint, room bigint, is_on boolean, n_open_failures bigint, "
    "last_acked_at timestamp_ntz"
)


def _open_booking_log(job: IncrementalJob) -> ChangeLog:
    keep_latest = partial(
        latest,
        keys=bookings.SCHEDULE_ROW_KEYS,
        order=bookings.VERSION_ORDER,
        first_landed_at=F.min("first_landed_at"),
    )
    return ChangeLog(
        job.spark,
        f"{job.output}/bookings",
        CURRENT_BOOKINGS_SCHEMA,
        SITE_DAY_KEYS,
        keep_latest,
    )


def _with_first_landed_at(batch: DataFrame) -> DataFrame:
    return batch.withColumn("first_landed_at", F.col("landed_at"))


def _open_day_table(job: IncrementalJob, name: str, schema: str) -> KeyedTable:
    return KeyedTable(job.spark, f"{job.output}/{name}", schema, SITE_DAY_KEYS)


class CurrentBookings(IncrementalJob):
    """Maintain the latest version and first arrival time of each schedule row."""

    source, arrival_order = "bookings", "landed_at"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.bookings = _open_booking_log(self)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.bookings.add(_with_first_landed_at(batch))

    def result(self) -> DataFrame:
        return self.bookings.read()


class _DayPlanner(CurrentBookings):
    """Base job that derives tables from the current bookings, per site and day.

    Each planned day has a fingerprint: a hash of its row and its site's room registry. At startup
    and with each batch, the job also recomputes days whose fingerprint was added, changed or removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        site_days: str,
        room_registry: str,
        classes: Sequence[str] = DEFAULT_CLASS_IDS,
        keyword: str = LOCATION_KEYWORD,
    ):
        super().__init__(spark, output)
        self._site_days = site_days
        self._registry = room_registry
        self._classes, self._keyword = classes, keyword
        self._side_inputs = SideInputs(spark, site_days, room_registry)
        self._stamps = _open_day_table(self, "planned_days", FINGERPRINTS_SCHEMA)
        with self._side_inputs.changed() as side_inputs_changed:
            self._update(side_inputs_changed)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        with self._side_inputs.changed() as side_inputs_changed:
            self._update(side_inputs_changed, batch)

    @abstractmethod
    def _plan(
        self,
        affected_days: Keys,
        available_rooms: DataFrame,
        planned_days: DataFrame,
        registry: DataFrame,
    ):
        """Replace the output for `affected_days`, deleting rows for days not in `planned_days`."""

    def _update(self, side_inputs_changed: bool, *affected_dfs: DataFrame) -> None:
        site_days = read_parquet(self.spark, self._site_days, "site_days")
        registry = read_parquet(self.spark, self._registry, "room_registry")
        if side_inputs_changed:
            fingerprints = materialize(_compute_day_fingerprints(site_days, registry))
            fingerprint_counts = (
                fingerprints.unionByName(self._stamps.read())
                .groupBy(*fingerprints.columns)
                .count()
            )
            affected_dfs = (*affected_dfs, fingerprint_counts.filter("count = 1"))
        affected_days = Keys.of(SITE_DAY_KEYS, *affected_dfs)
        planned_days = affected_days.select(site_days)
        eligible_bookings = bookings.filter_eligible_bookings(
            self.bookings.read(affected_days), self._classes
        )
        booked_rooms = bookings.extract_rooms(eligible_bookings, self._keyword)
        self._plan(
            affected_days,
            rooms.get_available_rooms(booked_rooms, planned_days, registry),
            planned_days,
            registry,
        )
        if side_inputs_changed:
            self._stamps.replace(affected_days.select(fingerprints), affected_days)


def _compute_day_fingerprints(site_days: DataFrame, registry: DataFrame) -> DataFrame:
    registry_hashes = registry.groupBy("site_id").agg(
        F.bit_xor(F.xxhash64(*registry.columns)).alias("rooms")
    )
    days = skew_join(site_days, registry_hashes, ["site_id"], "left")
    return days.select(
        *SITE_DAY_KEYS, F.xxhash64("published_ok", "ledger_ok", "rooms").alias("stamp")
    )


class RoomPlan(_DayPlanner):
    """Maintain each day's device commands and schedule reconciliation as bookings arrive.

    A day's on and off commands are written together, so no room is ever scheduled on but not off.
    """

    @cached_property
    def commands(self) -> KeyedTable:
        return _open_day_table(self, "commands", COMMANDS_SCHEMA)

    @cached_property
    def reconciliation(self) -> KeyedTable:
        return _open_day_table(self, "reconciliation", RECONCILIATION_SCHEMA)

    def result(self) -> DataFrame:
        return self.commands.read()

    def _plan(
        self,
        affected_days: Keys,
        available_rooms: DataFrame,
        planned_days: DataFrame,
        registry: DataFrame,
    ):
        available_rooms = materialize(available_rooms)
        run_concurrently(
            self.spark,
            lambda: self.commands.replace(
                rooms.commands(available_rooms, planned_days, registry), affected_days
            ),
            lambda: self.reconciliation.replace(
                rooms.reconcile_schedules(available_rooms, planned_days), affected_days
            ),
        )


class RoomAlerts(_DayPlanner):
    """Maintain the open schedule alerts, removing those that a correction resolves."""

    @cached_property
    def alerts(self) -> KeyedTable:
        return _open_day_table(self, "alerts", ALERTS_SCHEMA)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _plan(
        self,
        affected_days: Keys,
        available_rooms: DataFrame,
        planned_days: DataFrame,
        registry: DataFrame,
    ):
        self.alerts.replace(
            rooms.alerts(rooms.reconcile_schedules(available_rooms, planned_days)),
            affected_days,
        )


class RoomOperations(MultiSourceJob):
    """Run the daily room pipeline on streams of days, rooms, bookings and acknowledgements.

    Maintains `commands` (with outcomes), `reconciliation` and `alerts`. A new room applies to all
    days of its site. Days and rooms are upserted, so a later row replaces the earlier one.
    """

    sources = {
        "site_days": "day",
        "room_registry": "room",
        "bookings": "landed_at",
        "command_acks": "ack_id",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        classes: Sequence[str] = DEFAULT_CLASS_IDS,
        keyword: str = LOCATION_KEYWORD,
    ):
        super().__init__(spark, output)
        self._classes, self._keyword = classes, keyword
        self.commands = _open_day_table(self, "commands", OUTCOMES_SCHEMA)
        self.reconciliation = _open_day_table(
            self, "reconciliation", RECONCILIATION_SCHEMA
        )
        self.alerts = _open_day_table(self, "alerts", ALERTS_SCHEMA)
        self._inputs = {
            "site_days": self._input_log("site_days", SITE_DAY_KEYS, SITE_DAY_KEYS),
            "room_registry": self._input_log("room_registry", ROOM_KEYS, ROOM_KEYS),
            "bookings": _open_booking_log(self),
            "command_acks": self._input_log("command_acks", SITE_DAY_KEYS, ["ack_id"]),
        }

    def take(self, source_batches: Mapping[str, DataFrame], batch_id: int) -> None:
        def append_batch(table: str) -> None:
            df = source_batches[table].withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            self._inputs[table].add(
                _with_first_landed_at(df) if table == "bookings" else df
            )

        run_concurrently(
            self.spark, *(partial(append_batch, table) for table in source_batches)
        )
        affected_by_table = dict(source_batches)
        if "room_registry" in source_batches:
            sites = source_batches["room_registry"].select("site_id").distinct()
            affected_by_table["room_registry"] = (
                self._inputs["site_days"].read().join(sites, "site_id")
            )
        self._plan(Keys.of(SITE_DAY_KEYS, *affected_by_table.values()))

    def result(self) -> DataFrame:
        return self.commands.read()

    def _input_log(
        self, table: str, keys: Sequence[str], dedup_keys: Sequence[str]
    ) -> ChangeLog:
        keep_latest = partial(latest, keys=dedup_keys, order=["batch_id"])
        schema = f"{SCHEMAS[table]}, batch_id bigint"
        return ChangeLog(
            self.spark, f"{self.output}/{table}", schema, keys, keep_latest
        )

    def _plan(self, affected_days: Keys) -> None:
        planned_days = materialize(self._inputs["site_days"].read(affected_days))
        registry = materialize(self._inputs["room_registry"].read())
        eligible_bookings = bookings.filter_eligible_bookings(
            self._inputs["bookings"].read(affected_days), self._classes
        )
        booked_rooms = bookings.extract_rooms(eligible_bookings, self._keyword)
        available_rooms = materialize(
            rooms.get_available_rooms(booked_rooms, planned_days, registry)
        )
        commands = rooms.commands(available_rooms, planned_days, registry)
        acks = self._inputs["command_acks"].read(affected_days)
        outcomes = devices.get_outcomes_from_distinct_acks(commands, acks)
        reconciliation = materialize(
            rooms.reconcile_schedules(available_rooms, planned_days)
        )
        run_concurrently(
            self.spark,
            lambda: self.commands.replace(outcomes, affected_days),
            lambda: self.reconciliation.replace(reconciliation, affected_days),
            lambda: self.alerts.replace(rooms.alerts(reconciliation), affected_days),
        )


class DeviceStates(IncrementalJob):
    """Track each room's on/off state and its device's failure count since the last success.

    Acknowledgements may arrive out of order, so failures after the last success are stored
    individually. A late success then clears only the failures that precede it.
    """

    source, arrival_order = "command_acks", "ack_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.recent_acks = ChangeLog(
            spark,
            f"{output}/recent_acks",
            RECENT_ACKS_SCHEMA,
            ROOM_KEYS,
            devices.since_last_success,
        )
        self.states = KeyedTable(
            spark, f"{output}/states", DEVICE_STATES_SCHEMA, ROOM_KEYS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        switch_acks = batch.filter(devices.IS_SWITCH)
        self.recent_acks.add(switch_acks)
        affected_keys = Keys.of(ROOM_KEYS, switch_acks)
        self.states.replace(
            devices.device_states(self.recent_acks.read(affected_keys)), affected_keys
        )

    def result(self) -> DataFrame:
        return self.states.read()
