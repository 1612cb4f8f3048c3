"""Incremental jobs for comment service responses."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.operators import comments
from opsflow.operators.comments import (
    COMMENT_KEYS,
    COMMENT_LIMIT,
    FETCH_ORDER,
    PAGE_KEYS,
    REPLIES_PER_THREAD,
)
from opsflow.operators.relational import latest
from opsflow.parallel import run_concurrently
from opsflow.scratch import materialize
from opsflow.sinks.changes import ChangeLog, KeyedTable, Keys
from opsflow.sinks.tables import BatchLog
from opsflow.sources.responses import ROOT_FIELDS, decode_lookups, decode_pages
from opsflow.sources.tables import read_parquet
from opsflow.streaming.runner import IncrementalJob, MultiSourceJob, SideInputs

VIDEO_KEYS = ["video_id"]
FETCH_METADATA_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz"
PAGE_FETCH_SCHEMA = "fetch_id bigint, video_id bigint, page_no bigint, fetched_at timestamp_ntz, status string"
ITEM_FIELDS_DDL = ", ".join(
    f"{name}: {field.kind}" for name, field in ROOT_FIELDS.items()
)
PAGES_SCHEMA = (
    f"{PAGE_FETCH_SCHEMA}, n_items bigint, items array<struct<{ITEM_FIELDS_DDL}>>"
)
LOOKUPS_SCHEMA = f"{FETCH_METADATA_SCHEMA}, video_key string, status string, video_id bigint, message string"
REPLY_LIST_SCHEMA = (
    "array<struct<user: string, content: string, like_count: bigint, time: string>>"
)
REPLIES_SCHEMA = f"{FETCH_METADATA_SCHEMA}, video_id bigint, rpid bigint, reply_status string, replies {REPLY_LIST_SCHEMA}"
EXPORT_SCHEMA = (
    "video_id bigint, page_no bigint, pos bigint, user_name string, content string, "
    "like_count bigint, time_text string, n_replies bigint, replies_json string, "
    "running_total bigint"
)
TOTALS_SCHEMA = "video_id bigint, n_pages bigint, n_comments bigint, stop_reason string, resume_page bigint"
COMMENT_SNAPSHOTS_SCHEMA = (
    "video_id bigint, rpid bigint, user_name string, content string, like_count bigint, "
    "declared_count bigint, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, "
    "fetch_id bigint, pos bigint"
)


class _BaseExporter(IncrementalJob):
    """Base job that stores decoded responses and rebuilds the export for affected videos."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        time_zone: str = "UTC",
        limit: int = COMMENT_LIMIT,
        replies_per_thread: int = REPLIES_PER_THREAD,
        video_keys: Sequence[str] | None = None,
    ):
        super().__init__(spark, output)
        self.time_zone, self.limit = time_zone, limit
        self.export = KeyedTable(spark, f"{output}/export", EXPORT_SCHEMA, VIDEO_KEYS)
        self.totals = KeyedTable(spark, f"{output}/totals", TOTALS_SCHEMA, VIDEO_KEYS)
        self._decoders = {
            "video_lookups": lambda df: decode_lookups(
                comments.filter_lookups(df, video_keys)
            ),
            "comment_pages": lambda df: decode_pages(df, ROOT_FIELDS),
            "reply_pages": lambda df: comments.decode_reply_fetches(
                df, time_zone, replies_per_thread
            ),
        }
        self._fetches = {
            "video_lookups": self._fetch_log("lookups", LOOKUPS_SCHEMA, ["video_key"]),
            "comment_pages": self._fetch_log("pages", PAGES_SCHEMA, PAGE_KEYS),
            "reply_pages": self._fetch_log("replies", REPLIES_SCHEMA, COMMENT_KEYS),
        }

    def result(self) -> DataFrame:
        return self.export.read()

    def unresolved_keys(self) -> DataFrame:
        """Return the video keys whose latest lookup returned no ID, with the failure reason."""
        failed = self._fetches["video_lookups"].read().filter("status != 'ok'")
        return failed.select("video_key", "status", "message")

    def _fetch_log(self, name: str, schema: str, request_keys: list[str]) -> ChangeLog:
        keep_latest = partial(latest, keys=request_keys, order=FETCH_ORDER)
        return ChangeLog(
            self.spark, f"{self.output}/{name}", schema, request_keys[:1], keep_latest
        )

    def _update(self, responses: Mapping[str, DataFrame]) -> None:
        """Rebuild the export and totals for affected videos, then store the responses.

        Responses are stored last so that a retry still sees which video a key previously mapped to.
        """
        decoded = (self._decoders[table](df) for table, df in responses.items())
        fetches = run_concurrently(
            self.spark, *(partial(materialize, df) for df in decoded)
        )
        new_fetches = dict(zip(responses, fetches, strict=True))
        affected_dfs = list(new_fetches.values())
        if "video_lookups" in new_fetches:
            previous_lookups = self._fetches["video_lookups"].read()
            affected_dfs.append(
                previous_lookups.join(
                    new_fetches["video_lookups"], "video_key", "left_semi"
                )
            )
        affected_keys = Keys.of(
            VIDEO_KEYS, *(df.filter("video_id IS NOT NULL") for df in affected_dfs)
        )

        def read_latest(table: str, key_filter: Keys | None) -> DataFrame:
            return (
                self._fetches[table]
                .read(key_filter, new_fetches.get(table))
                .drop(*FETCH_ORDER)
            )

        videos = affected_keys.select(
            comments.get_resolved_video_ids(read_latest("video_lookups", None))
        )
        export_pages = comments.select_export_pages(
            read_latest("comment_pages", affected_keys), videos, self.limit
        )
        export_rows = comments.build_export_rows(
            export_pages, read_latest("reply_pages", affected_keys), self.time_zone
        )
        totals = comments.compute_export_totals(export_pages, videos, self.limit)
        run_concurrently(
            self.spark,
            lambda: self.export.replace(export_rows, affected_keys),
            lambda: self.totals.replace(totals, affected_keys),
        )
        run_concurrently(
            self.spark,
            *(
                partial(self._fetches[table].add, new_fetches[table])
                for table in new_fetches
            ),
        )


class ThreadExport(_BaseExporter, MultiSourceJob):
    """Maintain the comment export and its totals from streams of lookups, pages and replies.

    Replies are held until their root comment arrives, and pages until their lookup arrives. The
    latest fetch of each request is used even if it failed, so replies, pages and whole videos can
    also be removed from the export.
    """

    sources = dict.fromkeys(
        ["video_lookups", "comment_pages", "reply_pages"], "fetch_id"
    )

    def take(self, source_batches: Mapping[str, DataFrame], batch_id: int) -> None:
        self._update(source_batches)


class CommentExport(_BaseExporter):
    """Maintain the comment export and its totals from pages that may arrive out of order.

    A page is exported once all preceding pages are valid, and is removed if a later fetch of one
    of them fails. Lookups and replies are side inputs whose new rows are ingested at startup and
    with each batch of pages.
    """

    source, arrival_order = "comment_pages", "fetch_id"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        video_lookups: str,
        reply_pages: str,
        time_zone: str = "UTC",
        limit: int = COMMENT_LIMIT,
        replies_per_thread: int = REPLIES_PER_THREAD,
        video_keys: Sequence[str] | None = None,
    ):
        super().__init__(
            spark, output, time_zone, limit, replies_per_thread, video_keys
        )
        self._paths = {"video_lookups": video_lookups, "reply_pages": reply_pages}
        self._side_inputs = SideInputs(spark, video_lookups, reply_pages)
        self._update_with_tables({})

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._update_with_tables({"comment_pages": batch})

    def _update_with_tables(self, responses: Mapping[str, DataFrame]) -> None:
        with self._side_inputs.changed() as side_inputs_changed:
            self._update(
                {
                    **responses,
                    **(self._unseen_responses() if side_inputs_changed else {}),
                }
            )

    def _unseen_responses(self) -> dict[str, DataFrame]:
        """Return the raw lookups and reply pages that are new or supersede the stored ones."""
        join_keys_by_table = {
            "video_lookups": ["video_key"],
            "reply_pages": ["video_id", "root_rpid"],
        }
        fetch_order = F.struct(*FETCH_ORDER)
        new_responses = {}
        for table, join_keys in join_keys_by_table.items():
            stored = self._fetches[table].read().withColumnRenamed("rpid", "root_rpid")
            new_responses[table] = (
                read_parquet(self.spark, self._paths[table], table)
                .join(
                    stored.select(*join_keys, fetch_order.alias("stored")),
                    join_keys,
                    "left",
                )
                .filter(F.col("stored").isNull() | (fetch_order > F.col("stored")))
                .drop("stored")
            )
        return new_responses


class LatestComments(IncrementalJob):
    """Maintain the latest snapshot of each comment across all successful page fetches."""

    source, arrival_order = "comment_pages", "fetch_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.comments = ChangeLog(
            spark,
            f"{output}/comments",
            COMMENT_SNAPSHOTS_SCHEMA,
            VIDEO_KEYS,
            _get_latest_snapshots,
        )
        self.bad_fetches = BatchLog(spark, f"{output}/bad_fetches", PAGE_FETCH_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        fetches = materialize(decode_pages(batch, ROOT_FIELDS))
        failed_fetches = fetches.filter("status NOT IN ('ok', 'empty')").drop(
            "n_items", "items"
        )
        snapshots = (
            comments.extract_root_comments(fetches, *FETCH_ORDER)
            .filter("rpid IS NOT NULL")
            .selectExpr(
                "*", "fetched_at AS first_seen_at", "fetched_at AS last_seen_at"
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.comments.add(snapshots),
            lambda: self.bad_fetches.add(failed_fetches.distinct(), batch_id),
        )

    def result(self) -> DataFrame:
        return self.comments.read().drop("fetch_id", "pos")


def _get_latest_snapshots(sightings: DataFrame) -> DataFrame:
    order_columns = ["last_seen_at", "fetch_id", "pos"]
    return latest(
        sightings, COMMENT_KEYS, order_columns, first_seen_at=F.min("first_seen_at")
    )
