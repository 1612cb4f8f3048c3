"""Convert Word table rows into validated, dated lessons.

Each document has its own header, and row order matters: rows are numbered across the document and
the month is forward-filled. No task ever holds a whole document, whether it has one huge table or
many small ones. Rows are shuffled once, into bounded-size blocks within a table. Block summaries
are sorted within a section (a bounded range of tables), and only the section summaries are sorted
across the document.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from opsflow.functions import lessons as cell
from opsflow.functions.lessons import ROLE_HEADERS, Headers
from opsflow.functions.text import (
    strip,
    create_literal_map,
    to_number,
    remove_whitespace,
)
from opsflow.operators.ordering import (
    NearestNonNull,
    PrefixSum,
    preceding_rows_window,
    prefix_scan,
)
from opsflow.operators.relational import compute_once, filter_non_null_keys, skew_join
from opsflow.scratch import changed_settings, materialize

DOCUMENT_KEYS = ("site_id", "doc_id")
DEFAULT_YEAR = 2025
# Maximum number of rows per block and of tables per section.
FAN_IN = 1024
# No row may be wider than the header, and a table's first row may not be narrower.
WIDTH_MISMATCHES_SQL = """filter(widths, (row, n) ->
    row.n_cells > size(header) OR opens_table AND n = 0 AND row.n_cells < size(header))"""

IMPORT_COLUMNS = (
    "course_name",
    "teaching_form",
    "teacher",
    "affiliation",
    "start_text",
    "end_text",
    "location",
    "staff_attend",
)


class Timetables:
    """Parse documents, identified by `keys`, from rows of `table_no`, `row_no` and `cells`.

    Set `checkpoint` when computing several outputs so the rows are grouped into blocks only once.
    `headers` overrides the accepted header names for the given roles.
    """

    def __init__(
        self,
        doc_rows: DataFrame,
        keys: Sequence[str] = DOCUMENT_KEYS,
        checkpoint: bool = False,
        fan_in: int = FAN_IN,
        headers: Headers | None = None,
    ):
        self.keys = list(keys)
        self._accepted = cell.resolve_headers(headers)
        self._section_keys = [*keys, "section"]
        self._block_keys = [*keys, "section", "table_no", "block"]
        blocks = self._gather_blocks(doc_rows, fan_in)
        self._blocks = materialize(blocks) if checkpoint else blocks

    def checkpoint_with_summaries(self) -> None:
        """Checkpoint the blocks and their summaries, for bulk jobs that need rows and verdicts.

        Use instead of `checkpoint`. Blocks are summarized once and not reshuffled for the join.
        """
        # Checkpointing an adaptive plan loses its output partitioning. Block size is bounded, so
        # this step has no skewed key for AQE to split.
        with changed_settings(
            self._blocks.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            self._blocks = materialize(self._blocks)
        summaries = self._block_summaries.drop("first_cells", "month_cells", "widths")
        self._block_summaries = materialize(summaries)

    def data_rows(self) -> DataFrame:
        """Return the data rows of all documents, numbered by `seq` and padded to the header width.

        Excludes blank rows, the header, and repeated headers at the top of later tables.
        """
        return self._numbered_rows(self._sections, "header").selectExpr(
            *self.keys,
            "seq",
            "table_no",
            "row_no",
            "header",
            "concat(cells, array_repeat('', size(header) - size(cells))) AS cells",
        )

    def verdicts(self) -> DataFrame:
        """Return each document's `header`, `n_rows` and first validation error, if any."""
        documents = self._sections.filter("opens_document").select(
            "*", "first_misfit.*"
        )
        detail = _fault_detail(self._accepted)
        return documents.select(
            *self.keys, "header", "n_rows", "reason", "column_name", detail
        )

    def faults(self) -> DataFrame:
        """Return all validation errors of each document, with the offending row or column."""
        width_errors = self._block_summaries.selectExpr(
            *self.keys, "header", "'width_mismatch' AS reason", "inline(misfits)"
        )
        is_undated = F.expr("n_rows > 0 AND n_months = 0") & (
            _count_role_columns("date_text") == 1
        )
        checks = [
            ("no_rows", None, F.expr("n_rows = 0")),
            ("no_month", None, is_undated),
        ]
        for role, (name, *_) in self._accepted.items():
            checks += [("missing_column", name, _count_role_columns(role) == 0)]
            checks += [("ambiguous_column", name, _count_role_columns(role) > 1)]
        error_exprs = [
            F.when(
                condition,
                F.struct(
                    F.lit(reason).alias("reason"), F.lit(name).alias("column_name")
                ),
            )
            for reason, name, condition in checks
        ]
        document_errors = self._sections.filter("opens_document").select(
            *self.keys, "header", F.inline(F.array_compact(F.array(*error_exprs)))
        )
        return width_errors.unionByName(
            document_errors, allowMissingColumns=True
        ).select(
            *self.keys,
            *("reason", "table_no", "row_no", "column_name", "n_cells"),
            F.expr("IF(n_cells IS NULL, NULL, bigint(size(header))) AS n_header_cells"),
            _fault_detail(self._accepted),
        )

    def rejects(self) -> DataFrame:
        """Return the documents that fail validation, each with its first error."""
        rejected = self.verdicts().filter("reason IS NOT NULL")
        return rejected.select(*self.keys, "reason", "column_name", "detail")

    def headers(self) -> DataFrame:
        """Return each document's `header`: its first non-blank row, or null if there is none."""
        header_sql = "min_by(get(rows, 0).cells, IF(size(rows) > 0, struct(table_no, block), NULL))"
        return self._blocks.groupBy(*self.keys).agg(F.expr(header_sql).alias("header"))

    def cells(self) -> DataFrame:
        """Return `col_no`, `text`, `role` and document `reason` per data cell under a header."""
        rows = self._numbered_rows(self._sections, "roles", "reason")
        return rows.selectExpr("*", "posexplode(roles) AS (position, role)").selectExpr(
            *self.keys,
            "bigint(position) AS col_no",
            "coalesce(get(cells, position), '') AS text",
            "role",
            "reason",
        )

    def role_cells(self) -> DataFrame:
        """Return valid documents' data rows with a column per role and the forward-filled month."""
        positions = F.struct(
            *(_find_role_position(role).alias(role) for role in ROLE_HEADERS)
        )
        valid_sections = self._sections.filter("reason IS NULL").withColumn(
            "positions", positions
        )
        rows = self._numbered_rows(
            valid_sections, "positions", "month_before"
        ).selectExpr(
            *self._block_keys,
            "seq",
            "month_before",
            *(
                f"coalesce(get(cells, positions.{role}), '') AS {role}"
                for role in ROLE_HEADERS
            ),
        )
        window = preceding_rows_window(
            self._block_keys, ["seq"], including_current=True
        )
        month_in_block = F.last(cell.extract_month("date_text"), ignorenulls=True).over(
            window
        )
        month = F.coalesce(month_in_block, "month_before").alias("month_text")
        return rows.select(*self.keys, "seq", *ROLE_HEADERS, month)

    def lessons(self, year: int = DEFAULT_YEAR) -> DataFrame:
        """Return the lessons of valid documents, with the columns added by `enrich_lessons`."""
        return enrich_lessons(self.role_cells(), year)

    def _gather_blocks(self, doc_rows: DataFrame, fan_in: int) -> DataFrame:
        """Strip the cells and collect each block's distinct non-blank rows into a sorted array."""
        bucketed = doc_rows.withColumns(
            {
                "cells": F.transform(
                    "cells", lambda text: strip(F.coalesce(text, F.lit("")))
                ),
                "section": F.expr(f"table_no div {fan_in}"),
                "block": F.expr(f"row_no div {fan_in}"),
            }
        )
        non_blank_row = (
            "IF(exists(cells, text -> text != ''), struct(row_no, cells), NULL)"
        )
        return (
            filter_non_null_keys(bucketed, self._block_keys)
            .groupBy(*self._block_keys)
            .agg(F.expr(f"sort_array(collect_set({non_blank_row})) AS rows"))
        )

    @cached_property
    def _block_summaries(self) -> DataFrame:
        """Per-block statistics, with the row offset and preceding month within the section."""
        # The date column is not known yet, so track the last month in every column.
        month_cells = f"""transform(sequence(0, width - 1), column -> try_element_at(filter(
            transform(rows, row -> get(row.cells, column)),
            text -> contains(text, '月') AND text RLIKE r'{cell.MONTH_PATTERN}'), -1))"""
        summaries = self._blocks.selectExpr(
            *self._block_keys,
            "size(rows) AS n_filled",
            "get(rows, 0).cells AS first_cells",
            "transform(rows, row -> named_struct('table_no', table_no, 'row_no', row.row_no, "
            "'n_cells', bigint(size(row.cells)))) AS widths",
            "int(array_max(widths.n_cells)) AS width",
            f"{month_cells} AS month_cells",
        )
        roles = F.transform(
            "header", lambda name: cell.match_header_role(name, self._accepted)
        )
        headers = self.headers().withColumn("roles", roles)
        window = preceding_rows_window(self._section_keys, ["table_no", "block"])
        return (
            skew_join(summaries, headers, self.keys)
            .withColumn(
                "last_table",
                F.expr("max(IF(n_filled > 0, table_no, NULL))").over(window),
            )
            .selectExpr(
                "*",
                "n_filled > 0 AND last_table IS DISTINCT FROM table_no AS opens_table",
                "int(opens_table AND first_cells = header) AS n_headers",
                "n_filled - n_headers AS n_data",
            )
            .withColumn("misfits", F.expr(WIDTH_MISMATCHES_SQL))
            .withColumn(
                "month",
                cell.extract_month(
                    F.get("month_cells", _find_role_position("date_text"))
                ),
            )
            .withColumns(_carry_forward_columns("in_section", window))
        )

    @cached_property
    def _sections(self) -> DataFrame:
        """Per-section row offset and preceding month, with the document's validation result."""
        month_position = "IF(month IS NULL, NULL, struct(table_no, block))"
        sections = self._block_summaries.groupBy(
            *self._section_keys, "header", "roles"
        ).agg(
            F.sum("n_data").alias("n_data"),
            F.min(F.get("misfits", 0)).alias("misfit"),
            F.expr(f"max_by(month, {month_position}) AS month"),
        )
        preceding_window = preceding_rows_window(self.keys, ["section"])
        doc_window = Window.partitionBy(*self.keys)
        derived_columns = {
            **_carry_forward_columns("before_section", preceding_window),
            "opens_document": F.count("*").over(preceding_window) == 0,
            "n_rows": F.sum("n_data").over(doc_window),
            "first_misfit": F.min("misfit").over(doc_window),
            "n_months": F.count("month").over(doc_window),
            "missing": _find_first_role(
                self._accepted, lambda n_columns: n_columns == 0
            ),
            "ambiguous": _find_first_role(
                self._accepted, lambda n_columns: n_columns > 1
            ),
        }
        return sections.withColumns(derived_columns).selectExpr(
            "*",
            """CASE WHEN first_misfit IS NOT NULL THEN 'width_mismatch'
                    WHEN n_rows = 0 THEN 'no_rows'
                    WHEN missing IS NOT NULL THEN 'missing_column'
                    WHEN ambiguous IS NOT NULL THEN 'ambiguous_column'
                    WHEN n_months = 0 THEN 'no_month' END AS reason""",
            "IF(endswith(reason, 'column'), coalesce(missing, ambiguous), NULL) AS column_name",
        )

    def _numbered_rows(self, sections: DataFrame, *columns: str) -> DataFrame:
        """Return the data rows of `sections` with `seq` and the given block-level columns."""
        block_offsets = self._block_summaries.select(
            *self._block_keys, "n_headers", "rows_in_section", "month_in_section"
        )
        block_metadata = block_offsets.join(sections, self._section_keys).selectExpr(
            "*",
            "rows_before_section + rows_in_section AS rows_before",
            "coalesce(month_in_section, month_before_section) AS month_before",
        )
        return (
            self._blocks.join(block_metadata, self._block_keys)
            .selectExpr(
                "*",
                "posexplode(slice(rows, n_headers + 1, size(rows))) AS (offset, row)",
            )
            .selectExpr(
                *self._block_keys, *columns, "row.*", "rows_before + offset + 1 AS seq"
            )
        )


def _carry_forward_columns(suffix: str, window: WindowSpec) -> dict[str, Column]:
    """Build the running row count and last non-null month over the preceding summaries."""
    return {
        f"rows_{suffix}": F.coalesce(F.sum("n_data").over(window), F.lit(0)),
        f"month_{suffix}": F.last("month", ignorenulls=True).over(window),
    }


def _find_role_position(role: str) -> Column:
    """Return the zero-based index of the column with `role`, or -1 if there is none."""
    return F.expr(f"int(array_position(roles, '{role}')) - 1")


def _count_role_columns(role: str) -> Column:
    return F.expr(f"size(filter(roles, role -> role = '{role}'))")


def _find_first_role(
    accepted_headers: Headers, predicate: Callable[[Column], Column]
) -> Column:
    """Return the name of the first required column whose header match count meets `predicate`."""
    return F.coalesce(
        *(
            F.when(predicate(_count_role_columns(role)), names[0])
            for role, names in accepted_headers.items()
        )
    )


def _fault_detail(accepted_headers: Headers) -> Column:
    headers = create_literal_map(
        {names[0]: ", ".join(names) for names in accepted_headers.values()}
    )
    detail = """CASE reason
        WHEN 'width_mismatch' THEN format_string(
            'row %d of table %d has %d cells, but the header has %d',
            row_no, table_no, n_cells, size(header))
        WHEN 'no_rows' THEN 'the document has no table with a data row'
        WHEN 'missing_column' THEN 'no column is headed '
        WHEN 'ambiguous_column' THEN 'several columns are headed '
        WHEN 'no_month' THEN 'no date names a month, such as 5月' END"""
    header_names = F.coalesce(F.try_element_at(headers, "column_name"), F.lit(""))
    return F.concat(F.expr(detail), header_names).alias("detail")


def with_lesson_years(
    role_cells: DataFrame, first_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Add `lesson_year`, starting at `first_year` and tracking year rollovers in each document.

    The year increments when the month drops by six or more, and decrements when it rises by seven
    or more (e.g. a December make-up day among January lessons). Months outside 1-12 are ignored.
    """
    block = F.expr(f"seq div {FAN_IN}")
    month_no = to_number("month_text")
    months = materialize(
        role_cells.withColumn("month", F.when(month_no.between(1, 12), month_no))
    )
    with_previous = prefix_scan(
        months, DOCUMENT_KEYS, ["seq"], block, previous=NearestNonNull(F.col("month"))
    )
    year_delta = F.expr(
        "CASE WHEN previous - month >= 6 THEN 1 WHEN month - previous >= 7 THEN -1 ELSE 0 END"
    )
    with_offsets = prefix_scan(
        with_previous, DOCUMENT_KEYS, ["seq"], block, turns=PrefixSum(year_delta)
    )
    year = first_year + F.col("turns") + year_delta
    return with_offsets.select(*role_cells.columns, year.alias("lesson_year"))


def enrich_lessons(
    role_cells: DataFrame, year: Column | int = DEFAULT_YEAR
) -> DataFrame:
    """Add the import columns, the timestamps, and the source of each date and time.

    Only the timestamps are validated. Text columns keep invalid values so they can be reviewed
    and corrected manually; a lesson before the first month gets a date like `2025/None/06`.
    """
    parsed = role_cells.withColumns(
        {
            "day_text": cell.extract_day("date_text"),
            "written": cell.extract_time_range("content"),
            "named": cell.day_period_to_time_range(F.col("slot_text")),
            "teacher": cell.clean_teacher("teacher"),
            "location": cell.clean_location("location"),
        }
    )
    time_range = F.coalesce("written", "named", F.lit([*cell.DEFAULT_HOURS]))
    month = F.expr("coalesce(month_text, 'None')")
    day = F.expr("coalesce(day_text, '01')")
    time_source = "nvl2(written, 'content', nvl2(named, 'slot', 'default'))"
    with_dates = parsed.withColumns(
        {
            "day_defaulted": F.isnull("day_text"),
            "day_text": day,
            "lesson_date": F.concat_ws("/", F.lit(year), month, day),
            "start_clock": time_range[0],
            "end_clock": time_range[1],
            "time_source": F.expr(time_source),
        }
    )
    return with_dates.withColumns(
        {
            "course_name": cell.course_name("content"),
            "teaching_form": F.lit(cell.TEACHING_FORM),
            "affiliation": cell.infer_affiliation(F.col("teacher"), F.col("title")),
            "start_text": F.expr("lesson_date || ' ' || start_clock || ':00'"),
            "end_text": F.expr("lesson_date || ' ' || end_clock || ':00'"),
            "staff_attend": F.lit(""),
            "start_ts": cell.make_lesson_timestamp(
                year, "month_text", "day_text", "start_clock"
            ),
            "end_ts": cell.make_lesson_timestamp(
                year, "month_text", "day_text", "end_clock"
            ),
        }
    ).drop("written", "named")


def get_dated_lessons(lessons: DataFrame, *columns: str) -> DataFrame:
    """Return `start_ts`, `end_ts` and the given columns for lessons with an explicit day."""
    dated_lessons = lessons.filter("NOT day_defaulted")
    computed = compute_once(
        dated_lessons, lesson=F.struct("start_ts", "end_ts", *columns)
    )
    return computed.select(*DOCUMENT_KEYS, "seq", "lesson.*")


def compute_quality_metrics(lessons: DataFrame) -> DataFrame:
    """Count the lessons with a defaulted or invalid date or time in each document."""
    issue_conditions = {
        "n_no_month": "month_text IS NULL",
        "n_day_defaulted": "day_defaulted",
        "n_time_defaulted": "time_source = 'default'",
        "n_invalid": "start_ts IS NULL OR end_ts IS NULL",
        "n_backwards": "end_ts <= start_ts",
    }
    metrics = {
        "n_rows": "true",
        **issue_conditions,
        "n_sound": f"NOT ({' OR '.join(issue_conditions.values())})",
    }
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in metrics.items()
    )
    return lessons.groupBy(*DOCUMENT_KEYS).agg(*counts)


def explode_headers(documents: DataFrame) -> DataFrame:
    """Explode each document's `header` into rows of `col_no`, `header_name` and `role`."""
    exploded = documents.select("*", F.posexplode("header").alias("position", "text"))
    return exploded.select(
        *documents.drop("header").columns,
        F.col("position").cast("bigint").alias("col_no"),
        remove_whitespace("text").alias("header_name"),
        cell.match_header_role("text").alias("role"),
    )


def find_unknown_headers(validation_results: DataFrame) -> DataFrame:
    """For each unmapped header, count documents, sites and missing-column rejections."""
    return (
        explode_headers(validation_results)
        .filter("role IS NULL AND header_name != ''")
        .select("header_name", *DOCUMENT_KEYS, "reason")
        .distinct()
        .groupBy("header_name")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_distinct("site_id").alias("n_sites"),
            F.expr("count_if(reason = 'missing_column') AS n_blocked"),
        )
    )
