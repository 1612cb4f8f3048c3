"""Import workbooks, one per timetable, written in parallel by the executors.

Spark renders, groups and sorts the rows; Python only compresses and writes them.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from opsflow import filesystem
from opsflow.formats import xlsx
from opsflow.formats.blobs import BlobStore
from opsflow.formats.xlsx_writer import iter_row_chunks, write_workbook
from opsflow.operators.relational import get_partition_count
from opsflow.scratch import materialize
from opsflow.sinks.tables import write_table
from opsflow.sources.office import flat_map_files, repartition_small_scan

SHEET_NAME = "课表"
FILE_NAME_FORMAT = "课表_%s.xlsx"
# Column names mapped to the import format's headers, in sheet order.
HEADERS = {
    "course_name": "课程名称",
    "teaching_form": "教学形式",
    "teacher": "授课教师",
    "affiliation": "教师身份",
    "start_text": "开始时间",
    "end_text": "结束时间",
    "location": "上课地点",
    "staff_attend": "教职工是否听课",
}

LESSONS_PER_WORKBOOK = xlsx.MAX_ROWS - 1
MAX_NAME_BYTES = 255
INDEX_METADATA_COLUMNS = (
    "file",
    "lessons_before",
    "volume",
    "is_renamed",
    "is_withdrawn",
    "sheet_bytes",
)
# Sheets up to this size parse too quickly to justify repartitioning across tasks.
SMALL_SHEET_BYTES = 4 << 20

XML_FORBIDDEN_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
ESCAPED_UNDERSCORE = "_x005F_"
NEEDS_ESCAPING_PATTERN = r"[&<>_\x00-\x1F\uFFFE\uFFFF]"


def workbook_name(stem: Column | str) -> Column:
    """Build the file name of a timetable's workbook."""
    return F.format_string(FILE_NAME_FORMAT, stem)


def _escape_xml(text: Column) -> Column:
    xml = F.regexp_replace(text, XML_FORBIDDEN_PATTERN, "")
    # Unless escaped, literal text like _x0041_ would be decoded as a character code on read.
    xml = F.regexp_replace(xml, r"_(?=x\p{XDigit}{4}_)", ESCAPED_UNDERSCORE)
    for character, entity in XML_ENTITIES.items():
        xml = F.replace(xml, F.lit(character), F.lit(entity))
    return F.when(text.rlike(NEEDS_ESCAPING_PATTERN), xml).otherwise(text)


def _unescape_xml(xml: Column) -> Column:
    text = F.replace(xml, F.lit(ESCAPED_UNDERSCORE), F.lit("_"))
    for character, entity in reversed(XML_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _render_row_xml(row_no: Column, cells: Column) -> Column:
    """Render a row of up to 26 cells as inline strings, so none is read as a number or formula."""

    def concat(*parts: Column | str) -> Column:
        return F.concat_ws("", *map(F.lit, parts))

    def render_cell(text: Column, index: Column) -> Column:
        opening_tag = concat(
            '<c r="', F.char(index + ord("A")), row_no, '" t="inlineStr">'
        )
        return concat(
            opening_tag,
            '<is><t xml:space="preserve">',
            _escape_xml(text),
            "</t></is></c>",
        )

    return concat('<row r="', row_no, '">', F.transform(cells, render_cell), "</row>")


def _sanitize_path_segment(name: Column, base_dir: str) -> Column:
    """Return `name` if valid as a path segment on `base_dir`'s filesystem, else a hash-prefixed name."""
    invalid_chars = (
        r"[/:\x00]" if base_dir.startswith(("hdfs:", "viewfs:")) else r"[/\x00]"
    )
    is_valid = ~name.rlike(rf"{invalid_chars}|\A\.?\.?\z") & (
        F.octet_length(name) <= MAX_NAME_BYTES
    )
    suffix = F.right(F.regexp_replace(name, invalid_chars, "_"), F.lit(40))
    return F.when(is_valid, name).otherwise(F.concat_ws("-", F.md5(name), suffix))


def write_workbooks(
    lessons: DataFrame, keys: Sequence[str], subdirs: Column, output: str
) -> DataFrame:
    """Write each document's lessons to `<output>/workbooks/<subdirs>/<file_name>`.

    Returns the table `<output>/workbook_index`, which lists every `file` written by any run.
    `is_renamed` flags paths that were sanitized for the filesystem. Timetables over the sheet row
    limit continue in files with a `volume` above 1, in directories such as `volume-2`.
    `sheet_bytes` is the uncompressed sheet size.

    Reruns overwrite files but never delete them. Stale files from missing, invalid or shortened
    documents are flagged `is_withdrawn` and truncated to the header, so no stale lesson is imported.
    """
    spark = lessons.sparkSession
    index_path = f"{output}/workbook_index"
    base_dir = filesystem.qualify_path(spark, f"{output}/workbooks")
    volume = F.expr(f"(seq - 1) div {LESSONS_PER_WORKBOOK} + 1")
    lesson_offset = (volume - 1) * LESSONS_PER_WORKBOOK
    row_no = F.col("seq") - lesson_offset + 1
    volume_dir = F.when(volume > 1, F.format_string("volume-%d", volume))
    segments = F.concat(
        F.array_compact(F.array(volume_dir)), subdirs, F.array("file_name")
    )
    file_path = F.array_join(
        F.transform(
            segments, lambda segment: _sanitize_path_segment(segment, base_dir)
        ),
        "/",
    )
    header_xml = _render_row_xml(F.lit(1), F.lit(list(HEADERS.values())))
    row_xml = F.concat_ws(
        "", F.when(row_no == 2, header_xml), _render_row_xml(row_no, F.array(*HEADERS))
    )
    workbook_keys = [*keys, "file_name", "volume", "lessons_before"]
    rendered_rows = (
        lessons.withColumns(
            {"volume": volume, "lessons_before": lesson_offset, "xml": row_xml}
        )
        .withColumn("file", F.when(row_no == 2, file_path))
        .withColumn("is_renamed", F.col("file") != F.array_join(segments, "/"))
        .repartition(get_partition_count(lessons), *workbook_keys)
        .sortWithinPartitions(*workbook_keys, "seq")
        .select(
            *workbook_keys,
            "file",
            "is_renamed",
            F.lit(False).alias("is_withdrawn"),
            "xml",
        )
    )
    index = _write_workbook_files(rendered_rows, workbook_keys, base_dir)
    if filesystem.children(spark, index_path):
        index = materialize(index)
        previous_index = spark.read.schema(index.schema).parquet(index_path)
        stale_files = previous_index.join(index, "file", "left_anti").withColumn(
            "is_withdrawn", F.lit(True)
        )
        truncated_files = _write_workbook_files(
            stale_files.withColumn("xml", header_xml), ["file"], base_dir
        )
        index = index.unionByName(materialize(truncated_files))
    return write_table(index, index_path)


def _write_workbook_files(
    rendered_rows: DataFrame, workbook_keys: Sequence[str], base_dir: str
) -> DataFrame:
    """Write each consecutive `workbook_keys` group's `xml` to a file and return one index row per file."""
    index_schema = (
        rendered_rows.drop("xml").withColumn("sheet_bytes", F.expr("0L")).schema
    )
    arrow_schema = to_arrow_schema(index_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, index_rows = BlobStore(base_dir), []
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, group in groupby(rows, itemgetter(*workbook_keys)):
            first_row = next(group)
            row_xml = chain([first_row.pop("xml")], (row["xml"] for row in group))
            with store.writing(first_row["file"]) as target:
                first_row["sheet_bytes"] = write_workbook(target, SHEET_NAME, row_xml)
            index_rows.append(first_row)
        yield pa.RecordBatch.from_pylist(index_rows, arrow_schema)

    return rendered_rows.mapInArrow(write_partition, index_schema)


def read_workbooks(index: DataFrame, output: str) -> DataFrame:
    """Read the files indexed by `write_workbooks`: one row per sheet row, including the header.

    Python only decompresses each file and splits it at row boundaries; Spark parses the XML. Small
    sheets are parsed in the task that reads them. Chunks of large sheets are repartitioned to
    avoid straggler tasks. For workbooks from other sources, use `read_sheets`.
    """
    store = BlobStore(
        filesystem.qualify_path(index.sparkSession, f"{output}/workbooks")
    )

    def read_chunks(predicate: Column) -> DataFrame:
        return flat_map_files(
            repartition_small_scan(index.where("NOT is_withdrawn").where(predicate)),
            lambda file_path: iter_row_chunks(store.read(file_path)),
            ["file"],
            "sheet string, xml string",
        )

    is_small = F.col("sheet_bytes") <= SMALL_SHEET_BYTES
    row_no = F.regexp_extract("row", r'<row r="(\d+)">', 1).cast("bigint")
    escaped_cells = F.regexp_extract_all("row", F.lit("<t [^>]*>([^<]*)</t>"))
    return (
        read_chunks(is_small)
        .unionByName(read_chunks(~is_small).repartition(get_partition_count(index)))
        .withColumn("row", F.explode(F.split("xml", "</row>")))
        .where(F.expr("lessons_before = 0") | (row_no > 1))
        .select(
            *index.drop(*INDEX_METADATA_COLUMNS).columns,
            "sheet",
            (row_no + F.col("lessons_before")).alias("row_no"),
            F.transform(escaped_cells, _unescape_xml).alias("cells"),
        )
    )
