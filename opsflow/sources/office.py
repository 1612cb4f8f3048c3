"""Bulk decoding of workbooks and Word documents.

Files are not splittable, so parallelism depends on the file count. Each file is decoded in the
task that scans it, and an unreadable file produces a row describing the error.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from opsflow.formats import docx, xlsx

RECORDS_PER_BATCH = 512

# Cell values treated as null in exported sheets.
NULL_VALUES = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan evenly across cores before expensive per-row processing.

    Scans with more partitions than cores are returned unchanged to avoid shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def flat_map_files(
    files: DataFrame,
    decode: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    schema: str,
) -> DataFrame:
    """Flat-map `decode` over each row's `input_cols`, replacing them with the decoded fields."""
    passthrough_fields = [
        field for field in files.schema if field.name not in input_cols
    ]
    decoded_fields = StructType.fromDDL(schema).fields
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = passthrough_cols + [field.name for field in decoded_fields]
    arrow_types = [to_arrow_type(field.dataType) for field in decoded_fields]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                (index, *record)
                for index, values in enumerate(
                    zip(*(batch[name] for name in input_cols))
                )
                for record in decode(*(value.as_py() for value in values))
            )
            while chunk := list(islice(records, RECORDS_PER_BATCH)):
                indices, *columns = zip(*chunk)
                arrays = [batch[name].take(indices) for name in passthrough_cols]
                yield pa.record_batch(
                    arrays + list(map(pa.array, columns, arrow_types)),
                    names=output_cols,
                )

    return files.mapInArrow(
        decode_batches, StructType(passthrough_fields + decoded_fields)
    )


def read_sheets(
    files: DataFrame,
    sheets: Column | None = None,
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """Decode each file's first sheet, or those named in the `sheets` array, into chunks of rows.

    Replaces `content` with `sheet`, `fault`, `detail`, `n_rows`, `header`, `rows_before` and
    `rows`; other columns pass through. Sheet row 1 is the header. Each sheet has exactly
    one chunk with `rows_before` 0, even if it is empty or unreadable.

    Spark cannot push a projection into the decoder, so use `positions` to select columns. Only
    rows with a value in those columns are returned; selecting none yields one record per sheet.
    """
    sheet_names = F.array(F.lit(None).cast("string")) if sheets is None else sheets
    files = files.withColumn("sheets", sheet_names)
    decode = partial(xlsx.sheet_chunks, positions=positions)
    return flat_map_files(files, decode, ["content", "sheets"], xlsx.CHUNK_SCHEMA)


def get_sheet_summaries(chunks: DataFrame) -> DataFrame:
    """Return one metadata row per sheet from the output of `read_sheets`."""
    return chunks.where("rows_before = 0").drop("rows_before", "rows")


def explode_sheet_rows(
    chunks: DataFrame, null_values: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Explode `read_sheets` chunks into data rows (`row_no`, `cells`); `null_values` become null."""
    rows = chunks.select("*", F.posexplode("rows").alias("row_in_chunk", "cells"))
    return rows.withColumns(
        {
            "row_no": F.expr("rows_before + row_in_chunk + 1"),
            "cells": F.transform(
                "cells", lambda cell: F.when(~cell.isin(*null_values), cell)
            ),
        }
    ).drop("rows_before", "rows", "row_in_chunk")


def read_document_tables(files: DataFrame) -> DataFrame:
    """Decode Word documents into one record per row of each top-level table.

    Replaces `content` with `fault`, `table_no`, `row_no` and untrimmed `cells`; other columns
    pass through. A document that is unreadable or has no tables yields one row with `table_no` 0.
    """
    return flat_map_files(files, docx.table_rows, ["content"], docx.ROW_SCHEMA)
