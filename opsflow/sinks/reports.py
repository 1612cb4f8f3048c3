"""Plain-text reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.operators.relational import get_partition_count
from opsflow.sinks.tables import with_safe_overwrite

LINES_PER_PIECE = 10_000


def write_site_reports(lines: DataFrame, output_dir: str) -> None:
    """Overwrite `output_dir` with one UTF-8 report per `site_id` partition, ordered by `line_no`.

    Lines are sorted and concatenated into chunks in parallel. The write task only outputs those
    chunks in order, so a report of any length is a single file.
    """
    text_expr = "array_join(sort_array(collect_list(struct(line_no, line))).line, '\\n') AS text"
    chunks = (
        lines.groupBy("site_id", F.expr(f"line_no div {LINES_PER_PIECE} AS piece"))
        .agg(F.expr(text_expr))
        .repartition(get_partition_count(lines), "site_id")
        .sortWithinPartitions("site_id", "piece")
        .select("site_id", "text")
    )
    with_safe_overwrite(
        chunks.write.partitionBy("site_id"), lines.sparkSession, output_dir
    ).text(output_dir)
