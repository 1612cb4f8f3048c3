"""Six-column CSV export of comments, with a BOM so spreadsheets detect the encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Column names mapped to CSV headers, in output order.
HEADERS = {
    "user_name": "用户",
    "content": "评论内容",
    "like_count": "点赞数",
    "time_text": "时间",
    "n_replies": "子评论数",
    "replies_json": "子评论",
}
CSV_SCHEMA = (
    "user_name string, content string, like_count bigint, time_text string, "
    "n_replies bigint, replies_json string"
)
REPLIES_SCHEMA = (
    "array<struct<user: string, content: string, like_count: bigint, time: string>>"
)

# Quotes are escaped by doubling (RFC 4180); there is no other escape character. An explicit
# lineSep stops Spark from normalizing line endings inside values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def append_comments(
    comments: DataFrame, output_dir: str, partition_by_video: bool = False
) -> None:
    """Append CSV files to `output_dir`, each with a byte order mark and one header line.

    Each video's comments stay contiguous and ordered; the comment limit bounds the rows per video.
    """
    headers = list(HEADERS.values())
    headers[0] = BYTE_ORDER_MARK + headers[0]
    fields = [F.col(name).alias(header) for name, header in zip(HEADERS, headers)]
    partition_cols = ["video_id"] if partition_by_video else []
    (
        comments.repartition("video_id")
        .sortWithinPartitions("video_id", "page_no", "pos")
        .select(*partition_cols, *fields)
        .write.partitionBy(*partition_cols)
        .mode("append")
        .options(**CSV_OPTIONS, emptyValue="")
        .csv(output_dir)
    )


def read_comments(spark: SparkSession, path: str) -> DataFrame:
    """Read a comment export and parse its replies JSON. Empty fields become null."""
    reader = spark.read.schema(CSV_SCHEMA).options(
        **CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    records = reader.csv(path).replace("", None, ["user_name", "content", "time_text"])
    return records.withColumn(
        "replies", F.from_json("replies_json", REPLIES_SCHEMA)
    ).drop("replies_json")
