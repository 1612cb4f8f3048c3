"""Validation and decoding of raw JSON responses from the comment service.

Bodies are validated as variants, because `from_json` cannot distinguish a missing key from a null
value and silently coerces numbers to strings. Valid pages are then parsed with `from_json`, which
is faster than casting each value out of the variant.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.operators.relational import compute_once

# Default message ("unknown error") for a refused request that gives no reason.
UNKNOWN_ERROR = "未知错误"

END_SENTINEL = "end of the landed body"


class Field(NamedTuple):
    """The path and JSON type of a required item field."""

    path: str
    kind: str
    nullable: bool = True


REPLY_FIELDS = {
    "user_name": Field("member.uname", "STRING"),
    "content": Field("content.message", "STRING"),
    "like_count": Field("like", "BIGINT"),
    "ctime": Field("ctime", "BIGINT"),
}
ROOT_FIELDS = {
    "rpid": Field("rpid", "BIGINT"),
    **REPLY_FIELDS,
    "declared_count": Field("count", "BIGINT", nullable=False),
}

LOOKUP_SCHEMA = "struct<code: variant, message: variant, data: struct<aid: variant>>"


def _build_page_schema(
    fields: Mapping[str, Field], type_override: str | None = None
) -> str:
    """Build the DDL schema of a page whose items have `fields`, optionally overriding all types."""

    def build_field_ddl(path: str, leaf_type: str) -> str:
        key, _, rest = path.partition(".")
        return (
            f"`{key}`: struct<{build_field_ddl(rest, leaf_type)}>"
            if rest
            else f"`{key}`: {leaf_type}"
        )

    item_ddl = ", ".join(
        build_field_ddl(field.path, type_override or field.kind)
        for field in fields.values()
    )
    return f"struct<data: struct<replies: array<struct<{item_ddl}>>>>"


def _type_check_sql(field: Field) -> str:
    allowed_types = f"'{field.kind}', 'VOID'" if field.nullable else f"'{field.kind}'"
    return f"schema_of_variant(item.{field.path}) IN ({allowed_types})"


def _parse_envelopes(responses: DataFrame, schema: str) -> DataFrame:
    """Parse each body, adding `parsed`, `envelope` (cast to `schema`) and `transport_fault`."""
    # Duplicate keys are valid JSON; the last value is used. The parser only allows them through
    # this setting, which it reads from whichever session runs it.
    for session in {responses.sparkSession, SparkSession.getActiveSession()} - {None}:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing text after the first value. Append a sentinel to detect it.
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f', "{END_SENTINEL}"]'))
    parsed = compute_once(responses, parsed=F.try_parse_json(wrapped_body))
    is_complete = F.try_variant_get("parsed", "$[1]", "string") == END_SENTINEL
    envelope = F.when(is_complete, F.try_variant_get("parsed", "$[0]", schema))
    fault_sql = """CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                    WHEN envelope IS NULL THEN 'bad_json' END"""
    return compute_once(parsed, envelope=envelope).withColumn(
        "transport_fault", F.expr(fault_sql)
    )


def _request_columns(responses: DataFrame) -> list[str]:
    return [name for name in responses.columns if name not in ("http_status", "body")]


def decode_lookups(lookups: DataFrame) -> DataFrame:
    """Replace each raw lookup response with its `status`, `video_id` and error `message`."""
    status_sql = """CASE
        WHEN transport_fault IS NOT NULL THEN transport_fault
        WHEN (schema_of_variant(envelope.code) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'
              AND try_cast(envelope.code AS DOUBLE) = 0) IS NOT TRUE THEN 'refused'
        WHEN schema_of_variant(envelope.data.aid) = 'BIGINT'
             AND try_cast(envelope.data.aid AS BIGINT) != 0 THEN 'ok'
        ELSE 'no_id' END"""
    message_sql = f"""IF(schema_of_variant(envelope.message) = 'STRING',
                     try_cast(envelope.message AS STRING), '{UNKNOWN_ERROR}')"""
    validated = compute_once(
        _parse_envelopes(lookups, LOOKUP_SCHEMA), status=F.expr(status_sql)
    )
    return validated.selectExpr(
        *_request_columns(lookups),
        "status",
        "IF(status = 'ok', try_cast(envelope.data.aid AS BIGINT), NULL) AS video_id",
        f"IF(status = 'refused', {message_sql}, NULL) AS message",
    )


def decode_pages(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Replace each raw page response with its `status`, `n_items` and typed `items`.

    Each page is validated as a whole: `items` is null unless its status is `ok`.
    """
    item_check_sql = " AND ".join(map(_type_check_sql, fields.values()))
    replies_type_sql = "schema_of_variant(try_variant_get(parsed, '$[0].data.replies'))"
    status_sql = f"""CASE
        WHEN transport_fault IS NOT NULL THEN transport_fault
        WHEN envelope.data IS NULL THEN 'no_data'
        WHEN size(envelope.data.replies) = 0 THEN 'empty'
        WHEN forall(envelope.data.replies, item -> {item_check_sql}) THEN 'ok'
        WHEN coalesce({replies_type_sql}, 'VOID') = 'VOID' THEN 'empty'
        ELSE 'bad_item' END"""
    fields_sql = ", ".join(
        f"item.{field.path} AS {name}" for name, field in fields.items()
    )
    typed_body_sql = f"from_json(body, '{_build_page_schema(fields)}')"
    items_sql = (
        f"transform({typed_body_sql}.data.replies, item -> struct({fields_sql}))"
    )
    parsed = _parse_envelopes(pages, _build_page_schema(fields, "variant"))
    return compute_once(parsed, status=F.expr(status_sql)).selectExpr(
        *_request_columns(pages),
        "status",
        "bigint(IF(status = 'ok', size(envelope.data.replies), 0)) AS n_items",
        f"IF(status = 'ok', {items_sql}, NULL) AS items",
    )
