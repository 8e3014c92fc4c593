"""Parse raw LLM replies into validated area and price corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import strict_json
from marketlake.functions.text import WHITE_SPACE, trim_white_space
from marketlake.kinds import KINDS, ListingKind
from marketlake.operators.ranking import latest_per_key
from marketlake.sources.tables import read_table

PRICE_FIELD = "actual_price_usd"

_FIRST_TO_LAST_BRACE = r"(?s)^[^{]*+(\{.*\})"
_ARRAY_OR_STRING = rf'^[{WHITE_SPACE}]*+[\["]'


def area_member(kind: ListingKind) -> str:
    """Return the name of the JSON field that holds the corrected area in a reply."""
    return f"actual_square_{kind.unit_label}"


def parse_replies(replies: DataFrame, kind: ListingKind | None = None) -> DataFrame:
    """Return one correction per kind, slug and day from the latest reply, even if it is invalid.

    `parsed` indicates whether the reply contained a JSON object. `area` and `price_usd` are null
    unless they are positive numbers, and `confidence` is null unless it is a string. When `kind`
    is given, the result is partitioned like its listings, so joining them needs no shuffle.
    """
    strict_json.allow_duplicate_keys(replies.sparkSession)
    if kind is None:
        latest_replies = latest_per_key(
            replies, ["slug", "snapshot_date", "kind"], ["reply_id"]
        )
    else:
        kind_replies = replies.filter(F.col("kind") == kind.name)
        latest_replies = latest_per_key(
            kind_replies, ["slug", "snapshot_date"], ["reply_id"]
        )

    fields = [*map(area_member, KINDS), PRICE_FIELD, "confidence"]
    schema = ", ".join(f"{field} variant" for field in fields)
    reply = F.col("reply")
    json_text = F.col("braces")
    payload = F.col("answer")
    # The object may be wrapped in prose or a code fence, but not nested in a JSON array or string.
    is_nested = reply.rlike(_ARRAY_OR_STRING) & strict_json.is_json(
        trim_white_space(reply)
    )
    valid_json = F.when(
        (json_text != "") & ~is_nested & strict_json.is_json(json_text), json_text
    )
    area = F.coalesce(
        *[F.when(F.col("kind") == k.name, payload[area_member(k)]) for k in KINDS]
    )
    return (
        latest_replies.withColumn(
            "braces", F.regexp_extract(reply, _FIRST_TO_LAST_BRACE, 1)
        )
        .withColumn("answer", strict_json.parse(valid_json, schema))
        .select(
            "kind",
            "slug",
            "snapshot_date",
            "reply_id",
            payload.isNotNull().alias("parsed"),
            _positive_number(area).alias("area"),
            _positive_number(payload[PRICE_FIELD]).alias("price_usd"),
            strict_json.as_string(payload["confidence"]).alias("confidence"),
        )
    )


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored model replies and parse them into corrections."""
    return parse_replies(read_table(spark, data_dir, "model_replies"))


def _positive_number(value: Column) -> Column:
    return F.nullifzero(F.greatest(strict_json.as_number(value), F.lit(0.0)))
