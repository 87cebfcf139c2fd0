"""Parsing decrypted service replies and staged request payloads.

A mapping reply is ``{"body": {"mapped": [...], "unmapped": [...]}, "status": ...}``.
Only ``body.mapped`` carries answers; a reply whose body is NULL, not JSON, or
without a ``mapped`` array yields none and marks its batch as failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idledger import schemas
from idledger.functions.keys import EMAIL, PHONE


def only_item(text: Column | str) -> Column:
    """A JSON object as text of an array of one; NULL unless the text ends as an object does.

    Spark's JSON functions stop at the end of the first document.  Inside an array, whatever follows it is an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(F.endswith(F.btrim(c, F.lit(" \t\r\n")), F.lit("}")), F.concat(F.lit("["), c, F.lit("]")))


def parse_reply(body: Column | str) -> Column:
    """Reply text as a struct; NULL when it isn't exactly one JSON object."""
    found = F.from_json(only_item(body), T.ArrayType(schemas.MAPPING_REPLY), {"allowSingleQuotes": "false"})
    return F.transform(F.array(found), lambda items: F.when(F.size(items) == 1, items[0]))[0]  # parsed once, used twice


def with_parsed(replies: DataFrame) -> DataFrame:
    """Adds ``mapped`` (NULL when unusable) and ``unmapped`` arrays to the replies.

    Only status-200 rows count; the parse happens once per reply.
    """
    parsed = parse_reply("body")
    ok = F.col("http_status") == 200
    return (
        replies.withColumn("_reply", parsed)
        .withColumn("mapped", F.when(ok, F.col("_reply.body.mapped")))
        .withColumn("unmapped", F.when(ok, F.col("_reply.body.unmapped")))
        .withColumn("parsed_ok", ok & F.col("_reply").isNotNull() & F.col("_reply.body").isNotNull())
        .drop("_reply")
    )


def answers(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``body.mapped`` of every usable reply.

    Columns: ``keep`` (reply columns, default all but body) plus identifier,
    advertising_id and bucket_id.  Repeated deliveries stay repeated.
    """
    keep = keep if keep is not None else [c for c in replies.columns if c != "body"]
    return (
        with_parsed(replies.where(F.col("http_status") == 200))
        .where(F.col("mapped").isNotNull())
        .select(*keep, F.inline("mapped"))
    )


def latest_answers(replies: DataFrame) -> DataFrame:
    """One answer per identifier: the greatest (received_at, advertising_id, bucket_id).

    Ignores NULL identifiers.  ``max`` of a struct aggregates partially on the map
    side, so a hot identifier never gathers its rows in one task.
    """
    best = F.max(F.struct("received_at", "advertising_id", "bucket_id")).alias("b")
    return (
        answers(replies, ["received_at"])
        .where(F.col("identifier").isNotNull())
        .groupBy("identifier")
        .agg(best)
        .select("identifier", "b.advertising_id", "b.bucket_id", F.col("b.received_at").alias("received_at"))
    )


def payload_member(src_typ: Column | str) -> Column:
    """JSON member that holds a batch's keys for the given type."""
    t = F.col(src_typ) if isinstance(src_typ, str) else src_typ
    return F.when(t == PHONE, F.lit("phone")).otherwise(F.lit("email"))


def payload_keys(payload: Column | str, src_typ: Column | str | None = None) -> Column:
    """Array of keys of a staged payload.

    With ``src_typ`` the member matching the type is used ('email' for EMAIL,
    'phone' for PHONE); without it, whichever of the two is present.
    """
    p = F.from_json(F.col(payload) if isinstance(payload, str) else payload, schemas.REQUEST_PAYLOAD)
    if src_typ is None:
        return F.coalesce(p["email"], p["phone"])
    t = F.col(src_typ) if isinstance(src_typ, str) else src_typ
    return F.when(t == EMAIL, p["email"]).when(t == PHONE, p["phone"])


def build_payload(src_typ: Column | str, keys: Column) -> Column:
    """Canonical request JSON: ``{"email"|"phone": keys, "optout_check": 1}``.

    ``to_json`` escapes every key, so a stray quote cannot break the document.
    """
    t = F.col(src_typ) if isinstance(src_typ, str) else src_typ
    one = F.lit(1)
    return F.when(t == PHONE, F.to_json(F.struct(keys.alias("phone"), one.alias("optout_check")))).otherwise(
        F.to_json(F.struct(keys.alias("email"), one.alias("optout_check")))
    )
