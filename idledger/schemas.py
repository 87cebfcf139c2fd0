"""Fixed schemas of every table the jobs read or write.

All columns are nullable: the inputs promise little, and an empty first run
must still see every column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, B, D, T = StringType(), LongType(), IntegerType(), BooleanType(), DoubleType(), TimestampType()

# The seven columns that say where a sighting came from and what it was.
PROV = ["src_db", "src_tbl", "src_id_col", "src_id", "src_col", "src_typ", "src_data"]

LEDGER = _s(
    ("time", L), ("src_db", S), ("src_tbl", S), ("src_id_col", S), ("src_id", S),
    ("src_col", S), ("src_typ", S), ("src_data", S), ("advertising_id", S),
    ("bucket_id", S), ("is_current", I),
)
LEDGER_COLUMNS = LEDGER.fieldNames()

HISTORY = StructType(LEDGER.fields + [StructField("run_id", S, True)])

ROTATED_BUCKETS = _s(("time", L), ("bucket_id", S), ("last_updated", S))

REQUESTS = _s(("time", L), ("src_typ", S), ("rnk_num", L), ("payload", S))
REQUESTS_ARCHIVE = StructType(REQUESTS.fields + [StructField("run_id", S, True)])

RESPONSES = _s(
    ("time", L), ("src_typ", S), ("rnk_num", L), ("identifier", S),
    ("advertising_id", S), ("bucket_id", S),
)
RESPONSES_ARCHIVE = StructType(RESPONSES.fields + [StructField("run_id", S, True)])

RUN_LOG = _s(
    ("time", L), ("script_name", S), ("func", S), ("event_code", S),
    ("event_sub_code", S), ("message", S),
)

RUN_EVENTS = StructType(RUN_LOG.fields + [StructField("run_id", S, True)])

OUTCOMES = _s(
    ("src_typ", S), ("rnk_num", L), ("lane", I), ("attempts", I), ("status", I),
    ("body", S), ("error", S), ("answered_at", L),
)

OUTCOMES_RUN = StructType(OUTCOMES.fields + [StructField("run_id", S, True)])

WATERMARK = _s(("time", L))

# Input tables as delivered.
EMAIL_SEND = _s(
    ("send_id", L), ("profile_id", L), ("email", S), ("campaign_id", S),
    ("delivery_status", S), ("sent_at", T), ("loaded_at", T),
)
ECOMMERCE_ORDERS = _s(
    ("order_id", L), ("profile_id", L), ("primary_email", S), ("order_ts", T),
    ("amount", D), ("currency", S),
)
APP_SIGNUPS = _s(("signup_ts", T), ("email", S), ("platform", S), ("app_version", S))
SMS_CONTACTS = _s(
    ("contact_id", L), ("profile_id", L), ("phone_number", S), ("country_code", S),
    ("opted_in_at", T), ("sms_consent", B),
)
BUCKET_FEED = ROTATED_BUCKETS
MAP_REPLIES = _s(
    ("reply_id", L), ("run_id", S), ("src_typ", S), ("rnk_num", L), ("lane", I),
    ("attempt", I), ("http_status", I), ("received_at", T), ("body", S),
)
AUDIENCE_PROFILES = _s(("profile_id", L), ("segment", S), ("country", S), ("updated_at", T))
SOURCE_CONFIG = _s(
    ("src_db", S), ("src_tbl", S), ("src_id_col", S), ("src_dii_col", S),
    ("src_dii_typ", S), ("enabled", B), ("retired_at", T),
)

INPUTS: dict[str, StructType] = {
    "email_send": EMAIL_SEND,
    "ecommerce_orders": ECOMMERCE_ORDERS,
    "app_signups": APP_SIGNUPS,
    "sms_contacts": SMS_CONTACTS,
    "id_ledger": LEDGER,
    "history": HISTORY,
    "bucket_feed": BUCKET_FEED,
    "request_queue": REQUESTS,
    "map_replies": MAP_REPLIES,
    "audience_profiles": AUDIENCE_PROFILES,
    "source_config": SOURCE_CONFIG,
    "run_log": RUN_LOG,
}

# JSON messages exchanged with the service.
MAPPED_ELEMENT = _s(("identifier", S), ("advertising_id", S), ("bucket_id", S))
UNMAPPED_ELEMENT = _s(("identifier", S), ("reason", S))
MAPPING_REPLY = StructType([
    StructField("body", StructType([
        StructField("mapped", ArrayType(MAPPED_ELEMENT), True),
        StructField("unmapped", ArrayType(UNMAPPED_ELEMENT), True),
    ]), True),
    StructField("status", S, True),
])
REQUEST_PAYLOAD = _s(("email", ArrayType(S)), ("phone", ArrayType(S)), ("optout_check", I))
BUCKET_REPLY = StructType([
    StructField("body", ArrayType(_s(("bucket_id", S), ("last_updated", S))), True),
    StructField("status", S, True),
])
