"""Declared schemas of the export, the hit table and the report table."""

from __future__ import annotations

from pyspark.sql import types as T

_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
_USER_VALUE = T.StructType(_VALUE.fields + [T.StructField("set_timestamp_micros", T.LongType())])

EVENT_PARAMS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", _VALUE)])
)
USER_PROPERTIES = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", _USER_VALUE)])
)

# The seventeen columns of the raw export, ``shard`` declared as a string so
# that ``intraday_...`` names and leading zeros survive.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("event_server_timestamp_offset", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_properties", USER_PROPERTIES),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("browser", T.StringType()),
                    T.StructField("language", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("region", T.StringType()),
                    T.StructField("city", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
        T.StructField("stream_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("transaction_id", T.StringType()),
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("total_item_quantity", T.LongType()),
                    T.StructField("unique_items", T.LongType()),
                ]
            ),
        ),
        T.StructField("shard", T.StringType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

HIT_COLUMNS = [
    "session_key",
    "shard",
    "event_timestamp",
    "event_date",
    "event_name",
    "page_location",
    "type_page",
    "demande_intention",
    "is_id_tracking",
    "id_tracking",
    "univers_affichage",
    "sous_univers",
    "user_logged",
    "transaction_id",
]

# The report table: twenty columns in this order. The landing report fills all
# but the four first-view-only columns.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("entry_page", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("univers_affichage", T.StringType()),
        T.StructField("sous_univers", T.StringType()),
        T.StructField("type_page", T.StringType()),
        T.StructField("id_tracking", T.StringType()),
        T.StructField("id_tracking_page", T.StringType()),
        T.StructField("demande_intention", T.StringType()),
        T.StructField("total_sessions", T.LongType()),
        T.StructField("logged_sessions", T.LongType()),
        T.StructField("progressed_sessions", T.LongType()),
        T.StructField("converted_sessions", T.LongType()),
        T.StructField("logged_converted_sessions", T.LongType()),
        T.StructField("average_pages_per_session", T.DoubleType()),
        T.StructField("average_unique_pages_per_session", T.DoubleType()),
        T.StructField("min_pages_to_conversion", T.LongType()),
        T.StructField("max_pages_to_conversion", T.LongType()),
        T.StructField("avg_pages_to_conversion", T.DoubleType()),
        T.StructField("progression_rate", T.DoubleType()),
        T.StructField("conversion_rate", T.DoubleType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
FIRST_VIEW_ONLY_COLUMNS = [
    "type_page",
    "id_tracking_page",
    "demande_intention",
    "average_unique_pages_per_session",
]
LANDING_COLUMNS = [c for c in REPORT_COLUMNS if c not in FIRST_VIEW_ONLY_COLUMNS]

TRACKING_CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("id_tracking", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("budget_eur", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
