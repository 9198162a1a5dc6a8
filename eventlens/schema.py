"""Table schemas and the fixed vocabularies of the event model."""

from pyspark.sql import types as T

# Raw event table as the loader appends it: time is still text.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Clean events: parsed time, lower-cased type, calendar date.
CLEAN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

STAGED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)

CSV_DROPS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RANGE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("surface", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# The funnel, in step order: position 1, 2, 3.
FUNNEL_STEPS = ("signup", "login", "create_project")

# Event types that staging keeps; everything else becomes STAGED_OTHER.
STAGED_KEEP = ("signup", "create_project")
STAGED_OTHER = "other"
STAGED_VOCABULARY = ("signup", "create_project", "other")

# Acquisition channel labels used when a source carries no channel.
CHANNEL_LABELS = ("organic", "paid_ads", "referral")

# Explorer choice that switches the channel filter off.
ALL_CHANNELS = "All"
