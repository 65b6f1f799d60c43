"""Declared schemas of every table the attribution job reads or writes.

Schemas are never inferred: a raw table whose stored types disagree with these
fails the read instead of silently changing type.
"""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields, nullable=True):
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


FLAG_COLUMNS = ("holder_engagement", "closer_engagement", "impression_interaction")

SESSION_SOURCES = _struct(
    ("session_id", S),
    ("user_id", S),
    ("event_date", S),
    ("event_time", S),
    ("channel_name", S),
    ("holder_engagement", I),
    ("closer_engagement", I),
    ("impression_interaction", I),
)

CONVERSIONS = _struct(
    ("conv_id", S),
    ("user_id", S),
    ("conv_date", S),
    ("conv_time", S),
    ("revenue", D),
)

SESSION_COSTS = _struct(("session_id", S), ("cost", D))

ATTRIBUTION = _struct(("conv_id", S), ("session_id", S), ("ihc", D))

# Stored report rows as delivered: the session date is called report_date.
CHANNEL_REPORTING_STORED = _struct(
    ("channel_name", S),
    ("report_date", S),
    ("cost", D),
    ("ihc", D),
    ("ihc_revenue", D),
)

# The report table this package writes.
CHANNEL_REPORTING = _struct(
    ("channel_name", S),
    ("date", S),
    ("cost", D),
    ("ihc", D),
    ("ihc_revenue", D),
)

SCORING_RESPONSES = _struct(
    ("batch_id", L),
    ("sent_at", TS),
    ("http_status", I),
    ("body", S),
)

RUN_CHECKPOINTS = _struct(
    ("run_id", L),
    ("scheduled_for", TS),
    ("finished_at", TS),
    ("status", S),
    ("checkpoint", S),
)

# Body of a scorer reply: {"statusCode", "value": [...], "partialFailureErrors": [...]}.
SCORE_ENTRY = _struct(
    ("conversion_id", S),
    ("session_id", S),
    ("initializer", D),
    ("holder", D),
    ("closer", D),
    ("ihc", D),
)
SCORER_REPLY = T.StructType(
    [
        T.StructField("statusCode", I, True),
        T.StructField("value", T.ArrayType(SCORE_ENTRY, True), True),
        T.StructField("partialFailureErrors", T.ArrayType(S, True), True),
    ]
)

# Recorded answers of the scorer, one journey per request.
SCORER_RECORDINGS = _struct(("conversion_id", S), ("attempt", I), ("http_status", I), ("body", S))

# Requests that a scoring run could not turn into credit.
UNSCORED_REQUESTS = _struct(("batch_id", L), ("attempts", I), ("http_status", I), ("status_code", I), ("answered", T.BooleanType()))

# Raw files that a store has taken in.
FILES_READ = _struct(("table_name", S), ("path", S), ("changed", S), ("length", L))

RAW_TABLES = {
    "session_sources": SESSION_SOURCES,
    "conversions": CONVERSIONS,
    "session_costs": SESSION_COSTS,
    "attribution_customer_journey": ATTRIBUTION,
    "channel_reporting": CHANNEL_REPORTING_STORED,
    "scoring_responses": SCORING_RESPONSES,
    "run_checkpoints": RUN_CHECKPOINTS,
    "scorer_recordings": SCORER_RECORDINGS,
}

# Declared keys of the five attribution tables, in key order.
TABLE_KEYS = {
    "session_sources": ("session_id",),
    "conversions": ("conv_id",),
    "session_costs": ("session_id",),
    "attribution_customer_journey": ("conv_id", "session_id"),
    "channel_reporting": ("channel_name", "date"),
}

# The two tables the job owns, with every column required.
OUTPUT_TABLES = {
    "attribution_customer_journey": ATTRIBUTION,
    "channel_reporting": CHANNEL_REPORTING,
}


def required(schema: T.StructType) -> T.StructType:
    """The same schema with every column declared NOT NULL."""
    return T.StructType([T.StructField(f.name, f.dataType, False) for f in schema.fields])
