"""Schemas and column lists shared by every job.

Wire names (the JSON fields a reading carries) are kept only at the decoding
boundary; tables use the English column names listed here.
"""

from pyspark.sql import types as T

# The ten fields of one reading, with their JSON (wire) names, in the order
# the feed publishes them. Every field is nullable after a permissive decode.
WIRE_FIELDS = [
    "grp_identifiant",
    "grp_nom",
    "grp_statut",
    "grp_disponible",
    "grp_exploitation",
    "grp_complet",
    "grp_horodatage",
    "idobj",
    "location",
    "disponibilite",
]

LOCATION_SCHEMA = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("grp_identifiant", T.StringType()),
        T.StructField("grp_nom", T.StringType()),
        T.StructField("grp_statut", T.IntegerType()),
        T.StructField("grp_disponible", T.IntegerType()),
        T.StructField("grp_exploitation", T.IntegerType()),
        T.StructField("grp_complet", T.IntegerType()),
        T.StructField("grp_horodatage", T.StringType()),
        T.StructField("idobj", T.StringType()),
        T.StructField("location", LOCATION_SCHEMA),
        T.StructField("disponibilite", T.IntegerType()),
    ]
)

# Wire field -> table column, for the flat fields.
WIRE_TO_COLUMN = {
    "grp_identifiant": "facility_id",
    "grp_nom": "facility_name",
    "grp_statut": "status",
    "grp_disponible": "available",
    "grp_exploitation": "capacity",
    "grp_complet": "full_level",
    "grp_horodatage": "observed_at_text",
    "idobj": "object_id",
    "disponibilite": "availability",
}

# Table column -> the wire field it is decoded from.
COLUMN_TO_WIRE = {**{c: w for w, c in WIRE_TO_COLUMN.items()}, "longitude": "location", "latitude": "location"}

TEXT_WIRE_FIELDS = ["grp_identifiant", "grp_nom", "grp_horodatage", "idobj"]
INT_WIRE_FIELDS = [
    "grp_statut",
    "grp_disponible",
    "grp_exploitation",
    "grp_complet",
    "disponibilite",
]

# A message as a topic delivers it (Kafka's column names).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A landed endpoint response.
POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MESSAGE_META_COLUMNS = ["ingest_ts", "ingest_partition", "ingest_seq", "ingest_minute"]

READING_COLUMNS = [
    "facility_id",
    "facility_name",
    "status",
    "available",
    "capacity",
    "full_level",
    "observed_at_text",
    "object_id",
    "longitude",
    "latitude",
    "availability",
]

SLOT_COLUMNS = ["hour_of_day", "day_of_month"]

DECODED_COLUMNS = MESSAGE_META_COLUMNS + READING_COLUMNS
ARCHIVE_COLUMNS = DECODED_COLUMNS + SLOT_COLUMNS

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("ingest_partition", T.IntegerType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("ingest_minute", T.TimestampType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("available", T.IntegerType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("full_level", T.IntegerType()),
        T.StructField("observed_at_text", T.StringType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("availability", T.IntegerType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
    ]
)

LIVE_COLUMNS = [
    "ingest_ts",
    "ingest_partition",
    "ingest_seq",
    "ingest_minute",
    "facility_id",
    "facility_name",
    "status",
    "available",
    "capacity",
    "full_level",
    "object_id",
    "longitude",
    "latitude",
    "availability",
    "observed_at",
    "available_pct",
    "is_fresh",
]

LIVE_SCHEMA = T.StructType(
    [
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("ingest_partition", T.IntegerType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("ingest_minute", T.TimestampType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("available", T.IntegerType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("full_level", T.IntegerType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("availability", T.IntegerType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("available_pct", T.DoubleType()),
        T.StructField("is_fresh", T.BooleanType()),
    ]
)

LIVE_KEY = ["facility_id", "ingest_minute"]
# "Last write wins": the message with the greatest of these, in order.
WRITE_ORDER = ["ingest_ts", "ingest_partition", "ingest_seq"]

HOURLY_GROUP = [
    "hour_of_day",
    "day_of_month",
    "facility_name",
    "facility_id",
    "latitude",
    "longitude",
]
HOURLY_MEAN_COLUMNS = HOURLY_GROUP + ["avg_availability"]

ROLLUP_KEY = ["hour_of_day", "day_of_month", "facility_id"]
ROLLUP_COLUMNS = [
    "hour_of_day",
    "day_of_month",
    "facility_id",
    "facility_name",
    "latitude",
    "longitude",
    "avg_availability",
]
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("facility_id", T.IntegerType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("avg_availability", T.DoubleType()),
    ]
)

CALENDAR_GROUP = [
    "ingest_date",
    "hour_of_day",
    "facility_name",
    "facility_id",
    "latitude",
    "longitude",
]

HOURLY_MEAN_SCHEMA = T.StructType(
    [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("avg_availability", T.DoubleType()),
    ]
)
