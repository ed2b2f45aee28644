"""Topics, layouts and table schemas of the payment data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Broker topics and the message layout each carries.
MERCHANT_TOPIC = "pay.card.merchant.v2"
LOCATION_TOPIC = "pay.card.geo.v1"

# Members of the JSON body for each layout, in wire order.
MERCHANT_FIELDS = ("id", "user_id", "amount", "merchant_id", "timestamp")
LOCATION_FIELDS = ("user_id", "amount", "location", "timestamp")
LAYOUT_FIELDS = {"merchant": MERCHANT_FIELDS, "location": LOCATION_FIELDS}
LAYOUT_TOPIC = {"merchant": MERCHANT_TOPIC, "location": LOCATION_TOPIC}

# Raw record columns of a broker source (Kafka names, timestampType in snake case).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Scored merchant table: key (id, timestamp).
MERCHANT_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DecimalType(15, 2)),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
])
MERCHANT_COLUMNS = tuple(f.name for f in MERCHANT_TABLE_SCHEMA.fields)
MERCHANT_KEY = ("id", "timestamp")

# Scored location table: key id (a serial).
LOCATION_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("latency_ms", T.DoubleType()),
])
LOCATION_COLUMNS = tuple(f.name for f in LOCATION_TABLE_SCHEMA.fields)

# Column limits of the stored tables (Unicode code points).
MERCHANT_TEXT_LIMIT = 50
LOCATION_USER_LIMIT = 50
LOCATION_TEXT_LIMIT = 100

# Location label of planted outliers on the location topic.
OUTLIER_LOCATION = "UNVERIFIED/RISK"
