"""Record layouts shared by every job.

A status reply is a JSON object with ten known fields.  A completed
transaction is the same record without ``error``.  Topics are stored in the
column layout that Spark's Kafka source produces, so the same operators work
on a live topic or on a Parquet dump of one.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a status reply, in the order the service documents them.
STATUS_FIELDS = (
    "status",
    "address",
    "error",
    "withdraw",
    "incomingCoin",
    "incomingType",
    "outgoingCoin",
    "outgoingType",
    "transaction",
    "transactionURL",
)

# The nine fields of a completed transaction, in publishing order.
TRANSACTION_FIELDS = tuple(f for f in STATUS_FIELDS if f != "error")

# Fields that must hold JSON text; incomingCoin is a number and outgoingCoin text or a number.
TEXT_FIELDS = tuple(f for f in STATUS_FIELDS if f not in ("incomingCoin", "outgoingCoin"))

STATUS_SCHEMA = T.StructType(
    [T.StructField(f, T.DoubleType() if f == "incomingCoin" else T.StringType()) for f in STATUS_FIELDS]
)

TRANSACTION_SCHEMA = T.StructType([STATUS_SCHEMA[f] for f in TRANSACTION_FIELDS])

WATCHLIST_SCHEMA = T.StructType([T.StructField("address", T.StringType(), nullable=False)])

# A topic as read through Spark's Kafka source (the subset of columns the jobs use).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("latest_ids", T.ArrayType(T.StringType())),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)
