"""Declared schemas of the tables, messages and logs the jobs exchange.

Reading with these schemas, never by inference, keeps types stable between files,
batches and streams (a zip code keeps its leading zero, a card number stays text).
"""

from pyspark.sql.types import (
    BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, D, L, I, B = StringType(), DoubleType(), LongType(), IntegerType(), BooleanType()

# The exported card transaction file, in its column order.
CARD_TRANSACTION = _fields([
    ("row_index", L), ("trans_date_trans_time", S), ("cc_num", S), ("merchant", S),
    ("category", S), ("amt", D), ("first", S), ("last", S), ("gender", S), ("street", S),
    ("city", S), ("state", S), ("zip", S), ("lat", D), ("long", D), ("city_pop", L),
    ("job", S), ("dob", S), ("trans_num", S), ("unix_time", L), ("merch_lat", D),
    ("merch_long", D), ("is_fraud", I),
])

# The flat transaction message of the topic (21 fields).
FLAT_MESSAGE = _fields([
    ("transaction_id", S), ("cc_num", S), ("trans_num", S), ("trans_date_trans_time", S),
    ("unix_time", L), ("merchant", S), ("category", S), ("amt", D), ("first", S),
    ("last", S), ("gender", S), ("dob", S), ("city", S), ("state", S), ("zip", S),
    ("city_pop", L), ("lat", D), ("long", D), ("merch_lat", D), ("merch_long", D),
    ("actual_is_fraud", I),
])

LOCATION = _fields([("city", S), ("country", S), ("lat", D), ("lon", D)])

# The nested transaction event, used by the compact models.
NESTED_EVENT = _fields([
    ("transaction_id", S), ("timestamp", S), ("user_id", S), ("card_number", S),
    ("merchant", S), ("merchant_category", S), ("amount", D), ("currency", S),
    ("location", LOCATION), ("is_fraud", B),
])

# The raw topic records as a stream source delivers them.
TOPIC_RECORD = _fields([
    ("topic", S), ("partition", I), ("offset", L), ("timestamp", TimestampNTZType()),
    ("timestamp_type", I), ("key", BinaryType()), ("value", BinaryType()),
])

# The mobile-money ledger.
LEDGER_TRANSFER = _fields([
    ("step", I), ("type", S), ("amount", D), ("nameOrig", S), ("oldbalanceOrg", D),
    ("newbalanceOrig", D), ("nameDest", S), ("oldbalanceDest", D), ("newbalanceDest", D),
    ("isFraud", I), ("isFlaggedFraud", I),
])

# The append-only log written by the ensemble scoring stream, as stored.
PREDICTION_LOG = _fields([
    ("transaction_id", S), ("trans_date_trans_time", S), ("amt", D), ("merchant", S),
    ("category", S), ("city", S), ("state", S), ("actual_is_fraud", I), ("lr_score", D),
    ("lr_prediction", I), ("rf_score", D), ("rf_prediction", I), ("xgb_score", D),
    ("xgb_prediction", I), ("prediction_timestamp", S), ("batch_id", L),
])

# Captured container log lines.
PRODUCER_LOG = _fields([("log_id", L), ("container", S), ("line", S)])
