"""Declared schemas: raw listing fields, clean listing columns, message envelopes."""

from pyspark.sql import types as T

# Raw dealer listing fields kept by the cleaning step, with their clean names.
LISTING_FIELDS = [
    ("vin", "vin"),
    ("firstSeen", "first_seen"),
    ("lastSeen", "last_seen"),
    ("msrp", "msrp"),
    ("askPrice", "ask_price"),
    ("mileage", "mileage"),
    ("isNew", "is_new"),
    ("brandName", "brand"),
    ("modelName", "model"),
    ("vf_ModelYear", "model_year"),
    ("vf_Seats", "seats"),
    ("dealerId", "dealer_id"),
]

# How each typed raw listing field is read; the rest are copied as text.
LISTING_FIELD_KINDS = {
    "firstSeen": "date",
    "lastSeen": "date",
    "msrp": "double",
    "askPrice": "double",
    "mileage": "double",
    "isNew": "boolean",
    "vf_ModelYear": "int",
    "vf_Seats": "int",
}

# All seventeen raw columns of a dealer listing export, in file order.
RAW_LISTING_COLUMNS = [
    "vin", "stockNum", "firstSeen", "lastSeen", "msrp", "askPrice", "mileage", "isNew", "color",
    "brandName", "modelName", "dealerId", "vf_ModelYear", "vf_Seats", "vf_BodyClass",
    "vf_FuelTypePrimary", "vf_Doors",
]

CLEAN_LISTING_SCHEMA = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("first_seen", T.DateType()),
    T.StructField("last_seen", T.DateType()),
    T.StructField("msrp", T.DoubleType()),
    T.StructField("ask_price", T.DoubleType()),
    T.StructField("mileage", T.DoubleType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("brand", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("dealer_id", T.StringType()),
])

CLEAN_LISTING_COLUMNS = [f.name for f in CLEAN_LISTING_SCHEMA.fields]


def text_struct(fields) -> T.StructType:
    """A struct of nullable strings."""
    return T.StructType([T.StructField(n, T.StringType()) for n in fields])


# Envelope of a message as a stream source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
