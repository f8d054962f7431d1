"""All record schemas, declared once.

Readers never infer types: inference would turn the per-product
``specifications`` object into a sparse struct and guess numeric types from
whatever the first file happens to hold.
"""

from pyspark.sql import types as T

S = T.StringType()

PRICE = T.StructType([T.StructField("amount", T.DoubleType()), T.StructField("currency", S)])
STOCK = T.StructType([T.StructField("available", T.IntegerType()), T.StructField("reserved", T.IntegerType())])
IMAGE = T.StructType([T.StructField("url", S), T.StructField("alt", S)])

# The full fifteen-field product, as stored in the catalog file and archive.
CATALOG = T.StructType([
    T.StructField("product_id", S),
    T.StructField("name", S),
    T.StructField("description", S),
    T.StructField("price", PRICE),
    T.StructField("category", S),
    T.StructField("brand", S),
    T.StructField("stock", STOCK),
    T.StructField("sku", S),
    T.StructField("tags", T.ArrayType(S)),
    T.StructField("images", T.ArrayType(IMAGE)),
    T.StructField("specifications", T.MapType(S, S)),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("index", S),
    T.StructField("store_id", S),
])

TIME_FIELDS = ("created_at", "updated_at")

# The product as it travels as JSON text: times stay text so that they can be
# parsed by one strict rule (functions.times.parse_time) rather than by the
# JSON reader's lenient one, which also accepts bare dates.
PRODUCT_JSON = T.StructType([
    T.StructField(f.name, S) if f.name in TIME_FIELDS else f for f in CATALOG.fields
])

# The moderation record: ten fields, with price, stock and specifications as
# maps (numbers decode to their text).
MODERATION = T.StructType([
    T.StructField("product_id", S),
    T.StructField("name", S),
    T.StructField("description", S),
    T.StructField("price", T.MapType(S, S)),
    T.StructField("category", S),
    T.StructField("brand", S),
    T.StructField("stock", T.MapType(S, T.IntegerType())),
    T.StructField("sku", S),
    T.StructField("tags", T.ArrayType(S)),
    T.StructField("specifications", T.MapType(S, S)),
])

# The nine-field analytics record (created_at is parsed after decoding).
ANALYTICS_FIELDS = ("product_id", "name", "description", "price", "category", "brand",
                    "stock", "tags", "created_at")

# A client request event as read: the union of the fields of all event types.
REQUEST_JSON = T.StructType([
    T.StructField("type", S),
    T.StructField("query", S),
    T.StructField("user_id", S),
    T.StructField("product_id", S),
    T.StructField("timestamp", S),
    T.StructField("results_count", T.IntegerType()),
])

REC_ITEM = T.StructType([
    T.StructField("product_id", S),
    T.StructField("rating", T.DoubleType()),
    T.StructField("name", S),
    T.StructField("price", PRICE),
])

# A published recommendation message.  ``products`` is the shape the client
# reads; ``recommendations`` is the model's own shape (integer ids, no names).
RECOMMENDATION_JSON = T.StructType([
    T.StructField("user_id", S),
    T.StructField("products", T.ArrayType(REC_ITEM)),
    T.StructField("recommendations", T.ArrayType(T.StructType([
        T.StructField("product_id", S),
        T.StructField("rating", T.DoubleType()),
    ]))),
])

# Columns of a stream record, as a topic source delivers them.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

DENYLIST = T.StructType([T.StructField("product_id", S)])

DENYLIST_TABLE = T.StructType([T.StructField("product_id", S), T.StructField("comment", S)])

BAN_COMMANDS = T.StructType([
    T.StructField("command_id", T.LongType()),
    T.StructField("command", S),
    T.StructField("product_id", S),
    T.StructField("issued_at", T.TimestampType()),
])

PRICE_ADJUSTMENTS = T.StructType([
    T.StructField("adjustment_id", T.LongType()),
    T.StructField("product_id", S),
    T.StructField("price_factor", T.DecimalType(5, 4)),
    T.StructField("available", T.IntegerType()),
    T.StructField("drawn_at", T.TimestampType()),
])

SEARCH_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", S),
    T.StructField("user_id", S),
    T.StructField("asked_at", T.TimestampType()),
])

METRIC = T.StructType([
    T.StructField("metric", S),
    T.StructField("instance", S),
    T.StructField("topic", S),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

JMX_READING = T.StructType([
    T.StructField("bean", S),
    T.StructField("instance", S),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

INTERACTION = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])

# The deny-list file: {"banned_ids": [...], "comment": "..."}.
DENYLIST_FILE = T.StructType([
    T.StructField("banned_ids", T.ArrayType(S)),
    T.StructField("comment", S),
])
