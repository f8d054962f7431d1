"""Product feed decoding, newest versions, repricing, restocking and display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplane.functions.json import decode_json
from shoplane.functions.money import scale_amount
from shoplane.functions.times import parse_time
from shoplane.operators.ordering import numbered
from shoplane.schemas import ANALYTICS_FIELDS, CATALOG, MODERATION, PRODUCT_JSON, TIME_FIELDS

POSITION = ("topic", "partition", "offset")
# Arrival order of a record on its topic: append time, then partition and offset.
ARRIVAL = ("timestamp", "partition", "offset")


def _value_text():
    return F.col("value").cast("string")


def decode_products(records: DataFrame, fields: tuple[str, ...] | None = None,
                    keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Decode product record values to the full product, or to ``fields`` of it.

    Decoding is permissive: unknown keys are ignored, missing keys are null, a
    quoted number in ``price.amount`` gives null, a bare number in a text field
    gives its text, and a value that is not a JSON object gives an all-null row
    that is kept.  Times are parsed by the strict rule of ``parse_time``.  Only
    the requested fields are parsed, each value once.
    """
    fields = fields or tuple(f.name for f in CATALOG.fields)
    schema = StructType([f for f in PRODUCT_JSON.fields if f.name in fields])
    decoded = decode_json(records, _value_text(), schema, keep)
    return decoded.select(*keep, *[(parse_time(F.col(name)) if name in TIME_FIELDS else F.col(name)).alias(name)
                                   for name in fields])


def decode_moderation(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode to the ten-field moderation record (price, stock and specifications as maps)."""
    return decode_json(records, _value_text(), MODERATION, keep)


def decode_analytics(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode to the nine-field analytics record, flattened to top-level columns."""
    return decode_products(records, ANALYTICS_FIELDS, keep)


def latest_versions(decoded: DataFrame, fields: list[str], order: tuple[str, ...] = ARRIVAL,
                    key: str = "product_id") -> DataFrame:
    """Newest version of each non-null ``key`` by ``order``; one row per key.

    A keyed ``max_by`` aggregate, so each task first reduces its own rows to
    one per key before the shuffle: a product re-sent millions of times costs
    one row per task, not a sorted window over all of its versions.  Replayed
    records are equal rows, so ties do not matter.  ``arrived_at`` is the
    winning record's ``timestamp``.
    """
    value = F.struct(*[F.col(c) for c in fields], F.col("timestamp").alias("arrived_at"))
    ordering = F.struct(*[F.col(c) for c in order])
    return (decoded.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by(value, ordering).alias("v"))
            .select(key, *[F.col(f"v.{c}").alias(c) for c in fields], F.col("v.arrived_at")))


def newest_adjustments(adjustments: DataFrame) -> DataFrame:
    """The newest draw per product: greatest ``drawn_at``, then ``adjustment_id``."""
    return (adjustments.groupBy("product_id")
            .agg(F.max_by(F.struct("price_factor", "available"),
                          F.struct("drawn_at", "adjustment_id")).alias("a"))
            .select("product_id", F.col("a.price_factor").alias("price_factor"),
                    F.col("a.available").alias("new_available")))


def apply_adjustments(products: DataFrame, adjustments: DataFrame, fill_missing_stock: bool = True) -> DataFrame:
    """Reprice and restock products by their newest draw.

    ``price.amount`` becomes ``round(amount * factor, 2)`` in decimal, half-up;
    ``stock.available`` becomes the draw's quantity when it has one.  A null
    factor, a null quantity or no draw leaves the field unchanged; a null
    price stays null.  A null stock becomes (drawn quantity, null) when a
    quantity was drawn, or stays null with ``fill_missing_stock=False`` (the
    published feed copies a missing stock as missing).  Adjustments of unknown
    products are ignored.  Adds ``old_amount``; every other field is unchanged.
    """
    joined = products.join(newest_adjustments(adjustments), "product_id", "left")
    return _adjusted(joined.withColumn("old_amount", F.col("price.amount")), fill_missing_stock)


def _adjusted(joined: DataFrame, fill_missing_stock: bool) -> DataFrame:
    """Products with a draw's ``price_factor`` and ``new_available`` applied."""
    new_price = F.when(F.col("price").isNull(), F.col("price")).otherwise(
        F.col("price").withField("amount", scale_amount(F.col("price.amount"), F.col("price_factor"))))
    new_stock = (F.when(F.col("new_available").isNull(), F.col("stock"))
                 .when(F.col("stock").isNull() & F.lit(not fill_missing_stock), F.col("stock"))
                 .when(F.col("stock").isNull(),
                       F.struct(F.col("new_available").alias("available"),
                                F.lit(None).cast("int").alias("reserved")))
                 .otherwise(F.col("stock").withField("available", F.col("new_available"))))
    return joined.withColumn("price", new_price).withColumn("stock", new_stock).drop("price_factor", "new_available")


def feed_versions(products: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Everything the feed says about a product: each row as listed, then once per draw.

    ``version`` counts from 1 per row, draws in the order of ``drawn_at`` and
    ``adjustment_id`` (null in version 1).  Each draw applies to the listed price and
    stock, so draws don't compound; draws of unlisted products are left out.
    """
    dated = adjustments.withColumn("day", F.floor(F.unix_seconds("drawn_at") / 86400))
    draws = numbered(dated, "product_id", ["drawn_at", "adjustment_id"], "day", "draw").select(
        "product_id", (F.col("draw") + 1).cast("long").alias("version"), "adjustment_id", "price_factor", F.col("available").alias("new_available"))
    listed = products.withColumns({"version": F.lit(1).cast("long"), "adjustment_id": F.lit(None).cast("long")})
    return listed.unionByName(_adjusted(products.join(draws, "product_id"), fill_missing_stock=False))


# What a re-send of a product leaves unchanged; price and stock are new each time.
CONTENT_FIELDS = ("name", "description", "category", "brand", "sku", "tags", "images", "specifications",
                  "created_at", "updated_at", "index", "store_id")


def drift(listed: DataFrame, published: DataFrame, fields: tuple[str, ...] = CONTENT_FIELDS) -> DataFrame:
    """Compare the product file with the newest published versions (one row per product).

    ``status`` is ``not_published``, ``not_listed``, ``changed`` or ``same``;
    ``changed_fields`` names the fields whose published value no listed row of
    the product has.  Maps compare whatever the order of their keys.
    """
    def content(products: DataFrame, side: str) -> DataFrame:
        values = [F.array_sort(F.map_entries(f)).alias(f) if f == "specifications" else F.col(f) for f in fields]
        return products.where(F.col("product_id").isNotNull()).select("product_id", F.struct(*values).alias(side))

    # Repeated listings shrink to one row before the join.
    both = content(listed, "listed").distinct().join(content(published, "published"), "product_id", "full")
    held = [F.max(F.col(f"listed.{f}").eqNullSafe(F.col(f"published.{f}"))).alias(f) for f in fields]
    per_product = both.groupBy("product_id").agg(
        F.max(F.col("listed").isNotNull()).alias("_listed"), F.max(F.col("published").isNotNull()).alias("_published"), *held)
    changed = F.array_compact(F.array(*[F.when(~F.col(f), F.lit(f)) for f in sorted(fields)]))
    in_both = F.col("_listed") & F.col("_published")
    status = (F.when(~F.col("_published"), "not_published").when(~F.col("_listed"), "not_listed")
              .when(F.size(changed) > 0, "changed").otherwise("same"))
    return per_product.select("product_id", status.alias("status"),
                              F.when(in_both, changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def display_line(products: DataFrame) -> DataFrame:
    """``name - amount currency`` with the amount written with two decimals.

    Null when the name, the price, its amount or its currency is null.
    """
    amount = F.round(F.col("price.amount").try_cast("decimal(38,8)"), 2).cast("string")
    line = F.concat(F.col("name"), F.lit(" - "), amount, F.lit(" "), F.col("price.currency"))
    return products.select("product_id", line.alias("line"))
