"""Recommendations: ALS factorization, tuning, top-k lists and their publication."""

from __future__ import annotations

import gc

from pyspark import StorageLevel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplane.functions.json import decode_json
from shoplane.operators.fold_in import best_products
from shoplane.operators.joins import broadcast_if_small
from shoplane.schemas import RECOMMENDATION_JSON
from shoplane.session import checkpoint_root

SEED = 42
# Defaults of the factorization: explicit feedback, non-negative factors,
# pairs with an unseen user or product dropped at prediction time.  Each
# iteration is checkpointed, which deletes the shuffle files of the one before.
ALS_DEFAULTS = {"rank": 10, "maxIter": 10, "regParam": 0.1, "nonnegative": True,
                "implicitPrefs": False, "coldStartStrategy": "drop", "checkpointInterval": 1}
# The tuning grid: rank x iterations x regularization.
GRID = {"rank": [10, 50], "maxIter": [5, 10], "regParam": [0.01, 0.1]}


def make_als(seed: int = SEED, **params) -> ALS:
    conf = {**ALS_DEFAULTS, **params}
    return ALS(userCol="user_id", itemCol="product_id", ratingCol="rating", seed=seed, **conf)


def fit(interactions: DataFrame, seed: int = SEED, **params) -> ALSModel:
    """Fit ALS on (user_id, product_id, rating) rows of a batch DataFrame."""
    return make_als(seed, **params).fit(interactions)


def factors(model: ALSModel) -> DataFrame:
    """(side, id, features): the user and item factor vectors of a model."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items).select("side", F.col("id").cast("int").alias("id"),
                                           F.col("features").cast("array<float>").alias("features"))


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score (user_id, product_id) pairs; pairs with an unseen user or product are dropped."""
    return model.transform(pairs)


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse over rows with both values, and n = rows counted (null rmse when none)."""
    ok = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return ok.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"),
                  F.count("*").alias("n"))


def can_tune(interactions: DataFrame, seed: int = SEED, train_ratio: float = 0.8) -> bool:
    """Whether a random hold-out part has pairs whose user and product also
    occur in the training part; without any, no setting can be scored."""
    drawn = interactions.select("user_id", "product_id", F.rand(seed).alias("draw")).persist(StorageLevel.MEMORY_AND_DISK)
    train, held = drawn.where(F.col("draw") < train_ratio), drawn.where(F.col("draw") >= train_ratio)
    try:
        return not held.join(train, "user_id", "left_semi").join(train, "product_id", "left_semi").isEmpty()
    finally:
        drawn.unpersist()


def release_files(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of data that nothing refers to any more.

    It learns of such data from the driver's garbage collector, which may not run for many
    minutes while model after model is fitted.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def tune(interactions: DataFrame, grid: dict = GRID, seed: int = SEED, train_ratio: float = 0.8) -> tuple[ALSModel, DataFrame]:
    """Pick the grid setting with the least hold-out RMSE and refit it on all rows.

    One seeded random ``train_ratio`` split; each setting is fitted on the
    training part and scored on the rest.  Every fit uses the whole cluster, and
    one follows the other, so that only one model's files are on disk at a time.
    Returns the refitted best model and a table (rank, max_iter, reg_param,
    rmse, best), best = least rmse, ties going to the earlier setting in grid
    order.  The input is persisted while tuning, so the split and the refit
    do not compute it again; a lost block is recomputed from its lineage.
    """
    spark, als = interactions.sparkSession, make_als(seed)
    checkpoint_root(spark)
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(getattr(als, name), values)
    maps = builder.build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    drawn = interactions.withColumn("_draw", F.rand(seed)).persist(StorageLevel.MEMORY_AND_DISK)
    train, held = (drawn.where(part).drop("_draw") for part in (F.col("_draw") < train_ratio, F.col("_draw") >= train_ratio))
    metrics = []
    try:
        for setting in maps:
            metrics.append(evaluator.evaluate(predict(als.fit(train, setting), held)))
            release_files(spark)
        best_i = min(range(len(metrics)), key=lambda i: (metrics[i], i))
        model = als.fit(drawn.drop("_draw"), maps[best_i])
    finally:
        drawn.unpersist()
    release_files(spark)
    rows = [(int(m[als.rank]), int(m[als.maxIter]), float(m[als.regParam]), float(metrics[i]), i == best_i)
            for i, m in enumerate(maps)]
    table = spark.createDataFrame(rows, "rank INT, max_iter INT, reg_param DOUBLE, rmse DOUBLE, best BOOLEAN")
    return model, table


def top_k(model: ALSModel, k: int = 5, users: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, product_id, rating): the ``k`` best trained products per trained user, or per one of ``users``."""
    factors = model.userFactors
    if users is not None:
        factors = factors.join(users.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    return best_products(factors, model.itemFactors, k)


def view_counts(inter: DataFrame) -> DataFrame:
    """(user_id, product_id, views): interactions summed per pair (map-side partial counts)."""
    return inter.groupBy("user_id", "product_id").agg(F.count("*").alias("views"))


def most_viewed(inter: DataFrame, k: int = 5) -> DataFrame:
    """(user_id, rank, product_id, views): each user's ``k`` most-viewed products.

    Views descending, then product_id.  The window sees one row per (user,
    product), never raw views, and the ``rank <= k`` filter is applied per task
    before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("views").desc(), F.col("product_id").asc())
    return (view_counts(inter).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", "views"))


def implicit_recommend(inter: DataFrame, k: int = 5, seed: int = SEED, **params) -> DataFrame:
    """Top ``k`` per user from implicit-feedback ALS, view counts as confidence.

    The fit goes over its input more than once, so the counts are persisted: the views are read once.
    """
    counts = (view_counts(inter).select("user_id", "product_id", F.col("views").cast("double").alias("rating"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        model = fit(counts, seed, implicitPrefs=True, **params)
    finally:
        counts.unpersist()
    return top_k(model, k).select("user_id", F.col("rank").cast("int").alias("rank"), "product_id",
                                  F.col("rating").alias("score"))


# ----------------------------------------------------------------------------
# Published recommendation messages
# ----------------------------------------------------------------------------

def decode_messages(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Decode recommendation message values (user_id as text, products, recommendations)."""
    return decode_json(records, F.col("value").cast("string"), RECOMMENDATION_JSON, keep)


def payload_items(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per (message, item): position (1-based), product_id text and rating.

    Items come from ``products``, or from ``recommendations`` when
    ``products`` is missing; messages with no or an empty list give no rows.
    """
    items = F.coalesce(
        F.transform("products", lambda x: F.struct(x["product_id"].alias("product_id"), x["rating"].alias("rating"))),
        F.col("recommendations"))
    return (messages.select(*keep, "user_id", F.posexplode(items).alias("pos", "item"))
            .select(*keep, "user_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("item.product_id").alias("product_id"), F.col("item.rating").alias("rating")))


def first_lists(messages: DataFrame, order: tuple[str, ...] = ("timestamp", "partition", "offset"),
                pick: str = "first") -> DataFrame:
    """(user_id, products): each user's first message in arrival order, or newest with ``pick="latest"``.

    A client waiting on the topic sees the first message for its user; a
    table holding the full history answers with the newest instead.  Items
    are flattened to {product_id, rating, name, amount, currency}; a chosen
    message without a ``products`` list gives an empty list.
    """
    if pick not in ("first", "latest"):
        raise ValueError("pick must be 'first' or 'latest'")
    choose = F.min_by if pick == "first" else F.max_by
    flat = F.transform("products", lambda x: F.struct(
        x["product_id"].alias("product_id"), x["rating"].alias("rating"), x["name"].alias("name"),
        x["price"]["amount"].alias("amount"), x["price"]["currency"].alias("currency")))
    first = (messages.where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(choose(F.struct(flat.alias("products")),
                                            F.struct(*[F.col(c) for c in order])).alias("m")))
    empty = F.array().cast("array<struct<product_id:string,rating:double,name:string,amount:double,currency:string>>")
    return first.select("user_id", F.coalesce(F.col("m.products"), empty).alias("products"))


# Published lists are wide rows (up to five items with names); this many of
# them stay well under a broadcast's memory budget.
LISTS_BROADCAST_MAX_ROWS = 100_000


def lookup(requests: DataFrame, lists: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each request's list: the user's first published list, or an empty list.

    Lists are broadcast only when few enough; otherwise the join shuffles,
    and adaptive execution splits the partition of a user with many requests.
    """
    empty = F.array().cast(lists.schema["products"].dataType.simpleString())
    small = broadcast_if_small(lists, LISTS_BROADCAST_MAX_ROWS)
    joined = requests.select(*keep, "user_id").join(small, "user_id", "left")
    return joined.select(*keep, "user_id", F.coalesce(F.col("products"), empty).alias("products"))


def enrich(items: DataFrame, products: DataFrame,
           record: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Attach current name and price to items, keeping order and dropping unknown products.

    ``items`` has the record columns, ``user_id``, ``position``, ``product_id``
    and ``rating``; ``products`` one row per current product.  A record read twice
    gives its row twice.  Records are gathered back with their items sorted
    by position; records with no kept item give no row.
    Items are few per record, so the regrouping is bounded.
    """
    p = products.select("product_id", "name", "price")
    counted = items.groupBy(*record, "user_id", "position", "product_id", "rating").agg(F.count("*").alias("copies"))
    grouped = (counted.join(p, "product_id").groupBy(*record, "user_id")
               .agg(F.max("copies").alias("copies"), F.sort_array(F.collect_list(F.struct("position", "product_id", "rating", "name", "price")))
                    .alias("items")))
    repeated = grouped.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    return repeated.select(*record, "user_id", F.transform("items", lambda x: F.struct(
        x["product_id"].alias("product_id"), x["rating"].alias("rating"), x["name"].alias("name"),
        x["price"].alias("price"))).alias("products"))


def ranked_lists(ranked: DataFrame, products: DataFrame) -> DataFrame:
    """(user_id, rank, product_id, rating, name, price) for ranked ids present in ``products``.

    ``ranked`` has integer ``user_id``, ``rank``, ``product_id`` and a
    ``rating``; ids are compared as text with the products' ids.  Ranks are
    renumbered 1..n over the kept products.
    """
    p = products.select("product_id", "name", "price")
    kept = (ranked.withColumn("product_id", F.col("product_id").cast("string"))
            .join(p, "product_id"))
    w = Window.partitionBy("user_id").orderBy("rank")
    return kept.withColumn("rank", F.row_number().over(w).cast("int")).select(
        F.col("user_id").cast("string").alias("user_id"), "rank", "product_id", "rating", "name", "price")


def publish_shape(lists: DataFrame) -> DataFrame:
    """One row per user: products = [{product_id, rating, name, price}] in rank order."""
    grouped = lists.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_id", F.col("rating").cast("float").alias("rating"),
                                             "name", "price"))).alias("items"))
    return grouped.select("user_id", F.transform("items", lambda x: F.struct(
        x["product_id"].alias("product_id"), x["rating"].alias("rating"), x["name"].alias("name"),
        x["price"].alias("price"))).alias("products"))
