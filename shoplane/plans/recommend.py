"""Recommendation jobs: factor models, top-k lists, published messages and lookups."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import activity, backtest, fold_in, outcomes, recommend, related
from shoplane.plans import inputs
from shoplane.plans.activity import append_to_log
from shoplane.session import run_dir
from shoplane.sources.topics import keyed_records, write_topic

def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factors of explicit non-negative ALS fitted on all view interactions."""
    return recommend.factors(recommend.fit(inputs.interactions(spark, data_dir)))


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of later views by a model trained on earlier ones; unseen users or products dropped."""
    inter = inputs.interactions(spark, data_dir, keep=("timestamp",))
    cutoff = F.lit(inputs.TRAINED_UNTIL).cast("timestamp")
    model = recommend.fit(inter.where(F.col("timestamp") < cutoff).drop("timestamp"))
    pairs = inter.where(F.col("timestamp") >= cutoff).drop("timestamp")
    return recommend.predict(model, pairs).select("user_id", "product_id", "rating", "prediction")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the stand-in prediction 1 / (views of the pair) against each view's rating.

    Every one of a pair's n views has the same prediction 1/n, so the mean
    over views is a weighted mean over pairs: one aggregation, with no join
    of the views back to their pair (which would put a pair holding a third
    of all views in one task).
    """
    per_pair = (inputs.interactions(spark, data_dir).groupBy("user_id", "product_id")
                .agg(F.count("*").alias("n"), F.sum(F.col("rating")).alias("sum_r"),
                     F.sum(F.col("rating") * F.col("rating")).alias("sum_r2")))
    p = 1.0 / F.col("n")
    # sum over the pair's rows of (p - r)^2 = n p^2 - 2 p sum(r) + sum(r^2)
    sq = F.col("n") * p * p - 2 * p * F.col("sum_r") + F.col("sum_r2")
    total = per_pair.agg(F.sum(sq).alias("sq"), F.sum("n").alias("n"))
    return total.select(F.sqrt(F.col("sq") / F.col("n")).alias("rmse"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def _tuned(spark: SparkSession, data_dir: str, inter: DataFrame | None = None):
    inter = inter if inter is not None else inputs.interactions(spark, data_dir)
    return recommend.tune(inter)


def als_tune(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Hold-out RMSE of each grid setting, the best one marked; the best is refitted on all
    views and saved to ``model_path`` (a new folder of the run if not given)."""
    model, table = _tuned(spark, data_dir)
    model.save(model_path or f"{run_dir(spark, 'als_tune')}/model")
    return table


def recommend_top_k(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Five best products for every trained user, from a saved model or a freshly tuned one."""
    model = ALSModel.load(model_path) if model_path else _tuned(spark, data_dir)[0]
    return recommend.top_k(model, 5).select("user_id", F.col("rank").cast("int"), "product_id", "rating")


def implicit_als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products per user from implicit-feedback ALS over view counts."""
    return recommend.implicit_recommend(inputs.interactions(spark, data_dir))


def view_count_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five most-viewed products (views desc, product id asc)."""
    return recommend.most_viewed(inputs.interactions(spark, data_dir), 5)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.decode_messages(inputs.records(spark, data_dir, "recommendation_records"))


def recommendation_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published recommendation messages as ordered (product id, rating) items."""
    return recommend.payload_items(_messages(spark, data_dir))


def recommendation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recommendation request's list: the user's first published list, or empty.

    Logs one recommendation_request event per lookup.
    """
    requests = inputs.decoded_requests(spark, data_dir).where(F.col("type") == activity.REC_REQUEST)
    result = recommend.lookup(requests, recommend.first_lists(_messages(spark, data_dir)))
    append_to_log(spark, activity.recommendation_request_events(requests),
                  f"{run_dir(spark, 'recommendation_lookup')}/client_requests")
    return result


def recommendation_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-emitted items with current name and price; banned and unknown products dropped."""
    items = recommend.payload_items(_messages(spark, data_dir), keep=("topic", "partition", "offset"))
    enriched = recommend.enrich(items, inputs.current_catalog(spark, data_dir))
    return enriched.select("partition", "offset", "user_id", "products")


def _publish_lists(spark: SparkSession, lists: DataFrame, name: str) -> DataFrame:
    """Write one JSON record per user keyed by user_id; return the written records decoded."""
    shaped = recommend.publish_shape(lists)
    target = f"{run_dir(spark, name)}/recommendations"
    write_topic(keyed_records(shaped, "user_id"), target)
    messages = recommend.decode_messages(spark.read.parquet(target), keep=())
    return messages.select("user_id", F.transform("products", lambda x: F.struct(
        x["product_id"].alias("product_id"), x["rating"].cast("float").alias("rating"),
        x["name"].alias("name"), x["price"].alias("price"))).alias("products"))


def recommendation_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's five most-viewed products (rating = views) with name and price."""
    top = recommend.most_viewed(inputs.interactions(spark, data_dir), 5).withColumnRenamed("views", "rating")
    lists = recommend.ranked_lists(top, inputs.latest_products(spark, data_dir))
    return _publish_lists(spark, lists, "recommendation_publish")


def recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store views, tune and refit ALS, rank five products per user, attach current names and prices, publish.

    The interactions are written once and every later step reads them back;
    the validation RMSE of each grid setting is kept next to them.
    """
    base = run_dir(spark, "recommendation_refresh")
    inputs.interactions(spark, data_dir).write.parquet(f"{base}/interactions")
    inter = spark.read.parquet(f"{base}/interactions")
    model, table = recommend.tune(inter)
    table.write.parquet(f"{base}/validation")
    lists = recommend.ranked_lists(recommend.top_k(model, 5), inputs.current_catalog(spark, data_dir))
    lists.write.parquet(f"{base}/lists")
    saved = spark.read.parquet(f"{base}/lists")
    _publish_lists(spark, saved, "recommendation_refresh_publish")
    return saved.select("user_id", "rank", "product_id", F.col("rating").cast("float").alias("rating"), "name",
                        F.col("price.amount").alias("amount"), F.col("price.currency").alias("currency"))


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and list position: products recommended, then viewed by the user, and already known to them."""
    messages = recommend.decode_messages(inputs.records(spark, data_dir, "recommendation_records"))
    return outcomes.recommendation_outcomes(messages, inputs.timed_views(spark, data_dir))


def recommendation_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh recommendations for users with views since the last training, from the saved product factors.

    One record per such user is published to the recommendations topic.
    """
    base = run_dir(spark, "recommendation_fold_in")
    path, reg_param = inputs.saved_model(spark, data_dir, base)
    items = ALSModel.load(path).itemFactors
    inter = inputs.interactions(spark, data_dir, keep=("timestamp",))
    since = F.max(F.col("timestamp")) >= F.lit(inputs.TRAINED_UNTIL).cast("timestamp")
    recommend.view_counts(inter).join(inter.groupBy("user_id").agg(since.alias("new")).where("new"), "user_id").write.parquet(f"{base}/counts")
    fold_in.solve_users(spark.read.parquet(f"{base}/counts"), items, reg_param).write.parquet(f"{base}/users")
    products = inputs.current_catalog(spark, data_dir).select("product_id", "name", "price")
    products.write.parquet(f"{base}/products")
    products = spark.read.parquet(f"{base}/products")
    sold = items.join(products.select(F.col("product_id").alias("sold")), F.col("id").cast("string") == F.col("sold"), "left_semi")
    sold.write.parquet(f"{base}/items")
    fold_in.best_products(spark.read.parquet(f"{base}/users"), spark.read.parquet(f"{base}/items")).write.parquet(f"{base}/lists")
    best = spark.read.parquet(f"{base}/lists")
    _publish_lists(spark, recommend.ranked_lists(best, products), "recommendation_fold_in_publish")
    return best


def also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each viewed one that its viewers also viewed more often than by chance."""
    base = run_dir(spark, "also_viewed")
    inputs.interactions(spark, data_dir).select("user_id", "product_id").distinct().write.parquet(f"{base}/views")
    inputs.current_catalog(spark, data_dir).select("product_id", "name").write.parquet(f"{base}/products")
    return related.also_viewed(spark.read.parquet(f"{base}/views"), spark.read.parquet(f"{base}/products"))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two factor models and plain popularity, compared by what users viewed after the training cut-off."""
    path = f"{run_dir(spark, 'recommendation_backtest')}/interactions"
    inputs.interactions(spark, data_dir, keep=("timestamp",)).write.parquet(path)
    inter, cutoff = spark.read.parquet(path), F.lit(inputs.TRAINED_UNTIL).cast("timestamp")
    return backtest.compare_methods(inter.where(F.col("timestamp") < cutoff).drop("timestamp"),
                                    inter.where(F.col("timestamp") >= cutoff).drop("timestamp"))
