"""Moderation and deny-list jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import activity, catalog, moderation
from shoplane.operators.joins import broadcast_if_small
from shoplane.operators.recommend import decode_messages
from shoplane.plans import inputs
from shoplane.schemas import BAN_COMMANDS, CATALOG
from shoplane.session import run_dir
from shoplane.sources import denylist_store
from shoplane.sources.tables import read_table
from shoplane.sources.topics import keyed_records, write_topic


def _decoded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.decode_products(inputs.records(spark, data_dir, "product_records"),
                                   ("product_id", "name"), keep=("topic", "partition", "offset"))


def moderate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records whose id is not deny-listed (null ids pass, repeats kept)."""
    accepted = moderation.moderate(_decoded_ids(spark, data_dir), inputs.denylist_table(spark, data_dir))
    return accepted.select("partition", "offset", "product_id", "name")


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records dropped by the deny list: id and name, for the audit table."""
    dropped = moderation.rejected(_decoded_ids(spark, data_dir), inputs.denylist_table(spark, data_dir))
    return dropped.select("partition", "offset", "product_id", "name")


def denylist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored deny list as a set of ids; an absent list is empty."""
    return inputs.denylist(spark, data_dir)


def denylist_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of the newest deny-list snapshot, in no set order."""
    return inputs.denylist(spark, data_dir)


def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ban_commands", BAN_COMMANDS)


def denylist_ban(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deny list with the ids of every ``ban`` command added."""
    bans = _commands(spark, data_dir).where(F.col("command") == moderation.BAN)
    return moderation.ban(inputs.denylist_table(spark, data_dir), bans)


def denylist_unban(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every ``unban`` command against the stored list; saves the reduced list."""
    unbans = _commands(spark, data_dir).where(F.col("command") == moderation.UNBAN)
    new, status = moderation.unban(inputs.denylist_table(spark, data_dir), unbans)
    denylist_store.save_denylist(new, f"{run_dir(spark, 'denylist_unban')}/store")
    return status


def _save_with_export(spark: SparkSession, ids: DataFrame, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    store, export = f"{base}/store", f"{base}/export"
    denylist_store.save_denylist(ids, store)
    saved = denylist_store.read_denylist(spark, store)
    denylist_store.export_denylist_json(saved, export)
    return store, export


def denylist_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current list as a new snapshot and a JSON export; return the export."""
    _, export = _save_with_export(spark, inputs.denylist(spark, data_dir), "denylist_save")
    return spark.read.schema("banned_ids array<string>").json(export)


def denylist_command_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ban and unban commands in order to the stored list; save and return the result."""
    final = moderation.replay_final(inputs.denylist_table(spark, data_dir), _commands(spark, data_dir))
    store, _ = _save_with_export(spark, final, "denylist_command_replay")
    return denylist_store.read_denylist(spark, store)


def denylist_command_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each deny-list command did when replayed in order."""
    return moderation.replay_status(inputs.denylist_table(spark, data_dir), _commands(spark, data_dir))


def banned_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and recommendation slots that each deny-listed product still gets."""
    banned = inputs.denylist(spark, data_dir)
    small = broadcast_if_small(banned)
    v = (activity.views(inputs.decoded_requests(spark, data_dir)).select("product_id")
         .join(small, "product_id", "left_semi").groupBy("product_id").agg(F.count("*").alias("views")))
    msgs = decode_messages(inputs.records(spark, data_dir, "recommendation_records"), keep=())
    ids = F.concat(F.coalesce(F.transform("products", lambda x: x["product_id"]), F.array().cast("array<string>")),
                   F.coalesce(F.transform("recommendations", lambda x: x["product_id"]),
                              F.array().cast("array<string>")))
    slots = (msgs.select(F.explode(ids).alias("product_id")).join(small, "product_id", "left_semi")
             .groupBy("product_id").agg(F.count("*").alias("rec_slots")))
    return (banned.join(v, "product_id", "left").join(slots, "product_id", "left")
            .select("product_id", F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                    F.coalesce("rec_slots", F.lit(0)).cast("bigint").alias("rec_slots")))


def moderation_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every feed record by the deny list in force when it arrived.

    Accepted records go to a filtered topic with all their fields, and the id
    and name of rejected ones to an audit table.
    """
    base = run_dir(spark, "moderation_replay")
    commands = read_table(spark, data_dir, "ban_commands", BAN_COMMANDS)
    (moderation.flag_banned_at_arrival(inputs.decoded_products(spark, data_dir), inputs.denylist_table(spark, data_dir), commands)
     .write.parquet(f"{base}/judged"))
    judged = spark.read.parquet(f"{base}/judged")
    write_topic(keyed_records(judged.where("accepted"), "product_id", CATALOG.fieldNames()), f"{base}/filtered_products")
    judged.where("NOT accepted").select("product_id", "name").write.parquet(f"{base}/rejected_products")
    return judged.select("partition", "offset", "product_id", "name", "accepted")
