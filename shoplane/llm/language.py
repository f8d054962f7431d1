"""Language of a text by naive Bayes over hashed character n-grams.

Runs of one to three characters are hashed into a fixed number of buckets. A
bounded sample of the labelled documents gives the bucket counts per language;
the table of log-probabilities (languages times buckets) travels to every task,
where numpy sums it over each text's n-grams.

Defined results: a null text and one without letters are ``und`` with score 0,
as is every text when no labelled document exists; very long texts are scored
in pieces; rows that share an id are scored one by one; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.llm.common import documents

BUCKETS = 1 << 15
CHARS_AT_ONCE = 1 << 18
TRAIN_DOCUMENTS = 5_000  # per language, about: the sample is drawn by a hash of the id
TRAIN_TASKS = 16
UNKNOWN = "und"


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all 1- to 3-grams of the lower-cased text, block by block."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    for start in range(0, len(codes), CHARS_AT_ONCE):
        gram = np.zeros(min(CHARS_AT_ONCE, len(codes) - start), np.uint64)
        for n in range(3):
            ahead = codes[start + n:start + CHARS_AT_ONCE + n]
            gram = (gram[:len(ahead)] + ahead + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            yield (gram >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def has_letter(text: str | None) -> bool:
    return next(filter(str.isalpha, text or ""), None) is not None


def count_grams(labelled: DataFrame, per_language: int = TRAIN_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and their bucket counts, from about ``per_language`` documents each."""
    sizes = {r.lang: r["count"] for r in labelled.filter("lang IS NOT NULL").groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, per_language / sizes[lang])).otherwise(share)
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) / (1 << 40) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                for buckets in gram_buckets(text.as_py() or ""):
                    totals[languages.index(lang.as_py())] += np.bincount(buckets, minlength=BUCKETS)
        lang, bucket = totals.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(totals[lang, bucket])], ["lang", "bucket", "n"])

    spread = sample.select("text", "lang").repartition(TRAIN_TASKS, F.xxhash64("text"))
    counted = spread.mapInArrow(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((len(languages), BUCKETS))
    totals[counted["lang"], counted["bucket"]] = counted["n"]
    return languages, totals


def predict(docs: DataFrame, languages: list[str], counts: np.ndarray) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``lang_pred`` and
    ``score``, the probability of that language."""
    weights = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)).astype(np.float32).T.copy()
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def of_text(text: str | None) -> tuple[str, float]:
        if not languages or not has_letter(text):
            return UNKNOWN, 0.0
        odds = sum(model.value[buckets].sum(axis=0, dtype=np.float64) for buckets in gram_buckets(text))
        best = int(odds.argmax())
        return languages[best], float(1 / np.exp(odds - odds[best]).sum())

    @F.arrow_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def guess(texts: pa.Array) -> pa.Array:
        named = [of_text(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([n[i] for n in named], kind) for i, kind in enumerate((pa.string(), pa.float64()))],
                                          names=["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), guess("text").alias("guess")).select("row", "guess.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by checksum of
    the id, never trains the model and can measure it."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = count_grams(docs.filter(~held_out))
    return predict(docs.withColumn("held_out", held_out), *model).select("row.doc_id", "row.held_out", "lang_pred", "score")
