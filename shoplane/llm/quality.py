"""Document quality by weak supervision.

Cheap rules look at one document each and vote good, vote bad or abstain.
Expectation-maximisation over the table of vote patterns estimates how often
each rule is right about good and about bad documents, without any labels; the
weighed votes give each document a probability of being good.

Defined results: a null text has no words; an empty text is rejected by the
base rules; rows that share an id are judged one by one; an empty table gives
an empty result. Columns of the input never clash with the operator's own.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplane.llm.common import BLANKS, documents

SYMBOLS = "#*$%&|<>"
WINDOW = 5
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stops",
           "n_stutters"]
ROUNDS = 50


def text_signals(text: str | None) -> tuple[int, ...]:
    """The values of ``SIGNALS`` for one whole text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # on bytes, only the six ASCII blanks separate
    lines = Counter(raw.split(b"\n"))
    repeated = sum(n - 1 for line, n in lines.items() if n > 1 and line.split())
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), repeated,
        repeated_window_words(words), lines.total(), sum(map(bytes.isupper, words)), sum(map(text.count, ".?")),
        sum(map(eq, words, words[1:])),
    )


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur more than once in the text."""
    shifted = [words[i:] for i in range(WINDOW)]
    if len(set(zip(*shifted, strict=False))) == max(0, len(words) - WINDOW + 1):
        return 0
    windows = list(zip(*shifted, strict=False))
    seen = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in SIGNALS]))
def signals(texts: pa.Array) -> pa.Array:
    columns = list(zip(*(text_signals(t.as_py()) for t in texts), strict=True)) or [[] for _ in SIGNALS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=SIGNALS)


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rules() -> dict[str, tuple[Column, Column]]:
    """Per rule, when it votes bad and when it votes good; else it abstains."""
    words, lines = F.greatest("n_words", F.lit(1)), F.col("n_lines")
    symbols, capitals, stops = F.col("n_symbols") / words, F.col("n_capitals") / words, F.col("n_stops") / words
    length = F.col("word_chars") / words
    return {
        "symbols": (symbols > 0.1, symbols < 0.02),
        "capitals": (capitals > 0.3, capitals < 0.05),
        "sentences": ((words >= 40) & (stops < 0.01), stops.between(0.03, 0.4)),
        "lines": (F.col("n_dup_lines") > 0.3 * lines, (lines >= 3) & (F.col("n_dup_lines") == 0)),
        "stutter": (F.col("n_stutters") > 0.2 * words, F.col("n_stutters") < 0.05 * words),
        "word_length": ((length < 2.5) | (length > 12), length.between(3, 9)),
    }


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of a good document before any vote, and what each vote adds."""

    prior: float
    good_vote: dict[str, float]
    bad_vote: dict[str, float]


def votes() -> list[Column]:
    return [F.when(bad, -1).when(good, 1).otherwise(0).alias(f"vote_{name}") for name, (bad, good) in rules().items()]


def fit_rules(signalled: DataFrame) -> RuleModel:
    """Estimate the rules' accuracies from how often each vote pattern occurs.

    The counts cover every document that passes the base rules; at most three
    to the power of the number of rules of them reach the driver.
    """
    names = list(rules())
    counted = signalled.filter(~base_failed()).select(votes()).groupBy([f"vote_{n}" for n in names]).count().collect()
    table = np.array(sorted(tuple(r) for r in counted), dtype=float).reshape(-1, len(names) + 1)
    cast, weight = table[:, :-1], table[:, -1]
    good, bad = cast > 0, cast < 0
    # A document that any rule calls bad starts as probably bad.
    is_good = np.where(bad.any(axis=1), 0.2, 0.95)
    for _ in range(ROUNDS):
        rates = []
        for share in (is_good * weight, (1 - is_good) * weight):
            up, down = share @ good + 1, share @ bad + 1
            rates.append((np.log(up / (up + down)), np.log(down / (up + down)), share.sum() + 1))
        (good_up, good_down, n_good), (bad_up, bad_down, n_bad) = rates
        prior, up, down = math.log(n_good / n_bad), good_up - bad_up, good_down - bad_down
        is_good = 1 / (1 + np.exp(-np.clip(prior + good @ up + bad @ down, -500, 500)))
    return RuleModel(prior, dict(zip(names, up.tolist(), strict=True)), dict(zip(names, down.tolist(), strict=True)))


def quality(model: RuleModel) -> Column:
    """Probability that a document is good, given its rules' votes."""
    odds = F.lit(model.prior)
    for name, (bad, good) in rules().items():
        odds += F.when(bad, model.bad_vote[name]).when(good, model.good_vote[name]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its signals,
    ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    Texts are read twice, once to count votes and once to score, so nothing
    but the vote counts has to be kept or moved.
    """
    signalled = docs.select(F.struct("*").alias("row"), signals("text").alias("s")).select("row", "s.*")
    model = fit_rules(signalled)
    return (signalled.withColumn("base_failed", base_failed()).withColumn("quality", quality(model))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Signals, quality and verdict of every document."""
    return judge(documents(spark, folder)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
