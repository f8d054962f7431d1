"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplane.llm import manifest

FIELDS = ["id", "lang", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def tree(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [digest("".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]
    return digests[0]


def proofs(spark, rows):
    table = spark.createDataFrame(rows, "id int, lang string, text string").withColumn("tree", F.lit("clash"))
    return manifest.manifest(table, "lang", "id", FIELDS)


@pytest.mark.parametrize("count", [1, 2, 16, 17, 75])
def test_roots_follow_the_definition(spark, count):
    rows = [(i, [None, "de", "en", "en"][i % 4], f"täxt {i}" if i % 5 else None) for i in range(count)]
    groups = {lang: tree([leaf(r) for r in rows if r[1] == lang]) for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, x))}
    root = tree(list(groups.values()))
    got = proofs(spark, rows).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert {(r.id, r.leaf, r.subroot, r.root) for r in got} == {(r[0], leaf(r), groups[r[1]], root) for r in rows}
    assert all(r.folded == root for r in got)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    got = proofs(spark, [(i, "en", "text") for i in range(20)])
    wrong = manifest.fold(F.sha2(F.lit("another row"), 256), F.col("path")) == F.col("root")
    assert got.filter(wrong).isEmpty()


def test_repeated_rows_null_ids_and_empty_tables(spark):
    got = proofs(spark, [(None, None, None), (1, "en", "a"), (1, "en", "a"), (1, "en", "b")]).collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1
    assert proofs(spark, []).collect() == []
