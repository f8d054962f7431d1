"""The corpus operators against brute-force versions, on made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from shoplane.llm import language, licenses, lines, mixing, packing, quality, sharding, simhash, url_filters, winnowing
from shoplane.llm.common import stored

WORDS = "the of and to in river stone house garden letter music winter summer green quiet window paper morning".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j % 7}" + ("." if j % 9 == 8 else "") for j, i in enumerate(rng.integers(0, len(WORDS), n)))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; the extra columns clash with names the operators use."""
    footer = "  All Rights RESERVED \t"
    rows = [(i, f"{prose(i, 60)}\n{footer}\n\n{prose(i, 5)}", "en", f"s{i % 3}") for i in range(12)]
    rows += [(20, rows[0][1], "en", "s0"), (20, rows[0][1], "en", "s0"), (21, None, None, None), (22, "", "en", None),
             (None, prose(99, 40), None, "s1"), (23, "### $$$ " * 30 + prose(5, 20), "en", "s1"), (24, prose(7, 3000), "en", "s2"),
             (25, "Licensed under the Apache License, Version 2.0.\nMIT\nLicense; CC-BY-SA 4.0", "en", "s2")]
    return stored(spark.createDataFrame([(*r, "x", 1) for r in rows],
                                        "doc_id long, text string, lang string, source string, row string, slice int"), "test-docs")


def test_shared_lines_as_counted_by_hand(docs):
    rows = docs.collect()
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    spread = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            spread[key(line)].add((r.doc_id, r.text))
    want = []
    for r in rows:
        split = (r.text or "").split("\n")
        kept = [line for line in split if not key(line) or len(spread[key(line)]) < 10]
        want.append((r.doc_id, len(split), len(split) - len(kept), "\n".join(kept)))
    got = [(r.row.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in lines.without_shared_lines(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    first = lines.without_shared_lines(docs, keep_first=True).agg({"n_dropped": "sum"}).first()[0]
    assert first == sum(w[2] for w in want) - 1


@pytest.mark.parametrize("crowded", [1000, 1])
def test_near_duplicate_groups_as_compared_pair_by_pair(docs, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rows = simhash.near_duplicates(docs).collect()
    group = {i: i for i in range(len(rows))}
    for _ in rows:
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                if ((a.fingerprint ^ b.fingerprint) & (2**64 - 1)).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    for i, r in enumerate(rows):
        ids = [rows[j].document.doc_id for j in group if group[j] == group[i]]
        assert r.component_id == min((x for x in ids if x is not None), default=None)


def test_a_text_with_many_copies_survives_the_pipeline_once(spark):
    """Made-up texts: one with twelve exact copies, and one without any."""
    copied, single = (f"{prose(seed, 80)}\n{prose(seed + 1, 80)}" for seed in (40, 50))
    rows = stored(spark.createDataFrame([*((i, copied) for i in range(12)), (12, single)], "doc_id long, text string"), "copied-texts")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, corpus_pipeline.drop_shared_lines(spark, rows, ""), "")
    assert sorted(r.text for r in left.collect() if r.text) == sorted([copied, single])


def test_every_stage_returns_documents_that_it_got(spark, docs, scratch):
    """The whole pipeline over odd rows, and over none."""
    for rows in (docs, docs.filter("false")):
        left = rows
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stored(stage(spark, left, ""), "stage")
            assert found.columns == docs.columns, name
            ids = {r.doc_id for r in left.select("doc_id").collect()}
            assert {r.doc_id for r in found.select("doc_id").collect()} <= ids, name
            if name == "near-duplicates":
                assert found.count() == found.select("doc_id", "text").distinct().count()
            left = found
        folder = f"{scratch}/{rows.count()}"
        rows.write.parquet(f"{folder}/documents.parquet")
        packed = corpus_pipeline.run(spark, folder)
        assert packed.isEmpty() == rows.isEmpty()


def test_close_groups_find_chains():
    values = np.array([0, 1, 3, 0b1111, 0xFF << 40, 0xFFFF << 40], np.uint64)
    assert simhash.close_groups(values, np.zeros(6, int), 2).tolist() == [0, 0, 0, 0, 4, 5]


def test_quality_signals_and_verdicts(docs):
    assert quality.text_signals("a b c d e a b c d e\nx\nx\n \n ")[:5] == (12, 12, 0, 1, 10)
    assert quality.text_signals(None)[:5] == (0, 0, 0, 0, 0)
    kept = {r.row.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert kept[3] and kept[24] and not kept[21] and not kept[22] and not kept[23]


def test_licence_intervals_and_suppression(docs):
    found = licenses.detections(licenses.scan(docs)).filter("document.doc_id = 25").collect()
    phrases = sorted((r.first_word, r.label) for r in found if r.phrase)
    assert phrases == [(3, "apache"), (8, "mit"), (10, "cc-by")]
    shown = {(r.first_word, r.last_word, r.label) for r in found if not r.suppressed}
    assert shown == {(0, 7, "apache"), (8, 9, "mit"), (10, 14, "cc-by-sa")}


NOTICES = {
    "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: (MIT OR ISC)": "isc,mit",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl", "SPDX-License-Identifier: BSD-3-Clause": "bsd", "SPDX-License-Identifier: Zlib": "zlib",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl", "SPDX-License-Identifier: AGPL-3.0-only": "agpl", "SPDX-License-Identifier: MS-PL": "ms-pl",
    "SPDX-License-Identifier: MS-RL": "ms-rl", "SPDX-License-Identifier: CC0-1.0": "cc0", "SPDX-License-Identifier: PostgreSQL": "postgresql",
    "SPDX-License-Identifier: OpenSSL": "openssl", "SPDX-License-Identifier: PHP-3.01": "php", "SPDX-License-Identifier: Ruby": "ruby",
    "SPDX-License-Identifier: X11": "x11", "SPDX-License-Identifier: NCSA": "ncsa", "SPDX-License-Identifier: Unlicense": "unlicense",
    "SPDX-License-Identifier: Elastic-2.0": "elastic", "SPDX-License-Identifier: BSL-1.0": "boost", "SPDX-License-Identifier: CECILL-2.1": "cecill",
    "BSD 3-Clause License": "bsd", "This project is licensed under MIT.": "mit", "Released under Apache 2.0": "apache", "License: ISC": "isc",
    "Apache-2.0": "apache", "MPL 2.0": "mpl", "MPL2.0": "mpl", "EPL-2.0": "epl", "CDDL-1.1": "cddl", "CPL-1.0": "cpl", "GFDL-1.3": "gfdl", "Artistic-2.0": "artistic",
    "OFL-1.1": "ofl", "EUPL-1.2": "eupl", "ODbL-1.0": "odbl", "ODC-By-1.0": "odc-by", "PSF-2.0": "psf", "AFL-3.0": "afl", "OSL-3.0": "osl",
    "BUSL-1.1": "busl", "SSPL-1.0": "sspl", "UPL-1.0": "upl", "OGL-UK-3.0": "ogl", "WTFPL": "wtfpl", "CreativeML OpenRAIL-M": "rail",
    "Llama 3 Community License": "llama", "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "CC BY-NC-SA 4.0": "cc-by-nc-sa", "Dedicated to the public domain": "public-domain", "All rights reserved.": "all-rights-reserved",
    "Eine Software-License mit der Option": "", "The apache 5 and a mit clause": "",
}


def test_every_licence_is_found_by_a_usual_notice(spark):
    rows = stored(spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string"), "notices")
    found = defaultdict(set)
    for r in licenses.detections(licenses.scan(rows)).filter("NOT suppressed").collect():
        found[r.document.doc_id].add(r.label)
    assert {text: ",".join(sorted(found[i])) for i, text in enumerate(NOTICES)} == NOTICES


def test_packing_loses_nothing_and_boundaries_are_optimal(docs):
    rows = packing.pack(docs, max_length=100, buckets=4, batch_tokens=400).collect()
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect())
    assert sum(r.length for r in rows) == words
    assert all(r.length <= r.bucket for r in rows if r.length) and all(r.bucket is None for r in rows if not r.length)
    places = Counter((r.bucket, r.batch) for r in rows if r.length)
    assert all(n * bucket <= 400 for (bucket, _), n in places.items())
    assert len({(r.bucket, r.batch, r.place) for r in rows if r.length}) == sum(places.values())
    histogram = {3: 5, 4: 1, 9: 4, 10: 2, 30: 1}
    cost = lambda bounds: sum(n * min(b for b in bounds if b >= length) for length, n in histogram.items())
    best = min(cost([*c, 30]) for c in combinations([3, 4, 9, 10], 2))
    assert cost(packing.best_boundaries(histogram, 3)) == best


def test_permutation_and_even_shards(docs):
    numbers = np.arange(1001)
    moved = sharding.permute(numbers, 1001, seed=5)
    assert sorted(moved) == list(numbers) and (sharding.permute(moved, 1001, seed=5, inverse=True) == numbers).all()
    rows = sharding.shard_rows(docs, ["doc_id", "text"], 3).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_fingerprints_choose_rightmost_minima(spark):
    texts = ["", None, "one two", prose(1, 30), " ".join(["same"] * 20)]
    rows = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "winnow")
    for r in winnowing.fingerprints(rows.withColumn("words", winnowing.text_words(rows.text)).withColumn(
            "all", winnowing.gram_hashes(winnowing.text_words(rows.text))).drop("words"), "text").collect():
        grams = [h & ~winnowing.LAST for h in r["all"] or []] if r.text else []
        windows = [range(i, i + 4) for i in range(len(grams) - 3)] or ([range(len(grams))] if grams else [])
        assert r.positions == sorted({min(w, key=lambda i: (grams[i], -i)) for w in windows})


def test_edited_text_takes_the_next_document(spark, docs):
    unique = stored(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), "unique")
    rows = sorted(unique.collect(), key=lambda r: r.doc_id)
    after = {r.doc_id: r.next.text or "" for r in winnowing.with_next(unique).collect()}
    assert after == {r.doc_id: rows[(i + 1) % len(rows)].text or "" for i, r in enumerate(rows)}


def test_language_on_held_out_documents(spark):
    kinds = {"aa": "bado kimu sare", "bb": "xelt prunk wosch"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(kinds[lang].split() * 3)), lang) for i in range(40) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows + [(50, "123 !", None), (51, None, None)], "doc_id long, text string, lang string")
    model = language.count_grams(table.filter("doc_id < 30"))
    got = {r.row.doc_id: (r.row.lang, r.lang_pred) for r in language.predict(table, *model).collect()}
    assert all(a == b for i, (a, b) in got.items() if i < 50) and got[50][1] == got[51][1] == "und"


def test_mix_meets_targets_and_copy_limit(docs):
    sizes = mixing.sized(docs)
    plan = mixing.mix_plan(sizes, mixing.repeating_weights(sizes))
    rows = mixing.with_copies(sizes, plan).collect()
    assert {r.source for r in rows} == {"s0", "s1", "s2", None} and all(0 <= r.copies <= 3 for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    taken = sum(r.copies * r.size for r in rows if r.source == "s0")
    assert abs(taken - targets["s0"]) < 100


@pytest.mark.parametrize("sizes", [[1_000_000] + [300] * 10_000, [1_000_000] + [300] * 1000, [700, 500, 20, 3], [40] * 3000 + [0, 0]])
def test_short_documents_make_up_for_long_ones(spark, sizes):
    """Two sources of equal weight; the second has a third of the first one's words."""
    rows = [(i, i, "a", size) for i, size in enumerate(sizes)] + [(-1 - i, i, "b", 1) for i in range(sum(sizes) // 3 // 1000)]
    rows = [(i, h, s, size if s == "a" else 1000) for i, h, s, size in rows]
    made = stored(spark.createDataFrame(rows, "doc_id long, text_hash long, source string, size long")
                  .selectExpr("struct(doc_id, text_hash) AS document", "source", "size"), "made-sizes")
    mixed = mixing.with_copies(made, mixing.mix_plan(made, mixing.repeating_weights(made, (1,)))).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    for source in {r.source for r in mixed}:
        of_source = [r for r in mixed if r.source == source]
        shortest = min(r.size for r in of_source if r.size)
        assert abs(sum(r.copies * r.size for r in of_source) - of_source[0].target) <= shortest


def test_captures_follow_the_list_of_their_moment(spark):
    """Against a replay of all edits before each fetch, with several edits of an entry on one day."""
    rnd = random.Random(8)
    at = lambda hours: datetime(2026, 1, 1) + timedelta(hours=hours)
    entries = ["bad.org", "www.bad.org", "ok.org/x", "OK.org/x/y"]
    made = [(rnd.choice(["spam", "ads"]), rnd.choice(entries), rnd.choice(["add", "remove"]), at(rnd.randrange(72))) for _ in range(60)]
    edits = spark.createDataFrame([*made, ("ads", None, "add", at(1)), ("ads", "bad.org", "note", at(1)), ("ads", "bad.org", "add", None)],
                                  "list string, entry string, action string, edited_at timestamp")
    keys = {"http://www.BAD.org/a": {"bad.org", "www.bad.org"}, "http://bad.org": {"bad.org"}, "http://ok.org/x/y?q": {"ok.org/x", "ok.org/x/y"},
            "http://ok.org/xy": set(), "http://notbad.org": set(), "no url": set(), None: set()}
    urls = [(url, hour) for url in keys for hour in range(0, 80, 3)]
    captures = spark.createDataFrame([(i, url, at(hour)) for i, (url, hour) in enumerate(urls)] + [(-1, "http://bad.org", None)],
                                     "page_id long, url string, fetched_at timestamp")

    def blocked(url, hour):
        state = {}
        for name, entry, action, when in sorted(made, key=lambda e: (e[3], e[2] == "remove")):
            if when <= at(hour) and entry.lower() in keys[url]:
                state[name, entry.lower()] = action == "add"
        return any(state.values())

    got = {r.page_id: r.blocked for r in url_filters.judge_captures(captures, edits).collect()}
    assert got == {-1: False} | {i: blocked(*capture) for i, capture in enumerate(urls)}
    assert url_filters.judge_captures(captures.limit(0), edits).isEmpty()
    assert url_filters.judge_captures(captures, edits.limit(0)).filter("blocked").isEmpty()


def test_columns_of_the_caller_stay_as_they_are(spark):
    names = ["slice", "offset", "index", "place", "words", "grams", "ranks", "row"]
    table = stored(spark.createDataFrame([(i, f"some text {i}", *(f"{n}{i}" for n in names)) for i in range(9)], ["doc_id", "text", *names]), "clashes")
    want = {tuple(r) for r in table.collect()}
    for result in (sharding.shard_rows(table, ["doc_id"], 3), winnowing.fingerprints(table, "text")):
        assert {tuple(r) for r in result.select(table.columns).collect()} == want


def test_rates_are_those_of_a_plain_solver(spark):
    """Three sources of equal weight: one must shrink, one grow, one grow to its limit."""
    rnd = random.Random(6)
    sizes = {"a": [rnd.randint(1, 900) for _ in range(80)], "b": [rnd.randint(1, 300) for _ in range(60)], "c": [5, 6, 70]}
    rows = [(i, i, name, size) for name in sizes for i, size in enumerate(sizes[name])]
    made = stored(spark.createDataFrame(rows, "doc_id long, text_hash long, source string, size long")
                  .selectExpr("struct(doc_id, text_hash) AS document", "source", "size"), "made-sizes")
    mixed = mixing.with_copies(made, mixing.mix_plan(made, mixing.repeating_weights(made, (1,)))).collect()
    for name, own in sizes.items():
        target = next(r.target for r in mixed if r.source == name)
        low, high = -5.0, 5.0
        for _ in range(100):
            dual = (low + high) / 2
            low, high = (low, dual) if sum(s * min(3, math.exp(min(dual * s, 9))) for s in own) > target else (dual, high)
        rates = {r.size: r.rate for r in mixed if r.source == name}
        assert all(rate == pytest.approx(min(3, math.exp(min(low * size, 9))), abs=1e-4) for size, rate in rates.items())
        assert name == "c" or len(set(rates.values())) > 10


def test_empty_table_gives_empty_results(spark, docs):
    none = stored(docs.filter("false"), "none")
    model = language.count_grams(none)
    sizes = mixing.sized(none)
    for result in (lines.without_shared_lines(none), simhash.near_duplicates(none), quality.judge(none), packing.pack(none),
                   sharding.shard_rows(none, ["doc_id"], 3), winnowing.with_next(none), language.predict(none, *model),
                   licenses.detections(licenses.scan(none)), mixing.with_copies(sizes, mixing.mix_plan(sizes, mixing.repeating_weights(sizes)))):
        assert result.isEmpty()


def test_line_digests_match_reference_sql(spark, sf0001):
    import duckdb

    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sf0001}/documents.parquet'")
    assert {tuple(r) for r in lines.line_dedup(spark, sf0001).collect()} == set(connection.execute(lines.LINE_DEDUP_SQL).fetchall())
