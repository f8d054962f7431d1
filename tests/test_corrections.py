"""Near spellings for words that no product has."""

from __future__ import annotations

from shoplane.operators import spelling


def _correct(spark, queries, products):
    index = spark.createDataFrame([(str(i), term) for i, terms in enumerate(products) for term in terms.split()], "product_id string, term string")
    asked = spark.createDataFrame(list(enumerate(queries)), "query_id int, query string")
    return {r["query_id"]: r["query"] for r in spelling.correct(asked, index).collect()}


def test_nearest_term_wins_then_the_more_frequent_then_the_first(spark):
    products = ["kettle red", "kettle lamp", "lamb", "lamb", "чайник", "bad", "bat", "extraordinarily"]
    got = _correct(spark, ["KETLE!", "lamq", "чайниг, ketttle", "baz", "zz", "kettle oops", "", None, "xtraordinarly", "qqqqqq baz baz", "kxxxle"], products)
    # "kettle oops" finds something, and queries without words have nothing to correct.
    assert got == {0: "kettle", 1: "lamb", 2: "чайник kettle", 3: "bad", 4: None, 8: "extraordinarily", 9: "bad bad", 10: None}


def test_every_near_pair_is_found(spark):
    import random
    rnd = random.Random(2)

    def edited(word, edits):
        for _ in range(edits):
            i = rnd.randrange(len(word) + 1)
            word = word[:i] + rnd.choice(["", "x", "y"]) + word[i + rnd.randint(0, 1):]
        return word

    terms = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(6, 16))) for _ in range(150)]
    words = [w for w in (edited(t, 2) for t in terms) if len(w) >= 6 and w not in terms]
    assert all(_correct(spark, words, terms).values())
