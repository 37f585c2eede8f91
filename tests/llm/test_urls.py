"""Test URL rules on hand-written cases and boosted trees on held-out rows. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.boosting import train_trees
from tallyhouse.llm.urls import (
    entropy,
    filter_urls,
    label_by_host_words,
    match_rules,
    train_url_model,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.shops import make_df

RULES_SCHEMA = "host string, path string, verdict string"
LONG_HOST = "a." * 20_000 + "com"
MATCH_CASES = [
    ("https://a.com/x", "a.com", "/x", "com/", "allow"),
    ("https://a.com?to=http://b.net/es/", "a.com", "", None, None),
    (
        "HTTP://M.Example.COM/en/1?a#b",
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    (
        "http://x.www.example.com/en/",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("://Ä.net/fr/\né#/x", "Ä.net", "/fr/\né", "net/fr/", "block"),
    ("http://a.net/fr", "a.net", "/fr", None, None),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, None),
    ("http://dotnet/es/", "dotnet", "/es/", None, None),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "com/", "allow"),
    ("a.com/x", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(large_scale_spark):
    pages = with_clashing_columns(
        make_df(large_scale_spark, "url string", [row[:1] for row in MATCH_CASES])
    )
    edge_case_rules = [
        ("NET", "/fr/", "allow"),
        ("net", None, "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    matched_df = match_rules(
        pages,
        make_df(
            large_scale_spark, RULES_SCHEMA, [*queries.URL_RULES * 2, *edge_case_rules]
        ),
    )
    assert_rows_equal(
        matched_df.filter("row = 'own'").select(
            "url", "host", "path", "rule", "verdict"
        ),
        MATCH_CASES,
    )


def test_entropy_matches_character_shannon_entropy(spark):
    texts = ["", "a", "aaaa", "abab", "é🪁é/x"]
    probabilities = {
        text: [count / len(text) for count in Counter(text).values()] for text in texts
    }
    result_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", entropy(F.col("text"))
    )
    assert_rows_equal(
        result_df,
        [
            (text, math.fsum(-p * math.log2(p) for p in probabilities[text]))
            for text in texts
        ],
    )


def test_trees_learn_feature_interaction_and_probabilities(spark):
    df = spark.range(40_000).selectExpr(
        "id % 20 AS x", "id div 20 % 10 AS y", "rand(1) AS noise"
    )
    df = df.selectExpr(
        "*",
        "if(x < 5 AND y > 6, 0.9, if(x > 14, 0.5, 0.1)) AS truth",
        "rand(2) < truth AS hit",
    )
    model = train_trees(df, ["x", "y", "noise"], "hit", trees=6, learning_rate=0.7)
    assert df.agg(F.avg(F.abs(model.probability() - F.col("truth")))).first()[0] < 0.02


def test_classifies_held_out_urls_by_lexical_features(spark, assert_native):
    rng = random.Random(1)

    def make_labelled_url(n: int) -> tuple[str, str]:
        name = generate_text(n, 1)
        path = generate_text(n + 1, 2).replace(" ", "/")
        spam_urls = [
            f"{rng.getrandbits(60):x}.org/{path}",
            f"{name}.org/{path}?a=1&b=2&c=3&d=4",
            f"{name}.top/{path}",
        ]
        return (
            (f"http://{rng.choice(spam_urls)}", "block")
            if n % 3 == 0
            else (f"http://{name}.org/{path}", "allow")
        )

    rows = list(map(make_labelled_url, range(1800)))
    train_df, holdout_df = (
        make_df(spark, "url string, verdict string", split)
        for split in (rows[:900], rows[900:])
    )
    model = train_url_model(train_df, trees=3)
    predictions_df = filter_urls(
        holdout_df.withColumnRenamed("verdict", "truth"),
        make_df(spark, RULES_SCHEMA, []),
        model,
    )
    assert predictions_df.filter("verdict = truth").count() >= 0.98 * 900
    assert_native(predictions_df)


def test_allows_edge_case_urls_without_labels_and_handles_empty_input(spark):
    pages = make_df(spark, "url string", [row[:1] for row in MATCH_CASES])
    empty_rules_df = make_df(spark, RULES_SCHEMA, [])
    model = train_url_model(label_by_host_words(pages.limit(0), ["casino"]))
    assert_rows_equal(
        filter_urls(pages, empty_rules_df, model).select("url", "verdict"),
        [(row[0], "allow") for row in MATCH_CASES],
    )
    assert (
        filter_urls(
            pages.limit(0), make_df(spark, RULES_SCHEMA, list(queries.URL_RULES)), model
        ).collect()
        == []
    )


def test_labelling_matches_only_whole_words_in_host(spark):
    labelled_urls = [
        ("http://Best-CASINO24.org/", "block"),
        ("http://alphabet.org/casino", "allow"),
    ]
    pages = make_df(spark, "url string", [*labelled_urls, (None,), ("casino",)])
    assert_rows_equal(label_by_host_words(pages, ["bet", "casino"]), labelled_urls)


def test_query_classifies_every_page_and_model_detects_spam_hosts(spark, corpus_dir):
    actual = queries.url_filter(spark, corpus_dir).collect()
    verdict_by_rule = {
        host + path: verdict for host, path, verdict in queries.URL_RULES
    }
    matched_pages = [page for page in actual if page.rule]
    assert (
        len({page.page_id for page in actual})
        == len(actual)
        == 250
        > len(matched_pages)
    )
    assert all(page.verdict == verdict_by_rule[page.rule] for page in matched_pages)
    assert all(
        (page.verdict == "block") == (page.block_probability > 0.5)
        for page in actual
        if not page.rule
    )
    spam_pages = [
        page
        for page in actual
        if set(re.findall("[a-z]+", page.host)).intersection(queries.SPAM_WORDS)
    ]
    assert [page for page in actual if page.block_probability > 0.5] == spam_pages != []
