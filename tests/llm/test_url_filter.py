"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from firmline.llm import queries
from firmline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    fit_url_model,
    classify_urls,
)
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.texts import generate_prose, with_extra_columns

LABELLED_URL_SCHEMA = "url string, verdict string"
URL_CASES = {
    "https://a.com/x?y#z": ("a.com", "/x", "com/", ALLOW),
    "http://EXAMPLE.com/en/1": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "http://a.www.example.com/en/1": (
        "a.www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://anexample.com/en/1": ("anexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
    "x\n://É.net/fr/a://b\n": ("É.net", "/fr/a://b\n", "net/fr/", BLOCK),
    "http://a.net/es": ("a.net", "/es", None, None),
    "http://a.com?to=/en/": ("a.com", "", None, None),
    "http://a.com:80/": ("a.com:80", "/", None, None),
    "a.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    words = generate_prose(seed, 3 * count).lower().replace(".", "").split()
    for i in range(count):
        domain, segment, page = words[3 * i : 3 * i + 3]
        spam_url = rng.choice(
            [
                f"http://{domain}casino{segment}.test/{page}",
                f"http://{domain}.test/{segment}/free-prize-{page}",
            ]
        )
        yield (
            (spam_url, BLOCK)
            if i % 2
            else (f"http://{domain}.test/{segment}/{page}", ALLOW)
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 400),
        (None, ALLOW),
        ("http://a.test/", None),
        ("http://b.test/", "unsure"),
    ]
    return fit_url_model(
        with_extra_columns(
            spark.createDataFrame(rows, LABELLED_URL_SCHEMA), "label features"
        ),
        max_examples=300,
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    result_df = apply_url_rules(
        spark.createDataFrame([(url,) for url in URL_CASES], "url string"),
        queries.URL_RULES,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (url, *expected) for url, expected in URL_CASES.items()
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    page_df = spark.createDataFrame([("http://a.test/x/",)], "url string")
    rules = [UrlRule(BLOCK, "test", "/x/"), UrlRule(ALLOW, "a.test", "/")]
    assert apply_url_rules(page_df, rules).first().verdict == ALLOW
    assert (
        apply_url_rules(page_df, [*rules, UrlRule(BLOCK, "a.test", "/")])
        .first()
        .verdict
        == BLOCK
    )


def test_model_classifies_unseen_hosts_and_paths(spark, model):
    pages_df = spark.createDataFrame(
        list(generate_labelled_urls(2, 400)), "url string, truth string"
    )
    classified_df = classify_urls(pages_df, [], model)
    assert classified_df.filter(
        "verdict = truth"
    ).count() >= 390 and "Exchange" not in get_physical_plan(classified_df)


def test_rules_override_model_and_edge_cases_are_classified(spark, model):
    urls = [
        "http://bigcasino.test/",
        "http://bigcasino.other/",
        *URL_CASES,
        None,
        "http://a.test/" + "long/" * 20_000,
    ]
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    classified_df = classify_urls(
        with_extra_columns(pages_df, "risk features row host"),
        [UrlRule(ALLOW, "test")],
        model,
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            classified_df.select("page_id", "verdict")
        )
    ]
    assert (
        verdicts[:2] == [ALLOW, BLOCK]
        and len(verdicts) == len(urls)
        and set(verdicts) == {ALLOW, BLOCK}
    )


@pytest.mark.parametrize("rows", [[], [("http://a.test/", BLOCK)] * 2])
def test_allows_unmatched_urls_when_training_data_lacks_a_class(spark, rows):
    untrained_model = fit_url_model(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    classified_df = classify_urls(
        spark.createDataFrame([("http://a.test/",)], "url string"), [], untrained_model
    )
    assert collect_sorted_rows(classified_df.select("verdict", "risk")) == [(ALLOW, 0)]


def test_empty_input_returns_empty_result(spark, model):
    assert classify_urls(
        spark.createDataFrame([], "url string"), queries.URL_RULES, model
    ).isEmpty()


def test_url_verdicts_covers_all_pages_and_model_agrees_with_rules(spark, sample):
    verdicts_df = queries.url_verdicts(spark, sample)
    pages_df = queries.read_table(spark, sample, "pages")
    assert (
        verdicts_df.filter(F.col("verdict").isin(ALLOW, BLOCK)).count()
        == pages_df.count()
    )
    model_agrees = ((F.col("risk") > 0.5) == (F.col("verdict") == BLOCK)).cast("int")
    assert (
        verdicts_df.filter("rule IS NOT NULL").agg(F.avg(model_agrees)).first()[0]
        > 0.98
    )
