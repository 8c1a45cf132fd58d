"""URL filter tests. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from areastat.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    fit_url_model,
    parse_host_and_path,
    classify_urls,
)
from areastat.operators.reshape import create_small_dataframe
from tests.llm.support import (
    assert_native_plan,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)

NEUTRAL_MODEL = UrlModel({}, intercept=0.0)


def make_pages_df(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


def make_labelled_urls_df(spark, seed):
    names = words(600, seed)
    url_templates = (
        "https://{}casino.example/{}",
        "https://{}.example/pills-{}",
        *["https://{}.example/{}"] * 4,
    )
    rows = [
        (url_templates[n % 6].format(names[n], names[-n]), n % 6 < 2)
        for n in range(300)
    ]
    return create_small_dataframe(
        spark,
        [*rows, (None, True), ("https://x.example/", None)],
        "url string, blocked boolean",
    )


def test_parses_urls_into_host_and_path(spark):
    expected = {
        "HTTPS://WWW.Ex.com/En/a.b?x=/y#z": ("www.ex.com", "/En/a.b"),
        "http://ÄB.com:80": ("Äb.com:80", ""),
        "http://a.com?u=http://b.com/c": ("a.com", ""),
        "x?y=://host#/p": ("host", ""),
        "file:///line\nbreak": ("", "/line\nbreak"),
        "a.com/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert make_pages_df(spark, expected).select(
        *parse_host_and_path(F.col("url"))
    ).collect() == list(expected.values())


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rules = [
        Rule(BLOCK, "ex.com", "/en/"),
        Rule(ALLOW, "com"),
        Rule(ALLOW, "www.ex.com", "/en/"),
        Rule(BLOCK, "com"),
    ]
    expected = {
        "http://ex.com/en/1": ("ex.com/en/", BLOCK),
        "http://a.www.EX.com/en/": ("www.ex.com/en/", ALLOW),
        "http://flex.com/en/1": ("com/", ALLOW),
        "http://ex.com/EN/": ("com/", ALLOW),
        "http://ex.com": (None, BLOCK),
        "http://telecom/": (None, BLOCK),
        None: (None, BLOCK),
    }
    classified_df = classify_urls(make_pages_df(spark, expected), NEUTRAL_MODEL, rules)
    assert classified_df.select("rule", "verdict").collect() == list(expected.values())


def test_model_classifies_unseen_urls(spark):
    model = fit_url_model(make_labelled_urls_df(spark, seed=1))
    classified_df = classify_urls(make_labelled_urls_df(spark, seed=2).dropna(), model)
    assert_native_plan(classified_df)
    assert classified_df.where("blocked != (verdict = 'block')").count() <= 3
    long_urls = [
        f"https://a.example/{'0' * 100_000}/{keyword}-1"
        for keyword in ("pills", "notes")
    ]
    assert [
        row.verdict
        for row in classify_urls(make_pages_df(spark, long_urls), model).collect()
    ] == [BLOCK, ALLOW]


@pytest.mark.parametrize(
    ("examples", "verdict"),
    [("false", ALLOW), ("NOT blocked", ALLOW), ("blocked", BLOCK)],
)
def test_fits_on_single_class_or_empty_training_set(spark, examples, verdict):
    model = fit_url_model(make_labelled_urls_df(spark, seed=1).where(examples))
    assert (
        classify_urls(make_pages_df(spark, ["https://a.example/"]), model)
        .first()
        .verdict
        == verdict
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    result_df = classify_urls(
        with_conflicting_columns(
            make_pages_df(spark, ["a://b/c"] * 2), "host", "Path", "verdict"
        ),
        NEUTRAL_MODEL,
    )
    assert_conflicting_columns_preserved(result_df)
    assert (
        result_df.select("host", "path", "block_score").collect()
        == [("b", "/c", 0.5)] * 2
    )
    assert classify_urls(make_pages_df(spark, []), NEUTRAL_MODEL).collect() == []
