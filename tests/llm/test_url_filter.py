"""Tests for URL filtering. All URLs are synthetic."""

from random import Random

import pytest
from pyspark.ml import PipelineModel

from ledgerkit.llm.url_filter import classify_urls, train_url_model
from tests.llm.support import prose

RULES_SCHEMA = "host string, path string, verdict string"
LABELS_SCHEMA = "url string, verdict string"


def generate_labelled_urls(seed, count):
    """Generate labelled URLs. Blocked URLs have a keyword in the host or path; some keywords apply only to the host."""
    rng, rows = Random(seed), []
    for domain, directory, page in (prose(rng, 3) for _ in range(count)):
        host_keyword, path_keyword, verdict = rng.choice(
            [
                ("casino", "", "block"),
                ("pills", "", "block"),
                ("", "keygen", "block"),
                ("", "casino", "allow"),
            ]
            + [("", "", "allow")] * 4
        )
        rows.append(
            (
                f"https://{domain}{host_keyword}.example/{directory}/{path_keyword}{page}",
                verdict,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "block"),
        ("no host", "allow"),
        ("https://a.example", None),
        ("https://b.example", "unsure"),
    ]
    return train_url_model(
        spark.createDataFrame(
            generate_labelled_urls(0, 800) + invalid_rows * 2, LABELS_SCHEMA
        )
    )


def test_saved_model_classifies_unseen_urls(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    holdout_df = spark.createDataFrame(
        generate_labelled_urls(1, 1000), "url string, truth string"
    )
    predictions = classify_urls(
        holdout_df,
        spark.createDataFrame([], RULES_SCHEMA),
        PipelineModel.load(str(tmp_path / "model")),
    ).collect()
    assert sum(row.verdict == row.truth for row in predictions) >= 0.97 * len(
        predictions
    )
    assert all(
        row.rule is None and (row.verdict == "block") == (row.block_probability > 0.5)
        for row in predictions
    )


def test_longest_matching_rule_overrides_model(spark, model, as_on_a_cluster):
    rules = [
        ("test", "/", "allow"),
        ("A.test", "/x/", "block"),
        ("b.a.test", "/", "allow"),
        ("c.test", None, "block"),
    ]
    rules += [
        ("a.test", "/x/open", "allow"),
        ("test", "/", "allow"),
        (None, "/", "block"),
        ("test", "/y", "unsure"),
    ]
    long_path = "/" + "x/" * 50_000
    expected = {
        "https://Casino.TEST/y?q=://a#b": ("casino.test", "/y", "test/", "allow"),
        "http://www.a.test/x/1": ("www.a.test", "/x/1", "a.test/x/", "block"),
        "http://a.test/x/opened#top": ("a.test", "/x/opened", "a.test/x/open", "allow"),
        "http://b.a.test/x/": ("b.a.test", "/x/", "a.test/x/", "block"),
        "http://aa.test/x/": ("aa.test", "/x/", "test/", "allow"),
        "http://É.a.test/X/\n😀": ("É.a.test", "/X/\n😀", "test/", "allow"),
        "http://c.test?/": ("c.test", "", "c.test", "block"),
        "http://casino.test": ("casino.test", "", None, "block"),
        f"http://a.test{long_path}": ("a.test", long_path, "a.test/x/", "block"),
        **dict.fromkeys([None, "", "a.test/x/"], ("", "", None, "allow")),
    }
    conflicting_schema = "url string, host string, features string, fits string, page string, `a.b` string"
    pages_df = spark.createDataFrame(
        [(url, *"vwxyz") for url in expected] * 2, conflicting_schema
    )
    predictions = classify_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), model
    ).collect()
    assert len(predictions) == 2 * len(expected)
    assert all(row[1:-1] == (*"wxyz", *expected[row.url]) for row in predictions)


def test_empty_input_returns_no_rows_and_single_class_training_raises(spark, model):
    assert (
        classify_urls(
            spark.createDataFrame([], LABELS_SCHEMA),
            spark.createDataFrame([], RULES_SCHEMA),
            model,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="both allowed and blocked"):
        train_url_model(
            spark.createDataFrame([("https://a.example/", "allow")], LABELS_SCHEMA)
        )
