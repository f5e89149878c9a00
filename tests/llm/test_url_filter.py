import random

import pytest

from tests.llm.support import (
    assert_columns_pass_through,
    get_physical_plan,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from yearbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    filter_allowed_urls,
    train_url_model,
)

RULES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
]


def generate_labelled_urls(seed, count):
    """Yield labelled URLs with unique hosts. A keyword in the host or path indicates the label."""
    rng = random.Random(seed)
    for i in range(count):
        blocked = rng.random() < 0.3
        keyword = rng.choice(
            ["casino", "pills", "betting"]
            if blocked
            else ["library", "school", "garden"]
        )
        site, page = prose(seed * count + i, 2, 10**6).split()
        yield rng.choice(
            [
                f"https://{site}{keyword}.test/{page}",
                f"http://{site}.test/{keyword}-{page}?a=1",
            ]
        ), blocked


def create_labelled_df(spark, rows):
    return create_df(spark, rows, "url string, blocked boolean")


def pages(spark, urls):
    return create_df(spark, enumerate(urls), "page_id bigint, url string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_labelled_urls(1, 900), (None, True), ("http://a/", None)]
    return train_url_model(create_labelled_df(spark, rows), max_examples=600)


def test_model_generalises_to_unseen_hosts(spark, model):
    urls, labels = zip(*generate_labelled_urls(2, 500))
    verdicts = collect_rows(
        classify_urls(pages(spark, urls), model).orderBy("page_id"), "verdict"
    )
    assert (
        sum(
            (verdict == BLOCK) == blocked
            for (verdict,), blocked in zip(verdicts, labels)
        )
        >= 490
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = {
        "https://WWW.Example.NET/en/Page?q=/de/#x": (
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/en/casino": (
            "example.net",
            "/en/casino",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "://net/": ("net", "/", "net/", BLOCK),
        "http://school.net?to=http://b.net/": ("school.net", "", None, ALLOW),
        "http://school.net:80/": ("school.net:80", "/", None, ALLOW),
        "http://É.example.com/de/a\nb": (
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            BLOCK,
        ),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", ALLOW),
        "http://a.org/fr/"
        + "é" * 200_000: ("a.org", "/fr/" + "é" * 200_000, "org/fr/", ALLOW),
        "http://mycasino.test/fr": ("mycasino.test", "/fr", None, BLOCK),
        "example.net/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(pages(spark, cases), model, RULES)
    assert not uses_python_udf(classified_df) and "Exchange" not in get_physical_plan(
        classified_df
    )
    assert (
        dict(
            zip(
                cases,
                collect_rows(
                    classified_df.orderBy("page_id"), "host", "path", "rule", "verdict"
                ),
            )
        )
        == cases
    )


def test_filter_preserves_duplicate_rows_and_all_columns(spark, model):
    rows = [
        (1, "http://school.test/"),
        (1, "http://school.test/"),
        (None, None),
        (2, "http://a.net/"),
    ]
    input_df = with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string")
    )
    assert [
        row[:2]
        for row in assert_columns_pass_through(
            filter_allowed_urls(input_df, model, RULES), input_df
        )
    ] == rows[:3]
    assert classify_urls(pages(spark, []), model, RULES).collect() == []


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([False], ALLOW), ([True], BLOCK)]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    constant_model = train_url_model(
        create_labelled_df(spark, [("http://a.test/", label) for label in labels])
    )
    assert collect_rows(
        classify_urls(pages(spark, ["http://b.test/"]), constant_model), "verdict"
    ) == [(verdict,)]
