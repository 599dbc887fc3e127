"""Test URL rule matching against a brute-force scan of all rules."""

import random
import re

import pytest

from playtally.llm.url_filter import apply_url_rules
from tests.compare import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import sort_rows
from tests.samples import create_dataframe

COLUMNS = ("url", "host", "path", "rule", "verdict")


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_dataframe(spark, [(url,) for url in urls], url="string")
    rules_df = create_dataframe(
        spark, rules, host="string", path="string", verdict="string"
    )
    return apply_url_rules(
        corpora.with_conflicting_columns(pages_df, "host", "rule"), rules_df, **options
    )


def expected_row(url: str | None, rules) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (
            len(rule_host + rule_path),
            len(rule_host),
            verdict == "block",
            rule_host + rule_path,
            verdict,
        )
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return url, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_applies_longest_matching_rule_despite_prefix_collisions(
    awkward_spark, prefix_bytes
):
    def generate_host_path(labels: list[str], path_chars: str) -> tuple[str, str]:
        host = ".".join(rng.choices(labels, k=rng.randint(1, 4)))
        return host, "".join(["/", *rng.choices(path_chars, k=6)])[: rng.randrange(7)]

    rng = random.Random(1)
    rules = [
        (*generate_host_path(["a", "b", "ab"], "xy/"), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    host_paths = [
        generate_host_path(["a", "B", "ab", "", "Ä", "b:80"], "xyX/?#")
        for _ in range(1500)
    ]
    long_url = "s://" + "a." * 50_000
    edge_case_urls = [
        None,
        "",
        "a/x",
        "://",
        "x://a?/y",
        "a://b://ab/x",
        "s://a\n/x\ny",
        long_url,
    ]
    urls = [
        *(f"https://{host}{path}" for host, path in host_paths),
        *edge_case_urls,
        *edge_case_urls,
    ]
    result = run_url_filter(
        awkward_spark, urls, rules, prefix_bytes=prefix_bytes
    ).toArrow()
    assert to_sorted_tuples(result, *COLUMNS) == sort_rows(
        expected_row(url, rules) for url in urls
    )
    assert corpora.conflicting_columns_preserved(result)


def test_handles_edge_case_rules_and_empty_rule_set(spark):
    urls = ["http://shop.example", "http://other.example/", "http://myshop.example/"]
    rules = [
        ("SHOP.example", None, "allow"),
        (None, "/", "allow"),
        ("example", "/", "maybe"),
    ]
    assert to_sorted_tuples(
        run_url_filter(spark, urls, rules, default="block"), "host", "rule", "verdict"
    ) == [
        ("myshop.example", None, "block"),
        ("other.example", None, "block"),
        ("shop.example", "shop.example", "allow"),
    ]
    assert (
        to_sorted_tuples(run_url_filter(spark, urls, []), "rule", "verdict")
        == [(None, "allow")] * 3
    )
