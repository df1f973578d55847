import random
import re

import pytest
from pyspark.errors import PySparkException

from arpent.llm import url_filter
from arpent.llm.url_filter import apply_url_rules
from arpent.sources.tables import create_local_table
from tests.llm.support import (
    assert_columns_preserved,
    parametrize_sizes,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, record_calls

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/en/1", "block"),
    ("example.org", "/en/12", "allow"),
    ("org", "/a/very/long/path", "block"),
    ("example.org", "/a", "allow"),
    ("ads.net", None, "allow"),
    ("ads.net", "", "block"),
    (None, "/", "block"),
    ("com", "/", None),
]


def make_urls_df(spark, urls):
    return create_local_table(spark, {"url": "string"}, [(url,) for url in urls])


def rules(spark, rows):
    return create_local_table(
        spark, dict.fromkeys(["host", "path", "verdict"], "string"), rows
    )


def test_urls_match_expected_rules_and_verdicts(spark):
    long_path = "/en/1" + "\U0010ffff" * 100_000
    expected = [
        (
            "http://M.Example.org/en/1?x#y",
            "m.example.org",
            "/en/1",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/12",
            "allow",
        ),
        (
            "http://example.org/en/13",
            "example.org",
            "/en/13",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/13",
            "example.org",
            "/en/13",
            "example.org/en/1",
            "block",
        ),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://myexample.org/en/1", "myexample.org", "/en/1", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://É.ads.net?to=http://x.org/", "É.ads.net", "", "ads.net", "block"),
        ("http://x.com/", "x.com", "/", None, "allow"),
        ("example.org/en/1", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    nested_path = "/a/very/long/path"
    expected.append(
        (
            f"://example.org{nested_path}",
            "example.org",
            nested_path,
            f"org{nested_path}",
            "block",
        )
    )
    pages = with_clashing_columns(make_urls_df(spark, [row[0] for row in expected]))
    result = apply_url_rules(pages, rules(spark, RULES))
    assert_columns_preserved(result, "host")
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


@parametrize_sizes
def test_nested_rules_across_many_ranges_match_brute_force(spark, size):
    rng = random.Random(5)

    def random_host_and_path(max_path_chars):
        labels = rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 3))
        return ".".join(labels), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, max_path_chars))
        )

    verdict_by_rule = {
        random_host_and_path(4): rng.choice(["allow", "block"]) for _ in range(150)
    }
    url_parts = [random_host_and_path(7) for _ in range(800)] + [("a.b", "/xy")] * 400
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for (rule_host, rule_path), verdict in verdict_by_rule.items()
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:])
        )
    pages = make_urls_df(spark, [f"http://{host}{path}" for host, path in url_parts])
    rules_df = rules(
        spark, [(*rule, verdict) for rule, verdict in verdict_by_rule.items()]
    )
    with size(spark):
        assert_same_rows(
            apply_url_rules(pages, rules_df, default="block").drop("url"), expected
        )


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    page = make_urls_df(spark, ["http://a.org/"])
    assert apply_url_rules(make_urls_df(spark, []), rules(spark, RULES)).collect() == []
    assert apply_url_rules(page, rules(spark, [])).first()[-2:] == (None, "allow")
    with pytest.raises(PySparkException, match="unknown verdict deny"):
        apply_url_rules(page, rules(spark, [("org", "/", "deny")]))


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    materialize_calls = record_calls(monkeypatch, url_filter, "materialize")
    plans = physical_plan(
        apply_url_rules(make_urls_df(spark, ["http://a.org/"]), rules(spark, RULES))
    )
    plans += "".join(physical_plan(df) for (df,) in materialize_calls)
    assert "Window" in plans
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
