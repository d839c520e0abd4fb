"""Tests for URL filtering. All hosts are fictitious."""

import random
import re

import pytest

from hirelake.llm import url_filter
from hirelake.llm.url_filter import filter_urls, create_rule_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, create_df, get_physical_plan

RULE_COLUMNS = "verdict string, host string, path string"


def make_pages_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "page_id long, url string", rows))


def match_url_brute_force(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize(("prefix_bytes", "broadcast_bytes"), [(4, 1 << 20), (1, 0)])
def test_verdicts_match_brute_force(spark, monkeypatch, prefix_bytes, broadcast_bytes):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("/aA", k=rng.randrange(5)))

    rules = [
        (rng.choice(url_filter.VERDICTS), generate_host(), generate_path())
        for _ in range(150)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?/a', '#/a'])}"
        for _ in range(400)
    ]
    urls += [None, "", "a.b/a", "://", "x://A.É", "x://a:80/a", "x://a?u=y://b/"]
    urls += ["x://a./", "x://.a/"]
    urls += ["x://" + "b." * 20_000 + "a" + "/a" * 20_000]
    result_df = filter_urls(
        make_pages_df(spark, enumerate(urls)),
        create_df(spark, RULE_COLUMNS, rules),
        prefix_bytes=prefix_bytes,
    )
    expected = [(n, *match_url_brute_force(url, rules)) for n, url in enumerate(urls)]
    assert_rows(result_df, expected)


def test_handles_ties_malformed_rules_and_duplicate_rows(spark):
    rules = [
        *[("allow", "a.test", "/"), ("block", "a.test", "/"), ("allow", "test", "/xy")],
        *[("allow", "B.TEST", None), (None, "c.test", "/"), ("maybe", "c.test", "/")],
        ("allow", None, "/"),
    ]
    rows = [
        (1, "x://a.test/xy"),
        (1, "x://a.test/xy"),
        (None, "x://b.test"),
        (3, "x://c.test/"),
    ]
    result_df = filter_urls(
        make_pages_df(spark, rows),
        create_df(spark, RULE_COLUMNS, rules),
        default="block",
    )
    assert_rows(
        result_df.drop("host", "path"),
        [(1, "a.test/", "block"), (None, "b.test", "allow"), (3, None, "block")],
    )


def test_applies_default_verdict_when_rules_are_empty(spark):
    result_df = filter_urls(
        make_pages_df(spark, [(1, "x://a/b")]), create_df(spark, RULE_COLUMNS, [])
    )
    assert_rows(result_df, [(1, "a", "/b", None, "allow")])


def test_plan_uses_broadcast_hash_join_without_python_udfs(spark):
    rules_df = create_rule_table(spark, [("block", "test", "/")])
    plan = get_physical_plan(
        filter_urls(
            spark.range(9).selectExpr("id AS page_id", "string(id) AS url"), rules_df
        )
    )
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )
