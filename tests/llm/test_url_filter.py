"""Compare URL filter verdicts with a brute-force reference implementation on synthetic URLs."""

import random
import re

import pyarrow as pa
import pytest

from ledgerloom.llm.__main__ import main
from ledgerloom.llm.queries import SITE_POLICY
from ledgerloom.llm.url_filter import (
    index_rules,
    apply_url_rules,
    build_pattern_rules,
    create_rule_table,
    build_site_rules,
)
from ledgerloom.operators import joins
from tests.llm.support import table
from tests.support.tables import assert_same_rows, rows_of


def pages(spark, rows):
    pages_df = table(spark, list(rows), page_id=pa.int64(), url=pa.string())
    return pages_df.selectExpr("*", "1 as host", "2 as rule", "3 as token", "4 as id")


def make_pattern_rules(spark, rows):
    return build_pattern_rules(
        table(spark, rows, verdict=pa.string(), pattern=pa.string())
    )


def expected_policy_verdict(url):
    """Return the expected `(host, path, rule, verdict)` using only the site policy."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (site + path_prefix, verdict)
        for verdict, site, path_prefix in SITE_POLICY
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def matches_pattern(pattern, url):
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    body = "".join(wildcards.get(c, re.escape(c)) for c in pattern.removeprefix("||"))
    prefix = r"(?:[^/?#]*\.)?" if pattern.startswith("||") else ".*"
    return re.match(prefix + body, url, re.IGNORECASE)


def test_site_rules_handle_edge_case_urls(spark):
    urls = """
        https://WWW.Example.COM/en/a http://m.example.com/en/?x http://badexample.com/en/
        http://example.com/EN/ http://example.com/en http://example.com http://com/ ://net/es/x
        http://example.com:80/en/ http://a.net?x=/es/ http://a.org/b.net/es/ http://É.net/fr/#://x
        a.net/es/ http://a.org/?u=http://a.net/es/ http://anet/es/ http://x.www.example.com/en/
    """.split() + [
        None,
        "",
        "://",
        "http://a\n.net/es/\n",
        "http://a.net/es/" + "x/" * 100_000,
    ]
    rows = [*enumerate(urls), (0, urls[0]), (0, urls[1]), (None, urls[1])]
    rules_df = build_site_rules(
        create_rule_table(spark, SITE_POLICY, "verdict", "host", "path")
    )
    result_df = apply_url_rules(pages(spark, rows), rules_df)
    expected = [(page_id, *expected_policy_verdict(url)) for page_id, url in rows]
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_indexed_pattern_matching_equals_brute_force(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    parts = ["ad", "Ads", "x", "7", ".", ".", "/", "-", "?"]
    urls = ["".join(rng.choices(parts, k=rng.randint(1, 10))) for _ in range(400)]
    bodies = (
        "".join(rng.choices([*parts, "*", "^"], k=rng.randint(3, 6)))
        for _ in range(300)
    )
    rule_rows = [
        (rng.choice(["allow", "block"]), rng.choice(["", "||"]) + body)
        for body in bodies
    ]

    expected = []
    for page_id, url in enumerate(urls):
        matches = [
            (len(rule), verdict, rule)
            for verdict, rule in rule_rows
            if matches_pattern(rule, url)
        ]
        expected.append((page_id, *max(matches, default=(0, "allow", None))[1:]))
    assert len({rule for *_, rule in expected}) > 40
    rules_df = make_pattern_rules(
        spark, [*rule_rows, *rule_rows, ("block", None), (None, "x")]
    )
    result_df = apply_url_rules(
        pages(spark, enumerate(f"http://{u}" for u in urls)), rules_df
    )
    assert_same_rows(result_df.select("page_id", "verdict", "rule"), expected)


def test_indexes_rule_by_least_frequent_complete_token(spark):
    rules_df = make_pattern_rules(
        spark, [("block", "||ads.example.com/banner"), ("block", "track*")]
    )
    tokens_df = table(
        spark, [(t,) for t in "com com com ads ads example".split()], token=pa.string()
    )
    indexed_df = index_rules(rules_df, tokens_df).select("rule", "token")
    assert_same_rows(
        indexed_df, [("||ads.example.com/banner", "example"), ("track*", "")]
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            pages(spark, []), make_pattern_rules(spark, [("block", "x")])
        ).count()
        == 0
    )
    unmatched_df = apply_url_rules(
        pages(spark, [(1, "http://x")]), make_pattern_rules(spark, []), default="block"
    )
    assert_same_rows(unmatched_df, [(1, "x", "", "block", None, None)])


def test_cli_writes_verdicts_for_sample_pages(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, f"{tmp_path}/verdicts.parquet"], spark)
    rows_by_page_id = {row["page_id"]: row for row in rows_of(tmp_path, "verdicts")}
    for page in rows_of(sample_dir, "pages"):
        host, path, rule, verdict = expected_policy_verdict(page["url"])
        if not rule and re.search("casino|adult|pills|bets|spam|ads-", host):
            verdict = "block"
        assert list(rows_by_page_id[page["page_id"]].values())[1:5] == [
            host,
            path,
            rule,
            verdict,
        ]
