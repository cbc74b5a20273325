"""Tests for the range join of URLs to rules, using brute-force matching as the reference."""

import random
import re

from pyspark.sql.functions import lit

from seafret.llm.url_rules import RULE_SCHEMA, apply_url_rules
from seafret.session import create_local_dataframe

EDGE_CASE_URLS = [
    None,
    "",
    "a.com/x",
    "://",
    "http://com",
    "http://A.COM?x=/y",
    "http://É.a.com/x#://b.net/",
    "http://a.com:80/x",
    "http://a.com./x",
    "http://..com/x",
    "http://a.com/x\U0010ffff\U0010ffff",
    "http://" + "a." * 5000 + "com/" + "x" * 50_000,
]


def brute_force_match(url, rules):
    host, path = (re.findall(r"://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = host.encode().lower().decode()
    matches = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matches, default=(0, 0, None, "allow"))[2:]


def test_selects_longest_match_among_nested_rules_across_partitions(spark):
    rng = random.Random(3)

    def generate_host():
        return ".".join(
            [
                *rng.choices(["a", "ab", "a-b"], k=rng.randrange(4)),
                rng.choice(["com", "co"]),
            ]
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/é"], k=rng.randrange(4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    urls = [
        f"https://{rng.choice([generate_host(), 'a.com'])}{generate_path()}"
        for _ in range(600)
    ] + EDGE_CASE_URLS * 2
    ignored_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/x", None),
        ("com", "?", "block"),
    ]
    rule_rows = [
        (domain.upper(), path_prefix or None, verdict)
        for domain, path_prefix, verdict in rules
    ] + ignored_rules
    pages = create_local_dataframe(
        spark, list(enumerate(urls)), "key long, url string"
    ).withColumn("rule", lit(1))
    result_df = apply_url_rules(
        pages, create_local_dataframe(spark, rule_rows, RULE_SCHEMA)
    )
    actual = sorted(
        result_df.select("key", "host", "path", "rule", "verdict").collect()
    )
    assert actual == [(n, *brute_force_match(url, rules)) for n, url in enumerate(urls)]


def test_duplicate_rows_get_default_verdict_when_rules_are_empty(spark):
    pages = create_local_dataframe(
        spark, [(None, "http://a.com/")] * 2, "page_id long, url string"
    )
    result_df = apply_url_rules(
        pages, create_local_dataframe(spark, [], RULE_SCHEMA), default="block"
    )
    assert (
        result_df.select("page_id", "rule", "verdict").collect()
        == [(None, None, "block")] * 2
    )
