import random
import re

import pytest
from pyspark.sql.functions import array, col, concat, explode, lit

from balancete.llm.bloom_cascade import build_cascade, filter_listed_keys
from balancete.llm.jobs import BLOCKED_HOST_PATTERN, URL_RULES, url_verdicts
from balancete.llm.url_filter import classify_urls
from tests.llm.corpus import lower_ascii, with_conflicting_columns, write_tables
from tests.support import assert_same_rows, make_df, read_rows

RULES_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://internet/",
        "http://a.net?x=/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/a",
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://a.net:80/",
    ),
    *(
        "http://É.org/fr/\n#x",
        "x?y://example.com/de/://z",
        "http://a..net/",
        "http://.net/",
        "http://a.net./",
    ),
    *(
        "http://ads.x@good.org/",
        "http://good.org/",
        "http://me@casino:8080/",
        "http://a.xxx./",
    ),
    "http://" + "a." * 50_000 + "org/fr/" + "b/" * 50_000,
]


def reference_verdict(url, rules, is_blocked):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    hostname = re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2]).rstrip(".")
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocked(hostname) else "allow", None)
    )
    return host, path, rule, verdict


def test_verdicts_match_python_reference(spark, tmp_path, sample_dir):
    urls = [*EDGE_CASE_URLS, *(row["url"] for row in read_rows(sample_dir, "pages"))]
    result = url_verdicts(
        spark, write_tables(tmp_path, pages={"page_id": range(len(urls)), "url": urls})
    )
    rules = [tuple(rule.values()) for rule in URL_RULES]
    is_blocked = re.compile(BLOCKED_HOST_PATTERN).search
    assert_same_rows(
        result,
        [
            (page_id, *reference_verdict(url, rules, is_blocked))
            for page_id, url in enumerate(urls)
        ],
    )
    assert not re.search(
        "Join|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )


def test_blocklist_matching_ignores_userinfo_port_and_trailing_dot(spark):
    # The hosts and credentials are synthetic test data.
    blocked = [
        "bad.example:8080",
        "me:pw@bad.example",
        "www.BAD.example.",
        "a.b@bad.example.:",
        "[::1]:80",
    ]
    allowed = [
        "bad.example@good.example",
        "notbad.example:80",
        "bad.example.org",
        "example.",
        "[::2]",
        "@:",
    ]
    expected = [
        (f"http://{host}/", "block" if host in blocked else "allow")
        for host in blocked + allowed
    ]
    pages_df = make_df(spark, [(url,) for url, _ in expected], "url string")
    blocklist_df = make_df(
        spark, [("bad.example.",), ("[::1]",), (".",), (None,)], "host string"
    )
    assert_same_rows(
        classify_urls(pages_df, make_df(spark, [], RULES_SCHEMA), blocklist_df).select(
            "url", "verdict"
        ),
        expected,
    )


def test_cascade_membership_is_exact_despite_bloom_false_positives(spark):
    universe_df = spark.range(30_000).select(
        concat(lit("key "), col("id") % 20_000).alias("key")
    )
    listed_df = spark.range(0, 30_000, 10).select(
        concat(lit("key "), "id").alias("key")
    )
    cascade = build_cascade(listed_df, universe_df, universe_size=0, n_hashes=3)
    assert len(cascade) >= 5
    assert sum(level.words.nbytes for level in cascade) < 2 * 3000
    matched_df = universe_df.distinct().select(
        explode(filter_listed_keys(array("key"), cascade))
    )
    assert_same_rows(matched_df, [(f"key {i}",) for i in range(0, 20_000, 10)])


@pytest.mark.parametrize("cascade_bytes", [300, 1 << 26])
def test_large_lists_match_reference_with_single_or_split_cascade(
    spread_spark, cascade_bytes
):
    rng = random.Random(1)

    def random_host(min_labels):
        return ".".join(rng.choices("abcdef", k=rng.randint(min_labels, 4)))

    def random_path():
        return rng.choice(["", "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))])

    rules = [
        (rng.choice(["allow", "block"]), random_host(2), random_path())
        for _ in range(120)
    ]
    blocked = [random_host(2) for _ in range(30)]
    urls = [f"https://{random_host(1)}{random_path()}" for _ in range(2000)]
    pages_df = make_df(
        spread_spark, [(url,) for url in urls], "url string"
    ).repartition(3)
    blocklist_df = make_df(spread_spark, [(host,) for host in blocked], "host string")
    classified_df = classify_urls(
        pages_df,
        make_df(spread_spark, rules, RULES_SCHEMA),
        blocklist_df,
        cascade_bytes,
    ).drop("blocked_host")
    blocked_suffixes = tuple(f".{host}" for host in blocked)
    expected = [
        (
            url,
            *reference_verdict(
                url, rules, lambda host: f".{host}".endswith(blocked_suffixes)
            ),
        )
        for url in urls
    ]
    assert_same_rows(classified_df, expected)


def test_handles_edge_case_rules_conflicting_columns_and_empty_inputs(spark):
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            [("http://a.org/x",)] * 2 + [("http://b.net/",), (None,)],
            "url string",
        )
    )
    edge_case_rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        ("block", None, "/"),
        (None, "net", ""),
    ]
    rules_df = make_df(
        spark,
        [*edge_case_rules, *edge_case_rules, ("block", "", ""), ("block", "ne", "t/")],
        RULES_SCHEMA,
    )
    classified_df = classify_urls(pages_df, rules_df)
    assert classified_df.columns == [*pages_df.columns, "blocked_host"]
    expected = [("a.org", "block", "hits"), (None, "allow", "hits")] * 2
    assert_same_rows(classified_df.select("rule", "verdict", "hits"), expected)
    assert (
        classify_urls(pages_df, rules_df.limit(0)).filter("verdict = 'allow'").count()
        == 4
    )
    assert classify_urls(pages_df.limit(0), rules_df).count() == 0
