"""Test the glob-matching automaton against a regex reference. All URLs are synthetic."""

import random
import re

from tests.compare import collect_by_key, collect_sorted_rows
from wardlink.llm.queries import SITE_RULES, URL_BLOCKLIST_RULES
from wardlink.llm.url_filter import ALLOW, BLOCK, glob_rules, site_rules, with_verdicts
from wardlink.session import create_small_dataframe


def matches_glob(glob, host, path):
    def glob_to_regex(part):
        return re.escape(part).replace(r"\*", ".*").replace(r"\?", ".")

    host_glob, slash, path_glob = glob.partition("/")
    host, path = host.removesuffix("."), path or "/"
    return re.fullmatch(glob_to_regex(host_glob), host) and re.fullmatch(
        glob_to_regex(slash + path_glob), path
    )


def test_first_matching_glob_agrees_with_regex_reference(spark):
    rng = random.Random(1)

    def random_str(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    globs = [
        random_str("aabé.*?", 3, 5)
        + random_str("/", 0, 1)
        + random_str("abbé/*?", 2, 4)
        for _ in range(800)
    ]
    urls = {
        (random_str("abé.", 0, 7), rng.choice(["", "/" + random_str("abé/", 0, 6)]))
        for _ in range(3000)
    }
    expected = {
        f"http://{host}{path}": next(
            (glob for glob in globs if matches_glob(glob, host, path)), None
        )
        for host, path in urls
    }
    pages = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    assert len(set(expected.values())) > 50 and None in expected.values()
    assert (
        collect_by_key(with_verdicts(pages, glob_rules(BLOCK, globs)), "url", "rule")
        == expected
    )


def test_site_rules_use_longest_match_and_respect_host_boundaries(spark):
    expected = {
        "https://EXAMPLE.com/en/1?x=/": (
            "example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "x://a.www.example.com/en/#x": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, ALLOW),
        "http://É.net/fr/\nx://y": ("É.net", "/fr/\nx://y", "net/fr/", BLOCK),
        "http://a.net?/es/": ("a.net", "", None, ALLOW),
        "a.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    verdicts = collect_sorted_rows(
        with_verdicts(pages, SITE_RULES), "url", "host", "path", "rule", "verdict"
    )
    assert {row[0]: row[1:] for row in verdicts} == expected


def test_handles_ties_long_urls_duplicate_rows_and_column_collisions(spark):
    rules = site_rules(
        [(ALLOW, "a.org", ""), (BLOCK, "a.org", ""), (BLOCK, "b.org", "/*")]
    )
    urls = [
        "x://a.org",
        "x://a.org",
        f"x://{'c.' * 20_000}a.org/",
        "x://b.org/*1",
        "x://b.org/1",
    ]
    pages = create_small_dataframe(
        spark, list(enumerate(urls)), "n int, url string"
    ).selectExpr("*", "1 host")
    verdicts = collect_sorted_rows(with_verdicts(pages, rules), "n", "verdict")
    assert verdicts == list(enumerate([BLOCK] * 4 + [ALLOW]))
    assert (
        collect_sorted_rows(with_verdicts(pages, [], BLOCK), "rule", "verdict")
        == [(None, BLOCK)] * 5
    )
    assert with_verdicts(pages.limit(0), rules).collect() == []


def test_url_normalization_prevents_glob_bypass(spark):
    expected = {
        "http://casino.org": "*casino*/*",
        "http://a.xxx:80/": "*.xxx/*",
        "http://a.xxx./": "*.xxx/*",
        "http://me@ADS.a.org.:8080?x": "ads.*/*",
        "http://a.org/a+b%2F%zz%/f.%65x%65": "*/*.exe",
        "http://a.org/./wp-login.php": "*/wp-login.php",
        "http://a.org/é/b/%2E%2e/../../wp-admin/x/..": "*/wp-admin/*",
        "http://a.xxx/../a.org/": "*.xxx/*",
        "http://a.org/wp-admin/../news": None,
        "http://a.org/.../wp-login.php": None,
        "http://a.net/x/../es/": None,
        "http://a.org/wp-admin%2F": None,
        "http://a.org/f.%2565xe": None,
        "http://casino@a.org/": None,
        "http://a.net:80/es/": None,
    }
    pages = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    assert (
        collect_by_key(
            with_verdicts(pages, SITE_RULES + URL_BLOCKLIST_RULES), "url", "rule"
        )
        == expected
    )
