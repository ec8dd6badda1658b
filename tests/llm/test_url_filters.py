"""Tests for URL filters against hand-written cases and a brute-force matcher."""

import random
from fnmatch import fnmatchcase

from playstats.definitions import sql_definition
from playstats.llm import queries
from playstats.llm.url_filters import RULE_SCHEMA, filter_urls
from playstats.session import using_settings
from tests.llm.corpus import NO_BROADCAST, assert_matches_corpus_sql
from tests.support import assert_rows, create_df


def test_host_and_path_matching_and_rule_precedence(spark):
    rules = [(pattern, verdict, 1) for pattern, verdict in queries.SITE_RULES.items()]
    rules += [
        ("*^casino^*", "block", None),
        ("Tie.org", "allow", 0),
        ("Tie.org", "block", 0),
        ("Tie.org", "block", 0),
    ]
    rules += [("org/a+(b)\\", "block", 0), (None, "block", 9), ("org", None, 9)]
    long_path = "/es/" + "x/" * 100_000
    # The URLs are synthetic.
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://EXAMPLE.com/en/1?x=/y#z": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://É.org/x.net/es/": ("É.org", "/x.net/es/", None, "allow"),
        "http://a\n.net/fr/\n": ("a\n.net", "/fr/\n", "net/fr/", "block"),
        "http://big-casino.org/": ("big-casino.org", "/", "*^casino^*", "block"),
        "http://big-casino.com/": ("big-casino.com", "/", "com/", "allow"),
        "http://casinos.org/casino": ("casinos.org", "/casino", None, "allow"),
        "http://tie.org": ("tie.org", "", "Tie.org", "block"),
        "http://x.org/a+(b)\\c": ("x.org", "/a+(b)\\c", "org/a+(b)\\", "block"),
        f"http://net{long_path}": ("net", long_path, "net/es/", "block"),
    }
    pages = create_df(
        spark,
        "url string, Verdict int, token int, `a.b` int",
        [(url, 1, 2, 3) for url in cases] * 2,
    )
    result_df = filter_urls(pages, create_df(spark, RULE_SCHEMA, rules))
    assert result_df.columns == [
        "url",
        "token",
        "a.b",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_rows(
        result_df, [(url, 2, 3, *expected) for url, expected in cases.items()] * 2
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_string(tokens: str, max_tokens: int) -> str:
        return "".join(rng.choices(tokens.split(), k=rng.randint(1, max_tokens)))

    patterns = {
        (generate_string("a b ab . . - *", 4), "/" + generate_string("a b ab / . *", 3))
        for _ in range(200)
    }
    urls = {
        (generate_string("a b ab . . - *", 6), "/" + generate_string("a b ab / . *", 5))
        for _ in range(600)
    }

    def find_longest_match(host: str, path: str) -> str | None:
        matches = [
            h + p
            for h, p in patterns
            if fnmatchcase(f".{host}", f"*.{h}") and fnmatchcase(path, f"{p}*")
        ]
        return max(matches, key=lambda pattern: (len(pattern), pattern), default=None)

    pages = create_df(
        spark, "url string", [(f"x://{host}{path}",) for host, path in urls]
    )
    with using_settings(spark, NO_BROADCAST):
        result_df = filter_urls(
            pages,
            create_df(
                spark,
                RULE_SCHEMA,
                [(host + path, "block", 0) for host, path in patterns],
            ),
        )
        assert_rows(
            result_df.select("host", "path", "rule"),
            [(*url, find_longest_match(*url)) for url in urls],
        )


def test_many_wildcards_do_not_hang_on_long_urls(spark):
    rules = [
        ("org/*a*a*a*a*b", "block", 0),
        ("a*a*a*b*.net", "block", 0),
        ("*^casino^*", "block", 0),
    ]
    # The URLs are synthetic.
    long_url = "x://org/" + "a" * 200_000
    labels = "a." * 100_000
    cases = {
        long_url: "allow",
        f"{long_url}b": "block",
        f"x://{labels}net": "allow",
        f"x://{labels}b.net": "block",
    }
    cases[f"x://casino.{labels}com"] = "block"
    result_df = filter_urls(
        create_df(spark, "url string", [(url,) for url in cases]),
        create_df(spark, RULE_SCHEMA, rules),
    )
    assert_rows(result_df.select("url", "verdict"), cases.items())


def test_uses_default_verdict_without_rules(spark):
    result_df = filter_urls(
        create_df(spark, "url string", [("x://a/b",)]),
        create_df(spark, RULE_SCHEMA, []),
        default="block",
    )
    assert_rows(result_df, [("x://a/b", "a", "/b", None, "block")])


def test_query_matches_sql_definition(spark, sample_data, empty_corpus):
    for folder in (sample_data, empty_corpus):
        assert_matches_corpus_sql(
            queries.url_verdicts(spark, folder),
            sql_definition(queries.url_verdicts),
            folder,
        )
