from pyspark.sql import functions as F

from casemart.llm.queries import URL_RULES
from casemart.llm.urls import TemplateSettings, is_junk_page, classify_urls
from tests.llm.support import random_text, table
from tests.support import assert_same_rows, executed_plan


def run_judge_urls(spark, labelled_urls, rules=(), **settings):
    rows = [
        (page_id, url, is_bad, "x")
        for page_id, (url, is_bad) in enumerate(labelled_urls)
    ]
    pages_df = table(spark, "page_id long, url string, bad boolean, host string", rows)
    return classify_urls(pages_df, F.col("bad"), rules, TemplateSettings(**settings))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://net/a://org/fr/#b": ("net", "/a://org/fr/", "net/", "block"),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "://org/fr/" + "a/" * 9000: ("org", "/fr/" + "a/" * 9000, "org/fr/", "allow"),
    }
    verdicts_df = run_judge_urls(
        spark, [(url, None) for url in expected], URL_RULES, max_depth=2
    )
    expected_rows = [
        (page_id, *values) for page_id, values in enumerate(expected.values())
    ]
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict"), expected_rows
    )
    assert not any(
        keyword in executed_plan(verdicts_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_infers_and_merges_url_templates_and_blocks_junk(spark):
    def make_section_urls(host, section, is_bad, n_pages=30):
        return [
            (
                f"http://{host}/{section}/{random_text(n, 3).replace(' ', '-')}",
                is_bad if n else None,
            )
            for n in range(n_pages)
        ]

    urls = [
        *make_section_urls("a.test", "tag", True),
        *make_section_urls("a.test", "news", False),
        *make_section_urls("b.test", "tag", False),
        *make_section_urls("b.test", "news", False),
        *[
            (f"http://c.test/{random_text(n, 2).replace(' ', '')}/print{n}", True)
            for n in range(20)
        ],
        *[
            (f"http://c.test/{random_text(n, 2).replace(' ', '')}/view{n}", False)
            for n in range(20)
        ],
        *make_section_urls("d.test", "tag", True, n_pages=3),
        *make_section_urls("example.net", "en", True),
    ]
    assert_same_rows(
        run_judge_urls(spark, urls, URL_RULES)
        .groupBy("host", "template", "verdict")
        .count(),
        [
            ("a.test", "/tag/*", "block", 30),
            ("a.test", "/news/*", "allow", 30),
            ("b.test", "/*/*", "allow", 60),
            ("c.test", "/*/print{n}", "block", 20),
            ("c.test", "/*/view{n}", "allow", 20),
            ("d.test", "/*/*", "allow", 3),
            ("example.net", "/en/*", "allow", 30),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_judge_urls(spark, []).collect() == []


def test_junk_detection_uses_visible_text(spark):
    pages = [
        None,
        "",
        "<p> </p>",
        "<p>win$$$ now!!!</p>",
        "<script>a=b|c</script><p id=1>Tea &amp; cake.</p>",
    ]
    labels_df = table(spark, "html string", [(html,) for html in pages]).select(
        is_junk_page("html")
    )
    assert [row[0] for row in labels_df.collect()] == [None, True, True, True, False]
