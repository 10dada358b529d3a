import re

import pytest
from pyspark.sql import functions as F

from evenkeel.llm import jobs, jobs_sql
from evenkeel.llm.bloom_cascade import BloomCascade
from evenkeel.llm.url_filter import apply_url_rules
from evenkeel.session import create_small_dataframe
from tests.llm.corpus import query_corpus, get_physical_plan, save
from tests.support import assert_same_rows

RULES_SCHEMA = "verdict string, host string, path string"

# Synthetic URLs mapped to their expected (host, path, rule, verdict) under the default rules.
EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?next=/en/": ("example.com", "", None, "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "HTTP://Example.COM/en/A?b#c": ("example.com", "/en/A", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://net/fr/\nmore": ("net", "/fr/\nmore", "net/fr/", "block"),
    "x://É.net/es/y://example.com/en/": (
        "É.net",
        "/es/y://example.com/en/",
        "net/es/",
        "block",
    ),
    f"x://{'a.' * 5000}net/es/{'b/' * 5000}": (
        f"{'a.' * 5000}net",
        f"/es/{'b/' * 5000}",
        "net/es/",
        "block",
    ),
}


def test_edge_case_urls_match_expected_verdicts(spark, tmp_path):
    input_dir = save(
        create_small_dataframe(
            spark, enumerate(EXPECTED_VERDICTS), "page_id long, url string"
        ),
        tmp_path,
        "pages",
    )
    verdicts_df = jobs.url_verdicts(spark, input_dir)
    assert [row[1:] for row in sorted(verdicts_df.collect())] == list(
        EXPECTED_VERDICTS.values()
    )
    assert_same_rows(
        verdicts_df, query_corpus(input_dir, "pages", jobs_sql.URL_VERDICTS_SQL)
    )


def test_url_verdicts_plan_has_no_joins_shuffles_or_python_udfs(spark, study_dir):
    verdicts_df = jobs.url_verdicts(spark, study_dir)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(verdicts_df))
    assert_same_rows(
        verdicts_df, query_corpus(study_dir, "pages", jobs_sql.URL_VERDICTS_SQL)
    )


def test_bloom_cascade_is_exact_on_universe_with_few_bits_per_key(spark):
    universe_df = spark.range(3_000)
    cascade = BloomCascade(
        universe_df.filter("id % 10 = 3"),
        universe_df.union(universe_df),
        bits_per_key=3,
    )
    assert len(cascade.levels) >= 3
    assert {
        row.id for row in universe_df.filter(cascade.contains(F.col("id"))).collect()
    } == set(range(3, 3_000, 10))


def test_bloom_cascade_raises_when_max_bytes_exceeded(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade(spark.range(1_000), spark.range(10), max_bytes=100)


def test_handles_rule_ties_conflicts_nulls_duplicates_and_column_collisions(spark):
    rules = [
        ("allow", "a.org", "/"),
        ("block", "org", "/xy"),
        ("allow", "B.org", None),
        ("block", "b.org", ""),
        (None, "c.org", "/"),
        ("allow", None, "/"),
    ]
    urls = ["x://a.org/xy", "x://b.org", "x://b.org", "x://c.org/"]
    pages_df = create_small_dataframe(
        spark, [(url, 1, 2) for url in urls], "url string, Verdict int, host int"
    )
    verdicts_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, rules, RULES_SCHEMA), default="block"
    )
    assert verdicts_df.columns == ["url", "host", "path", "rule", "verdict"]
    assert [row[3:] for row in verdicts_df.collect()] == [
        ("a.org/", "allow"),
        *[("b.org", "block")] * 2,
        (None, "block"),
    ]


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = create_small_dataframe(spark, [("x://a/",)], "url string")
    rules_df = create_small_dataframe(spark, jobs.URL_RULES, RULES_SCHEMA)
    assert apply_url_rules(pages_df, rules_df.limit(0)).first()[3:] == (None, "allow")
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
