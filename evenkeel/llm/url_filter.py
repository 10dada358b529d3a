"""Allow or block URLs using host and path rules, without joining pages to rules."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.bloom_cascade import BloomCascade
from evenkeel.llm.expressions import let, with_struct_fields
from evenkeel.session import checkpoint_with_aggregates

VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Limits on rule length, which bound the number of candidate keys looked up per URL.
MAX_HOST_LABELS = 127
MAX_PATH_CHARS = 2048


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bits_per_key: float = 12
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and the ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains if its
    path is a prefix of the URL's. Its key is its host and path concatenated, and the longest matching key wins, with
    ties broken by the longer host. A rule listed with both verdicts blocks. A null rule path is treated as empty and
    matches every path; rules without a host or verdict are ignored. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to the next ``?`` or ``#``. Both are empty for a URL that is null or has no ``://``. Each row is evaluated
    independently, including duplicates.

    Each URL generates a few candidate rule keys. The candidates of all pages form the universe of a Bloom cascade,
    which gives an exact membership test for existing rules. A second cascade, over the rules, identifies block rules.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}.")
    rules, rule_lengths = _prepare_rules(rules)
    parsed_pages = with_struct_fields(pages, _parse_host_and_path(F.col("url")))
    candidate_keys = _candidate_rule_keys(
        F.col("host"),
        F.col("path"),
        rule_lengths["host_labels"],
        rule_lengths["path_chars"],
    )
    rule_filter = BloomCascade(
        rules.select("rule"),
        parsed_pages.select(F.explode(candidate_keys)),
        bits_per_key,
    )
    block_filter = BloomCascade(
        rules.filter("verdict = 'block'").select("rule"),
        rules.select("rule"),
        bits_per_key,
    )

    def keep_longest_match(best: Column, key: Column) -> Column:
        return F.when(
            (F.length(key) > F.zeroifnull(F.length(best))) & rule_filter.contains(key),
            key,
        ).otherwise(best)

    def resolve_verdict(rule: Column) -> Column:
        verdict = (
            F.when(rule.isNull(), default)
            .when(block_filter.contains(rule), "block")
            .otherwise("allow")
        )
        return F.struct(rule.alias("rule"), verdict.alias("verdict"))

    return with_struct_fields(
        parsed_pages,
        F.aggregate(
            candidate_keys,
            F.lit(None).cast("string"),
            keep_longest_match,
            resolve_verdict,
        ),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path(url: Column) -> Column:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _prepare_rules(rules: DataFrame) -> tuple[DataFrame, dict]:
    """Return the validated rules with their keys, and their distinct host label counts and path lengths."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    n_labels = F.size(F.split(host, r"\."))
    within_limits = (n_labels <= MAX_HOST_LABELS) & (F.length(path) <= MAX_PATH_CHARS)
    is_valid = (
        within_limits
        & verdict.isin(*VERDICTS)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    keyed_rules = rules.filter((host != "") & verdict.isNotNull()).select(
        F.when(is_valid, F.concat(host, path))
        .otherwise(
            F.raise_error(
                F.concat_ws(" ", F.lit("Malformed URL rule:"), verdict, host, path)
            )
        )
        .alias("rule"),
        verdict,
        n_labels.alias("n_labels"),
        F.length(path).alias("n_chars"),
    )
    return checkpoint_with_aggregates(
        keyed_rules,
        host_labels=F.collect_set("n_labels"),
        path_chars=F.collect_set("n_chars"),
    )


def _candidate_rule_keys(
    host: Column, path: Column, host_label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Concatenate each host suffix with each path prefix, for the lengths that rules use, longest host first."""

    def to_descending_array(lengths: list[int]) -> Column:
        return F.lit(sorted(lengths, reverse=True)).cast("array<int>")

    def host_suffix(n_labels: Column) -> Column:
        return F.call_function("substring_index", host, F.lit("."), -n_labels)

    domains = F.transform(to_descending_array(host_label_counts), host_suffix)
    path_prefixes = F.array_distinct(
        F.transform(to_descending_array(path_lengths), lambda n: F.left(path, n))
    )

    def build_keys(prefixes: Column) -> Column:
        return F.transform(
            F.array_distinct(domains),
            lambda domain: F.transform(prefixes, lambda p: F.concat(domain, p)),
        )

    return F.flatten(let(path_prefixes, build_keys))
