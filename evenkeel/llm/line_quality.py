"""Line-level quality filtering: drop lines that violate a rule, then reject documents that lost too much text.

The filter is a single per-row expression of built-in functions, so it requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.expressions import let, with_struct_fields, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_PUNCTUATION_PATTERN = r"[.!?:…。！？؟।]"
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATORS = ("|", ">", "»", "›", "·", "•", "/", "::")

# Site navigation labels, matched against the whole line.
MENU_ENTRY_PATTERN = "home|menu|search|share|print|next|previous|log ?in|sign (in|up)|read more|back to top|skip to (main )?content"
# Legal or technical boilerplate phrases, matched anywhere in a short line.
NOTICE_PATTERN = (
    r"all rights reserved|(licensed|released) under|copyright (©|\(c\)|\d{4})|terms of (use|service)"
    r"|(privacy|cookie) policy|uses? cookies|enable javascript|subscribe to our newsletter|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and patterns used by ``clean_lines``."""

    # A line is dropped if symbols exceed this fraction of its characters,
    max_symbol_share: float = 0.2
    # or if it exceeds these per-word rates of "!"/"?" runs, menu separators or consecutive duplicate words,
    max_piled_marks: float = 0.25
    max_separators: float = 0.2
    max_echoes: float = 0.5
    # or if it is short and matches one of these patterns (case-insensitive).
    max_notice_chars: int = 200
    menu_entries: str = MENU_ENTRY_PATTERN
    notices: str = NOTICE_PATTERN
    # A document is rejected if cleaning removes more than this fraction of the characters in its words,
    max_lost_share: float = 0.5
    # or if, before cleaning, it has too few words or too many of them are covered by duplicate n-grams.
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents`` with the cleaned text, quality metrics and a ``kept`` flag.

    Columns describing the original text: ``n_words``; ``word_chars``, the number of characters in those words;
    ``n_symbols``; ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line; ``n_repeat_words``,
    the number of words covered by duplicate n-grams; and ``base_failed``, true if it is too short or too repetitive.

    Columns describing the cleaning: ``clean_text``, the text without duplicate lines or lines that violate a rule;
    ``broken_rules``, the distinct names of the violated rules; ``n_removed_lines``; and ``lost_share``, the fraction of
    ``word_chars`` removed. Blank lines are preserved, so a text with no violations is unchanged.

    Null or empty text has zero counts and is rejected as too short. A metric exactly at its threshold passes. Each row
    is evaluated independently, on its text alone, so duplicate rows get identical results.
    """
    text = F.coalesce("text", F.lit(""))
    checked_lines = F.transform(
        _deduplicate_lines(text),
        lambda line: let(words(line), _make_line_checker(line, rules)),
    )
    doc_stats = F.struct(
        let(
            words(text), lambda tokens: _compute_word_stats(tokens, rules.window_words)
        ).alias("words"),
        checked_lines.alias("lines"),
        F.size(F.split(text, "\n")).alias("n_lines"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    return with_struct_fields(
        documents, let(doc_stats, lambda stats: _evaluate_document(stats, rules))
    )


def _evaluate_document(stats: Column, rules: QualityRules) -> Column:
    n_words, word_chars, n_repeated = (
        stats["words"][name] for name in ("n_words", "word_chars", "n_repeated")
    )
    valid_lines = F.filter(stats["lines"], lambda line: line["broken_rule"].isNull())
    removed_fraction = F.zeroifnull(
        F.try_divide(word_chars - _array_sum(valid_lines["word_chars"]), word_chars)
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    n_dup_lines = stats["n_lines"] - F.size(stats["lines"])
    broken_rules = F.array_append(
        stats["lines"]["broken_rule"], F.when(n_dup_lines > 0, "repeated_line")
    )
    return F.struct(
        n_words.alias("n_words"),
        word_chars.alias("word_chars"),
        stats["n_symbols"].cast("long").alias("n_symbols"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
        n_repeated.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (removed_fraction <= rules.max_lost_share)).alias("kept"),
        (stats["n_lines"] - F.size(valid_lines)).cast("long").alias("n_removed_lines"),
        removed_fraction.alias("lost_share"),
        F.sort_array(F.array_compact(F.array_distinct(broken_rules))).alias(
            "broken_rules"
        ),
        F.array_join(valid_lines["line"], "\n").alias("clean_text"),
    )


def _deduplicate_lines(text: Column) -> Column:
    """Return the first occurrence of each line. Blank lines are preserved by temporarily appending their index."""

    def append_index_if_blank(line: Column, index: Column) -> Column:
        return F.when(
            F.btrim(line, F.lit(" \t\v\f\r")) == "", F.concat_ws("\n", line, index)
        ).otherwise(line)

    distinct_lines = F.array_distinct(
        F.transform(F.split(text, "\n"), append_index_if_blank)
    )
    return F.transform(distinct_lines, lambda line: F.substring_index(line, "\n", 1))


def _make_line_checker(line: Column, rules: QualityRules):
    """Return a function mapping the words of ``line`` to a struct of the line, its size and its first violated rule."""

    def check_line(tokens: Column) -> Column:
        n_words = F.size(tokens)
        word_chars = F.length(F.concat_ws("", tokens))
        is_short = F.length(line) <= rules.max_notice_chars

        def exceeds_rate(count: Column, max_per_word: float) -> Column:
            return count > F.greatest(F.lit(1), max_per_word * n_words)

        separators = F.filter(tokens, lambda word: word.isin(*MENU_SEPARATORS))
        consecutive_duplicates = F.filter(
            tokens, lambda word, index: word == F.get(tokens, index - 1)
        )
        broken_rule = (
            F.when(n_words == 0, F.lit(None))
            .when(exceeds_rate(F.size(separators), rules.max_separators), "navigation")
            .when(
                is_short & line.rlike(rf"(?iu)^\W*({rules.menu_entries})\W*$"),
                "navigation",
            )
            .when(is_short & line.rlike(rf"(?iu)\b({rules.notices})"), "boilerplate")
            .when(
                F.regexp_count(line, F.lit(SYMBOL_PATTERN))
                > rules.max_symbol_share * word_chars,
                "symbols",
            )
            .when(
                exceeds_rate(
                    F.regexp_count(line, F.lit(REPEATED_PUNCTUATION_PATTERN)),
                    rules.max_piled_marks,
                ),
                "piled_punctuation",
            )
            .when(~line.rlike(SENTENCE_PUNCTUATION_PATTERN), "no_punctuation")
            .when(
                exceeds_rate(F.size(consecutive_duplicates), rules.max_echoes),
                "echoed_words",
            )
        )
        return F.struct(
            line.alias("line"),
            word_chars.alias("word_chars"),
            broken_rule.alias("broken_rule"),
        )

    return check_line


def _compute_word_stats(tokens: Column, ngram_size: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(tokens) - ngram_size + 1)
    # Compare n-grams by 64-bit hash. Even in a million-word text, the chance of a collision is about 1 in 30 million.
    ngram_hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start, ngram_size))
    )
    n_repeated = F.when(
        F.size(tokens) > ngram_size,
        let(ngram_hashes, lambda hashes: _count_repeated_words(hashes, ngram_size)),
    )
    return F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.concat_ws("", tokens)).cast("long").alias("word_chars"),
        F.coalesce(n_repeated, F.lit(0)).alias("n_repeated"),
    )


def _count_repeated_words(ngram_hashes: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams. Sorting makes duplicates adjacent in O(n log n) time."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, index - 1)["window"],
                F.get(sorted_entries, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, index: F.least(
                    F.get(starts, index + 1) - start, F.lit(ngram_size)
                ),
            )
        )

    entries = F.transform(
        ngram_hashes,
        lambda ngram_hash, start: F.struct(
            ngram_hash.alias("window"), start.alias("start")
        ),
    )
    has_duplicates = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
    return F.when(
        has_duplicates,
        let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
