"""Rule-based quality filtering: thresholds on text metrics, compiled into one projection of built-in functions.

No shuffle is needed, and each text costs one sort of its word n-grams, however long or repetitive
it is. Words are delimited by ASCII whitespace; lines are delimited by line feeds and count only if
they contain a word. A null text has no words or lines, and a ratio with a zero denominator is 0.
Rows are evaluated independently, so null ids and duplicate rows are preserved, and empty input
gives an empty result.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.frames import WORD_PATTERN, text_or_empty


class QualityRule(NamedTuple):
    """Inclusive lower and upper bounds on a text metric; ``None`` means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=3, most=10),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("capital_share", most=0.4),
    QualityRule("stop_word_share", least=0.02),
    QualityRule("repeat_word_share", most=0.5),
    QualityRule("words_per_line", least=3),
    QualityRule("dup_line_share", most=0.6),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)

# The most frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on as with be by at this are from or an not have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    de la que el en y a los se del las un por con no una su para es al
    """.split())

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

REPEAT_NGRAM_SIZE = 3


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``failed_rules`` (metric names) and ``kept`` (true if none failed).

    A rule may reference any count or any of the ``RATIOS``. Other columns are ignored.
    """
    return _evaluate_rules(docs, F.col("doc_id"), rules, stop_words).withColumnRenamed(
        "row", "doc_id"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all input columns regardless of their names."""
    return (
        _evaluate_rules(docs, F.struct("*"), rules, stop_words)
        .filter("kept")
        .select("row.*")
    )


def _evaluate_rules(
    docs: DataFrame,
    passthrough: Column,
    rules: Sequence[QualityRule],
    stop_words: Collection[str],
) -> DataFrame:
    counts = _build_count_columns(stop_words)
    metrics = {name: F.col(name) for name in counts}
    metrics |= {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    if unknown := {rule.measure for rule in rules} - metrics.keys():
        raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")
    violations = [
        F.when(_violates_rule(rule, metrics[rule.measure]), rule.measure)
        for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    result = F.struct(
        *counts,
        failed_rules.alias("failed_rules"),
        (F.size(failed_rules) == 0).alias("kept"),
    )
    with_counts = _extract_text_features(docs, passthrough).select(
        "row", *(count.alias(name) for name, count in counts.items())
    )
    # The generator blocks predicate pushdown, which would re-split the text for every reference to its words.
    return with_counts.select("row", F.inline(F.array(result)))


def _violates_rule(rule: QualityRule, value: Column) -> Column:
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _build_count_columns(stop_words: Collection[str]) -> dict[str, Column]:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    def count_newly_covered_words(start: Column, idx: Column) -> Column:
        return F.least(
            start - F.get("repeat_starts", idx - 1), F.lit(REPEAT_NGRAM_SIZE)
        )

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(
            F.transform("repeat_starts", count_newly_covered_words),
            F.lit(0),
            lambda acc, x: acc + x,
        ),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter("words", lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": F.size("lines"),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?s)^.*+(?<=\.\.\.\s?|…\s?)"),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def _extract_text_features(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Extract each text's ``words``, ``lines`` and ``repeat_starts``, the sorted start positions of repeated n-grams.

    Sorting the n-grams by a 64-bit hash makes duplicates adjacent.
    """

    def build_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(F.get("words", start + offset) for offset in range(REPEAT_NGRAM_SIZE))
        )
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def is_duplicate(ngram: Column, idx: Column) -> Column:
        prev_hash, next_hash = (
            F.get("windows", idx + offset)["content"] for offset in (-1, 1)
        )
        return (ngram["content"] == prev_hash) | (ngram["content"] == next_hash)

    last_start = F.greatest(F.size("words") - REPEAT_NGRAM_SIZE, F.lit(0))
    return (
        docs.select(passthrough.alias("row"), text_or_empty().alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn(
            "windows",
            F.sort_array(F.transform(F.sequence(F.lit(0), last_start), build_ngram)),
        )
        .withColumn(
            "repeat_starts", F.sort_array(F.filter("windows", is_duplicate)["start"])
        )
    )
