import random
import re
from collections import Counter

import pytest

from aeromart.llm.quality import QualityRule, assess_quality, drop_low_quality
from aeromart.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    LONG_TEXT,
    documents,
    create_edge_case_documents,
    prose,
    split_words,
)
from tests.support import get_physical_plan, rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "é\n", "\n", " \r\n", "😀\xa0", "#|", "\x0b", "\x1c"]
    texts = [
        None,
        "",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "x\n \nx\n \nx ",
        LONG_TEXT,
        "la " * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    expected = [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(assess_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_each_default_rule_flags_matching_low_quality_text(spark):
    # Each case corrupts clean prose so that it fails exactly one rule.
    words = prose(1).split()
    lines = [prose(seed, 10) for seed in range(8)]
    failing_text_by_metric = {
        "n_words": " ".join(words[:49]),
        "mean_word_length": " ".join(
            word * 3 if len(word) > 4 else word for word in words
        ),
        "symbols_per_word": " | ".join(words),
        "capital_share": " ".join(
            word.upper() if len(word) > 4 else word for word in words
        ),
        "stop_word_share": " ".join(word for word in words if len(word) > 4),
        "repeat_word_share": " ".join(words * 2),
        "words_per_line": "\n".join(words),
        "dup_line_share": prose(1) + "\nhome" * 7,
        "bullet_line_share": "".join(f"- {line}\n" for line in lines),
        "ellipsis_line_share": "...\n".join(lines),
    }
    results = rows(
        assess_quality(
            documents(spark, [prose(1, 50), *failing_text_by_metric.values()])
        ),
        "doc_id",
        "failed_rules",
        "kept",
    )
    assert [row[1:] for row in results] == [
        ([], True),
        *(([metric], False) for metric in failing_text_by_metric),
    ]


def test_thresholds_are_inclusive_and_unknown_metric_raises(spark):
    docs_df = documents(spark, ["a", "a b", "a b c", "a b c d"])
    assert rows(
        drop_low_quality(docs_df, [QualityRule("n_words", 2, 3)]), "doc_id"
    ) == [(1,), (2,)]
    assert drop_low_quality(docs_df, []).count() == 4
    with pytest.raises(ValueError, match="beauty"):
        assess_quality(docs_df, [QualityRule("beauty", least=1)])


def test_filtering_edge_case_rows_preserves_schema(spark):
    docs_df = create_edge_case_documents(spark)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (-1, 4, 5, 5, 6, 6, None)
    ]
    assert rows(assess_quality(docs_df.limit(0))) == []


def test_filtering_tokenizes_once_without_python_udf_or_shuffle(spark, data_dir):
    plan = get_physical_plan(drop_low_quality(read_table(spark, data_dir, "documents")))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert len(re.findall(r"regexp_extract_all\([^()]*\[\^\\x20", plan)) == 1


def test_query_matches_quality_labels(spark, data_dir):
    results = (
        quality_verdicts(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
    assert sum(
        row.kept != (row.quality == 1 and not row.base_failed) for row in results
    ) <= 0.005 * len(results)
