"""Identify the language of web pages by Bayesian fusion of text, markup and URL signals.

The posterior is the product of three terms:

- The likelihood of the visible text under a byte trigram model. Shorter texts are down-weighted
  because they are more likely to be uninformative boilerplate.
- The likelihood of the declared language. The confusion matrix of actual and declared languages is
  estimated from the crawl itself, so a template default such as ``en`` carries less weight.
- A hierarchical prior from the host's other pages, smoothed towards the other hosts of its domain,
  then the other domains with its suffix, then the crawl-wide distribution adjusted for country suffix.

Only a few numbers per page are shuffled, after map-side aggregation, so very large hosts do not
cause skew. A null or empty page is classified by its URL. Pages without a usable URL are treated
as one host. Null ids and duplicate rows are preserved, ties go to the language that sorts first,
and empty input gives an empty result. Other columns are ignored.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.llm.batches import SLICE_BYTES, concat_text_bytes, slice_text_batches
from aeromart.llm.frames import materialize_lookup, sample_documents, text_or_empty
from aeromart.sources.scratch import materialize

UNDETERMINED = "und"
TRIGRAM_BITS = 16
# Decay constant: the probability that a text is only boilerplate is exp(-bytes / BOILERPLATE_BYTES).
BOILERPLATE_BYTES = 80
# Pseudo-count, in pages, given to the parent prior at each level of the hierarchy.
SMOOTHING_PAGES = 5.0
# Prior accuracy of a language declaration, and the pseudo-count of that prior in pages.
DECLARED_ACCURACY, DECLARED_PAGES = 0.9, 20.0
SUFFIX_ODDS = 20.0

# Country-code TLDs in which each language is dominant.
COUNTRY_SUFFIXES = {
    "de": ["at", "de", "li"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr", "mc"],
    "it": ["it"],
    "ja": ["jp"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}

_HIDDEN_ELEMENT_PATTERNS = [
    rf"<{tag}\b.*?(?:</{tag}\s*>|$)"
    for tag in ("script", "style", "nav", "footer", "aside")
]
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        *_HIDDEN_ELEMENT_PATTERNS,
        "<!--.*?(?:-->|$)",
        "<[a-z/!?][^>]*(?:>|$)",
        r"&#?\w{1,32};",
    ]
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
_DOMAIN_PATTERN = r"^[\d.]+$|(?<![^.])[^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.\w\w$))?(?:\.[^.]+)?$"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed byte trigrams, with one row per language in sorted order."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame, max_documents: int = 4_000) -> LanguageModel:
    """Fit the trigram model on up to ``max_documents`` rows with a ``lang``; if there are none, it predicts only ``und``."""
    labelled = docs.select("doc_id", F.lower("lang").alias("lang"), "text").filter(
        F.isnotnull("lang")
    )
    sample = sample_documents(labelled, max_documents).filter(F.length("text") > 0)
    partial_counts = sample.mapInArrow(
        _count_trigrams, "lang string, trigram bigint, count bigint"
    )
    counts = (
        partial_counts.groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(pc.unique(counts["lang"]).to_pylist()) or [UNDETERMINED]
    frequencies = np.zeros((len(languages), 1 << TRIGRAM_BITS))
    frequencies[pc.index_in(counts["lang"], pa.array(languages)), counts["trigram"]] = (
        counts["count"]
    )
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    # Use the same probability floor for every language so unseen trigrams do not favour those with few examples.
    return LanguageModel(
        tuple(languages),
        np.log(0.95 * frequencies + 0.05 / frequencies.shape[1]).astype(np.float32),
    )


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely ``lang`` and its posterior ``confidence`` for rows of ``page_id``, ``url`` and ``html``.

    ``text_lang``, ``declared_lang`` and ``host`` report the individual signals, and are null when unavailable.
    """
    languages = F.lit(list(model.languages))
    votes = F.col("votes")

    def argmax_language(scores: Column) -> Column:
        return F.element_at(
            languages, F.array_position(scores, F.array_max(scores)).cast("int")
        )

    signals = materialize(_extract_language_signals(pages, model))
    declarations, global_prior = _estimate_declaration_likelihoods(
        signals, model.languages
    )
    text_likelihoods = F.transform(
        votes, lambda vote: vote + (1 - F.col("weight")) / len(model.languages)
    )
    joint = _multiply_elementwise(
        _smooth_language_shares("host_votes", votes, F.col("domain_prior")),
        text_likelihoods,
    )
    declared_likelihoods = F.coalesce(
        "declared_likelihoods", F.array_repeat(F.lit(1.0), len(model.languages))
    )
    scored = (
        signals.join(
            materialize_lookup(
                _estimate_host_priors(signals, model.languages, global_prior)
            ),
            "host",
        )
        .join(F.broadcast(declarations), "declared", "left")
        .withColumn("joint", _multiply_elementwise(joint, declared_likelihoods))
    )
    return scored.select(
        "page_id",
        argmax_language(F.col("joint")).alias("lang"),
        (F.array_max("joint") / _sum_elements(F.col("joint"))).alias("confidence"),
        F.when(F.col("weight") > 0, argmax_language(votes)).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
        F.nullif("host", F.lit("")).alias("host"),
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's ``host``, ``declared`` language, text ``weight`` and per-language ``votes`` summing to that weight."""
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = pc.utf8_split_whitespace(
                pc.replace_substring_regex(batch["text"], _MARKUP_PATTERN, " ")
            )
            trigrams, offsets = _hash_trigrams(
                pc.utf8_trim_whitespace(pc.binary_join(words, " "))
            )
            log_likelihoods = [
                np.add.reduceat(log_probs[trigrams], offsets[:-1], dtype=np.float64)
                for log_probs in broadcast_log_probs.value
            ]
            # Divide by 3 because each byte is counted in three overlapping trigrams.
            odds = np.exp((log_likelihoods - np.max(log_likelihoods, axis=0)) / 3)
            weights = -np.expm1(-(np.diff(offsets) - 2) / BOILERPLATE_BYTES)
            votes = pa.array(list((weights * odds / odds.sum(axis=0)).T))
            yield batch.drop_columns("text").append_column(
                "weight", pa.array(weights)
            ).append_column("votes", votes)

    declared_langs = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    return pages.select(
        F.col("page_id").cast("bigint"),
        F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1).alias("host"),
        F.lower(F.coalesce(*declared_langs, F.lit(""))).alias("declared"),
        text_or_empty("html").alias("text"),
    ).mapInArrow(
        score_batches,
        "page_id bigint, host string, declared string, weight double, votes array<double>",
    )


def _estimate_declaration_likelihoods(
    signals: DataFrame, languages: tuple[str, ...]
) -> tuple[DataFrame, np.ndarray]:
    """Estimate P(declared | actual language) for the known languages, and the crawl-wide language distribution."""
    known_declared = F.when(F.col("declared").isin(*languages), F.col("declared"))
    observed = dict(
        signals.groupBy(known_declared)
        .agg(_sum_vectors(F.col("votes"), len(languages)))
        .collect()
    )
    expected = DECLARED_ACCURACY * np.eye(len(languages)) + (
        1 - DECLARED_ACCURACY
    ) / len(languages)
    confusion = DECLARED_PAGES * expected + [
        observed.get(declared, [0.0] * len(languages)) for declared in languages
    ]
    likelihoods = pa.table(
        {
            "declared": languages,
            "declared_likelihoods": (confusion / confusion.sum(axis=0)).tolist(),
        }
    )
    global_counts = np.sum([np.ones(len(languages)), *observed.values()], axis=0)
    return (
        signals.sparkSession.createDataFrame(likelihoods),
        global_counts / global_counts.sum(),
    )


def _estimate_host_priors(
    signals: DataFrame, languages: tuple[str, ...], global_prior: np.ndarray
) -> DataFrame:
    """Return each ``host`` with its summed ``host_votes`` and a ``domain_prior`` estimated from the rest of the crawl."""

    def cap_votes(votes_col: str) -> Column:
        """Scale votes so that no host or domain contributes more than ``SMOOTHING_PAGES`` to its parent level."""
        return _scale_vector(
            F.col(votes_col),
            SMOOTHING_PAGES / (SMOOTHING_PAGES + _sum_elements(F.col(votes_col))),
        )

    def aggregate_votes(df: DataFrame, level: str, votes: Column) -> DataFrame:
        total = _sum_vectors(F.col("heard"), len(languages)).alias(f"{level}_votes")
        return df.withColumn("heard", votes).groupBy(level).agg(total)

    hosts = aggregate_votes(signals, "host", F.col("votes"))
    hosts = materialize(
        hosts.withColumn("domain", F.regexp_extract("host", _DOMAIN_PATTERN, 0))
    )
    domains = aggregate_votes(hosts, "domain", cap_votes("host_votes")).withColumn(
        "suffix", F.substring_index("domain", ".", -1)
    )
    suffixes = aggregate_votes(domains, "suffix", cap_votes("domain_votes"))
    boosted = F.array(
        *(
            F.when(
                F.col("suffix").isin(COUNTRY_SUFFIXES.get(language, [])),
                SUFFIX_ODDS * share,
            ).otherwise(share)
            for language, share in zip(languages, global_prior.tolist())
        )
    )
    suffix_prior = _smooth_language_shares(
        "suffix_votes",
        cap_votes("domain_votes"),
        _scale_vector(boosted, 1 / _sum_elements(boosted)),
    )
    domains = (
        domains.join(materialize_lookup(suffixes), "suffix")
        .withColumn("suffix_prior", suffix_prior)
        .drop("suffix_votes")
    )
    domain_prior = _smooth_language_shares(
        "domain_votes", cap_votes("host_votes"), F.col("suffix_prior")
    )
    return hosts.join(materialize_lookup(domains), "domain").select(
        "host", "host_votes", domain_prior.alias("domain_prior")
    )


def _smooth_language_shares(
    group_votes_col: str, member_votes: Column, parent_prior: Column
) -> Column:
    """Return a group's leave-one-out language distribution, excluding ``member_votes`` and smoothed towards ``parent_prior``."""
    other_votes = F.zip_with(
        group_votes_col,
        member_votes,
        lambda total, member: F.greatest(total - member, F.lit(0.0)),
    )
    smoothed_counts = F.zip_with(
        other_votes, parent_prior, lambda count, prior: count + SMOOTHING_PAGES * prior
    )
    return _scale_vector(
        smoothed_counts, 1 / (_sum_elements(other_votes) + SMOOTHING_PAGES)
    )


def _sum_vectors(vector: Column, size: int) -> Column:
    return F.array(*(F.sum(vector[i]) for i in range(size)))


def _sum_elements(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _scale_vector(vector: Column, factor: Column) -> Column:
    return _multiply_elementwise(vector, F.array_repeat(factor, F.size(vector)))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte trigrams of the lowercased, space-padded texts, and the offsets delimiting each text."""
    data, offsets = concat_text_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    byte_windows = np.ndarray(offsets[-1], "<u4", data, strides=1)
    return (
        ((byte_windows & 0xFFFFFF) * np.uint32(0x9E3779B1)) >> (32 - TRIGRAM_BITS)
    ).astype(np.intp), offsets


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 8 * SLICE_BYTES):
        for language in pc.unique(batch["lang"]):
            counts = np.bincount(
                _hash_trigrams(batch["text"].filter(pc.equal(batch["lang"], language)))[
                    0
                ]
            )
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "trigram": seen,
                    "count": counts[seen],
                }
            )
