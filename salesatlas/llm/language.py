"""Bayesian language identification for web pages, using their text, markup and URL.

A character trigram model gives the likelihood of the text. The likelihood of the declared language
is estimated from how often pages in each language declare it across the crawl. The prior is the
language distribution of the host's other pages, smoothed hierarchically towards its domain, its TLD
and the whole crawl. Text evidence dominates for long pages, while short pages rely on their markup
and the prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    transform,
    when,
    zip_with,
)

from salesatlas.llm.counting import count_cells
from salesatlas.llm.frames import (
    map_texts,
    iter_text_slices,
    configure_text_session,
    sanitize_text,
)
from salesatlas.llm.main_text import article_text
from salesatlas.llm.words import CharacterBatch
from salesatlas.operators.joins import skew_safe_join
from salesatlas.storage.scratch import stage

UNDETERMINED = "und"

# These limit the size of the model, which is collected to the driver and sent to every task.
MAX_LANGUAGES = 256
_TRIGRAM_BITS = 16
_NUM_BUCKETS = 1 << _TRIGRAM_BITS

# Pseudocount, in pages, that each level of the prior gives to its parent level.
PRIOR_PAGES = 10.0

# Prior confidence that a declared language or country-code TLD indicates the actual language.
DECLARATION_TRUST = 0.8

# Country-code TLDs with a single dominant language.
LANGUAGE_TLDS = {
    "de": ("de", "at", "li"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe", "ec", "uy"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Patterns for HTML language declarations. The root element takes precedence over `meta` elements.
_EQUALS = r"""\s*=\s*["']?\s*"""
_LANGUAGE_CODE = r"([a-z]{2,3})(?![a-z])"
_META_NAMES = r"(?:content-language|og:locale|dc\.language|language)(?![\w:.-])"
_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_EQUALS}{_LANGUAGE_CODE}",
    rf"(?i)<meta\b(?=[^<>]*?\s(?:http-equiv|name|property){_EQUALS}{_META_NAMES})"
    rf"[^<>]*?\scontent{_EQUALS}{_LANGUAGE_CODE}",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:com?|org|net|edu|ac|go[bv]?)\.[a-z]{2}|[^.]+))$"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed character trigrams."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Sequence[str]) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language.

        Scores are divided by 3 because each letter appears in three trigrams.
        """
        buckets, bounds = _hash_trigrams(texts)
        sums = [
            np.add.reduceat(log_probs.take(buckets), bounds[:-1], dtype=np.float64)
            for log_probs in self.log_probabilities
        ]
        return np.reshape(sums, (len(self.languages), len(texts))).T / 3


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a trigram model on the full `text` of every document with a `lang` label.

    Counts are pre-aggregated within each task, so no text is shuffled.
    """
    configure_text_session(documents.sparkSession)
    labelled = documents.select(
        lower("lang").alias("lang"), sanitize_text("text").alias("text")
    )
    labelled = labelled.filter("lang <> ''")
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"there may be at most {MAX_LANGUAGES} languages")
    languages = tuple(sorted(row.lang for row in language_rows))

    def iter_cell_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        lang_ids, texts = batch.columns
        for chunk in iter_text_slices(texts):
            buckets, bounds = _hash_trigrams(texts[chunk].to_pylist())
            yield np.repeat(
                lang_ids[chunk].to_numpy() * _NUM_BUCKETS, np.diff(bounds)
            ) + buckets

    indexed = labelled.select(_language_index(col("lang"), languages), "text")
    counts = (
        count_cells(indexed, iter_cell_indices, len(languages) * _NUM_BUCKETS).reshape(
            -1, _NUM_BUCKETS
        )
        + 0.1
    )
    probs = counts / counts[:, 1:].sum(axis=1, keepdims=True)
    probs[:, 0] = 1
    return LanguageModel(languages, np.log(probs).astype(np.float32))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each page's `page_id`, `url`, most likely `language` and its `probability`.

    `text_language` and `declared_language` come from the main text alone and the markup alone, and
    may be null. Evidence that is null, empty or unknown to the model is ignored; a page with no
    evidence is `UNDETERMINED` with a null probability. Ties are broken alphabetically. All rows,
    including duplicates, are kept and contribute to the priors. Other columns are ignored, and
    empty input produces empty output.
    """
    languages = model.languages or (UNDETERMINED,)
    evidence = stage(_extract_page_evidence(pages, model))
    crawl_prior, declaration_probs = _compute_crawl_statistics(evidence, languages)
    evidence = skew_safe_join(
        evidence, _compute_host_priors(evidence, languages, crawl_prior), "host"
    )

    zeros, ones = (array_repeat(lit(value), len(languages)) for value in (0.0, 1.0))
    other_page_counts = _subtract_clamped(col("in_host"), coalesce("by_text", zeros))
    prior = when(
        col("host") != "", _smooth_counts(other_page_counts, col("above"))
    ).otherwise(crawl_prior)
    likelihood = _multiply_arrays(
        declaration_probs[col("claim")], coalesce("by_text", ones)
    )
    posterior = _normalize_weights(_multiply_arrays(prior, likelihood))

    has_evidence = expr("by_text IS NOT NULL OR claim > 0 OR host <> ''")
    scored = evidence.withColumn("posterior", when(has_evidence, posterior))
    return scored.select(
        "page_id",
        "url",
        coalesce(
            _most_likely_language("posterior", languages), lit(UNDETERMINED)
        ).alias("language"),
        array_max("posterior").alias("probability"),
        _most_likely_language("by_text", languages).alias("text_language"),
        "declared_language",
    )


def declared_language(html: Column | str) -> Column:
    """Extract the declared language code, lowercased and without its region, or null if absent."""
    codes = (
        regexp_extract(sanitize_text(html), pattern, 1)
        for pattern in _DECLARATION_PATTERNS
    )
    return lower(get(array_remove(array(*codes), ""), 0))


def _hash_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram bucket centred on each letter (0 for non-letters) and the text offsets."""
    chars = CharacterBatch(texts)
    hashes = np.zeros(len(chars.folded), np.uint32)
    for shift in (1, 0, -1):
        hashes += np.roll(chars.folded, shift)
        hashes *= np.uint32(0x9E3779B1)
    buckets = np.maximum(hashes >> (32 - _TRIGRAM_BITS), 1) * (chars.folded != 0)
    return buckets, chars.bounds


def _extract_page_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract language evidence from each page's URL, markup and text.

    `by_text` holds the per-language likelihoods normalized to sum to 1, or null if the text has no
    letters. `claim` is the 1-based index of the declared language, or 0 if missing or unknown.
    """

    def score_pages(html: pa.Array) -> pa.Array:
        log_scores = model.log_likelihoods(
            [article_text(page) for page in html.to_pylist()]
        )
        likelihoods = np.exp(
            log_scores - log_scores.max(axis=1, keepdims=True, initial=-np.inf)
        )
        probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
        masked_probs = [
            row if has_evidence else None
            for row, has_evidence in zip(probs, log_scores.any(axis=1))
        ]
        return pa.array(masked_probs, pa.list_(pa.float64()))

    evidence = pages.select(
        "page_id",
        "url",
        regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1).alias("host"),
        declared_language("html").alias("declared_language"),
        map_texts("html", score_pages, "array<double>").alias("by_text"),
    )
    declared_index = coalesce(
        _language_index(col("declared_language"), model.languages) + 1, lit(0)
    )
    return evidence.withColumn("claim", declared_index.cast("int"))


def _compute_crawl_statistics(
    evidence: DataFrame, languages: Sequence[str]
) -> tuple[Column, Column]:
    """Return the crawl-wide language prior and the likelihood of each `claim` per language."""
    num_languages = len(languages)
    page_counts = np.zeros((num_languages + 1, num_languages))
    for declared_index, counts in (
        evidence.groupBy("claim").agg(_sums("by_text", num_languages)).collect()
    ):
        page_counts[declared_index] = counts
    declaration_prior = (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    declaration_probs = (page_counts[1:] + PRIOR_PAGES * declaration_prior) / (
        page_counts[1:].sum(axis=0) + PRIOR_PAGES
    )
    crawl_prior = (page_counts.sum(axis=0) + 1) / (page_counts.sum() + num_languages)
    return lit(crawl_prior), array(
        *map(lit, [np.ones(num_languages), *declaration_probs])
    )


def _compute_host_priors(
    evidence: DataFrame, languages: Sequence[str], crawl_prior: Column
) -> DataFrame:
    """Return each `host` with its page counts by language (`in_host`) and parent prior (`above`).

    Each level excludes the pages of its child level to avoid double counting.
    """
    num_languages = len(languages)
    hosts = evidence.groupBy("host").agg(
        _sums("by_text", num_languages).alias("in_host")
    )
    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    suffix = substring_index("host", ".", -1)
    hosts = stage(hosts.withColumns({"domain": domain, "suffix": suffix}))
    domains = hosts.groupBy("suffix", "domain").agg(
        _sums("in_host", num_languages).alias("in_domain")
    )
    suffixes = hosts.groupBy("suffix").agg(
        _sums("in_host", num_languages).alias("in_suffix")
    )

    tld_matches = array(
        *(col("suffix").isin(*LANGUAGE_TLDS.get(lang, ())) for lang in languages)
    )
    tld_weights = zip_with(
        crawl_prior,
        tld_matches,
        lambda p, is_match: p * (1 - DECLARATION_TRUST)
        + is_match.cast("int") * DECLARATION_TRUST,
    )
    suffixes = suffixes.withColumn("above", _normalize_weights(tld_weights))
    domains = skew_safe_join(domains, suffixes, "suffix").withColumn(
        "above",
        _smooth_counts(
            _subtract_clamped(col("in_suffix"), col("in_domain")), col("above")
        ),
    )
    parent_prior = _smooth_counts(
        _subtract_clamped(col("in_domain"), col("in_host")), col("above")
    )
    return skew_safe_join(hosts, domains, "domain").select(
        "host", "in_host", parent_prior.alias("above")
    )


def _sums(array_col: str, size: int) -> Column:
    return array(*(expr(f"coalesce(sum({array_col}[{i}]), 0)") for i in range(size)))


def _subtract_clamped(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: greatest(a - b, lit(0.0)))


def _multiply_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _smooth_counts(counts: Column, prior: Column) -> Column:
    return _normalize_weights(
        zip_with(counts, prior, lambda count, p: count + PRIOR_PAGES * p)
    )


def _normalize_weights(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total)

    return aggregate(
        weights, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )


def _language_array(languages: Sequence[str]) -> Column:
    return lit(list(languages)).cast("array<string>")


def _language_index(language: Column, languages: Sequence[str]) -> Column:
    """Return the 0-based index of `language` in `languages`, or -1 if not found."""
    return array_position(_language_array(languages), language) - 1


def _most_likely_language(probs_col: str, languages: Sequence[str]) -> Column:
    best_index = array_position(probs_col, array_max(probs_col)) - 1
    return get(_language_array(languages), best_index.cast("int"))
