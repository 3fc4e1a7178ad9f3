"""Language identification that combines a document's text with its declared language and its address.

    P(language | all) is proportional to P(text | language) * P(declared | language) * P(language | address)

The first factor comes from letter trigrams. The other two are estimated from the input corpus by summing the
text-only posteriors per declared language and per suffix, domain and host. As a result, long texts are classified
mostly by content, short texts rely on documents with similar addresses, and a language tag that a template applies
to pages in any language is down-weighted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.batches import flatten_binary_with_spaces
from clickspark.llm.documents import (
    DEFAULT_FIELDS,
    DOC_KEY,
    DocumentFields,
    join_doc_results,
    let,
)
from clickspark.operators.skew import join_salted
from clickspark.session import configure
from clickspark.workspace import materialize, release_materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_CONFIDENCE = 0.5

# Country-code TLDs whose primary language code differs from the TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "dk": "da",
    "gr": "el",
    "ie": "en",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nz": "en",
    "se": "sv",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Fraction of a language's trigrams treated as uniform noise, to smooth unseen trigrams.
_NOISE = 0.01
# Each letter appears in three trigrams, so the summed log-likelihood is divided by three.
_TRIGRAM_OVERLAP = 3
# Prior odds that a text is in none of the known languages.
_UNKNOWN_ODDS = 0.01
# Weight of the prior, as a pseudo-count of documents.
_PRIOR_WEIGHT = 8.0
_DECLARED_IF_RIGHT, _DECLARED_IF_WRONG = 0.9, 0.05
_SUFFIX_ODDS = 8.0

_ADDRESS_LEVELS = ["suffix", "domain", "host"]
_CONTEXT_COLUMNS = [*_ADDRESS_LEVELS, "declared"]
# Non-ASCII bytes count as letters, ASCII letters are lowercased, and all other bytes map to 0.
_LETTER_TABLE = np.array(
    [b if b > 127 else ord(chr(b).lower()) * chr(b).isalpha() for b in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios against random text, per language and hashed trigram."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        label_column: str = "lang",
        fields: DocumentFields = DEFAULT_FIELDS,
    ) -> TrigramModel:
        """Fit the model on the trigram counts of all labelled rows. The model uses 256 KB per language."""
        configure(labelled.sparkSession)
        rows = labelled.select(
            F.col(label_column).cast("string").alias("label"),
            fields.utf8().alias("text"),
        ).dropna()
        languages = sorted(
            row.label for row in rows.select("label").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"more than {MAX_LANGUAGES} labels; is {label_column} a language?"
            )
        indexed = rows.select(
            (F.array_position(_strings(languages), F.col("label")) - 1).alias("label"),
            "text",
        )
        partial_counts = indexed.mapInArrow(
            _count_trigrams, "cell bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages,
            np.log((1 - _NOISE) * _NUM_BUCKETS * frequencies + _NOISE)
            / _TRIGRAM_OVERLAP,
        )


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    address: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    fields: DocumentFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Return each input row's id, `language`, `confidence`, `accepted` and text-only prediction `text_language`.

    `address` is a URL, hostname or source name, and `declared` is a language tag such as 'de-AT'; either may
    be omitted or null. A row is accepted if it contains letters and the posterior of its most likely language
    is at least `min_confidence`. Ties are broken alphabetically.

    A text that matches no known language, has no letters or is null is labelled 'und' and rejected, as is
    every text if the model has no languages. Null ids and duplicate rows are counted and classified like any
    other row. Other columns are ignored, and empty input returns an empty result.
    """
    predictions = _predict_languages(
        docs, model, address, declared, min_confidence, fields
    )
    return predictions.drop(*DOC_KEY).withColumnRenamed("id", fields.id)


def filter_by_language_confidence(
    docs: DataFrame,
    model: TrigramModel,
    address: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    fields: DocumentFields = DEFAULT_FIELDS,
    language_column: str = "lang",
) -> DataFrame:
    """Keep the rows that `identify_languages` accepts, with their language in `language_column`."""
    accepted = _predict_languages(
        docs, model, address, declared, min_confidence, fields
    ).filter("accepted")
    languages = accepted.groupBy(*DOC_KEY).agg(F.min("language").alias("language"))
    joined, result_column = join_doc_results(docs, languages, fields, "inner")
    return joined.withColumn(language_column, F.col(result_column)["language"]).drop(
        result_column
    )


def extract_visible_text(html: Column) -> Column:
    """Extract a page's text, stripping markup, scripts and site-wide boilerplate (navigation and footers)."""
    boilerplate_pattern = (
        r"<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    )
    return F.regexp_replace(
        html, rf"(?is){boilerplate_pattern}|<[^<>]*>|&#?\w{{1,30}};", " "
    )


def extract_declared_language(html: Column) -> Column:
    """Extract the `lang` attribute of a page's root element, or an empty string if it is missing."""
    return F.regexp_extract(
        html, r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)""", 1
    )


def _predict_languages(
    docs: DataFrame,
    model: TrigramModel,
    address: Column | None,
    declared: Column | None,
    min_confidence: float,
    fields: DocumentFields,
) -> DataFrame:
    num_languages = len(model.languages)
    context = _context_columns(
        F.lit("") if address is None else address,
        F.lit("") if declared is None else declared,
    )
    text_scores = _score_text(docs, model, fields.utf8()).alias("text")
    scored = docs.select(
        F.col(fields.id).alias("id"), *fields.key(), *context, text_scores
    )
    scored = materialize(scored.select("id", *DOC_KEY, *_CONTEXT_COLUMNS, "text.*"))

    def sum_votes(condition: Column | None = None) -> Column:
        votes = (
            F.col("votes") if condition is None else F.when(condition, F.col("votes"))
        )
        return F.array(
            *(F.coalesce(F.sum(votes[i]), F.lit(0.0)) for i in range(num_languages))
        ).cast("array<double>")

    context_votes = materialize(
        scored.groupBy(*_CONTEXT_COLUMNS).agg(sum_votes().alias("votes"))
    )
    totals = context_votes.agg(sum_votes(), sum_votes(_has_declared_language())).first()
    corpus_votes, tagged_votes = (
        F.lit(votes).cast("array<double>") for votes in totals
    )
    exploded = context_votes.select(
        "*", F.posexplode(F.array(*_CONTEXT_COLUMNS)).alias("level", "name")
    )
    level_totals = exploded.groupBy("level", "name").agg(sum_votes().alias("votes"))
    level_aggs = (
        F.max(F.when(F.col("level") == level, F.col("votes"))).alias(f"{name}_votes")
        for level, name in enumerate(_CONTEXT_COLUMNS)
    )
    context_totals = (
        join_salted(
            exploded.drop("votes"), level_totals, ["level", "name"], _CONTEXT_COLUMNS
        )
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(*level_aggs)
    )
    context_totals = materialize(context_totals)
    release_materialized(context_votes)

    languages = _strings(model.languages)
    prior = _vector_normalize(
        _vector_multiply(
            _address_prior(languages, corpus_votes),
            _declaration_likelihood(languages, tagged_votes),
        )
    )
    logits = F.zip_with(
        "logits", prior, lambda text_logit, prob: text_logit + F.log(prob)
    )
    fused = join_salted(scored, context_totals, _CONTEXT_COLUMNS, DOC_KEY).withColumn(
        "fused", _append_unknown_logit(logits)
    )

    def select_top_language(logits: Column) -> Column:
        best = F.get(
            _strings([*model.languages, UNDETERMINED]),
            F.array_position(logits, F.array_max(logits)) - 1,
        )
        return F.when(F.col("letters") > 0, best).otherwise(UNDETERMINED)

    confidence = let(
        F.array_max("fused"),
        lambda max_logit: 1
        / _vector_sum(F.transform("fused", lambda logit: F.exp(logit - max_logit))),
    )
    predictions = fused.select(
        "id",
        *DOC_KEY,
        select_top_language(F.col("fused")).alias("language"),
        F.when(F.col("letters") > 0, confidence).otherwise(0.0).alias("confidence"),
        select_top_language(_append_unknown_logit(F.col("logits"))).alias(
            "text_language"
        ),
    )
    return predictions.withColumn(
        "accepted",
        (F.col("language") != UNDETERMINED) & (F.col("confidence") >= min_confidence),
    )


def _context_columns(address: Column, declared: Column) -> list[Column]:
    """Build the `_CONTEXT_COLUMNS`. Missing values become empty strings, and those rows form their own group."""
    address, declared = (
        F.lower(F.trim(F.coalesce(value.cast("string"), F.lit(""))))
        for value in (address, declared)
    )
    host = F.rtrim(
        F.regexp_extract(
            address, r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        ),
        F.lit("."),
    )
    # Under suffixes such as co.uk, the registered domain has three labels.
    has_compound_suffix = host.rlike(r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    domain = F.when(has_compound_suffix, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )
    suffix = F.regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1)
    tag = F.regexp_extract(declared, r"^([a-z]{2,3})(?![a-z])", 1)
    return [
        suffix.alias("suffix"),
        domain.alias("domain"),
        host.alias("host"),
        tag.alias("declared"),
    ]


def _address_prior(languages: Column, corpus_votes: Column) -> Column:
    """Estimate P(language | address) with hierarchical smoothing over corpus, suffix, domain and host.

    Each level excludes the documents of the next level, and the host level excludes the current row, so
    every other document is counted once and no document contributes to its own prior (leave-one-out).
    """
    counts = [
        corpus_votes,
        *(F.col(f"{level}_votes") for level in _ADDRESS_LEVELS),
        F.col("votes"),
    ]
    background_votes, *votes_by_level = [
        _vector_subtract_clipped(parent, child) for parent, child in pairwise(counts)
    ]
    suffix_map = F.map_from_arrays(
        _strings(list(SUFFIX_LANGUAGES)), _strings(list(SUFFIX_LANGUAGES.values()))
    )
    suffix_language = F.coalesce(
        F.try_element_at(suffix_map, F.col("suffix")), F.col("suffix")
    )
    odds = F.transform(
        languages,
        lambda language: F.when(language == suffix_language, _SUFFIX_ODDS).otherwise(
            1.0
        ),
    )
    prior = _vector_normalize(
        _vector_multiply(
            F.transform(background_votes, lambda votes: votes + _PRIOR_WEIGHT), odds
        )
    )
    for level_votes in votes_by_level:
        prior = _vector_normalize(
            F.zip_with(
                level_votes, prior, lambda votes, prob: votes + _PRIOR_WEIGHT * prob
            )
        )
    return prior


def _declaration_likelihood(languages: Column, tagged_votes: Column) -> Column:
    """Estimate P(declared | language) from the fraction of each language's other tagged documents with this tag."""
    matches = F.transform(languages, lambda language: language == F.col("declared"))
    prior = F.transform(
        matches,
        lambda is_match: F.when(is_match, _DECLARED_IF_RIGHT).otherwise(
            _DECLARED_IF_WRONG
        ),
    )
    row_votes = F.col("votes")
    same_tag_votes = F.zip_with(
        _vector_subtract_clipped(F.col("declared_votes"), row_votes),
        prior,
        lambda votes, prob: votes + _PRIOR_WEIGHT * prob,
    )
    likelihood = F.zip_with(
        same_tag_votes,
        _vector_subtract_clipped(tagged_votes, row_votes),
        lambda votes, total: votes / (total + _PRIOR_WEIGHT),
    )
    return F.when(_has_declared_language(), likelihood).otherwise(
        F.transform(languages, lambda _: F.lit(1.0))
    )


def _has_declared_language() -> Column:
    return F.col("declared") != ""


def _strings(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")


def _append_unknown_logit(logits: Column) -> Column:
    return F.concat(logits, F.array(F.log(F.lit(_UNKNOWN_ODDS))))


def _vector_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, value: total + value)


def _vector_multiply(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _vector_subtract_clipped(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.greatest(a - b, F.lit(0.0)))


def _vector_normalize(vector: Column) -> Column:
    return let(
        vector,
        lambda values: let(
            _vector_sum(values),
            lambda total: F.transform(values, lambda value: value / total),
        ),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and the letter count of each text."""
    data, offsets = flatten_binary_with_spaces(texts)
    letters = _LETTER_TABLE[data]
    letters_u32 = letters.astype(np.uint32)
    codes = (
        np.roll(letters_u32, 1) << 16 | letters_u32 << 8 | np.roll(letters_u32, -1)
    )[letters > 0]
    buckets = codes * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return buckets, np.add.reduceat(letters > 0, offsets[:-1], dtype=np.int32)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, letter_counts = _hash_trigrams(batch["text"])
        labels, label_indices = np.unique(
            batch["label"].to_numpy(), return_inverse=True
        )
        counts = np.bincount(
            np.repeat(label_indices * _NUM_BUCKETS, letter_counts) + buckets
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": labels[cells // _NUM_BUCKETS] * _NUM_BUCKETS
                + cells % _NUM_BUCKETS,
                "count": counts[cells],
            }
        )


def _score_text(docs: DataFrame, model: TrigramModel, text: Column) -> Column:
    """Return a struct of `letters` (count), `logits` (per-language log-likelihoods) and `votes` (text-only posterior)."""
    weights = configure(docs.sparkSession).sparkContext.broadcast(model.weights)

    @F.arrow_udf("letters int, logits array<double>, votes array<double>")
    def score_batch(texts: pa.Array) -> pa.Array:
        buckets, letter_counts = _hash_trigrams(texts)
        has_letters = letter_counts > 0
        starts = (np.cumsum(letter_counts) - letter_counts)[has_letters]
        logits = np.zeros((len(texts), len(weights.value)))
        for language, language_weights in enumerate(weights.value):
            logits[has_letters, language] = np.add.reduceat(
                language_weights.take(buckets), starts, dtype=np.float64
            )
        log_normalizer = np.logaddexp.reduce(
            logits, axis=1, initial=np.log(_UNKNOWN_ODDS), keepdims=True
        )
        offsets = np.arange(len(texts) + 1) * logits.shape[1]
        votes = np.exp(logits - log_normalizer) * has_letters[:, None]
        vectors = [
            pa.ListArray.from_arrays(offsets, matrix.ravel())
            for matrix in (logits, votes)
        ]
        return pa.StructArray.from_arrays(
            [letter_counts, *vectors], ["letters", "logits", "votes"]
        )

    return score_batch(text)
