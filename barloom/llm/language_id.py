"""Bayesian language identification that combines document text with source metadata.

The posterior of a language is proportional to the product of three factors:

- the likelihood of the text, under byte-trigram models trained on labelled documents;
- the likelihood of the language declared in the markup, whose reliability is estimated from the corpus itself;
- a hierarchical URL prior. Other documents on the host contribute their text likelihoods as soft votes. These are
  smoothed towards the rest of the domain, then the rest of the top-level domain (TLD), and finally the whole corpus
  and, for a country-code TLD, the country's language.

The text likelihood dominates for long texts, while metadata disambiguates short or mixed-language ones. An extra class
covers unknown languages. It is predicted when the best model fits a text barely better than it fits other languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.frames import aggregate, with_columns
from barloom.llm.batches import (
    SPACE,
    Batches,
    TextBuffer,
    lengths_to_offsets,
    segment_sums,
    slice_batches,
)
from barloom.llm.expressions import let
from barloom.llm.tables import join_to_documents, materialize_for_join, select_texts
from barloom.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs, grouped by their predominant language.
_COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
_COUNTRY_ODDS = 4
_DECLARED_PRIOR, _DECLARED_VOTES = 0.9, 10
# Keep the URL prior above zero so that strong text evidence can always override it.
_MIN_PRIOR = 1e-4

_BUCKET_BITS = 16
_BUCKET_MULTIPLIER = np.uint32(0x9E3779B1)
# Mixture weight of the uniform distribution, which allows for arbitrary trigrams such as in names and quotations.
_FOREIGN_SHARE = 0.1
# Acceptance threshold, as a fraction of the way from a model's score on the closest other language to that on its own.
_MIN_FIT = 1 / 3

_HOST_PATTERN = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)|^[^.]+)$"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})\b"""
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


@dataclass(frozen=True)
class TextModel:
    """A byte-trigram model with the log probability ratio against uniform for each language and trigram bucket.

    ``floors`` holds each language's mean log ratio threshold, below which an unknown language is more likely.
    """

    languages: tuple[str, ...]
    log_ratios: Broadcast
    floors: tuple[float, ...]


def fit_text_model(docs: DataFrame, label_col: str = "lang") -> TextModel:
    """Fit a trigram model on the full text of labelled rows. With no labels, every prediction is undetermined."""
    labelled_df = select_texts(
        docs, F.col(label_col).cast("string").alias("label")
    ).filter(F.col("label") != UNDETERMINED)
    languages = sorted(
        row.label
        for row in labelled_df.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has over {MAX_LANGUAGES} values")

    def count_trigrams(batches: Batches) -> Batches:
        histogram = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
        for batch in slice_batches(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            np.add.at(
                histogram,
                np.repeat(
                    batch["language"].to_numpy() << _BUCKET_BITS, np.diff(offsets)
                )
                + buckets,
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(histogram), "count": histogram[histogram > 0]}
        )

    indexed_df = labelled_df.select(
        "text",
        (F.array_position(_string_array(languages), F.col("label")) - 1).alias(
            "language"
        ),
    )
    cells = aggregate(
        indexed_df.mapInArrow(count_trigrams, "cell long, count long"),
        ["cell"],
        count="sum(count)",
    ).toArrow()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_log_ratios(bucket_counts: np.ndarray) -> np.ndarray:
        return np.log(
            (1 - _FOREIGN_SHARE) * bucket_counts * bucket_counts.shape[1] / totals
            + _FOREIGN_SHARE
        ).astype(np.float32)

    # Score each language on its own training texts using leave-one-out trigram counts.
    self_scores = (counts / totals * compute_log_ratios(np.maximum(counts - 1, 0))).sum(
        axis=1
    )
    cross_scores = (counts / totals @ compute_log_ratios(counts).T).max(
        axis=0, where=~np.eye(len(counts), dtype=bool), initial=0
    )
    thresholds = np.minimum(
        cross_scores + _MIN_FIT * (self_scores - cross_scores),
        (1 - _FOREIGN_SHARE) * self_scores,
    ).clip(0)
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(
        compute_log_ratios(counts)
    )
    return TextModel(tuple(languages), broadcast_log_ratios, tuple(thresholds.tolist()))


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    host: str | None = None,
    declared: str | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return ``language``, ``confidence``, ``kept`` and the text-only prediction ``text_language`` for every row.

    ``host`` and ``declared`` name optional metadata columns. Null hosts are grouped as one host, and null declarations
    are ignored. ``smoothing`` is the weight of the parent level's prior, in documents. A text is ``und`` if it is null,
    has no letters, or fits none of the model's languages; ties are broken alphabetically. ``kept`` is true when the
    language is determined with at least ``min_confidence``. Texts are not truncated, so a task needs memory of about
    30x its longest text. Duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    class_names = _string_array([*model.languages, UNDETERMINED])
    host_name, declared_lang = (
        F.lower(F.col(name) if name else F.lit(None).cast("string"))
        for name in (host, declared)
    )
    declared_pos = F.coalesce(
        F.nullif(F.array_position(class_names, declared_lang), F.lit(0)),
        F.when(declared_lang != "", F.size(class_names)),
    )
    features_df = select_texts(
        docs,
        F.coalesce(host_name, F.lit("")).alias("host"),
        (declared_pos - 1).cast("int").alias("declared"),
    )
    evidence_df = materialize(
        _with_text_likelihoods(features_df, model), "language-evidence"
    )

    num_classes = len(model.languages) + 1
    smoothed_agreement = (
        F.coalesce(F.sum(F.get("likelihood", "declared")), F.lit(0.0))
        + _DECLARED_PRIOR * _DECLARED_VOTES
    )
    valid_df = evidence_df.filter("has_letters")
    reliability = valid_df.select(
        smoothed_agreement / (F.count("declared") + _DECLARED_VOTES)
    ).first()[0]
    host_priors = materialize_for_join(
        _host_priors(valid_df, class_names, num_classes, smoothing), "host-priors"
    )

    leave_one_out_votes = F.zip_with(
        "votes", "likelihood", lambda votes, likelihood: votes - likelihood
    )
    prior_df = evidence_df.join(host_priors, "host", "left").withColumn(
        "prior",
        _dirichlet_posterior_mean(leave_one_out_votes, F.col("prior"), smoothing),
    )

    def weight_by_declaration(likelihood: Column, class_index: Column) -> Column:
        weight = F.when(F.col("declared") == class_index, reliability).otherwise(
            (1 - reliability) / max(num_classes - 1, 1)
        )
        return likelihood * weight

    joint = F.zip_with(
        F.transform("likelihood", weight_by_declaration),
        "prior",
        lambda likelihood, prior: likelihood * (prior + _MIN_PRIOR),
    )
    posterior_df = prior_df.select(
        "doc_id", "likelihood", "has_letters", F.explode(F.array(_normalise(joint)))
    )

    def predict_language(probs_col: str) -> Column:
        prediction = F.element_at(
            class_names, F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        )
        return F.when(F.col("has_letters"), prediction).otherwise(UNDETERMINED)

    return posterior_df.select(
        "doc_id",
        predict_language("col").alias("language"),
        F.when(F.col("has_letters"), F.array_max("col"))
        .otherwise(0.0)
        .alias("confidence"),
        (
            (F.col("language") != UNDETERMINED)
            & (F.col("confidence") >= min_confidence)
        ).alias("kept"),
        predict_language("likelihood").alias("text_language"),
    )


def filter_identified(
    docs: DataFrame, model: TextModel, label_col: str = "lang", **kwargs
) -> DataFrame:
    """Return the rows that ``identify_languages`` marks as ``kept``, with the predicted language in ``label_col``.

    Rows with the same id, including null, are all kept if any one is, and get the most confident prediction.
    """
    predictions = identify_languages(docs, model, **kwargs)
    languages = aggregate(
        predictions,
        ["doc_id"],
        language="max(if(kept, struct(confidence, language), NULL)).language",
    )
    # Join only rejected or relabelled ids back to the documents; there are usually few enough to broadcast.
    labels = docs.select(F.col("doc_id").alias("id"), F.col(label_col).alias("label"))
    changes_df = languages.join(
        labels, F.expr("doc_id <=> id AND (language = label) IS NOT TRUE"), "left_semi"
    )
    changes_df = materialize_for_join(
        with_columns(changes_df, rejected="language IS NULL"), "languages"
    )
    accepted_df = join_to_documents(docs, changes_df, "doc_id").filter(
        "rejected IS NOT TRUE"
    )
    relabelled_doc = F.col("doc").withField(
        label_col, F.coalesce("language", F.col("doc")[label_col])
    )
    return accepted_df.select(relabelled_doc.alias("doc")).select("doc.*")


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Map ``page_id``, ``url`` and ``html`` to ``doc_id``, visible ``text``, ``host`` and ``declared`` language."""
    return pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1).alias("host"),
        F.regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
    )


def _string_array(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _hash_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each byte trigram centred on a letter, and each text's offset into the buckets."""
    texts = TextBuffer.of(column, lower=True)
    is_letter = texts.between("a", "z") | texts.between("\x80", "\xff")
    normalised = np.pad(
        np.where(is_letter, texts.data, SPACE), 1, constant_values=SPACE
    ).astype(np.uint32)
    trigrams = normalised[:-2] << 16 | normalised[1:-1] << 8 | normalised[2:]
    buckets = trigrams[is_letter] * _BUCKET_MULTIPLIER >> 32 - _BUCKET_BITS
    return buckets.astype(np.intp), lengths_to_offsets(texts.count(is_letter))


def _with_text_likelihoods(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with a per-language ``likelihood`` array that sums to one, with the unknown class last."""
    log_ratios = model.log_ratios
    thresholds = np.array([*model.floors, 0])

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            # Each byte appears in three trigrams, so divide by 3 to count its evidence only once.
            log_scores = [
                segment_sums(ratios[buckets], offsets, float) / 3
                for ratios in log_ratios.value
            ]
            log_scores = np.column_stack([*log_scores, np.zeros(len(batch))])
            log_scores[:, -1] = (
                thresholds[log_scores.argmax(axis=1)] * np.diff(offsets) / 3
            )
            probs = np.exp(
                log_scores - np.logaddexp.reduce(log_scores, axis=1, keepdims=True)
            )
            likelihood = pa.ListArray.from_arrays(
                np.arange(0, probs.size + 1, probs.shape[1]), probs.ravel()
            )
            scored_batch = batch.drop_columns("text").append_column(
                "likelihood", likelihood
            )
            yield scored_batch.append_column(
                "has_letters", pa.array(np.diff(offsets) > 0)
            )

    schema = "doc_id long, host string, declared int, likelihood array<double>, has_letters boolean"
    return df.mapInArrow(score_batches, schema)


def _host_priors(
    evidence_df: DataFrame, class_names: Column, num_classes: int, smoothing: float
) -> DataFrame:
    """Return each ``host`` with its summed likelihoods as ``votes`` and a ``prior`` from its domain, TLD and corpus."""

    def sum_by_class(column: str) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0))
                for i in range(num_classes)
            )
        )

    def exclude_votes(child_col: str, parent_col: str) -> Column:
        return F.zip_with(parent_col, child_col, lambda parent, child: parent - child)

    hosts = evidence_df.groupBy("host").agg(sum_by_class("likelihood").alias("votes"))
    levels = {
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
        "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
    }
    hosts = joined_df = materialize(hosts.withColumns(levels), "host-votes")
    for level in levels:
        votes = hosts.groupBy(level).agg(sum_by_class("votes").alias(f"{level}_votes"))
        joined_df = joined_df.join(materialize_for_join(votes, f"{level}-votes"), level)

    corpus_prior = _normalise(
        F.lit([votes + 1 for votes in hosts.select(sum_by_class("votes")).first()[0]])
    )
    tld_languages = [
        F.when(F.col("suffix").isin(codes.split()), name)
        for name, codes in _COUNTRY_SUFFIXES.items()
    ]
    is_tld_language = F.transform(
        class_names,
        lambda name: name.eqNullSafe(F.coalesce(*tld_languages)).cast("int"),
    )
    prior = _normalise(
        F.zip_with(
            corpus_prior,
            is_tld_language,
            lambda prob, flag: prob + _COUNTRY_ODDS * flag,
        )
    )
    prior = _dirichlet_posterior_mean(
        exclude_votes("domain_votes", "suffix_votes"), prior, smoothing
    )
    return joined_df.select(
        "host",
        "votes",
        _dirichlet_posterior_mean(
            exclude_votes("votes", "domain_votes"), prior, smoothing
        ).alias("prior"),
    )


def _dirichlet_posterior_mean(
    counts: Column, prior: Column, smoothing: float
) -> Column:
    """Return the Dirichlet posterior mean for ``counts``, using ``smoothing * prior`` as pseudocounts."""
    return _normalise(
        F.zip_with(
            counts,
            prior,
            lambda count, prob: F.greatest(count, F.lit(0.0)) + smoothing * prob,
        )
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        weight_sum = F.aggregate(values, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            weight_sum, lambda total: F.transform(values, lambda weight: weight / total)
        )

    return let(weights, divide_by_sum)
