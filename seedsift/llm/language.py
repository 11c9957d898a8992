"""Identify the languages of documents, and their proportions, with a mixture of n-gram models.

A text is modelled as a bag of short monolingual spans. Character n-gram models give the likelihood
of every span in every language, and expectation-maximisation estimates the proportions. Another
language is added to a document's mixture only if the gain in likelihood exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.llm import tokens
from seedsift.runtime import collect_at_most, ship_package

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 16
# At this many languages, the model shipped to every task is 64 MiB.
MAX_LANGUAGES = 256
SPAN_WORDS = 4
SMOOTHING = 0.01
_EM_STEPS = 8
_NUM_BUCKETS = 2**BUCKET_BITS
_RESULT_SCHEMA = "struct<lang: string, score: double, languages: map<string, double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, from document counts, and log-likelihoods of hashed n-grams."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, documents_df: DataFrame) -> Self:
        """Fit the model by counting n-grams in the full text of rows with a non-null ``lang``.

        Each task builds fixed-size count tables, which Spark sums. Duplicate rows are counted
        each time. Raises ``DataError`` if there are more than ``MAX_LANGUAGES`` languages.
        """
        labelled_df = documents_df.select(
            "lang", tokens.sanitize_text().alias("text")
        ).dropna()
        doc_counts = dict(
            collect_at_most(
                labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
        languages = tuple(sorted(doc_counts))
        ship_package(documents_df.sparkSession)
        cells_df = labelled_df.mapInArrow(
            partial(_count_ngrams, languages), "cell bigint, count bigint"
        )
        totals = cells_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        counts = np.zeros((len(languages), _NUM_BUCKETS))
        counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()

        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        # The extra bucket holds windows that are not valid n-grams, and favours no language.
        log_likelihoods = np.zeros((_NUM_BUCKETS + 1, len(languages)), np.float32)
        log_likelihoods[:_NUM_BUCKETS] = np.log(
            (1 - SMOOTHING) * frequencies + SMOOTHING / _NUM_BUCKETS
        ).T
        priors = np.array([doc_counts[lang] for lang in languages]) / max(
            sum(doc_counts.values()), 1
        )
        return cls(languages, np.log(priors), log_likelihoods)

    def identify(self, documents_df: DataFrame, penalty: float = 12.0) -> DataFrame:
        """Add ``languages`` (proportions), ``lang_pred`` (the primary language) and its ``score``.

        A mixture of k languages is penalised by ``penalty * (k - 1) * ln(1 + spans)``. The score is
        the primary language's proportion times its posterior probability against the languages
        outside the mixture. Ties are broken by language name. Null text, text without letters, and
        any text under a model with no languages give 'und', 0 and an empty map.

        Each row is classified independently on its full text, and may contain all of the model's
        languages. Existing columns with the three output names are replaced; others are preserved.
        """
        infer = partial(self._infer, penalty=penalty)
        slice_bytes = 4 * tokens.SLICE_BYTES // max(len(self.languages), 2)
        result = tokens.map_texts(
            documents_df, infer, _RESULT_SCHEMA, slice_bytes=slice_bytes
        )
        fields = {"lang_pred": "lang", "score": "score", "languages": "languages"}
        return documents_df.withColumn("lang_pred", result).withColumns(
            {name: F.col("lang_pred")[field] for name, field in fields.items()}
        )

    def _infer(self, texts: pa.Array, penalty: float) -> pa.Array:
        words = _words(texts)
        valid_rows = np.flatnonzero(words.counts) if self.languages else []
        proportions = np.zeros((len(texts), len(self.languages)))
        primary_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if len(valid_rows):
            spans = self._spans(words)
            estimates, scores[valid_rows] = spans.select(self.log_priors, penalty)
            proportions[valid_rows], primary_ids[valid_rows] = (
                estimates.T,
                estimates.argmax(axis=0),
            )
        names = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        rows, lang_ids = np.nonzero(proportions)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        mixtures = pa.MapArray.from_arrays(
            offsets, names.take(lang_ids), proportions[rows, lang_ids]
        )
        return tokens.to_struct_array(
            lang=names.take(primary_ids), score=scores, languages=mixtures
        )

    def _spans(self, words: tokens.Tokens) -> "_Spans":
        buckets, lengths = _ngram_buckets(words.vocabulary)
        # The n-grams of each order cover the whole text, so average the log-likelihoods over orders.
        char_scores = sum(
            self.log_likelihoods.take(row, axis=0) for row in buckets
        ) / len(NGRAM_ORDERS)
        word_scores = np.add.reduceat(
            char_scores, tokens.counts_to_offsets(lengths)[:-1]
        )
        position = np.arange(len(words.ids)) - words.offsets[words.rows]
        starts = np.flatnonzero(position % SPAN_WORDS == 0)
        span_scores = np.add.reduceat(
            word_scores.T.take(words.ids, axis=1), starts, axis=1
        )
        return _Spans(span_scores, -(-words.counts[words.counts > 0] // SPAN_WORDS))


class _Spans:
    """Span likelihoods for a batch of texts. All matrices have one row per language."""

    def __init__(self, log_likelihoods: np.ndarray, counts: np.ndarray):
        self.counts = counts
        self.starts = tokens.counts_to_offsets(counts)[:-1]
        # Clip so that one outlier span cannot dominate and every likelihood stays above zero.
        self.relative = np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -30)
        self.likelihoods = np.exp(self.relative)

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, axis=-1)

    def estimate(self, allowed_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages; return the proportions and log-likelihood."""
        proportions = allowed_mask / allowed_mask.sum(axis=0)
        for _ in range(_EM_STEPS):
            joint = self.likelihoods * np.repeat(
                proportions.astype(np.float32), self.counts, axis=1
            )
            marginal = joint.sum(axis=0)
            # Round tiny proportions to zero to avoid slow denormal arithmetic.
            proportions = (self._per_text(joint / marginal) / self.counts).round(9)
        return proportions, self._per_text(np.log(marginal))

    def select(
        self, log_priors: np.ndarray, penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select each text's languages by penalised likelihood; return proportions and scores."""
        monolingual_scores = self._per_text(self.relative)
        log_posterior = monolingual_scores + log_priors[:, None]
        lang_ids = np.arange(len(monolingual_scores))[:, None]
        best_proportions = (lang_ids == log_posterior.argmax(axis=0)).astype(float)
        best_score = (monolingual_scores * best_proportions).sum(axis=0)

        unconstrained_proportions, _ = self.estimate(np.ones(monolingual_scores.shape))
        ranks = np.argsort(-unconstrained_proportions, axis=0, kind="stable").argsort(
            axis=0
        )
        for mixture_size in range(2, len(monolingual_scores) + 1):
            size_penalty = penalty * (mixture_size - 1) * np.log1p(self.counts)
            # Relative log-likelihoods are at most zero, so no remaining mixture can score higher.
            if (best_score >= -size_penalty).all():
                break
            proportions, log_likelihood = self.estimate(ranks < mixture_size)
            penalised_score = log_likelihood - size_penalty
            best_proportions = np.where(
                penalised_score > best_score, proportions, best_proportions
            )
            best_score = np.maximum(best_score, penalised_score)

        best_proportions /= best_proportions.sum(axis=0)
        is_primary = lang_ids == best_proportions.argmax(axis=0)
        log_norm = np.logaddexp.reduce(
            np.where(is_primary | (best_proportions == 0), log_posterior, -np.inf)
        )
        confidence = np.exp((log_posterior * is_primary).sum(axis=0) - log_norm)
        return best_proportions, best_proportions.max(axis=0) * confidence


def _words(texts: pa.Array) -> tokens.Tokens:
    """Split texts into lowercased words, keeping those that contain a letter."""
    words = tokens.split_words(texts)
    has_letter = tokens.kind_counts(words.vocabulary)[
        :, [tokens.LETTER, tokens.CAPITAL]
    ].any(axis=1)
    valid_indices = np.flatnonzero(has_letter[words.ids])
    offsets = np.searchsorted(valid_indices, words.offsets)
    return tokens.Tokens(
        pc.utf8_lower(words.vocabulary), words.ids[valid_indices], offsets
    )


def _ngram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad the words and return the hash bucket per n-gram order and position, and padded lengths."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    lengths = pc.utf8_length(padded).to_numpy()
    characters = tokens.code_points(tokens.utf8_bytes(padded)[0]).astype(np.uint64)
    word_indices = np.repeat(np.arange(len(words)), lengths)
    buckets = np.full((len(NGRAM_ORDERS), len(characters)), _NUM_BUCKETS)
    for row, order in zip(buckets, NGRAM_ORDERS):
        hashes = (tokens.window_hashes(characters, order) >> (64 - BUCKET_BITS)).view(
            np.int64
        )
        np.copyto(
            row[: len(hashes)],
            hashes,
            where=tokens.valid_window_mask(word_indices, order),
        )
    return buckets, lengths


def _count_ngrams(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(partial(np.zeros, _NUM_BUCKETS + 1))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in tokens.iter_slices(texts, 2 * tokens.SLICE_BYTES):
                words = _words(texts[rows])
                buckets, lengths = _ngram_buckets(words.vocabulary)
                weights = np.repeat(
                    np.bincount(words.ids, minlength=len(lengths)), lengths
                )
                for row in buckets:
                    counts[lang.as_py()] += np.bincount(row, weights, _NUM_BUCKETS + 1)
    for lang, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts[:_NUM_BUCKETS])
        cells = languages.index(lang) * _NUM_BUCKETS + nonzero_buckets
        yield pa.record_batch(
            {"cell": cells, "count": bucket_counts[nonzero_buckets].astype(np.int64)}
        )
