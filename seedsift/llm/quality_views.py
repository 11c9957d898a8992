"""The two feature views used for quality scoring: text content and page metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsift.functions.sql import array, double
from seedsift.llm import tokens

CONTENT, METADATA = VIEWS = ("content", "metadata")
WORD_BUCKETS = 64
METADATA_BUCKETS = 192
_NUM_STYLE_FEATURES = len(tokens.KINDS) - 1 + 6
VIEW_DIMENSIONS = {
    CONTENT: _NUM_STYLE_FEATURES + WORD_BUCKETS,
    METADATA: METADATA_BUCKETS,
}


def content_view(documents: DataFrame) -> Column:
    """Compute character class, repetition and word features over each full text."""
    return tokens.map_texts(documents, _content_features, "array<float>")


def metadata_view(columns: Sequence[str]) -> Column:
    """Feature-hash ``columns`` and the log-binned text length, line count and mean line length."""
    text = F.coalesce("text", F.lit(""))
    n_bytes = F.octet_length(text)
    n_lines = n_bytes - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    log_bins = [
        F.floor(F.log2(value + 1)) for value in (n_bytes, n_lines, n_bytes / n_lines)
    ]
    hashes = (
        F.hash(F.lit(i), value)
        for i, value in enumerate([*log_bins, *map(F.col, columns)])
    )
    return F.array(*(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes))


def to_feature_matrix(view: str, column: pa.ChunkedArray) -> np.ndarray:
    """Convert a collected view to a dense feature matrix with a trailing intercept column."""
    features = np.zeros((len(column), VIEW_DIMENSIONS[view] + 1))
    values = pc.list_flatten(column).to_numpy()
    if view == CONTENT:
        features[:, :-1] = values.reshape(len(column), VIEW_DIMENSIONS[view])
    else:
        np.add.at(features, (pc.list_parent_indices(column).to_numpy(), values), 1)
    features[:, -1] = 1
    return features


def linear_score(view: str, weights: np.ndarray) -> Column:
    """Build the Spark expression equivalent to ``to_feature_matrix(view, ...) @ weights``."""
    *coefficients, intercept = map(double, weights)
    terms = f"transform({view}, bucket -> {array(coefficients)}[bucket])"
    if view == CONTENT:
        terms = (
            f"zip_with({view}, {array(coefficients)}, (value, slope) -> value * slope)"
        )
    return F.expr(f"aggregate({terms}, {intercept}, (total, term) -> total + term)")


def _content_features(texts: pa.Array) -> pa.Array:
    """Compute content features as square roots of proportions, so they have a common scale."""
    char_counts = tokens.kind_counts(texts)[:, : tokens.NEWLINE]
    words = tokens.split_words(texts)
    lower_vocabulary = pc.utf8_lower(words.vocabulary)
    hashes = tokens.hash_strings(lower_vocabulary)[words.ids]
    lengths = pc.utf8_length(lower_vocabulary).to_numpy()[words.ids]

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return tokens.segment_sums(mask, words.offsets)

    def count_repeated_ngrams(width: int) -> np.ndarray:
        """Count the n-grams of ``width`` words that occurred earlier in the same text."""
        starts = np.flatnonzero(tokens.valid_window_mask(words.rows, width))
        keys = (
            words.rows[starts] << 40
            | (tokens.window_hashes(hashes, width) >> 24).view(int)[starts]
        )
        keys.sort()
        return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(texts))

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & tokens.valid_window_mask(
        words.rows, 2
    )
    style_counts = [
        count_per_text(lengths <= 3),
        count_per_text(lengths >= 15),
        count_per_text(repeats_previous),
        *map(count_repeated_ngrams, (1, 2, 5)),
    ]
    flat_indices = words.rows * WORD_BUCKETS + (hashes % WORD_BUCKETS).view(int)
    bag_of_words = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    proportions = np.hstack(
        [
            char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1),
            np.column_stack([*style_counts, bag_of_words])
            / np.maximum(words.counts, 1)[:, None],
        ]
    )
    return tokens.to_list_array(
        np.sqrt(proportions, dtype=np.float32).ravel(),
        [VIEW_DIMENSIONS[CONTENT]] * len(texts),
    )
