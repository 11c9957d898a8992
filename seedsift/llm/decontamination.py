"""Detect benchmark questions in documents, even if their numbers, names and units were changed.

Both sides are split into sliding windows (n-grams) of template symbols and joined on window hash.
Matches with the same relative offset form one occurrence of an item. An occurrence counts only if
its slots are consistent: the item's values must map one-to-one to their replacements.

A size-bounded Bloom filter of the benchmark windows lets tasks prune nearly all document windows
before the join. It has no false negatives, so it does not affect the results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.llm import templates, tokens
from seedsift.llm.corpus import KEY_BYTES, to_keyed_rows, row_key
from seedsift.runtime import broadcast_if_small, materialize, materialize_as_parquet

_WINDOWS_SCHEMA = """array<struct<
    hash: bigint, width: int, at: int, first: int, last: int, slots: array<bigint>>>"""
# The Bloom filter uses one 64-bit word per benchmark window, clamped to between 1 and 32 MiB.
_FILTER_WORDS = range(2**17, 2**22)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for flagging a document as contaminated by a benchmark item.

    Matching windows of ``window`` symbols must cover at least ``words`` of the item's words, or a
    fraction ``share`` of them. Items shorter than a window must match in full; those shorter than
    ``min_item_words`` are ignored as common phrases. ``consistency`` is the minimum ratio of
    distinct values to distinct substitutions; below 1, it tolerates coincidentally equal values.
    """

    window: int = 8
    words: int = 13
    share: float = 0.6
    min_item_words: int = 5
    consistency: float = 0.75


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matched item count ``n_items`` per row.

    ``item_id``, ``coverage`` and ``reparameterised`` describe the item with the highest coverage,
    with ties broken by smallest id. They are null for clean rows. Each row is checked on its full
    text regardless of id; null and empty texts are clean. Items are deduplicated by text, keeping
    the smallest id, and null or empty items never match.
    """
    keys = documents.select(row_key(documents).alias("row_key"))
    joined = keys.join(
        _find_contaminated_rows(documents, benchmark, config), "row_key", "left"
    )
    return joined.selectExpr(
        *(
            "row_key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
        ),
        *("best.item_id", "best.coverage", "best.reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    contaminated = _find_contaminated_rows(documents, benchmark, config)
    return (
        to_keyed_rows(documents)
        .join(contaminated, "row_key", "left_anti")
        .select("row.*")
    )


def _find_contaminated_rows(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return ``row_key``, ``n_items`` and ``best`` for contaminated rows, broadcast if small."""
    item_windows = _build_item_windows(benchmark, config)
    window_count, widths = item_windows.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    extract = partial(
        _extract_windows,
        widths=widths,
        keep=partial(
            _probe_bloom_filter, _build_bloom_filter(item_windows, window_count)
        ),
    )
    doc_windows = documents.select(
        row_key(documents).alias("row_key"),
        tokens.map_texts(documents, extract, _WINDOWS_SCHEMA).alias("windows"),
    )
    doc_windows = doc_windows.select("row_key", F.explode("windows").alias("seen"))
    # Each template window takes about 200 bytes in a hash table.
    matches = doc_windows.join(
        broadcast_if_small(item_windows, 200 * window_count), F.expr("seen.hash = hash")
    )

    word_count = F.size(F.collect_set("word"))
    verbatim_count = F.size(
        F.collect_set(F.when(~F.col("reparameterised"), F.col("word")))
    )
    coverage_df = (
        _find_consistent_matches(matches, config.consistency)
        .groupBy("row_key", "item")
        .agg(
            word_count.alias("words"),
            (word_count > verbatim_count).alias("reparameterised"),
        )
    )
    coverage_df = coverage_df.withColumn(
        "coverage", F.col("words") / F.col("item.n_words")
    )
    leaks = coverage_df.filter(
        (F.col("words") >= config.words) | (F.col("coverage") >= config.share)
    )
    sort_key = F.struct(
        -F.col("coverage"), "item.item_id", "coverage", "reparameterised"
    )
    contaminated = leaks.groupBy("row_key").agg(
        F.count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    contaminated = materialize(contaminated)
    return broadcast_if_small(contaminated, 2 * KEY_BYTES * contaminated.count())


def _find_consistent_matches(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Return one row per ``word`` of an ``item`` covered by a consistent occurrence in a document.

    Placeholders alone match any list of values, so an occurrence must either contain a literal word
    or span the whole item with at least one value unchanged. Each occurrence has at most one match
    per item window, which bounds the size of the collected sets.
    """
    offset = F.struct(F.size("slots") > 0, F.col("seen.at") - F.col("at")).alias(
        "offset"
    )
    occurrences = matches.groupBy("row_key", "item", offset).agg(
        F.expr("array_distinct(flatten(collect_set(sequence(first, last)))) AS words"),
        F.expr(
            """array_distinct(flatten(collect_set(
                zip_with(slots, seen.slots, (old, new) -> struct(old, new))))) AS swaps"""
        ),
        F.expr("bool_or(size(slots) < width) AS has_word"),
    )
    occurrences = occurrences.filter(
        "has_word OR (size(words) = item.n_words AND exists(swaps, swap -> swap.old = swap.new))"
    )
    distinct_count = (
        "least(size(array_distinct(swaps.old)), size(array_distinct(swaps.new)))"
    )
    return occurrences.filter(
        F.expr(distinct_count) >= min_consistency * F.size("swaps")
    ).selectExpr(
        *("row_key", "item", "explode(words) AS word"),
        "exists(swaps, swap -> swap.old != swap.new) AS reparameterised",
    )


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build full-width windows for each tokenization of each item; short items form one window."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    widths = list(range(min(config.min_item_words, config.window), config.window + 1))
    windows = tokens.map_texts(
        items, partial(_extract_windows, widths=widths), _WINDOWS_SCHEMA
    )
    n_words = tokens.map_texts(items, _count_words, "bigint").alias("n_words")
    item = F.struct("item_id", F.xxhash64("text").alias("text_hash"), n_words).alias(
        "item"
    )
    item_windows = items.select(item, windows.alias("windows")).selectExpr(
        "item", "inline(windows)"
    )
    spans_item = F.expr("last - first + 1 = item.n_words")
    return materialize_as_parquet(
        item_windows.filter((F.col("width") == config.window) | spans_item),
        "benchmark-windows",
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(tokens.split_words(texts).counts)


def _build_bloom_filter(windows: DataFrame, window_count: int) -> np.ndarray:
    """Build a blocked Bloom filter: low hash bits select a word, high bits set three bits in it."""
    size = (
        1
        << (
            min(max(window_count, _FILTER_WORDS.start), _FILTER_WORDS.stop) - 1
        ).bit_length()
    )
    mask = " | ".join(
        f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (40, 46, 52)
    )
    masks_df = windows.selectExpr(f"hash & {size - 1} AS word", f"{mask} AS bits")
    merged_masks = (
        masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(size, np.int64)
    words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    return words


def _probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    blocks = words.take(hashes & (len(words) - 1))
    indices = np.flatnonzero(blocks)
    masks = np.bitwise_or.reduce(
        [1 << (hashes[indices] >> shift & 63) for shift in (40, 46, 52)]
    )
    return indices[blocks[indices] & masks == masks]


def _extract_windows(
    texts: pa.Array,
    widths: list[int],
    keep: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.Array:
    """Extract each text's windows, optionally filtering them by hash with ``keep``."""
    row_indices, chunks = [], []
    for symbols, width, starts, hashes in templates.iter_window_hashes(
        texts, widths or [1]
    ):
        hashes = hashes.view(np.int64)
        if keep:
            selected = keep(hashes)
            starts = starts[selected]
            hashes = hashes[selected]
        slots = symbols.slots[starts[:, None] + np.arange(width)].view(np.int64)
        row_indices.append(symbols.rows[starts])
        chunks.append(
            tokens.to_struct_array(
                hash=hashes,
                width=np.full(len(starts), width, np.int32),
                at=(starts - np.searchsorted(symbols.rows, row_indices[-1])).astype(
                    np.int32
                ),
                first=symbols.first[starts].astype(np.int32),
                last=symbols.last[starts + width - 1].astype(np.int32),
                slots=tokens.to_list_array(
                    slots[slots != 0], np.count_nonzero(slots, axis=1)
                ),
            )
        )
    row_indices = np.concatenate(row_indices)
    sorted_windows = pa.concat_arrays(chunks).take(
        np.argsort(row_indices, kind="stable")
    )
    return tokens.to_list_array(
        sorted_windows, np.bincount(row_indices, minlength=len(texts))
    )
