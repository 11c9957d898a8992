"""Executor-side word shingling, MinHash half keys and exact Jaccard comparisons."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from seedsift.llm import tokens

SIGNATURE_SCHEMA = "struct<n_shingles: bigint, digest: binary, halves: array<bigint>>"


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text without words yields none.
    """
    words = tokens.split_on_whitespace(pc.ascii_lower(texts))
    hashes = tokens.hash_strings(words.vocabulary)[words.ids]
    shingle_hashes = tokens.window_hashes(hashes, width)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return tokens.sorted_distinct(shingle_hashes[start : end - width + 1])
        return tokens.window_hashes(hashes[start:end], max(end - start, 1))

    sets = [
        build_shingle_set(start, end) for start, end in pairwise(words.offsets.tolist())
    ]
    return tokens.to_list_array(
        np.concatenate([hashes[:0], *sets]).view(np.int64), list(map(len, sets))
    )


def signatures(
    texts: pa.Array, width: int, half_keys: int, hashes_per_half: int
) -> pa.Array:
    """Return the size, 128-bit digest and MinHash half keys of each text's shingle set."""
    sets = shingle_sets(texts, width)
    shingles = sets.values.to_numpy().view(np.uint64)
    offsets = sets.offsets.to_numpy()
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    sizes = np.diff(offsets).astype(np.int64)
    starts = offsets[:-1][sizes > 0]

    # Shingle hashes are already uniform, so multiplying by an odd number permutes them well.
    high_bits = (shingles >> 32).astype(np.uint32)
    seeds = tokens.mix_hashes(
        np.arange(1, half_keys * hashes_per_half + 1, dtype=np.uint64)
    )
    keys = np.empty((len(starts), half_keys), np.uint64)
    for key_index, key_seeds in enumerate(seeds.reshape(half_keys, hashes_per_half)):
        key = np.full(len(starts), key_seeds[0])
        for multiplier in key_seeds.astype(np.uint32) | 1:
            key = tokens.mix_hashes(
                key + np.minimum.reduceat(high_bits * multiplier, starts)
            )
        keys[:, key_index] = key
    return tokens.to_struct_array(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        halves=tokens.to_list_array(
            keys.ravel().view(np.int64), half_keys * (sizes > 0)
        ),
    )


def is_similar(intersection_size, size, other_size, percent: int):
    """Return whether two sets have a Jaccard similarity of at least ``percent``."""
    return 100 * intersection_size >= percent * (size + other_size - intersection_size)


def find_spanning_edges(
    sets: pa.ListArray,
    probes: np.ndarray,
    partners: np.ndarray,
    groups: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Compare the sets at ``probes`` with those at ``partners`` and yield spanning forest edges.

    Rows with equal ``groups`` are already connected. Only edges that merge two groups are yielded,
    so there are fewer edges than rows, and they form the same components as all similar pairs would.
    """
    encoded = sets.flatten().dictionary_encode()
    offsets = sets.offsets.to_numpy()
    ids = encoded.indices.to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    groups = groups.copy()
    partner_ids = (
        tokens.to_list_array(ids, sizes)
        .take(partners)
        .flatten()
        .to_numpy()
        .astype(np.intp)
    )
    partner_starts = tokens.counts_to_offsets(sizes[partners])[:-1]
    probe_mask = np.zeros(len(encoded.dictionary), np.int32)
    for probe in probes:
        probe_ids = ids[offsets[probe] - offsets[0] : offsets[probe + 1] - offsets[0]]
        probe_mask[probe_ids] = 1
        intersection_sizes = np.add.reduceat(
            probe_mask.take(partner_ids), partner_starts, dtype=np.int32
        )
        probe_mask[probe_ids] = 0
        matches = partners[
            is_similar(
                intersection_sizes.astype(np.int64),
                sizes[probe],
                sizes[partners],
                percent,
            )
        ]
        matches = matches[groups[matches] != groups[probe]]
        if len(matches):
            merged_groups, first_indices = np.unique(groups[matches], return_index=True)
            groups[np.isin(groups, merged_groups)] = groups[probe]
            yield from ((probe, partner) for partner in matches[first_indices])
