import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from seedsift.llm import jobs, shingles
from seedsift.llm.components import connected_components
from seedsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from seedsift.runtime import local_frame
from tests.llm.support import (
    document,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicates(rows: list[tuple]) -> Counter:
    shingle_sets = [shingle_set(row[1]) for row in rows]
    groups = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups[groups == groups[a]] = groups[b]
    expected = Counter()
    for row, doc_shingles, group in zip(rows, shingle_sets, groups):
        member_ids = (rows[i][0] for i in np.flatnonzero(groups == group))
        canonical_id = min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )
        expected[row[0], len(doc_shingles), canonical_id, row[0] == canonical_id] += 1
    return expected


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], ["the"], [random_text(rng.getrandbits(32), 1)]]
        )
    return " ".join(words)


def make_overlapping_texts() -> list[str]:
    """Build large groups with outliers, a long edit chain, a shared passage, and pairs at the threshold."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(random_text(1, 120), rng.randint(0, 9), rng)
        for _ in range(300)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:40]]
    chain_text = random_text(2, 100)
    texts += [chain_text := apply_random_edits(chain_text, 2, rng) for _ in range(40)]
    texts += [
        f"{random_text(3, 100)} {random_text(100 + n, rng.randint(5, 60))}"
        for n in range(60)
    ]
    texts += [random_text(4, 50)] * 200 + [
        random_text(4, 50).upper().replace(" ", "\t\n")
    ]
    texts += [
        random_text(5, 104),
        random_text(5, 79),
        random_text(6, 104),
        random_text(6, 78),
    ]
    texts += ["a b c", "A  B C", "a b", "c b a", "É", "é"]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_comparison(spark):
    rows = [
        document(*pair) for pair in enumerate(make_overlapping_texts())
    ] + make_edge_case_documents()
    rows += [document(None, random_text(4, 50))]
    corpus = with_conflicting_columns(table(spark, "documents", rows))
    actual = group_near_duplicates(
        corpus, SimilarityConfig(block_shingles=4_000)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_duplicates(rows)


def test_keeps_exactly_one_row_per_group(spark):
    near_duplicates = [
        document(doc_id, f"{random_text(1, 80)} {suffix}")
        for doc_id, suffix in zip((7, 3, 3, None), "abcd")
    ]
    corpus = with_conflicting_columns(
        table(spark, "documents", near_duplicates + make_edge_case_documents())
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    expected = [3, *(row[0] for row in set(make_edge_case_documents()))]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_half_key_collision_rate_matches_recall_bound_assumption():
    config = SimilarityConfig()
    texts = pa.array(
        [
            random_text(seed, num_words)
            for seed in range(1500)
            for num_words in (104, 79)
        ]
    )
    signatures = shingles.signatures(texts, 5, config.half_keys, config.hashes_per_half)
    half_keys = (
        signatures.field("halves").flatten().to_numpy().reshape(-1, 2, config.half_keys)
    )
    collisions = (half_keys[:, 0] == half_keys[:, 1]).sum(axis=1)
    collision_prob = 0.75**config.hashes_per_half
    assert collisions.mean() == pytest.approx(
        config.half_keys * collision_prob, rel=0.03
    )
    assert collisions.var() == pytest.approx(
        config.half_keys * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert config.miss_chance(0.75) < 1e-4


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(100, 500)),
        (900, 100),
        (77, 77),
    ]
    roots = dict(
        connected_components(local_frame(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 500), 900], 100
    )


def test_empty_table_returns_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force_comparison(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir, "documents")]
    actual = jobs.find_near_duplicates(spark, tiny_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_duplicates(rows)
