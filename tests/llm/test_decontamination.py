"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import pytest

from seedsift.llm import jobs
from seedsift.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    document,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows

QUESTION_TEMPLATE = (
    "{0} walks {3} every morning and {1} walks {4} in the evening. After the weekend {2} asks "
    "how much farther {5} has walked than {6} did, and whether {7} is tired."
)
ITEM = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", "3 km", "5 km", "Bob", "Alice", "Bob"
)
SHORT_ITEM = "which planet lies closest to us"
BENCHMARK = [
    (1, ITEM),
    (7, ITEM),
    (2, SHORT_ITEM),
    (3, "of the"),
    (4, None),
    (5, ""),
    (None, random_text(5, 20)),
]
REPARAMETERISED_ITEM = QUESTION_TEMPLATE.format(
    "Mary Ann",
    "Tom",
    "Mary Ann",
    "1,250.5 miles",
    "twenty five miles",
    "Tom",
    "Mary Ann",
    "Tom",
)
OTHER_REPARAMETERISED_ITEM = QUESTION_TEMPLATE.format(
    "Kim", "Lee", "Kim", "7m", "9m", "Lee", "Kim", "Lee"
)
INCONSISTENT_ITEM = QUESTION_TEMPLATE.format(
    "Ann", "Ben", "Cem", "3 km", "5 hours", "Dan", "Eve", "Fay"
)

# Expected match for each passage: (item_id, reparameterised), or None if it is not contaminated.
PASSAGES = {
    ITEM: (1, False),
    ITEM.upper().replace(" ", " \n "): (1, False),
    ITEM.title(): (1, False),
    " ".join(ITEM.split()[4:20]): (1, False),
    REPARAMETERISED_ITEM: (1, True),
    f"{REPARAMETERISED_ITEM} {OTHER_REPARAMETERISED_ITEM}": (1, True),
    SHORT_ITEM: (2, False),
    INCONSISTENT_ITEM: None,
    " ".join(ITEM.split()[4:13]): None,
    "which planet lies closest to the sun": None,
    "Carl buys 3 kg of the rice and Dora buys 5 kg in the evening.": None,
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15": None,
}


def findings(spark):
    corpus = make_documents(
        spark,
        (
            f"{random_text(1, 40)} {passage} {random_text(2, 40)}"
            for passage in PASSAGES
        ),
    )
    rows = sorted(
        find_contamination(corpus, table(spark, "benchmark", BENCHMARK)).collect()
    )
    assert all(row.n_items == row.contaminated for row in rows)
    return [
        (row.item_id, row.reparameterised) if row.contaminated else None for row in rows
    ]


def test_templates_match_only_with_consistent_slots(spark):
    assert dict(zip(PASSAGES, findings(spark), strict=True)) == PASSAGES


def test_results_are_unchanged_without_broadcast(spark, no_broadcasts):
    assert findings(spark) == list(PASSAGES.values())


def test_placeholder_heavy_questions_match_with_full_coverage(spark):
    lengths = ", ".join(f"{n} km" for n in range(1, 13))
    weights = ", ".join(f"{n} kg" for n in range(21, 33))
    variants = {
        "Tom drives 60 km in 2 hours and Ann drives 90 km in 3 hours. Who is faster?": (
            "Bob drives 40 miles in 5 hours and Eve drives 70 miles in 6 hours. Who is faster?"
        ),
        "Convert 3 hours 20 minutes and 15 seconds to seconds.": (
            "Convert 7 hours 45 minutes and 30 seconds to seconds."
        ),
        "What is 15 percent of 240 dollars?": "What is 35 percent of 80 euros?",
        f"Find the sum: {lengths}": f"Find the sum: {weights}",
        "Add 4 feet 9 inches, Subtract 2 yards": "Add 6 feet 1 inches, Subtract 3 yards",
        "Tom says that he lost his key, so he asks his aunt to let him in. Where is his key?": (
            "Ann says that she lost her key, so she asks her aunt to let her in. Where is her key?"
        ),
    }
    clean_texts = [
        weights,
        "Kim 5 kg 7 g, Lee 8 oz",
        "Bob drives 5 miles in 5 hours and Bob drives 5 feet in 5 days. Who is faster?",
        "Bob saves 40 euros in 5 days and Eve spends 70 euros in 6 days. Who is richer?",
    ]
    texts = (
        f"{random_text(1, 40)} {text} {random_text(2, 40)}"
        for text in [*variants.values(), *clean_texts]
    )
    corpus = make_documents(spark, texts)
    benchmark = table(spark, "benchmark", enumerate(variants))
    actual = [
        row[3:] for row in sorted(find_contamination(corpus, benchmark).collect())
    ]
    assert actual[: len(variants)] == [
        (item_id, 1.0, True) for item_id in range(len(variants))
    ]
    assert actual[len(variants) :] == [(None, None, None)] * len(clean_texts)
    assert drop_contaminated(corpus, benchmark).count() == len(clean_texts)


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    contaminated_docs = [
        document(9007, ITEM),
        document(None, REPARAMETERISED_ITEM),
        document(None, REPARAMETERISED_ITEM),
        document(1, f"{random_text(1, 100_000)} {random_text(5, 20)}"),
    ]
    corpus = with_conflicting_columns(
        table(spark, "documents", make_edge_case_documents() + contaminated_docs)
    )
    clean_df = drop_contaminated(corpus, table(spark, "benchmark", BENCHMARK))
    assert clean_df.columns == corpus.columns
    assert sorted(repr(row[:5]) for row in clean_df.collect()) == sorted(
        map(repr, make_edge_case_documents())
    )


@pytest.mark.parametrize(("texts", "items"), [([], BENCHMARK), ([ITEM, None], [])])
def test_empty_tables(spark, texts, items):
    result_df = find_contamination(
        make_documents(spark, texts), table(spark, "benchmark", items)
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(texts)


def test_job_matches_brute_force_substring_search(spark, small_dir):
    items = [row["text"] for row in read_rows(small_dir, "benchmark")]
    rows = read_rows(small_dir, "documents")
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items) for row in rows
    }
    result_df = jobs.find_benchmark_leaks(spark, small_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result_df.collect()) == expected
