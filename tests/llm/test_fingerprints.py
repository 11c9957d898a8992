import random

import pytest
import xxhash
from pyspark.sql import functions as F

from seedsift.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from seedsift.runtime import local_frame
from tests.llm.support import get_executed_plan, with_conflicting_columns


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def reference_diff(old: str | None, new: str | None) -> tuple:
    def hash_paragraphs(text):
        lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
        return {
            int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
            for line in lines
        }

    before = hash_paragraphs(old)
    after = hash_paragraphs(new)
    jaccard = len(before & after) / len(before | after) if before | after else 1.0
    return sorted(before - after), sorted(after - before), pytest.approx(jaccard)


def make_version_pairs(spark, pairs):
    df = local_frame(spark, pairs, "old_text string, new_text string")
    return df.withColumns(
        {
            version: paragraph_digests(F.col(f"{version}_text"))
            for version in ("old", "new")
        }
    )


def test_peeling_decoder_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    pairs = [
        (
            make_paragraphs(rng.sample(range(2 * size), size)),
            make_paragraphs(rng.sample(range(2 * size), size)),
        )
        for size in [*range(40), 300, 5000]
    ]
    pairs += [
        (None, None),
        (None, "a"),
        ("a", ""),
        ("a\n\na \r\nb", "b\na"),
        ("x", "y"),
        ("x", "y"),
    ]
    pairs_df = with_conflicting_columns(make_version_pairs(spark, pairs))
    diff_df = compare_versions(pairs_df, "old", {"changes": "new", "to_itself": "old"})
    assert diff_df.columns == [
        *pairs_df.columns,
        "to_itself",
    ] and "Python" not in get_executed_plan(diff_df)
    rows = diff_df.collect()
    assert len(rows) == len(pairs)
    for row in rows:
        assert tuple(row.changes) == reference_diff(row.old_text, row.new_text)
        assert tuple(row.to_itself) == ([], [], 1.0) and row.id == "theirs"


def test_stored_fingerprints_decode_small_diffs_and_return_null_on_failure(spark):
    long_text = make_paragraphs(range(2000))
    pairs = [
        (long_text, make_paragraphs(range(3, 2004))),
        (long_text, long_text),
        ("", None),
        (long_text, make_paragraphs(range(1000))),
    ]
    fingerprints_df = make_version_pairs(spark, pairs).select(
        *(fingerprint(F.col(x)).alias(x) for x in ("old", "new"))
    )
    rows = fingerprints_df.withColumn(
        "changes", compare_fingerprints(F.col("old"), F.col("new"))
    ).collect()
    assert [tuple(row.changes) for row in rows[:3]] == [
        reference_diff(*pair) for pair in pairs[:3]
    ]
    assert [row.old == row.new for row in rows] == [False, True, True, False]
    assert rows[3].changes is None and len(rows[0].old) < 2000


def test_empty_table_returns_no_diffs(spark):
    assert (
        compare_versions(
            make_version_pairs(spark, []), "old", {"changes": "new"}
        ).collect()
        == []
    )
