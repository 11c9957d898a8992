import re
import unicodedata
from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seedsift.llm import tokens
from seedsift.llm.corpus import sample_labels, join_rows_by_key, row_key
from tests.llm.support import make_edge_case_documents, table, with_conflicting_columns

TEXTS = st.lists(
    st.text(st.characters(codec="utf-8") | st.sampled_from("ab1 \n\t.é")), max_size=6
)


def to_word_lists(tokenized: tokens.Tokens) -> list[list[str]]:
    words = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    return [words[start:end] for start, end in pairwise(tokenized.offsets)]


@settings(deadline=None)
@given(TEXTS)
def test_split_on_whitespace_matches_regex(texts):
    sliced = pa.array(["left out", *texts])[1:]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert to_word_lists(tokens.split_on_whitespace(sliced)) == expected


@settings(deadline=None)
@given(TEXTS)
def test_split_words_follows_unicode_categories(texts):
    def get_category(character):
        return (
            "P"
            if character == "\n"
            else unicodedata.category(character)[0].replace("M", "L")
        )

    def tokenize(text):
        for category, run in groupby(text, get_category):
            yield from (
                ["".join(run)] if category in "LN" else run if category in "PS" else []
            )

    actual = tokens.split_words(pa.array(texts, pa.string()), with_signs=True)
    assert to_word_lists(actual) == [list(tokenize(text)) for text in texts]


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * size for size in (10, 5000, 0, 300, 300, 300, 300)])
    batches = [texts[row_slice] for row_slice in tokens.iter_slices(texts, 1000)]
    assert len(batches) > 1 and pa.concat_arrays(batches) == texts


def test_map_texts_repairs_invalid_utf8(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'6120FF2062' AS string) AS text")
    word_count_col = tokens.map_texts(
        invalid_df, lambda texts: pa.array(tokens.split_words(texts).counts), "long"
    )
    assert invalid_df.select(word_count_col).first()[0] == 2


def test_sample_labels_respects_limit_and_drops_ambiguous_labels(spark):
    rows = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 0, 0),
        (2, 0, 1),
        (3, 1, None),
        (None, 1, 1),
        (4, 1, 7),
        (5, 1, 0),
    ]
    labels_df = table(spark, "labels", rows)
    assert sorted(sample_labels(labels_df, "toxic", 10).collect()) == [(1, 1), (5, 0)]
    assert sample_labels(labels_df, "quality", 3).count() == 3


def test_join_rows_by_key_matches_all_rows_without_broadcast(spark, no_broadcasts):
    documents_df = with_conflicting_columns(
        table(spark, "documents", make_edge_case_documents())
    )
    joined_df = join_rows_by_key(
        documents_df,
        documents_df.select(row_key(documents_df).alias("row_key")),
        few=True,
    ).select("row.*")
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, documents_df.collect())
    )
