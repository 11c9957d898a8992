import pytest

from seedsift.errors import DataError
from seedsift.llm import jobs
from seedsift.llm.corpus import read_corpus_table
from seedsift.llm.language import MAX_LANGUAGES, LanguageModel
from tests.llm.support import (
    document,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

# Three synthetic languages; the first two share half of their letters.
ALPHABETS = {"aa": "aeioklmn", "bb": "aeiorstv", "cc": "αβγδεζηθ"}


def make_language_text(language: str, num_words: int, seed: int = 99) -> str:
    return random_text(seed, num_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        document(n, make_language_text(lang, 500, n), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    edge_cases = [
        document(None, None, "aa"),
        document(1, "", "bb"),
        document(2, "unlabelled", None),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(table(spark, "documents", rows + edge_cases))
    )


def test_estimates_language_proportions_and_ignores_isolated_words(spark, model):
    mixtures = [
        {"aa": 400},
        {"aa": 120, "bb": 280},
        {"aa": 80, "bb": 120, "cc": 200},
        {"bb": 400, "aa": 2},
    ]
    texts = [
        " ".join(make_language_text(*part) for part in mixture.items())
        for mixture in mixtures
    ]
    rows = sorted(model.identify(make_documents(spark, texts)).collect())
    assert [row.lang_pred for row in rows] == ["aa", "bb", "cc", "bb"]
    expected = [
        {"aa": 1},
        {"aa": 0.3, "bb": 0.7},
        {"aa": 0.2, "bb": 0.3, "cc": 0.5},
        {"bb": 1},
    ]
    for row, proportions in zip(rows, expected):
        assert row.languages == pytest.approx(proportions, abs=0.02)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.02)


@pytest.mark.parametrize("words", [(160, 120, 80, 40), (200, 160, 120, 120, 100, 100)])
def test_detects_all_trained_languages_in_one_document(spark, words):
    alphabets = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"][: len(words)]
    rows = [
        document(n, random_text(n, 2000, letters), letters)
        for n, letters in enumerate(alphabets)
    ]
    model = LanguageModel.fit(table(spark, "documents", rows))
    parts = [
        random_text(99, count, letters) for count, letters in zip(words, alphabets)
    ]
    multilingual, monolingual = sorted(
        model.identify(make_documents(spark, [" ".join(parts), parts[0]])).collect()
    )
    proportions = {
        letters: count / sum(words) for count, letters in zip(words, alphabets)
    }
    assert multilingual.languages == pytest.approx(proportions, abs=0.01)
    assert multilingual.score == pytest.approx(proportions["abcd"], abs=0.01)
    assert monolingual.languages == {"abcd": 1}


def test_prediction_uses_full_text_not_prefix(spark, model):
    text = f"{make_language_text('aa', 20_000)} {make_language_text('cc', 60_000)}"
    assert model.identify(make_documents(spark, [text])).first().lang_pred == "cc"


def test_texts_without_letters_are_undetermined(spark, model):
    corpus = table(
        spark, "documents", [*make_edge_case_documents(), document(1, " ́ 😀")]
    )
    predictions = model.identify(with_conflicting_columns(corpus)).collect()
    assert len(predictions) == corpus.count()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in ALPHABETS) == has_letter == bool(row.languages)
        assert (
            0 <= row.score <= 1
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_empty_tables(spark, model):
    assert model.identify(make_documents(spark, [])).collect() == []
    empty_model = LanguageModel.fit(make_documents(spark, []))
    assert (
        empty_model.identify(make_documents(spark, ["word"])).first().lang_pred == "und"
    )


def test_ties_break_alphabetically_by_language(spark):
    corpus = table(
        spark, "documents", [document(1, "same text", lang) for lang in ("zz", "yy")]
    )
    row = LanguageModel.fit(corpus).identify(corpus).first()
    assert (row.lang_pred, row.score) == ("yy", pytest.approx(0.5))


def test_fit_rejects_too_many_languages(spark):
    rows = [document(n, "word", str(n)) for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(DataError, match="languages"):
        LanguageModel.fit(table(spark, "documents", rows))


def test_held_out_accuracy_meets_threshold(spark, small_dir):
    predictions_df = jobs.identify_languages(spark, small_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_corpus_table(spark, small_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
