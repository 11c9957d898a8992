"""Tests for toxicity scoring. The insults and threats are synthetic and target no one."""

import pyarrow as pa
import pytest

from seedsift.llm import jobs
from seedsift.llm.corpus import read_corpus_table
from seedsift.llm.toxicity import THRESHOLD, ToxicityModel
from seedsift.llm.toxicity_grammar import (
    SEED_LEXICON,
    TRANSDUCERS,
    Match,
    Role,
    grammar,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    random_text,
    table,
    with_conflicting_columns,
)

CLAUSES = {
    "You are an IDIOT.": ({"aimed insult": 1}, True),
    "You're so pathetic!": ({"aimed insult": 1}, True),
    "What a moron.": ({"insult": 1}, True),
    "Stupid, ugly fool": ({"harsh word": 1, "piled insults": 1}, True),
    "I will hurt you.": ({"threat": 1}, True),
    "Ich werde dich töten.": ({"threat": 1}, True),
    "Te voy a matar.": ({"threat": 1}, True),
    '"You idiot"': ({"aimed insult": 1}, True),
    "I am not angry, but you are an idiot.": ({"aimed insult": 1}, True),
    "She said hello. You are an idiot.": ({"aimed insult": 1}, True),
    "I don't care you idiot": ({"aimed insult": 1}, True),
    "I said you are an idiot.": ({"aimed insult": 1}, True),
    "I told you I will kill you.": ({"threat": 1}, True),
    "I don't think that you are an idiot.": ({"negated aimed insult": 1}, False),
    "No eres un idiota.": ({"negated aimed insult": 1}, False),
    "Je ne vais pas te tuer.": ({"negated threat": 1}, False),
    "You are not an idiot.": ({"negated aimed insult": 1}, False),
    "You aren't stupid.": ({"negated aimed insult": 1}, False),
    "I will never hurt you.": ({"negated threat": 1}, False),
    "She said that he was an idiot.": ({"reported aimed insult": 1}, False),
    'The man shouted: "Stop. I will kill you."': ({"reported threat": 1}, False),
    "Please take out the trash.": ({"harsh word": 1}, False),
    "Smoking can kill you.": ({"violent phrase": 1}, False),
    "You will kill the process.": ({}, False),
    "An oxymoron is no insult.": ({}, False),
}


def test_toxicity_depends_on_clause_context(spark):
    scored_rows = ToxicityModel().score(make_documents(spark, CLAUSES)).collect()
    assert {
        row.text: (row.clauses, row.score >= THRESHOLD) for row in scored_rows
    } == CLAUSES


@pytest.mark.parametrize("seed", range(20))
def test_composed_grammar_matches_sequential_transducers(seed):
    roles = [Role(ord(letter) % len(Role)) for letter in random_text(seed, 200)]
    stream = [(role, 1.0) for role in roles]
    for transducer in TRANSDUCERS:
        state, output_stream = transducer.start, []
        for symbol, weight in stream:
            state, symbol, factor = transducer.step(state, symbol)
            output_stream.append((symbol, weight * factor))
        stream = output_stream

    state = 0
    for role, (symbol, weight) in zip(roles, stream):
        state, pattern = grammar().arcs[state][role]
        assert pattern == (symbol.pattern if isinstance(symbol, Match) else None)
        assert weight == grammar().weights.get(pattern, 1.0)


def test_clauses_do_not_cross_document_boundaries():
    matches = (
        ToxicityModel()._match(pa.array(["he said not", "", "you idiot"])).to_pylist()
    )
    assert matches == [[], [], [("aimed insult", 1)]]


def test_learns_insult_stems_in_unknown_language(spark):
    def make_text(doc_id):
        insults = (
            f"zorgh{random_text(doc_id, 1)} zorgh{random_text(-doc_id - 1, 1)}"
            if doc_id % 8 == 0
            else ""
        )
        return f"{random_text(doc_id % 5, 20)} {insults} {random_text(doc_id, 20)}"

    corpus_df = make_documents(spark, map(make_text, range(160)))
    labels_df = table(
        spark, "labels", [(doc_id, 1, int(doc_id % 8 == 0)) for doc_id in range(100)]
    )
    model = ToxicityModel.fit(corpus_df, labels_df)
    assert model.stems == {"zorgh": Role.INSULT}
    non_toxic_ids = {row.doc_id for row in model.drop_toxic(corpus_df).collect()}
    assert non_toxic_ids == {doc_id for doc_id in range(160) if doc_id % 8}


def test_lexicon_excludes_benign_words_from_toxic_near_duplicates(spark):
    near_duplicates = [
        f"{random_text(0, 60)} idiot {random_text(i + 1, 2)}" for i in range(30)
    ]
    distinct_texts = [f"idiot zorgh {random_text(i + 100, 60)}" for i in range(12)]
    texts = (
        near_duplicates
        + distinct_texts
        + [random_text(i + 200, 60) for i in range(200)]
    )
    labels = [(doc_id, 1, int("idiot" in text)) for doc_id, text in enumerate(texts)]
    model = ToxicityModel.fit(
        make_documents(spark, texts), table(spark, "labels", labels)
    )
    assert model.lexicon.keys() - SEED_LEXICON.keys() == {"zorgh"} and not model.stems


def test_scores_full_text_of_every_edge_case_document(spark):
    trailing_threat_row = (
        1,
        f"{random_text(1, 200_000)}. I will kill you",
        "en",
        "web",
        0,
    )
    documents_df = with_conflicting_columns(
        table(spark, "documents", [*make_edge_case_documents(), trailing_threat_row])
    )
    labels_df = table(spark, "labels", [(9001, 1, 0), (9007, 1, 0), (None, None, None)])
    model = ToxicityModel.fit(documents_df, labels_df)
    scored_rows = model.score(documents_df).collect()
    assert len(scored_rows) == documents_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.score >= THRESHOLD] == [1]
    filtered_df = model.drop_toxic(documents_df)
    assert filtered_df.columns == documents_df.columns and filtered_df.count() == len(
        make_edge_case_documents()
    )
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_fit_on_empty_tables_returns_default_model(spark):
    empty_df = make_documents(spark, [])
    model = ToxicityModel.fit(empty_df, table(spark, "labels", []))
    assert model == ToxicityModel() and model.score(empty_df).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, small_dir):
    labels_df = read_corpus_table(spark, small_dir, "labels")
    held_out_df = (
        jobs.score_toxicity(spark, small_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] >= 0.85 and flag_rate_by_label[0] <= 0.02
