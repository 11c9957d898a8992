import pytest

from seedsift.llm import jobs
from seedsift.llm.corpus import read_corpus_table
from seedsift.llm.quality import CoTrainingConfig, QualityModel, extract_features
from tests.llm.support import (
    document,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def test_co_training_learns_patterns_missing_from_labels(spark):
    # Synthetic texts: 'shouting' and 'stutter' are deliberately corrupted, low-quality styles.
    text_generators = {
        "good": lambda seed: random_text(seed, 60),
        "shouting": lambda seed: random_text(seed, 60).upper(),
        "stutter": lambda seed: " ".join(sorted(random_text(seed, 20).split() * 3)),
    }
    labelled = [("good", "library"), ("shouting", "farm")] * 200
    unlabelled = [("good", "library"), ("stutter", "farm"), ("shouting", "mill")] * 100
    eval_samples = [
        ("stutter", "elsewhere"),
        ("good", "elsewhere"),
        ("shouting", "mill"),
    ]
    samples = labelled + unlabelled + eval_samples
    rows = [
        document(n, text_generators[style](n), source=source)
        for n, (style, source) in enumerate(samples)
    ]
    labels_df = table(
        spark,
        "labels",
        [(n, int(sample[0] == "good"), 0) for n, sample in enumerate(labelled)],
    )
    features_df = extract_features(table(spark, "documents", rows))

    def fit_and_score(config):
        model = QualityModel.fit(features_df, labels_df, config)
        return model, sorted(model.score(features_df).collect())[-len(eval_samples) :]

    _, (stutter, _, mill) = fit_and_score(CoTrainingConfig(exchanges=0))
    assert stutter.content_score > 0.5 and mill.metadata_score > 0.3
    model, (stutter, good, mill) = fit_and_score(CoTrainingConfig(pseudo_labels=120))
    assert all(model.pseudo_labelled.values())
    assert stutter.content_score < 0.5 < good.score and mill.metadata_score < 0.1


def test_scores_every_edge_case_document(spark):
    features_df = extract_features(
        with_conflicting_columns(table(spark, "documents", make_edge_case_documents()))
    )
    labels_df = table(
        spark, "labels", [(9001, 0, 0), (9005, 1, 0), (9007, 1, 0), (None, None, None)]
    )
    scored_rows = QualityModel.fit(features_df, labels_df).score(features_df).collect()
    assert len(scored_rows) == len(make_edge_case_documents())
    assert all(0 <= value <= 1 for row in scored_rows for value in row[1:])


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_scores_are_neutral_without_labels(spark, texts):
    features_df = extract_features(make_documents(spark, texts))
    model = QualityModel.fit(features_df, table(spark, "labels", []))
    assert [row.score for row in model.score(features_df).collect()] == [0.5] * len(
        texts
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    labels_df = read_corpus_table(spark, small_dir, "labels")
    held_out_df = (
        jobs.score_quality(spark, small_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, bias = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(score - quality)"
    ).first()
    assert accuracy >= 0.95 and abs(bias) < 0.05
