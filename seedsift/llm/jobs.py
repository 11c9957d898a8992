"""The corpus operators as jobs: functions of a session and the folder that holds the tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsift.llm import quality, toxicity
from seedsift.llm.corpus import in_fold, read_corpus_table
from seedsift.llm.decontamination import find_contamination
from seedsift.llm.language import LanguageModel
from seedsift.llm.main_text import extract_main_text
from seedsift.llm.mixing import MixConfig, plan_mix
from seedsift.llm.near_duplicates import group_near_duplicates
from seedsift.llm.token_files import read_token_files, write_token_files
from seedsift.llm.url_filter import ALLOW, BLOCK, classify_urls
from seedsift.runtime import resolve_output_dir

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1
MIX_CONFIG = MixConfig(weights=(1, 2, 3), budget_share=1.0, max_epochs=3)
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _is_label_held_out() -> Column:
    return in_fold(2, folds=4)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels. A quarter of the documents is held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_label_held_out())


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a grammar of abusive clauses.

    Returns doc_id, held_out, score, predicted (1: toxic), and the matched clauses by pattern.
    """
    documents_df = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.ToxicityModel.fit(documents_df, training_labels(spark, data_dir))
    return model.score(documents_df).select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.to_json("clauses").alias("clauses"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document, with models trained on two thirds of the corpus.

    Returns doc_id, held_out, lang_pred, score, and the proportion of each detected language.
    """
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, folds=3)
    predictions_df = LanguageModel.fit(documents_df.filter(~is_held_out)).identify(
        documents_df
    )
    proportions = F.to_json("languages").alias("languages")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", proportions
    )


def export_documents(
    documents_df: DataFrame,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files to ``output``, then read them back and return one row per document.

    The tokenizer defaults to ``word_bpe_49k.json`` in the local directory set by TOKENIZER_DIR.
    """
    spark = documents_df.sparkSession
    if tokenizer_file is None:
        tokenizer_file = (
            Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME).resolve().as_uri()
        )
    tokens_dir = f"{resolve_output_dir(spark, output, 'export')}/tokens"
    write_token_files(documents_df, tokens_dir, tokenizer_file, END_ID)
    return read_token_files(spark, tokens_dir, with_ids=False)


def export_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token ids with Elias-Fano boundaries, and read them back.

    Returns doc_id, start, n_tokens and ids_crc32.
    """
    return export_documents(read_corpus_table(spark, data_dir, "documents"), output)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75% similar.

    Returns doc_id, n_shingles, component_id and kept.
    """
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every document for benchmark items, verbatim or with changed numbers, names and units.

    Returns doc_id, contaminated, n_items, and the best match's item_id, coverage and
    reparameterised.
    """
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents_df, read_corpus_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix the size of the corpus, with source weights cycling through 1, 2 and 3.

    Returns doc_id, size, source_size, target, taken and copies.
    """
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page from the container selected by per-host consensus.

    Returns page_id, url, text, n_chars, the container's path, and by_consensus.
    """
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by rule, falling back to its host's link graph scores.

    Returns page_id, host, path, rule, verdict, and the host's trust and distrust.
    """
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with co-trained content and metadata classifiers.

    Returns doc_id, held_out, score, predicted (1: good), content_score and metadata_score.
    """
    features_df = quality.extract_features(
        read_corpus_table(spark, data_dir, "documents")
    )
    model = quality.QualityModel.fit(features_df, training_labels(spark, data_dir))
    return model.score(features_df).select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
        "content_score",
        "metadata_score",
    )
