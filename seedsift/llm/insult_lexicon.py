"""Learn a lexicon of abusive words and stems from labelled documents, in any language.

A cue is a word, or a stem followed by ``*`` that matches all longer words with that prefix. A word
is selected if enough independent documents support it. Further cues are selected greedily to cover
the remaining toxic documents, which excludes words that merely co-occur with insults.
"""

import math
from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedsift.llm.toxicity_grammar import Role
from seedsift.runtime import local_frame, materialize

STEM_MARKER = "*"
STEM_LENGTHS = range(3, 9)
# A cue is an insult if at least this fraction of its documents is toxic; otherwise it is harsh.
INSULT_PRECISION = 0.9
MIN_DOCUMENTS = 2
CUES_PER_PASS = 300
# Near-duplicates make every rare word of a toxic document look abusive, so toxic documents with
# more candidate words than this are not used as evidence for high-precision words.
MAX_EVIDENCE_DOCUMENT_WORDS = 20


def learn_cues(words_df: DataFrame, seed_words: Collection[str]) -> dict[str, Role]:
    """Learn the cues of toxic documents from a materialized table of ``document, label, words``.

    The ``words`` column lists a document's distinct words. A cue's evidence is the log-likelihood
    ratio of "ten times rarer in clean documents" to "independent of the label", and must exceed
    what any cue would reach by chance. ``seed_words``, known to be offensive, skip that test.
    """
    totals_df = words_df.agg(
        F.sum(F.size("words") * F.col("label")), F.sum(F.size("words"))
    )
    toxic_count, total_count = totals_df.first()
    if not toxic_count or toxic_count == total_count:
        return {}
    toxic_rate = toxic_count / total_count
    clean_ratio = 1 - INSULT_PRECISION
    likelihood_ratio = F.when(
        F.col("label") == 1, (1 - (1 - toxic_rate) * clean_ratio) / toxic_rate
    ).otherwise(clean_ratio)
    doc_words_df = words_df.select(
        "document", "label", F.explode("words").alias("word")
    )
    doc_words_df = doc_words_df.withColumn("evidence", F.log(likelihood_ratio))
    min_evidence = math.log(toxic_count * (1 + len(STEM_LENGTHS)))

    is_seed_word = F.col("cue").isin(list(seed_words))
    candidates_df = _find_candidate_cues(doc_words_df, is_seed_word, min_evidence)
    occurrences_df = doc_words_df.join(candidates_df, "word").groupBy(
        "cue", "document", "label"
    )
    occurrences_df = materialize(occurrences_df.agg(_sum_column("evidence")))

    seed_pdf = occurrences_df.where(is_seed_word).toArrow().to_pandas()
    confirmed_seeds = _rank_cues(seed_pdf, 0).query("sure").index
    high_precision_words = _find_high_precision_words(
        occurrences_df, needed=math.log(toxic_count)
    )
    lexicon = dict.fromkeys([*confirmed_seeds, *high_precision_words], Role.INSULT)
    covered_df = occurrences_df.where(
        F.col("cue").isin(list(lexicon)) & (F.col("label") == 1)
    )
    covered_ids = {
        row.document for row in covered_df.select("document").distinct().collect()
    }
    while len(
        batch_pdf := _collect_top_cue_occurrences(
            occurrences_df, covered_ids, min_evidence
        )
    ):
        if _rank_cues(batch_pdf, min_evidence).empty:
            break
        while len(ranked_pdf := _rank_cues(batch_pdf, min_evidence)):
            cue = ranked_pdf.index[0]
            lexicon[cue] = Role.INSULT if ranked_pdf.sure[cue] else Role.HARSH
            covered_ids.update(
                batch_pdf.document[
                    (batch_pdf.cue == cue) & (batch_pdf.label == 1)
                ].tolist()
            )
            batch_pdf = batch_pdf[
                batch_pdf.cue.isin(ranked_pdf.index)
                & ~batch_pdf.document.isin(covered_ids)
            ]
    return lexicon


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _find_candidate_cues(
    doc_words_df: DataFrame, is_seed_word: Column, needed: float
) -> DataFrame:
    """Return ``word, cue`` pairs for seed words and cues whose total evidence reaches ``needed``."""
    vocabulary_df = materialize(
        doc_words_df.groupBy("word").agg(_sum_column("evidence"))
    )
    word, marker = F.col("word"), F.lit(STEM_MARKER)
    stems = [
        F.when(F.length(word) > n, F.concat(word.substr(1, n), marker))
        for n in STEM_LENGTHS
    ]
    cues_df = vocabulary_df.withColumn("cue", F.explode(F.array(word, *stems))).dropna(
        subset="cue"
    )
    totals_df = cues_df.groupBy("cue").agg(_sum_column("evidence"))
    candidates_df = totals_df.where((F.col("evidence") >= needed) | is_seed_word)
    return materialize(
        cues_df.join(candidates_df, "cue", "left_semi").select("word", "cue")
    )


def _find_high_precision_words(occurrences_df: DataFrame, needed: float) -> list[str]:
    """Return whole words that qualify as insults, even if other cues cover the same documents."""
    words_df = occurrences_df.where(~F.col("cue").endswith(STEM_MARKER))
    counted_df = words_df.withColumn(
        "words", F.count("*").over(Window.partitionBy("document"))
    )
    eligible_df = counted_df.where(
        (F.col("words") <= MAX_EVIDENCE_DOCUMENT_WORDS) | (F.col("label") == 0)
    )
    totals_df = eligible_df.groupBy("cue").agg(
        _sum_column("evidence"), F.avg("label").alias("precision")
    )
    insults_df = totals_df.where(
        (F.col("evidence") >= needed) & (F.col("precision") >= INSULT_PRECISION)
    )
    return sorted(row.cue for row in insults_df.collect())


def _collect_top_cue_occurrences(
    occurrences_df: DataFrame, covered_ids: set[int], needed: float
) -> pd.DataFrame:
    """Collect the occurrences of the top remaining cues in documents that are not yet covered."""
    covered_df = local_frame(
        occurrences_df.sparkSession, zip(covered_ids), "document bigint"
    )
    remaining_df = occurrences_df.join(F.broadcast(covered_df), "document", "left_anti")
    top_cues_df = (
        remaining_df.groupBy("cue")
        .agg(_sum_column("label"), _sum_column("evidence"))
        .where((F.col("label") >= MIN_DOCUMENTS) & (F.col("evidence") >= needed))
        .orderBy(F.desc("evidence"), "cue")
        .limit(CUES_PER_PASS)
    )
    return (
        remaining_df.join(F.broadcast(top_cues_df), "cue", "left_semi")
        .toArrow()
        .to_pandas()
    )


def _rank_cues(occurrences_pdf: pd.DataFrame, needed: float) -> pd.DataFrame:
    """Rank the qualifying cues, best first, breaking ties in favour of the most specific cue."""
    stats_pdf = occurrences_pdf.groupby("cue").agg(
        toxic=("label", "sum"),
        precision=("label", "mean"),
        evidence=("evidence", "sum"),
    )
    stats_pdf["sure"] = stats_pdf.precision >= INSULT_PRECISION
    stats_pdf["narrowness"] = [
        len(cue) if cue.endswith(STEM_MARKER) else math.inf for cue in stats_pdf.index
    ]
    stats_pdf = stats_pdf[
        (stats_pdf.toxic >= MIN_DOCUMENTS) & (stats_pdf.evidence >= needed)
    ].round(6)
    return stats_pdf.sort_values(
        ["sure", "evidence", "narrowness"], ascending=False, kind="stable"
    )
