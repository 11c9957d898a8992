from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from seedsift.llm import jobs
from seedsift.llm.mixing import MixConfig, mix_documents, plan_mix
from seedsift.llm.ordering import add_running_totals
from tests.llm.support import (
    document,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows


def make_corpus(spark, **counts_by_source):
    sources = [name for name, count in counts_by_source.items() for _ in range(count)]
    rows = [
        document(n, random_text(n, 10), source=None if s == "none" else s)
        for n, s in enumerate(sources)
    ]
    return table(spark, "documents", rows), sources


def test_running_totals_accumulate_across_partitions(spark, separate_partitions):
    numbers = spark.range(1000).selectExpr("id * 7 % 1000 AS n")
    rows = sorted(
        add_running_totals(
            numbers, ["n"], {"total": F.col("n"), "rank": F.lit(1)}
        ).collect()
    )
    assert rows == list(zip(range(1000), accumulate(range(1000)), range(1, 1001)))


def test_redistributes_excess_from_capped_sources_deterministically(
    spark, separate_partitions
):
    corpus, sources = make_corpus(spark, B=500, a=95, b=5, none=400)
    config = MixConfig(weights=(1, 2, 3))
    plan = sorted(plan_mix(corpus, config).collect())
    # 'b' is capped immediately; 'a' reaches its cap only after the excess from 'b' is redistributed.
    targets = {"B": 3500, "a": 2850, "b": 150, "none": 3500}
    assert {sources[row.doc_id]: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan if sources[row.doc_id] == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=10)
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert sorted(plan_mix(corpus.repartition(5), config).collect()) == plan


def test_every_mix_prefix_matches_target_proportions(spark):
    corpus, _ = make_corpus(spark, web=300, books=60, spam=40)
    config = MixConfig({"web": 1, "books": 3}, budget_share=0.5)
    mix = (
        mix_documents(corpus, config, position="position").orderBy("position").collect()
    )
    assert [row.position for row in mix] == list(range(0, 2000, 10))
    for count, book_count in enumerate(
        accumulate(int(row.source == "books") for row in mix), 1
    ):
        assert abs(book_count - 0.75 * count) <= 1
    web_ids = [row.doc_id for row in mix if row.source == "web"]
    assert len(web_ids) == 50 and web_ids != sorted(web_ids)


def test_source_reaches_target_despite_long_documents(spark):
    sizes = [3000] * 8 + [10] * 100
    book_docs = [
        document(n, random_text(n, size), source="books")
        for n, size in enumerate(sizes)
    ]
    web_docs = [document(n, random_text(n, 10)) for n in range(1000, 1500)]
    plan = plan_mix(
        table(spark, "documents", book_docs + web_docs), MixConfig(budget_share=0.22)
    ).collect()
    assert {round(row.target) for row in plan} == {3300}
    for is_book in (True, False):
        sampled_words = sum(row.taken for row in plan if (row.doc_id < 1000) == is_book)
        assert sampled_words == pytest.approx(3300, abs=10)


def test_edge_case_rows_are_sampled_individually(spark):
    corpus = with_conflicting_columns(
        table(spark, "documents", make_edge_case_documents())
    )
    mixed_df = mix_documents(corpus, MixConfig(budget_share=5, max_epochs=2))
    assert mixed_df.columns == corpus.columns
    non_blank_rows = [
        row for row in make_edge_case_documents() if (row[1] or "").strip()
    ]
    assert Counter(row[:5] for row in mixed_df.collect()) == Counter(non_blank_rows * 2)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_from_corpus_without_words(spark, texts):
    plan = plan_mix(make_documents(spark, texts), MixConfig()).drop("doc_id")
    assert plan.collect() == [(0, 0, 0.0, 0, 0)] * len(texts)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights=(1, -1))


def test_job_meets_each_target_within_one_document(spark, small_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(small_dir, "documents")}
    plan = jobs.mix_sources(spark, small_dir).toPandas()
    assert list(plan["size"]) == [
        len(docs_by_id[n]["text"].encode().split()) for n in plan.doc_id
    ]
    assert len(plan) == len(docs_by_id) and (plan.taken <= 3 * plan["size"]).all()
    assert 0 <= plan["size"].sum() - plan.taken.sum() < plan["size"].max()
    for _, source_plan in plan.groupby(
        plan.doc_id.map(lambda doc_id: docs_by_id[doc_id]["source"])
    ):
        assert (
            abs(source_plan.taken.sum() - source_plan.target.max())
            <= source_plan["size"].max()
        )
