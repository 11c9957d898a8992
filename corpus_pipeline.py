"""Five-stage pipeline that turns raw documents into token files for a training run.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return unmodified rows of ``docs`` and preserve its schema; empty input yields empty output.
Handling of nulls, ties and duplicate rows is documented below and on each underlying operator.
"""

import argparse
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from seedsift.llm import jobs
from seedsift.llm.corpus import read_corpus_table
from seedsift.llm.decontamination import drop_contaminated
from seedsift.llm.mixing import mix_documents
from seedsift.llm.near_duplicates import drop_near_duplicates
from seedsift.llm.toxicity import ToxicityModel
from seedsift.runtime import resolve_output_dir, session_builder
from seedsift.sources import storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity grammar on the labels and drop flagged rows. Keeps null and empty texts."""
    return ToxicityModel.fit(docs, jobs.training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster. Keeps texts without words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item, even with substituted values. Keeps null texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights. Drops texts without words."""
    return mix_documents(docs, jobs.MIX_CONFIG)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids of every row, including duplicates, and return their start offsets."""
    return jobs.export_documents(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Each result is written to ``output`` under its stage name and read back by the next stage;
    token files go to ``output/tokens``. Rerunning with the same ``output`` resumes the pipeline
    after the last completed stage.
    """
    output_dir = resolve_output_dir(spark, output, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = _resolve_stage_path(spark, f"{output_dir}/{name}")
        if not storage.exists(spark, path):
            options = {"output": output_dir} if stage is write_tokens else {}
            stage(spark, docs, sf_dir, **options).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def get_stage_row_counts(spark: SparkSession, output: str) -> dict[str, int]:
    """Return the row count of each completed stage in ``output``, in pipeline order."""
    paths = {name: _resolve_stage_path(spark, f"{output}/{name}") for name, _ in STAGES}
    completed = {
        name: path for name, path in paths.items() if storage.exists(spark, path)
    }
    return {name: spark.read.parquet(path).count() for name, path in completed.items()}


def _resolve_stage_path(spark: SparkSession, base_path: str) -> str:
    """Return a stage's completed output path or the next unused one, skipping partial writes."""
    paths = (
        base_path if attempt == 1 else f"{base_path}-{attempt}" for attempt in count(1)
    )
    return next(
        path
        for path in paths
        if storage.exists(spark, f"{path}/_SUCCESS") or not storage.exists(spark, path)
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the stages' tables and the token files"
    )
    args = parser.parse_args(arguments)
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir, args.output)
    for name, row_count in get_stage_row_counts(spark, args.output).items():
        print(f"{name:16} {row_count:>15,}")


if __name__ == "__main__":
    main()
