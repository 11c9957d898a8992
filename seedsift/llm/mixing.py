"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is
its queue's cumulative word count through that document, divided by the source's target. Sorting all
documents by that time interleaves the sources, so every prefix of the mix has the target
proportions. The mix is truncated at the budget.

Documents are never split. To avoid head-of-line blocking short of the target, documents that no
longer fit within it are deferred behind the shorter ones that follow.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsift.llm.corpus import join_rows_by_key, row_key
from seedsift.llm.ordering import add_running_totals
from seedsift.operators.skew import join_skewed_groups
from seedsift.runtime import materialize
from seedsift.schema import SEED

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned cyclically to the sources in code point order, nulls last. The budget is
    ``budget_share`` times the total word count. Each source is capped at ``max_epochs`` times its
    word count; any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = SEED

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0 or self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "Expected weights and a budget of 0 or more, and at least one epoch"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        """Return the weight of a source, given its 1-based ``rank`` by name."""
        if not isinstance(self.weights, Mapping):
            return F.lit([float(weight) for weight in self.weights])[
                (rank - 1) % len(self.weights)
            ]
        weight_cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in self.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))


def plan_mix(documents_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` per row.

    Sizes are word counts; ``taken`` is ``copies * size``, as documents are never split. Null is
    treated as a separate source. Null and empty texts have size 0 and are never selected. Rows with
    null or duplicate ids are queued like any other. Ties are broken by a hash of the seed and the
    row, so results are deterministic under any partitioning.
    """
    rows_df, schedule_df = _schedule_copies(documents_df, config)
    copy_counts_df = schedule_df.groupBy("entry").agg(F.count("*").alias("copies"))
    return rows_df.join(copy_counts_df, "entry", "left").selectExpr(
        *("row_key.doc_id", "size", "source_size", "target"),
        *("size * nvl(copies, 0) AS taken", "nvl(copies, 0) AS copies"),
    )


def mix_documents(
    documents_df: DataFrame, config: MixConfig, position: str | None = None
) -> DataFrame:
    """Return the rows selected by ``plan_mix``, unchanged and repeated once per copy.

    ``position`` names a column to add or replace with the row's word offset in the mix.
    """
    _, schedule_df = _schedule_copies(documents_df, config)
    selected_df = join_rows_by_key(
        documents_df, schedule_df.selectExpr("row_key", "sent - size AS position")
    )
    if position:
        selected_df = selected_df.withColumn(
            "row", F.col("row").withField(position, F.col("position"))
        )
    return selected_df.select("row.*")


def _schedule_copies(
    documents_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed rows with their targets, and the scheduled copies that fit the budget."""
    sized_df = documents_df.select(
        row_key(documents_df).alias("row_key"),
        F.expr("struct(source IS NULL AS unnamed, source AS name) AS source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        F.monotonically_increasing_id().alias("entry"),
    )
    sized_df = materialize(sized_df)
    sources_df, budget = _compute_source_targets(sized_df, config)
    rows_df = materialize(
        join_skewed_groups(sized_df, sources_df, "source", "documents", "entry").drop(
            "source"
        )
    )

    epochs = F.explode(F.sequence(F.lit(1), "epochs")).alias("epoch")
    copies_df = rows_df.filter("size > 0 AND epochs > 0").select("*", epochs)
    sort_hash = F.xxhash64(F.lit(config.seed), "epoch", "row_key").alias("draw")
    copies_df = copies_df.select(
        "entry", "row_key", "size", "rank", "target", "before", "epoch", sort_hash
    )
    finish_time_sql = "(queued - before) / target AS finish"
    finish_times_df = _add_cumulative_words(copies_df).selectExpr(
        "entry", "row_key", "size", "queued", finish_time_sql
    )
    interleaved_df = add_running_totals(
        finish_times_df, ["finish", "queued"], {"sent": F.col("size")}
    )
    return rows_df, interleaved_df.filter(F.col("sent") <= budget)


def _add_cumulative_words(copies_df: DataFrame) -> DataFrame:
    """Add ``queued``: the inclusive running word count over the concatenated source queues."""
    running_totals = {"queued": F.col("size")}
    shuffled_df = add_running_totals(
        copies_df, ["rank", "epoch", "draw", "entry"], running_totals
    )
    shuffled_df = shuffled_df.withColumn(
        "to_target", F.expr("target - (queued - before)")
    )
    remaining_capacity = F.expr("min(if(to_target >= 0, to_target, target)) AS room")
    capacity_df = materialize(
        shuffled_df.groupBy("rank").agg(
            remaining_capacity, F.count("*").alias("length")
        )
    )
    is_deferred = F.expr("to_target < 0 AND size > room AS waits")
    flagged_df = join_skewed_groups(
        shuffled_df, capacity_df, "rank", "length", "entry"
    ).select(*copies_df.columns, is_deferred)
    return add_running_totals(
        materialize(flagged_df),
        ["rank", "epoch", "waits", "draw", "entry"],
        running_totals,
    )


def _compute_source_targets(
    sized_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's target, epochs and queue word offset (``before``), and the budget."""
    sources_df = sized_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources_df = add_running_totals(sources_df, ["source"], {"rank": F.lit(1)})
    weight = config.weight(F.col("source.name"), F.col("rank"))
    sources_df = materialize(sources_df.withColumn("weight", weight))
    budget = config.budget_share * (
        sources_df.agg(F.sum("source_size")).first()[0] or 0
    )

    cap = config.max_epochs * F.col("source_size")
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources_df, cap, budget),
        cap.cast("double"),
    )
    # Extend each queue slightly past its target so it can absorb budget unused by other sources.
    epochs = F.least(
        F.floor(target / F.col("source_size")) + 1, F.lit(config.max_epochs)
    )
    sources_df = sources_df.withColumns(
        {"target": target, "epochs": F.when(target > 0, epochs).otherwise(0)}
    )
    queue_words = F.col("epochs") * F.col("source_size")
    sources_df = add_running_totals(sources_df, ["rank"], {"before": queue_words})
    return (
        materialize(sources_df.withColumn("before", F.col("before") - queue_words)),
        budget,
    )


def _solve_words_per_weight(sources_df: DataFrame, cap: Column, budget: float) -> float:
    """Find by water-filling the words per unit weight at which capped targets sum to the budget."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight
