"""Extract the main text of web pages using per-host consensus.

Single-page extraction is unreliable: reader comments may outscore a short article. Pages on a host
share a template, so each page votes for the generalised tag-class path of its best container. Votes
are aggregated per host, and every page is re-extracted from a consensus path.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seedsift.llm import tokens
from seedsift.llm.hosts import extract_host, join_hosts
from seedsift.llm.page_outline import outline
from seedsift.runtime import materialize, materialize_as_parquet

_OUTLINE_SCHEMA = """struct<blocks: array<string>,
    paths: array<struct<path: string, spans: array<struct<first: int, count: int>>>>>"""


def extract_main_text(
    pages_df: DataFrame, min_votes: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars``, ``path`` and ``by_consensus`` per row.

    A consensus path needs at least ``min_votes`` and ``min_share`` of its host's votes, so a host
    may have several templates. Each page uses the top-ranked consensus path it contains, falling
    back to its own best path. Ties are broken by path name, and within a page by position.

    Blocks are separated by a blank line. Null or empty HTML and link-only pages give empty text and
    a null path. Pages without a host are processed independently. Duplicate rows each vote and are
    each returned. Other columns are not read.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))

    def parse_outlines(htmls: pa.Array) -> pa.Array:
        return pa.array(map(outline, htmls.to_pylist()), arrow_type)

    outlines_df = pages_df.select(
        *("page_id", "url", extract_host(F.col("url")).alias("host")),
        tokens.map_texts(pages_df, parse_outlines, _OUTLINE_SCHEMA, "html").alias(
            "outline"
        ),
    )
    outlines_df = materialize_as_parquet(
        outlines_df.select("page_id", "url", "host", "outline.*"), "page-outlines"
    )
    joined_df = join_hosts(
        outlines_df, _find_consensus_paths(outlines_df, min_votes, min_share), "page_id"
    )

    consensus_path = F.get(F.array_intersect("winners", "paths.path"), 0)
    path = F.coalesce("winner", F.get("paths.path", 0))
    selected_df = joined_df.withColumn("winner", consensus_path).withColumn(
        "path", path
    )
    spans_sql = "get(paths, int(array_position(paths.path, path)) - 1).spans"
    blocks_sql = f"flatten(transform({spans_sql}, span -> slice(blocks, span.first + 1, span.count)))"
    extracted_df = selected_df.withColumn(
        "text", F.concat_ws("\n\n", F.expr(blocks_sql))
    )
    return extracted_df.selectExpr(
        *("page_id", "url", "text", "bigint(length(text)) AS n_chars"),
        *("path", "winner IS NOT NULL AS by_consensus"),
    )


def _find_consensus_paths(
    outlines_df: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return each ``host`` with its ``pages`` count and ranked consensus paths (``winners``)."""
    votes_df = outlines_df.groupBy("host", F.get("paths.path", 0).alias("path")).count()
    votes_df = materialize(votes_df.withColumnRenamed("count", "votes"))
    totals_df = votes_df.groupBy("host").agg(
        F.sum("votes").alias("pages"),
        F.expr("sum(votes) FILTER (WHERE path IS NOT NULL) AS voters"),
    )
    # At most 1 / min_share paths can qualify, and each task applies that limit before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    )
    top_paths_df = votes_df.where(
        f"path IS NOT NULL AND host != '' AND votes >= {min_votes}"
    )
    top_paths_df = top_paths_df.withColumn("place", rank).where(
        F.col("place") <= int(1 / min_share)
    )
    qualifying_path = F.when(
        F.col("votes") >= min_share * F.col("voters"), F.struct("place", "path")
    )
    by_host = totals_df.join(top_paths_df, "host", "left").groupBy("host", "pages")
    return materialize(
        by_host.agg(
            F.sort_array(F.collect_list(qualifying_path))["path"].alias("winners")
        )
    )
