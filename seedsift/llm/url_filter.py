"""Allow or block URLs using explicit rules and trust propagation over the host link graph.

Good hosts rarely link to bad ones, so trust propagates forwards from allowed hosts, as a
personalised PageRank, and distrust propagates backwards from blocked hosts to those that link to
them. A URL that matches no rule falls back to its host's verdict.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsift.llm.hosts import extract_host, join_hosts, lower_ascii, extract_path
from seedsift.operators.skew import join_skewed_groups
from seedsift.runtime import materialize

ALLOW, BLOCK = "allow", "block"
# Captures a link's explicit host. Relative links stay on the same host and produce no edge.
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and thresholds for blocking a host.

    A host is blocked if its distrust reaches both ``min_distrust`` and ``distrust_ratio`` times its
    trust. A seed with weight 1 starts at ``1 - damping`` regardless of the number of seeds, so the
    thresholds are independent of graph size. Propagation stops once further iterations could add
    less than ``tolerance`` across all hosts, which also bounds the error per host.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.01
    distrust_ratio: float = 2.0

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Expected a damping from 0 to below 1, and a positive tolerance"
            )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` maps patterns like 'example.org/news/' to 'allow' or 'block'. A pattern matches by
    path prefix on its host and all subdomains; the longest match wins, and 'block' wins ties. A
    host's seed weights are the fractions of its pages that the rules allow and block. ``seeds``, a
    table of ``host`` and ``verdict`` of any size, adds seeds with weight 1, including hosts that
    appear only as link targets.

    A URL that is null or lacks ``://`` has an empty host and path, and no links. Hosts unreachable
    from any seed are allowed. Null HTML has no links, and links are deduplicated. Duplicate rows
    are all counted and returned. Other columns are ignored.
    """
    url = F.col("url")
    urls_df = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    rule_matches_df = urls_df.withColumn("ruling", _match_url_rules(rules)).select(
        *urls_df.columns, "ruling.*"
    )
    hosts_df = rule_matches_df.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.avg(F.col("verdict").eqNullSafe(ALLOW).cast("int")).alias("trust"),
        F.avg(F.col("verdict").eqNullSafe(BLOCK).cast("int")).alias("distrust"),
    )
    hosts_df = materialize(hosts_df)
    scores_df = propagate_scores(
        extract_host_links(pages), _merge_seed_scores(hosts_df, seeds), config
    )
    scored_hosts_df = materialize(
        hosts_df.select("host", "pages").join(scores_df, "host", "left").fillna(0.0)
    )

    threshold = F.greatest(
        F.lit(config.min_distrust), config.distrust_ratio * F.col("trust")
    )
    host_verdict = F.when(F.col("distrust") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("verdict", host_verdict).alias("verdict")
    scored_pages_df = join_hosts(rule_matches_df, scored_hosts_df, "page_id")
    return scored_pages_df.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``source`` and ``target`` host pairs of cross-host links."""
    target_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)
    )
    links_df = pages.select(
        extract_host(F.col("url")).alias("source"),
        F.explode(target_hosts).alias("target"),
    )
    links_df = links_df.withColumn("target", lower_ascii(F.col("target")))
    return links_df.filter("source != '' AND source != target").distinct()


def propagate_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Propagate ``trust`` and ``distrust`` from ``seeds`` and return both per reached ``host``.

    Both scores come from a single PageRank over a graph with two vertices per host, the second
    with reversed edges. Each iteration propagates only the previous delta, and is checkpointed.
    """

    def make_vertex(host_col: str, reverse: bool) -> Column:
        return F.struct(F.col(host_col).alias("host"), F.lit(reverse).alias("reverse"))

    def explode_directions(
        forward_cols: list[Column], reverse_cols: list[Column], *aliases: str
    ) -> Column:
        return F.inline(
            F.array(F.struct(*forward_cols), F.struct(*reverse_cols))
        ).alias(*aliases)

    forward_edge = [make_vertex("source", False), make_vertex("target", False)]
    reverse_edge = [make_vertex("target", True), make_vertex("source", True)]
    edges_df = materialize(
        links.select(explode_directions(forward_edge, reverse_edge, "vertex", "next"))
    )
    out_degrees_df = materialize(
        edges_df.groupBy("vertex").agg(F.count("*").alias("degree"))
    )

    trust, distrust = (
        (1 - config.damping) * F.col(name) for name in ("trust", "distrust")
    )
    initial_scores = explode_directions(
        [make_vertex("host", False), trust],
        [make_vertex("host", True), distrust],
        "vertex",
        "new",
    )
    scores_df = materialize(
        seeds.select(initial_scores).filter("new > 0").withColumn("score", F.col("new"))
    )
    # Each iteration propagates at most ``damping`` times the delta, so a geometric series bounds
    # the remaining error.
    error_bound = F.expr("nvl(sum(new), 0)") * config.damping / (1 - config.damping)
    while scores_df.agg(error_bound).first()[0] >= config.tolerance:
        active_df = materialize(
            scores_df.filter("new > 0").join(out_degrees_df, "vertex")
        )
        contribution = config.damping * F.col("new") / F.col("degree")
        messages_df = join_skewed_groups(
            edges_df, active_df, "vertex", "degree", "next"
        ).select("next", contribution, contribution)
        by_vertex = (
            scores_df.withColumn("new", F.lit(0.0)).union(messages_df).groupBy("vertex")
        )
        scores_df = materialize(
            by_vertex.agg(F.sum("new").alias("new"), F.sum("score").alias("score"))
        )
    return scores_df.groupBy("vertex.host").agg(
        F.expr("sum(if(vertex.reverse, 0, score)) AS trust"),
        F.expr("sum(if(vertex.reverse, score, 0)) AS distrust"),
    )


def _match_url_rules(rules: Mapping[str, str]) -> Column:
    """Return the best ``rule`` and its ``verdict`` for ``host`` and ``path``; null if no match."""
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"Rules must allow or block, not {sorted(invalid_verdicts)}")
    dotted_host = F.concat(F.lit("."), "host")
    rule_exprs = []
    for pattern in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, slash, path_prefix = pattern.partition("/")
        is_match = dotted_host.endswith(f".{domain.lower()}") & F.col(
            "path"
        ).startswith(slash + path_prefix)
        rule_struct = F.struct(
            F.lit(pattern).alias("rule"), F.lit(rules[pattern]).alias("verdict")
        )
        rule_exprs.append(F.when(is_match, rule_struct))
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _merge_seed_scores(hosts_df: DataFrame, seeds: DataFrame | None) -> DataFrame:
    if seeds is None:
        return hosts_df
    seed_scores_df = seeds.filter("host != ''").select(
        lower_ascii(F.col("host")),
        *(
            F.col("verdict").eqNullSafe(verdict).cast("double")
            for verdict in (ALLOW, BLOCK)
        ),
    )
    by_host = (
        hosts_df.select("host", "trust", "distrust")
        .union(seed_scores_df)
        .groupBy("host")
    )
    return by_host.agg(
        F.max("trust").alias("trust"), F.max("distrust").alias("distrust")
    )
