"""Tests for URL filtering, using synthetic hosts and links."""

import random

import numpy as np
import pytest

from seedsift.llm import jobs
from seedsift.llm.url_filter import PropagationConfig, classify_urls, propagate_scores
from seedsift.runtime import local_frame
from tests.llm.support import table, with_conflicting_columns

URL_CASES = {
    "https://WWW.Example.ORG/es/a?x#y": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://a.org?to=http://b.com/de/": ("a.org", "", None, "allow"),
    "http://a.org:80/": ("a.org:80", "/", None, "allow"),
    "http://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
    "http://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"),
    "http://shop.com/en/": ("shop.com", "/en/", None, "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_and_falls_back_to_host_verdict(spark):
    pages_df = table(
        spark, "pages", [(n, url, None) for n, url in enumerate(URL_CASES)] * 2
    )
    rows = sorted(
        classify_urls(with_conflicting_columns(pages_df), jobs.URL_RULES).collect()
    )
    assert [row[1:5] for row in rows[::2]] == list(URL_CASES.values()) and rows[
        ::2
    ] == rows[1::2]


def test_distrust_propagates_backward_and_trust_forward(spark, no_broadcasts):
    outlinks = {
        "good": ["critic"],
        "critic": ["bad"],
        "farm": ["BAD", "bad", "farm"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
        "shill": ["listed"],
        "island": [],
    }
    rows = [
        (
            None,
            f"http://{host}.test/",
            "".join(f"<A class=x HREF='//{target}.test/p'>" for target in targets),
        )
        for host, targets in outlinks.items()
    ]
    seeds_df = local_frame(
        spark, [("Listed.test", "block"), (None, None)], "host string, verdict string"
    )
    rules = {"good.test/": "allow", "bad.test/": "block"}
    classified_rows = classify_urls(
        table(spark, "pages", rows), rules, seeds_df
    ).collect()
    blocked_hosts = {
        row.host.removesuffix(".test")
        for row in classified_rows
        if row.verdict == "block"
    }
    assert len(classified_rows) == len(outlinks) and blocked_hosts == {
        "bad",
        "farm",
        "feeder",
        "shill",
    }


def test_scores_match_exact_pagerank_solution(spark):
    rng = random.Random(1)
    num_hosts = 200
    damping = 0.4
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(500)}
    edges |= {(host, 0) for host in range(1, num_hosts)}
    links_df = local_frame(
        spark, (map(str, edge) for edge in edges), "source string, target string"
    )
    seed_rows = [("0", 0.0, 1.0), ("1", 1.0, 0.0), ("2", 0.5, 0.25)]
    seeds_df = local_frame(
        spark, seed_rows, "host string, trust double, distrust double"
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in propagate_scores(
        links_df, seeds_df, PropagationConfig(damping)
    ).collect():
        actual[int(host)] = scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[*zip(*edges)] = 1
    for score_index, graph in enumerate((adjacency, adjacency.T)):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        seed_scores = np.pad(
            [row[1 + score_index] for row in seed_rows], (0, num_hosts - len(seed_rows))
        )
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            (1 - damping) * seed_scores,
        )
        assert actual[:, score_index] == pytest.approx(expected, abs=2e-4)


def test_small_distrust_contributions_accumulate_at_hub_host(spark):
    linking_hosts = [f"linker{n}.test" for n in range(3000)]
    rows = [
        (n, f"http://{host}/", "<a href='//bad.test/'>")
        for n, host in enumerate(linking_hosts)
    ]
    rows += [
        (
            -1,
            "http://portal.test/",
            "".join(f"<a href='//{host}/'>" for host in linking_hosts),
        ),
        (-2, "http://bad.test/", None),
    ]
    classified_df = classify_urls(table(spark, "pages", rows), {"bad.test/": "block"})
    portal = classified_df.filter("host = 'portal.test'").first()
    assert (portal.distrust, portal.verdict) == (pytest.approx(0.15 * 0.85**2), "block")


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    assert classify_urls(table(spark, "pages", []), {}).collect() == []
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(table(spark, "pages", []), {"org/": "maybe"})


def test_filter_urls_job_applies_configured_rules(spark, small_dir):
    rows = jobs.filter_urls(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    for row in rows:
        host_labels = row.host.split(".")
        candidate_urls = [
            ".".join(host_labels[i:]) + row.path for i in range(len(host_labels))
        ]
        matching_rules = [
            rule
            for rule in jobs.URL_RULES
            if any(url.startswith(rule) for url in candidate_urls)
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == jobs.URL_RULES.get(row.rule, row.verdict)
