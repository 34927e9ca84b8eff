import random

import numpy as np
import pytest

from postloom.llm import queries
from postloom.llm.url_filters import classify_urls, propagate_trust, build_rule_table
from tests.llm.corpus import pages, with_conflicting_columns
from tests.support import assert_same_rows, read_records, rows


def personalised_pagerank(
    adjacency: np.ndarray, seeds: np.ndarray, damping: float
) -> np.ndarray:
    """Compute personalised PageRank by power iteration to convergence. Dangling nodes teleport to the seeds."""
    seeds = seeds / seeds.sum()
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), seeds
    )
    scores = seeds
    for _ in range(200):
        scores = (1 - damping) * seeds + damping * scores @ transitions
    return scores


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.NET:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    input_rows = [
        *((page_id, url, None) for page_id, url in enumerate(cases)),
        (7, "example.com/en/", ""),
        (None, None, None),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, input_rows), "host rule"),
        build_rule_table(spark, queries.URL_RULES),
    )
    assert_same_rows(
        classified_df.drop("trust", "distrust"),
        [(page_id, *cases[url]) for page_id, url, _ in input_rows],
    )


def test_matches_rule_for_host_with_many_labels(spark):
    pages_df = pages(spark, [(1, f"http://{'a.' * 200_000}example.com/en/", None)])
    classified_df = classify_urls(pages_df, build_rule_table(spark, queries.URL_RULES))
    assert rows(classified_df.select("rule", "verdict")) == [
        ("example.com/en/", "block")
    ]


def test_trust_scores_match_dense_power_iteration(spark):
    rng = random.Random(1)
    adjacency = np.zeros((30, 30))
    edges = [(rng.randrange(25), rng.choice([0, rng.randrange(30)])) for _ in range(90)]
    for source, target in edges:
        adjacency[source, target] = source != target
    weights = np.array([[host % 7 == 1, (host % 5 == 0) / 2] for host in range(30)])
    seed_rows = [(str(host), *weights[host].tolist()) for host in range(30)]
    seeds_df = spark.createDataFrame(seed_rows, ["host", "trust", "distrust"])
    edges_df = spark.createDataFrame(
        [*((str(a), str(b)) for a, b in edges), (None, "1")], ["src", "dst"]
    )
    actual = np.zeros((30, 2))
    for host, *scores in rows(
        propagate_trust(seeds_df, edges_df, damping=0.4, iterations=9)
    ):
        actual[int(host)] = scores
    assert actual[:, 0] == pytest.approx(
        personalised_pagerank(adjacency, weights[:, 0], 0.4), abs=1e-4
    )
    assert actual[:, 1] == pytest.approx(
        personalised_pagerank(adjacency.T, weights[:, 1], 0.4), abs=1e-4
    )


def test_blocks_hosts_linking_to_blocked_host_but_not_its_link_targets(spark):
    html_by_host = {
        "spam": '<a href="http://victim.org/">',
        "farm": "<A class=x HREF='//SPAM.org/buy'>" + "<a " * 50_000,
        "feeder": "<a href=https://farm.org>",
        "library": '<a href="https://critic.org/">',
        "critic": '<a href="http://spam.org/">',
        "victim": '<!-- <a href="http://spam.org/"> --><a data-href="http://spam.org/" href="/spam.org">',
        **{f"quiet{i}": "" for i in range(14)},
    }
    pages_df = pages(
        spark,
        [
            (page_id, f"http://{name}.org/", html)
            for page_id, (name, html) in enumerate(html_by_host.items())
        ],
    )
    classified_df = classify_urls(
        pages_df,
        build_rule_table(spark, [("block", "spam.org"), ("allow", "library.org/")]),
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("host", "rule")
    assert rows(blocked_df) == [
        ("farm.org", None),
        ("feeder.org", None),
        ("spam.org", "spam.org"),
    ]


def test_empty_pages_or_rules_block_nothing(spark):
    assert (
        rows(
            classify_urls(pages(spark, []), build_rule_table(spark, queries.URL_RULES))
        )
        == []
    )
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.org/", "")]), build_rule_table(spark, [])
    )
    assert rows(classified_df) == [(1, "a.org", "/", None, "allow", 0.0, 0.0)]


def test_url_verdicts_classifies_every_page(spark, sample_dir):
    verdicts = dict(
        rows(queries.url_verdicts(spark, sample_dir).select("page_id", "verdict"))
    )
    for page in read_records(sample_dir, "pages"):
        assert verdicts.pop(page["page_id"]) == "block" or ".net/fr/" not in page["url"]
    assert not verdicts
