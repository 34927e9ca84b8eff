"""Filter URLs by explicit rules, falling back to the host's reputation in the link graph.

Trust propagates forward along links from trusted hosts (TrustRank; Gyöngyi, Garcia-Molina and Pedersen, 2004),
because good sites rarely link to bad ones. Distrust propagates backward from blocked hosts (Krishnan and Raj,
2006), because linking to bad sites is a negative signal, whereas a site cannot control its inbound links.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.bounded import broadcast_if_small, create_local_df
from postloom.operators.joins import skew_join
from postloom.operators.lineage import iterate, materialize, materialize_with_metrics
from postloom.sources.schemas import fields, record

DAMPING = 0.85
ITERATIONS = 20
MIN_DISTRUST = 2.0

_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parse_host_and_path(url: Column) -> list[Column]:
    """Parse a URL into ``host`` and ``path`` columns.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    url = F.coalesce(url, F.lit(""))
    return [
        _lower_ascii(F.regexp_extract(url, _URL, 1)).alias("host"),
        F.regexp_extract(url, _URL, 2).alias("path"),
    ]


def extract_linked_hosts(html: Column) -> Column:
    """Extract the distinct hosts of a page's absolute links, ignoring comments and scripts."""
    cleaned_html = F.when(
        html.contains("//"), F.regexp_replace(html, _COMMENT_OR_SCRIPT, "")
    ).otherwise("")
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(cleaned_html, F.lit(_LINKED_HOST)), _lower_ascii
        )
    )


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Pairs like ``("block", "example.com/en/")`` as rows of ``verdict``, ``host`` and ``path``."""
    split_rules = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = ((verdict, host, slash + path) for verdict, host, slash, path in split_rules)
    return create_local_df(spark, record(fields("verdict host path")), rows)


def match_longest_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its verdict (``ruling``) for each matched ``host`` and ``path``.

    A rule matches URLs on its host or any subdomain by path prefix. Ties on length are resolved in favour of
    ``block``. Rules with a null field or an unknown verdict are ignored.
    """
    valid_df = rules_df.filter(F.col("verdict").isin("allow", "block"))
    lookup_df = valid_df.select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    ).dropna()
    # Suffixes with more labels than any rule cannot match, and exploding a very long host could overload a task.
    max_depth = lookup_df.agg(F.max(F.size(F.split("domain", "[.]")))).first()[0] or 1
    depths_sql = f"sequence(1, least({max_depth}, size(split(host, '[.]'))))"
    domains = F.expr(
        f"transform({depths_sql}, labels -> substring_index(host, '.', -labels))"
    )
    domains_df = urls_df.select("host", "path", F.explode(domains).alias("domain"))
    candidates_df = skew_join(domains_df, broadcast_if_small(lookup_df), ["domain"])
    rule = F.concat("domain", "prefix")
    best_match = F.max(
        F.struct(F.length(rule), F.col("verdict").alias("ruling"), rule.alias("rule"))
    ).alias("best")
    matches_df = (
        candidates_df.filter(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(best_match)
    )
    return matches_df.select("host", "path", "best.rule", "best.ruling")


def propagate_trust(
    seeds_df: DataFrame,
    edges_df: DataFrame,
    damping: float = DAMPING,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run personalised PageRank in both directions to get ``trust`` and ``distrust`` per ``host``, each summing to 1.

    ``seeds_df`` holds the initial ``trust`` and ``distrust`` weights per ``host``. A score with no seed weight is 0
    for all hosts. ``edges_df`` holds edges from ``src`` to ``dst``; duplicates, self-loops and nulls are ignored.
    Teleporting from dangling nodes to the seeds only rescales the scores, so the final normalisation covers it.
    """
    # Run both random walks together: side 0 propagates trust along edges, side 1 distrust along reversed edges.
    links_df = edges_df.filter("src <> dst").select("src", "dst").distinct()
    links_df = materialize(
        links_df.selectExpr(
            "stack(2, 0, src, dst, 1, dst, src) AS (side, host, target)"
        )
    )
    out_degrees_df = links_df.groupBy("side", "host").count()
    transitions_df, metrics = materialize_with_metrics(
        skew_join(links_df, out_degrees_df, ["side", "host"])
    )
    initial_df = seeds_df.selectExpr(
        "host", "stack(2, 0, double(trust), 1, double(distrust)) AS (side, score)"
    )
    initial_df = materialize(initial_df.filter("score > 0 AND host IS NOT NULL"))

    def update_scores(scores_df: DataFrame) -> DataFrame:
        contribution = (F.col("score") * damping / F.col("count")).alias("score")
        contribs_df = skew_join(transitions_df, scores_df, ["side", "host"]).select(
            F.col("target").alias("host"), "side", contribution
        )
        return (
            contribs_df.unionByName(initial_df)
            .groupBy("host", "side")
            .agg(F.sum("score").alias("score"))
        )

    sums = {
        name: F.expr(f"sum(if(side = {side}, score, 0))")
        for side, name in enumerate(["trust", "distrust"])
    }
    scores_df, totals = materialize_with_metrics(
        iterate(initial_df, update_scores, iterations if metrics["rows"] else 0), **sums
    )
    return scores_df.groupBy("host").agg(
        *((total / (totals[name] or 1)).alias(name) for name, total in sums.items())
    )


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, min_distrust: float = MIN_DISTRUST
) -> DataFrame:
    """Classify each row of ``pages_df`` (``page_id``, ``url``, ``html``) as ``allow`` or ``block``.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` (see :func:`build_rule_table`),
    ``verdict``, and the host's ``trust`` and ``distrust`` relative to the average host. A host's seed weights are
    the fractions of its pages that rules allow and block. A page with no matching rule is blocked if its host's
    distrust is at least ``min_distrust`` and exceeds its trust.

    Pages without a host are allowed and excluded from the graph. Null HTML has no links. Duplicate rows and null
    ids get no special handling. Extra columns are ignored.
    """
    links = extract_linked_hosts(F.col("html")).alias("links")
    parsed_df = materialize(
        pages_df.select("page_id", *parse_host_and_path(F.col("url")), links)
    )
    rulings_df = materialize(
        skew_join(
            parsed_df.drop("links"),
            match_longest_rules(parsed_df, rules_df),
            ["host", "path"],
            "left",
        )
    )
    seed_weights = (
        F.expr(f"avg(int(ruling <=> '{ruling}'))") for ruling in ("allow", "block")
    )
    hosts_df = (
        rulings_df.filter("host <> ''")
        .groupBy("host")
        .agg(*seed_weights)
        .toDF("host", "trust", "distrust")
    )
    seeds_df, seed_metrics = materialize_with_metrics(hosts_df)
    edges_df = parsed_df.filter("host <> ''").select(
        F.col("host").alias("src"), F.explode("links").alias("dst")
    )

    scaled_scores = {
        name: F.coalesce(name, F.lit(0)) * seed_metrics["rows"]
        for name in ("trust", "distrust")
    }
    scored_df = skew_join(
        rulings_df, propagate_trust(seeds_df, edges_df), ["host"], "left"
    ).withColumns(scaled_scores)
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "ruling", F.when(is_distrusted, "block").otherwise("allow")
    ).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )
