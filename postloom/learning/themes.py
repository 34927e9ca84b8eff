"""Discover themes as clusters of words that co-occur significantly more often than expected by chance.

Posts are too short for per-document mixture models: they have two or three informative words among twenty
uninformative ones. The words are therefore clustered directly, in three steps that use only joins and counts:

1. Build a graph of significantly co-occurring word pairs, and use its communities as seed themes.
2. Merge seeds that co-occur significantly.
3. Assign each word to the theme whose other words it co-occurs with most significantly.

Each *corpus*, such as one search query in one language, is analysed independently. The significance threshold
grows with its vocabulary size to prevent spurious themes; a corpus with too few posts yields none.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.functions.sentiment import net_sentiment, post_counts
from postloom.functions.text import tokenize_words
from postloom.graph.grouping import label_propagation
from postloom.operators.bounded import collect_bounded, create_local_df
from postloom.operators.cooccurrence import count_repeated_pairs
from postloom.operators.joins import skew_join
from postloom.operators.lineage import materialize, materialize_with_metrics
from postloom.operators.partitions import partition_count_for_rows
from postloom.operators.ranking import max_row_per_key, top_n_per_group

MIN_POSTS_PER_WORD = 3
MIN_THEME_WORDS = 3
# In a large corpus even tiny effects are significant, so also require this ratio of observed to expected count.
MIN_LIFT = 1.5
# A word pair must be this many times less likely than a word-theme association, as far more pairs are tested.
PAIR_SMOOTHING = 5
SEED_VOTES = 5
NO_THEME = 0
# Out-of-vocabulary term id, shared by all words that appear in too few posts.
RARE_TERM = 0
RANGE_BITS = 10


def _poisson_surprisal() -> Column:
    """Return the negative log Poisson probability of ``observed`` given ``expected``, or 0 below ``MIN_LIFT``."""
    observed = F.col("observed")
    expected = F.col("expected")
    surprisal = (
        observed * F.log(observed / expected)
        - observed
        + expected
        + F.log(2 * math.pi * observed) / 2
    )
    return F.when(observed >= MIN_LIFT * expected, surprisal).otherwise(0)


def _content_words() -> Column:
    """Return a post's distinct words, excluding links, handles, stop words and the words of its search query."""
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return F.array_except(
        tokenize_words(F.col("text")),
        F.concat(tokenize_words(F.col("search_query")), stop_words),
    )


def _explode_words(posts: DataFrame) -> DataFrame:
    """Explode to one row per ``word`` (null if a post has none), with a hash of corpus and word as the join ``key``."""
    exploded = posts.select(
        "*", F.size("words").alias("size"), F.explode_outer("words").alias("word")
    )
    return exploded.withColumn("key", F.xxhash64("corpus", "word")).drop("words")


def _build_vocabulary(occurrences: DataFrame) -> DataFrame:
    """Return each frequent ``term`` with post and co-occurrence counts, corpus totals and the threshold (``bar``)."""
    pair_count = F.sum(F.col("size") - 1).alias("partners")
    is_frequent = F.col("posts") >= MIN_POSTS_PER_WORD
    word_counts = occurrences.groupBy("corpus", "key", "word").agg(
        F.count("*").alias("posts"), pair_count
    )
    words, metrics = materialize_with_metrics(
        word_counts, usable=F.count_if(is_frequent)
    )
    corpus_stats = words.groupBy("corpus").agg(
        F.sum("posts").alias("all_uses"),
        F.sum("partners").alias("all_partners"),
        F.log(F.count_if(is_frequent)).alias("bar"),
    )
    return skew_join(
        _with_term_ids(words.filter(is_frequent), metrics["usable"]),
        corpus_stats,
        ["corpus"],
    )


def _with_term_ids(words: DataFrame, num_words: int) -> DataFrame:
    """Assign sequential ``term`` ids from 1 in key order. They are much cheaper to shuffle than the hash keys.

    Keys are bucketed evenly by their leading bits, so the buckets can be numbered in parallel.
    """
    bucketed = words.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    bucket_sizes = (
        collect_bounded(bucketed.groupBy("range").count(), 2**RANGE_BITS, "ranges")
        .sort_by("range")
        .to_pydict()
    )
    offsets = zip(bucket_sizes["range"], accumulate(bucket_sizes["count"], initial=0))
    offsets_df = create_local_df(
        words.sparkSession, StructType.fromDDL("range long, before long"), offsets
    )
    term_id = F.col("before") + F.row_number().over(
        Window.partitionBy("range").orderBy("key")
    )
    compact_id = term_id.cast("int" if num_words < 2**31 else "long")
    return bucketed.join(F.broadcast(offsets_df), "range").select(
        *words.columns, compact_id.alias("term")
    )


def _build_baskets(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Collect the term ids of all words in each ``post`` into ``terms``."""
    post_terms = skew_join(
        occurrences.select("post", "key"),
        vocabulary.select("key", "term"),
        ["key"],
        "left",
    )
    return post_terms.groupBy("post").agg(
        F.collect_list(F.coalesce("term", F.lit(RARE_TERM))).alias("terms")
    )


def _find_seed_themes(baskets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``term`` and seed ``theme`` from label propagation over significantly co-occurring pairs."""
    items = baskets.selectExpr("post AS basket", "explode(terms) AS item").filter(
        F.col("item") != RARE_TERM
    )
    pairs = count_repeated_pairs(items).toDF("src", "dst", "observed")
    pairs = skew_join(
        pairs,
        vocabulary.selectExpr("term AS src", "partners / all_partners AS share", "bar"),
        ["src"],
    )
    pairs = skew_join(pairs, vocabulary.selectExpr("term AS dst", "partners"), ["dst"])
    edges = pairs.withColumn("expected", F.col("share") * F.col("partners")).filter(
        _poisson_surprisal() >= F.col("bar") + math.log(PAIR_SMOOTHING)
    )
    return label_propagation(edges.withColumn("weight", F.lit(1)), SEED_VOTES).toDF(
        "term", "theme"
    )


def _theme_cooccurrence(
    occurrences: DataFrame, theme_terms: DataFrame, group_col: str, totals: DataFrame
) -> DataFrame:
    """Compute ``observed`` and ``expected`` counts of a word co-occurring with another word of each ``theme``.

    ``group_col`` is ``term`` or ``own`` (the word's current theme), and is also the join key for ``totals``.
    ``share`` is the co-occurrence rate over all words in the corpus. ``occurrences`` already partitioned by post
    are not reshuffled.
    """
    labelled = skew_join(occurrences, theme_terms.toDF("term", "own"), ["term"], "left")
    post_themes = (
        labelled.filter("own IS NOT NULL")
        .groupBy("post", F.col("own").alias("theme"))
        .count()
    )
    cooccurrences = (
        labelled.hint("merge")
        .join(post_themes, "post")
        .filter("count > int(own <=> theme)")
    )
    counts = materialize(
        cooccurrences.groupBy(group_col, "theme").agg(F.count("*").alias("observed"))
    )
    theme_totals = materialize(
        counts.groupBy("theme").agg(F.sum("observed").alias("reach"))
    )
    with_totals = skew_join(
        skew_join(counts, theme_totals, ["theme"]), totals, [group_col]
    )
    share = F.col("reach") / F.col("all_uses")
    return with_totals.withColumns({"share": share, "expected": share * F.col("posts")})


def _merge_seed_themes(
    occurrences: DataFrame, vocabulary: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Merge each seed into the most prevalent seed that it significantly co-occurs with, which may be itself."""
    seeds = seeds.toDF("term", "own")
    seed_totals = (
        seeds.join(vocabulary, "term")
        .groupBy("own", "all_uses", "bar")
        .agg(F.sum("posts").alias("posts"))
    )
    candidates = _theme_cooccurrence(
        occurrences, seeds, "own", materialize(seed_totals)
    ).filter((_poisson_surprisal() >= F.col("bar")) | (F.col("own") == F.col("theme")))
    merge_targets = max_row_per_key(candidates.select("own", "share", "theme"), ["own"])
    return skew_join(seeds, merge_targets, ["own"]).select("term", "theme")


def _expand_themes(
    occurrences: DataFrame, vocabulary: DataFrame, theme_terms: DataFrame
) -> DataFrame:
    """Assign each term to the ``theme`` with the highest surprisal (``surprise``), if any is significant."""
    cooccurrences = _theme_cooccurrence(occurrences, theme_terms, "term", vocabulary)
    significant = cooccurrences.withColumn("surprise", _poisson_surprisal()).filter(
        "surprise >= bar AND surprise > 0"
    )
    candidates = significant.select(
        "corpus", "bar", "term", "key", "word", "theme", "surprise"
    )
    return max_row_per_key(candidates, ["term"], ["surprise"])


def _rank_significant_themes(theme_terms: DataFrame) -> DataFrame:
    """Return each significant ``theme`` with ``n_words`` and its rank within the corpus (``number``).

    Some word combinations look like a theme by chance. To correct for multiple comparisons, the total surprisal,
    halved because each co-occurrence is counted twice, must reach the log of the number of possible combinations.
    """
    n_words = F.count("*").alias("n_words")
    evidence = F.round(F.sum("surprise") / 2, 6).alias("evidence")
    themes = theme_terms.groupBy("corpus", "bar", "theme").agg(n_words, evidence)
    significant = themes.filter(
        f"n_words >= {MIN_THEME_WORDS} AND evidence >= n_words * (bar - ln(n_words) + 1)"
    )
    rank_window = Window.partitionBy("corpus").orderBy(F.desc("evidence"), "theme")
    return significant.select(
        "theme", "n_words", F.row_number().over(rank_window).alias("number")
    )


def extract_theme_terms(posts: DataFrame) -> DataFrame:
    """Cluster the ``words`` of posts per ``corpus``, returning each assigned ``term``, its ``theme`` and ``surprise``.

    Themes are numbered from 1 within each corpus, most significant first. Posts with the same words are
    deduplicated, so that one viral post does not become a theme.
    """
    # Words contain no spaces, and a joined string is half the shuffle size of an array.
    texts = posts.filter("size(words) > 0").select(
        "corpus", F.array_join(F.sort_array("words"), " ").alias("text")
    )
    deduplicated = texts.distinct().select(
        "corpus", F.split("text", " ").alias("words")
    )
    posts_with_ids, metrics = materialize_with_metrics(
        deduplicated.withColumn("post", F.monotonically_increasing_id()),
        uses=F.zeroifnull(F.sum(F.size("words"))),
    )
    post_words = _explode_words(posts_with_ids)
    vocabulary = materialize(_build_vocabulary(post_words))
    baskets = materialize(_build_baskets(post_words, vocabulary))
    repartitioned = baskets.repartition(
        partition_count_for_rows(posts.sparkSession, metrics["uses"]), "post"
    )
    occurrences = repartitioned.select("post", F.explode("terms").alias("term"))

    seeds = _find_seed_themes(baskets, vocabulary)
    theme_terms = materialize(
        _expand_themes(
            occurrences,
            vocabulary,
            materialize(_merge_seed_themes(occurrences, vocabulary, seeds)),
        )
    )
    ranked = skew_join(
        theme_terms, _rank_significant_themes(theme_terms), ["theme"]
    ).drop("theme", "bar", "term")
    return ranked.withColumnsRenamed({"number": "theme", "key": "term"})


def build_theme_report(
    posts: DataFrame, corpus_cols: Sequence[str], words_per_theme: int
) -> DataFrame:
    """Report the top ``words``, total ``n_words``, post counts and sentiment per corpus and ``theme``.

    Each post is assigned to the theme with the most matching words, including words outside the top list; ties
    go to the lowest theme number. Unmatched posts are assigned to theme 0, so every post is counted.
    """
    tokenized = posts.select(
        F.struct(*corpus_cols).alias("corpus"),
        "tweet_id",
        "sentiment",
        _content_words().alias("words"),
    )
    tokenized = materialize(
        tokenized.withColumn("post", F.monotonically_increasing_id())
    )
    theme_terms = materialize(extract_theme_terms(tokenized))

    matches = skew_join(
        _explode_words(tokenized),
        theme_terms.selectExpr("term AS key", "theme"),
        ["key"],
    )
    match_counts = matches.groupBy("post", "theme").agg(F.count("*").alias("words"))
    best_themes = match_counts.groupBy("post").agg(
        F.min(F.struct(-F.col("words"), "theme"))["theme"].alias("theme")
    )
    assigned = tokenized.join(best_themes, "post", "left").fillna(NO_THEME, "theme")
    theme_stats = (
        assigned.groupBy("corpus", "theme")
        .agg(*post_counts())
        .withColumn("net_sentiment", net_sentiment())
    )

    top_words = top_n_per_group(
        theme_terms, ["corpus", "theme"], [F.desc("surprise"), "word"], words_per_theme
    )
    word_lists = top_words.groupBy("corpus", "theme", "n_words").agg(
        F.array_sort(F.collect_list(F.struct("rank", "word")))["word"].alias("words")
    )
    return theme_stats.join(word_lists, ["corpus", "theme"], "left").select(
        "corpus.*",
        "theme",
        F.coalesce("words", F.array()).alias("words"),
        F.zeroifnull("n_words").alias("n_words"),
        *theme_stats.columns[2:],
    )
