"""Licence detection: match passages against templates using the Dice coefficient of their word bigram sets.

The scan is a single projection of built-in functions, so it needs no shuffle or Python workers on the executors.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm.licence_templates import TEMPLATES
from postloom.llm.rows import let

MIN_DICE_PERCENT = 80
MAX_TEMPLATE_CHARS = 2_000_000

_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?;])\s+(?=\p{L})"
_RUN_BREAK = "\x1e"


def bigrams(text: Column) -> Column:
    """Return the hashes of the distinct word bigrams in ``text``.

    Words are lowercased alphanumeric tokens, with "licence" normalised to "license". Punctuation, comment
    markers and line breaks therefore do not affect the result.
    """
    words = F.array_remove(
        F.split(
            F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
            r"[^\p{L}\p{N}]+",
        ),
        "",
    )

    def hash_bigrams(tokens: Column) -> Column:
        return F.transform(
            F.slice(tokens, 2, F.size(tokens)),
            lambda token, i: F.xxhash64(tokens[i], token),
        )

    return F.array_distinct(let(words, hash_bigrams))


class _TemplateMatcher:
    """Matches text against licence templates embedded as literals in the query plan."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        min_percent: int,
    ):
        if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"Templates may hold {MAX_TEMPLATE_CHARS:,} characters; scan for more in several passes"
            )
        templates_json = json.dumps(
            [{"license": licence, "text": text} for licence, text in templates]
        )
        templates_col = F.from_json(
            F.lit(templates_json), "array<struct<license string, text string>>"
        )
        templates_df = spark.range(1).select(F.inline(templates_col))
        rows = (
            templates_df.select("license", bigrams(F.col("text")).alias("bigrams"))
            .filter("size(bigrams) > 0")
            .collect()
        )
        bigrams_json = F.lit(json.dumps([row.asDict() for row in rows]))
        self.all = F.from_json(
            bigrams_json, "array<struct<license string, bigrams array<long>>>"
        )
        self.vocabulary = sorted({bigram for row in rows for bigram in row.bigrams})
        self.min_percent = min_percent

    def known(self, text_bigrams: Column) -> Column:
        return F.filter(text_bigrams, lambda bigram: bigram.isin(self.vocabulary))

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 200 * overlap >= self.min_percent * (size + other_size)

    def candidates(self, text: Column) -> Column:
        """Return the templates that could match in the best case: a passage containing only the shared bigrams."""

        def filter_templates(known_bigrams: Column) -> Column:
            def has_min_overlap(template: Column) -> Column:
                size = F.size(template["bigrams"])
                overlap = F.size(F.array_intersect(template["bigrams"], known_bigrams))
                min_overlap = size * self.min_percent / (200 - self.min_percent)
                return (F.size(known_bigrams) >= min_overlap) & (overlap >= min_overlap)

            return F.filter(self.all, has_min_overlap)

        return let(self.known(bigrams(text)), filter_templates)

    def passages(self, text: Column, candidates: Column) -> Column:
        """Return the full text, its paragraphs, lines and sentences, and line runs of mostly candidate bigrams."""

        def split_line_runs(candidate_bigrams: Column) -> Column:
            def has_high_overlap(line_bigrams: Column) -> Column:
                return 2 * F.size(
                    F.array_intersect(candidate_bigrams, line_bigrams)
                ) >= F.size(line_bigrams)

            def mask_unmatched_line(line: Column) -> Column:
                return F.when(let(bigrams(line), has_high_overlap), line).otherwise(
                    _RUN_BREAK
                )

            return F.split(
                F.array_join(
                    F.transform(F.split(text, "\n"), mask_unmatched_line), "\n"
                ),
                _RUN_BREAK,
            )

        splits = (
            F.split(text, pattern)
            for pattern in (_PARAGRAPH_BREAK, "\n", _SENTENCE_BREAK)
        )
        passages = F.concat(
            F.array(text),
            *splits,
            let(F.array_distinct(F.flatten(candidates["bigrams"])), split_line_runs),
        )
        return F.array_distinct(
            F.transform(passages, lambda passage: F.btrim(passage, F.lit(" \t\r\n")))
        )

    def best_match(self, passage: Column, candidates: Column) -> Column:
        """Return the top-scoring match that meets the threshold, or null. Ties are broken by licence name."""

        def find_best_match(passage_bigrams: Column) -> Column:
            size = F.size(passage_bigrams)

            def passes_size_filter(template: Column) -> Column:
                template_size = F.size(template["bigrams"])
                return self._enough(F.least(size, template_size), size, template_size)

            def score_template(template: Column) -> Column:
                overlap = F.size(
                    F.array_intersect(passage_bigrams, template["bigrams"])
                )
                template_size = F.size(template["bigrams"])
                match = F.struct(
                    (-2 * overlap / (size + template_size)).alias("minus_dice"),
                    template["license"].alias("license"),
                    overlap.alias("shared"),
                    passage.alias("passage"),
                )
                return F.when(self._enough(overlap, size, template_size), match)

            return F.array_min(
                F.transform(F.filter(candidates, passes_size_filter), score_template)
            )

        return let(bigrams(passage), find_best_match)


def _select_best_matches(matches: Column) -> Column:
    """Return the best match per licence, sorted by descending bigram overlap.

    A match is dropped if its passage is contained in a longer match with an equal or higher Dice score.
    """

    def is_subsumed(match: Column) -> Column:
        def subsumes_match(other: Column) -> Column:
            strictly_contains = (other["passage"] != match["passage"]) & other[
                "passage"
            ].contains(match["passage"])
            return strictly_contains & (other["minus_dice"] <= match["minus_dice"])

        return F.exists(matches, subsumes_match)

    def add_sort_key(match: Column) -> Column:
        output_fields = {
            "license": match["license"],
            "dice": -match["minus_dice"],
            "passage": match["passage"],
        }
        output_struct = F.struct(
            *(value.alias(name) for name, value in output_fields.items())
        )
        return F.struct(
            -match["shared"], match["minus_dice"], output_struct.alias("match")
        )

    def deduplicate_by_licence(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda match, i: F.array_position(ranked["license"], match["license"])
            == i + 1,
        )

    maximal_matches = F.filter(matches, lambda match: ~is_subsumed(match))
    return let(
        F.array_sort(F.transform(maximal_matches, add_sort_key))["match"],
        deduplicate_by_licence,
    )


def scan_licences(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice_percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Detect licences in each document, returning ``doc_id``, ``license``, ``dice`` and ``matches``.

    ``matches`` holds one (``license``, ``dice``, ``passage``) struct per matched licence; the top-level
    ``license`` and ``dice`` come from the first. ``templates`` are (licence name, template text) pairs.

    Passages are the full text, each paragraph, line and sentence, and each run of lines resembling licence text.
    Size bounds prune templates per document and again per passage, without false negatives. Null, empty and
    unmatched texts yield a null ``license`` and ``dice`` and an empty ``matches`` array. Rows are scanned
    independently, so duplicate rows and null ids get no special handling. Other columns are ignored.
    """
    matcher = _TemplateMatcher(docs_df.sparkSession, templates, min_dice_percent)
    text = F.coalesce("text", F.lit(""))

    def find_matches(candidates: Column) -> Column:
        passages = F.when(
            F.size(candidates) > 0, matcher.passages(text, candidates)
        ).otherwise(F.array())
        passage_matches = F.transform(
            passages, lambda passage: matcher.best_match(passage, candidates)
        )
        return let(F.array_compact(passage_matches), _select_best_matches)

    matches_df = docs_df.select(
        "doc_id", let(matcher.candidates(text), find_matches).alias("matches")
    )
    top_match = F.get("matches", 0)
    return matches_df.select(
        "doc_id",
        top_match["license"].alias("license"),
        top_match["dice"].alias("dice"),
        "matches",
    )
