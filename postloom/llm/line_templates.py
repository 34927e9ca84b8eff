"""Line deduplication using a log-template tree, based on Drain (He, Zhu, Zheng and Lyu, 2017).

Lines are tokenized on whitespace, and any token containing a digit is masked as a variable, ``<*>``. The tree
has a fixed depth: each line is routed to a *leaf* by its token count and then by its leading tokens. The
remaining tokens are split into a few equal parts, and the line matches every template that masks some of
those parts while retaining enough literal tokens.

Drain merges lines sequentially, so its templates depend on input order and a leaf cannot be distributed.
Here each line generates its candidate templates independently. Finding frequent templates is then a simple
count, which gives the same result regardless of how the corpus is partitioned or how large a leaf is.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.rows import let, unwrap_rows, wrap_rows
from postloom.operators.bounded import broadcast_if_small
from postloom.operators.joins import skew_join
from postloom.operators.lineage import materialize

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"


@dataclass(frozen=True)
class LineTemplateFilter:
    """Drops lines whose template occurs in at least ``min_docs`` distinct texts.

    Exact duplicate texts count once and get the same result. With ``keep_first``, the text with the smallest id
    among those matching a template keeps its lines, so no content is removed from the corpus entirely.

    ``leading_tokens`` is the tree depth below the token-count level. A template masks at most ``variable_parts``
    of the ``parts`` and must leave ``min_literal_percent`` of the tokens literal. If it masks any part, it must
    also leave at least ``min_literal_tokens``. A mostly numeric line only matches itself as a template.
    """

    min_docs: int = 10
    keep_first: bool = False
    leading_tokens: int = 2
    parts: int = 4
    variable_parts: int = 2
    min_literal_percent: int = 50
    min_literal_tokens: int = 4

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the cleaned ``text``, ``n_lines``, ``n_dropped`` and the ``dropped`` lines for each row.

        Each dropped line has a zero-based ``line_no`` and its most specific frequent ``template``. Texts are split
        on line feeds. Blank lines are always retained, and retained lines are unchanged. A null text stays null
        and has no lines. Duplicate rows get the same result, and null ids sort last. Other columns are ignored.
        """
        dropped_details = let(
            F.col("lines"),
            lambda lines: F.transform("dropped", lambda x: self._described(lines, x)),
        )
        return self._cleaned(docs, docs.select("doc_id", "text")).select(
            "doc_id",
            F.col("remaining").alias("text"),
            F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.size("dropped").cast("long").alias("n_dropped"),
            dropped_details.alias("dropped"),
        )

    def drop_lines(self, docs: DataFrame) -> DataFrame:
        """Remove frequent lines from ``text`` and drop rows that become blank as a result. Preserves all columns."""
        cleaned = self._cleaned(docs, wrap_rows(docs, "text"))
        retained = cleaned.filter(
            (F.size("dropped") == 0) | F.col("remaining").rlike(r"\S")
        )
        return unwrap_rows(
            retained.select(
                F.col("row").withField("text", F.col("remaining")).alias("row")
            )
        )

    def _cleaned(self, docs: DataFrame, rows: DataFrame) -> DataFrame:
        to_drop = (
            self._recurring_lines(docs)
            .groupBy("digest")
            .agg(
                F.array_sort(F.collect_list(F.struct("line_no", "blanked"))).alias(
                    "dropped"
                )
            )
        )
        joined = skew_join(
            rows.withColumn("digest", _digest()),
            to_drop.hint("shuffle_hash"),
            ["digest"],
            "left",
        )
        split_df = joined.withColumns(
            {
                "lines": F.split("text", "\n"),
                "dropped": F.coalesce("dropped", F.array()),
            }
        )

        def remove_dropped_lines(lines: Column) -> Column:
            retained_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped.line_no")
            )
            return F.array_join(
                F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        cleaned_text = let(F.col("lines"), remove_dropped_lines)
        return split_df.withColumn(
            "remaining",
            F.when(F.size("dropped") > 0, cleaned_text).otherwise(F.col("text")),
        )

    def _recurring_lines(self, docs: DataFrame) -> DataFrame:
        """Return the text ``digest``, ``line_no`` and ``blanked`` (bitmask of masked parts) for each line to drop."""
        lines = materialize(self._parsed(docs))
        frequent_leaves = (
            lines.groupBy("leaf")
            .count()
            .filter(F.col("count") >= self.min_docs)
            .select("leaf")
        )
        pruned = materialize(
            skew_join(
                lines,
                broadcast_if_small(materialize(frequent_leaves)),
                ["leaf"],
                "left_semi",
            )
        )
        candidates = pruned.select(
            "doc_id", "digest", "line_no", F.inline(self._templates())
        ).filter("template IS NOT NULL")

        occurrences = candidates.groupBy("template", "digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        first_digest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))[
            "digest"
        ]
        frequent_templates = (
            occurrences.groupBy("template")
            .agg(F.count("*").alias("texts"), first_digest.alias("first"))
            .filter(F.col("texts") >= self.min_docs)
        )
        is_exempt = F.lit(self.keep_first) & (F.col("first") == F.col("digest"))
        matched = skew_join(
            candidates, frequent_templates.hint("shuffle_hash"), ["template"]
        ).filter(~is_exempt)
        most_specific = F.min(
            F.col("blanked") - F.shiftleft(F.col("literal").cast("long"), self.parts)
        )
        return matched.groupBy("digest", "line_no").agg(
            F.pmod(most_specific, 1 << self.parts).alias("blanked")
        )

    def _parsed(self, docs: DataFrame) -> DataFrame:
        """Parse each non-blank line into its ``leaf``, its ``size``, and a hash and literal token count per part."""
        hashed_docs = docs.select("doc_id", "text", _digest().alias("digest"))
        lines = hashed_docs.select(
            "doc_id",
            "digest",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        tokens = F.col("tokens")
        leading, *parts = self._cut(tokens)
        hashes = [
            F.xxhash64(part).alias(f"hash_{index}") for index, part in enumerate(parts)
        ]
        literal_counts = [
            _literal_count(part).alias(f"literal_{index}")
            for index, part in enumerate(parts)
        ]
        return (
            lines.filter(F.col("line").rlike(r"\S"))
            .withColumn("tokens", self._tokens(F.col("line")))
            .select(
                "doc_id",
                "digest",
                "line_no",
                F.xxhash64(F.size(tokens), leading).alias("leaf"),
                F.size(tokens).alias("size"),
                _literal_count(leading).alias("literal_leading"),
                *hashes,
                *literal_counts,
            )
        )

    def _tokens(self, line: Column) -> Column:
        """Tokenize a line, with a fast path for the common case of no digits and no whitespace other than spaces."""

        def split(text: Column, separator: str = r"\s+") -> Column:
            return F.array_remove(F.split(text, separator), "")

        masked = split(F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD))
        is_maskable = 100 * _literal_count(masked) >= self.min_literal_percent * F.size(
            masked
        )
        is_plain = line.rlike(r"\A[^\d\t-\r]*+\z")
        return F.when(is_plain, split(line, " ")).otherwise(
            F.when(is_maskable, masked).otherwise(split(line))
        )

    def _cut(self, tokens: Column) -> list[Column]:
        """Split ``tokens`` into the leading tokens followed by ``parts`` slices of roughly equal size."""
        n_trailing = F.greatest(F.size(tokens) - self.leading_tokens, F.lit(0))
        bounds = [
            (n_trailing * (index / self.parts)).cast("int")
            for index in range(self.parts + 1)
        ]
        parts = (
            F.slice(tokens, self.leading_tokens + start + 1, end - start)
            for start, end in pairwise(bounds)
        )
        return [F.slice(tokens, 1, self.leading_tokens), *parts]

    def _templates(self) -> Column:
        """Build a template for each combination of masked parts. Its hash is null if too few literal tokens remain."""

        def build_template(masked_parts: tuple[int, ...]) -> Column:
            fixed_parts = [
                index for index in range(self.parts) if index not in masked_parts
            ]
            n_literal = sum(
                (F.col(f"literal_{index}") for index in fixed_parts),
                F.col("literal_leading"),
            )
            is_valid = (n_literal >= self.min_literal_tokens) & (
                100 * n_literal >= self.min_literal_percent * F.col("size")
            )
            bitmask = F.lit(sum(1 << index for index in masked_parts))
            key = F.xxhash64(
                "leaf", bitmask, *(f"hash_{index}" for index in fixed_parts)
            )
            key = F.when(is_valid, key) if masked_parts else key
            return F.struct(
                key.alias("template"),
                bitmask.alias("blanked"),
                n_literal.alias("literal"),
            )

        masks_by_size = (
            combinations(range(self.parts), count)
            for count in range(self.variable_parts + 1)
        )
        return F.array(
            *(
                build_template(masked_parts)
                for masks in masks_by_size
                for masked_parts in masks
            )
        )

    def _described(self, lines: Column, dropped_line: Column) -> Column:
        def render_template(tokens: Column) -> Column:
            leading, *parts = self._cut(tokens)
            rendered_parts = (
                F.when(
                    F.getbit(dropped_line["blanked"], F.lit(index)) == 0, part
                ).otherwise(F.array_repeat(F.lit(WILDCARD), F.size(part)))
                for index, part in enumerate(parts)
            )
            return F.array_join(F.concat(leading, *rendered_parts), " ")

        template = let(self._tokens(lines[dropped_line["line_no"]]), render_template)
        return F.struct(
            dropped_line["line_no"].alias("line_no"), template.alias("template")
        )


def _digest() -> Column:
    return F.unhex(F.md5("text"))


def _literal_count(tokens: Column) -> Column:
    return F.size(
        F.when(
            F.array_contains(tokens, WILDCARD), F.array_remove(tokens, WILDCARD)
        ).otherwise(tokens)
    )
