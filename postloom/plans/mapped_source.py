"""Load an additional source into the warehouse from a column mapping, without source-specific code."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.cleaning.validation import validate_posts
from postloom.functions.times import parse_time_as
from postloom.labelling.labeller import Labeller
from postloom.operators.lineage import materialize
from postloom.plans.warehouse import load_validated
from postloom.sources.checked_store import is_valid_row
from postloom.sources.database import Database
from postloom.sources.schemas import PAYLOAD, POST_COUNTS

_REQUIRED_COLUMNS = ("tweet_id", "user_id", "created_at", "language", "text")


@dataclass(frozen=True)
class SourceMapping:
    """Schema mapping for a source. ``columns`` maps each post column, and optionally ``tags``, to a source column.

    Unmapped count columns default to 0. ``time_format`` is a Spark datetime pattern.
    """

    source: str
    search_query: str
    columns: Mapping[str, str]
    time_format: str
    list_separator: str

    def __post_init__(self) -> None:
        if missing := set(_REQUIRED_COLUMNS) - set(self.columns):
            raise ValueError(f"The mapping lacks {', '.join(sorted(missing))}")
        if unknown := set(self.columns) - {*_REQUIRED_COLUMNS, *POST_COUNTS, "tags"}:
            raise ValueError(f"A post has no {', '.join(sorted(unknown))}")

    def _field(self, name: str) -> Column:
        return F.try_element_at(PAYLOAD, F.lit(self.columns.get(name)).cast("string"))

    def _count(self, name: str) -> Column:
        text = self._field(name)
        return (
            F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))
            if name in self.columns
            else F.lit(0)
        )

    def checked_posts(self, raw_df: DataFrame) -> DataFrame:
        """Parse and validate raw records as posts with ``tags`` and ``reasons``. Invalid rows keep the raw ``fields``."""
        posts = raw_df.select(
            F.lit(self.source).alias("source"),
            F.lit(self.search_query).alias("search_query"),
            *(self._field(name).alias(name) for name in (*_REQUIRED_COLUMNS, "tags")),
            *(self._count(name).alias(name) for name in POST_COUNTS),
            F.to_json(PAYLOAD).alias("fields"),
        )
        validated = validate_posts(
            posts, lambda text: parse_time_as(text, self.time_format)
        )
        return validated.withColumn("fields", F.when(~is_valid_row(), F.col("fields")))

    def load(
        self, raw_df: DataFrame, warehouse: Database, labeller: Labeller
    ) -> dict[str, int]:
        """Insert new posts and hashtags into the warehouse, quarantine invalid rows, and return counts of both."""
        validated = materialize(self.checked_posts(raw_df).drop("raw_created_at"))
        separator_regex = "".join(
            rf"\x{{{ord(character):x}}}" for character in self.list_separator
        )
        tags = validated.filter(is_valid_row()).select(
            "tweet_id",
            F.explode(F.split("tags", separator_regex)).alias("tag"),
            "reasons",
        )
        tables = {
            "tweets": validated.drop("tags").distinct(),
            "hashtags": tags.filter("tag <> ''").distinct(),
        }
        return load_validated(warehouse, tables, labeller)
