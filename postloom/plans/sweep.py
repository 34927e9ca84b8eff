"""Run the land, clean and load stages independently per search, so a sweep can stop and resume at any stage."""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.cleaning import dataset
from postloom.cleaning.validation import VALIDATED_POST_SCHEMA, validate_posts
from postloom.operators.actions import run_concurrently
from postloom.operators.bounded import collect_bounded, create_local_df
from postloom.operators.joins import union_all
from postloom.sources.checked_store import (
    ACCEPTED,
    REJECTED,
    VALIDATION_SCHEMA,
    with_outcome,
)
from postloom.sources.folders import Folder
from postloom.sources.schemas import CLEAN_POST, INPUT_SCHEMAS, fields, record
from postloom.sources.searches import Search, filter_by_collections, with_search_query
from postloom.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

# Output schema of each stage, in execution order.
STAGE_SCHEMAS = {
    "land": INPUT_SCHEMAS["raw_dataset_rows"],
    "clean": CLEAN_POST,
    "load": record(VALIDATED_POST_SCHEMA, VALIDATION_SCHEMA),
}


@dataclass(frozen=True)
class Outcome:
    stage: str
    status: Literal["succeeded", "failed"]
    rows: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class Sweep:
    """A resumable run over several searches, stored in ``path``. A stage never reruns once its output is committed."""

    spark: SparkSession
    path: str
    searches: Sequence[Search]
    source: str = dataset.SOURCE

    def _folder(self, search: Search) -> str:
        slug = re.sub("[^a-z0-9]+", "-", search.query.lower())[:40]
        return f"{self.path}/search-{slug}-{hashlib.sha256(search.query.encode()).hexdigest()[:12]}"

    def output(self, search: Search, stage: str) -> SnapshotTable:
        """Return a stage's output table. The load output is partitioned into accepted and quarantined posts."""
        partition_by = ["outcome"] if stage == "load" else []
        return SnapshotTable(
            self.spark,
            f"{self._folder(search)}/{stage}",
            STAGE_SCHEMAS[stage],
            partition_by,
        )

    def _journal(self, search: Search) -> Folder:
        return Folder(self.spark, f"{self._folder(search)}/outcomes")

    def history(self, search: Search) -> list[Outcome]:
        """Return the outcome of every stage attempt for the search, oldest first."""
        journal = self._journal(search)
        return [
            Outcome(**json.loads(journal.read(name)))
            for name in sorted(journal.names())
        ]

    def _record(self, search: Search, outcome: Outcome) -> None:
        journal = self._journal(search)
        journal.write_new(
            f"{len(list(journal.names())):06d}.json",
            json.dumps(asdict(outcome)).encode(),
        )

    def compute(self, search: Search, stage: str, raw_df: DataFrame) -> DataFrame:
        """Build a stage's DataFrame from the previous stage's stored output, or from ``raw_df`` when landing."""
        if stage == "land":
            return filter_by_collections(raw_df, [search])
        if stage == "clean":
            flat_df = dataset.flatten(self.output(search, "land").read()).withColumn(
                "search_query", F.lit(search.query)
            )
            return dataset.with_absent_counts(dataset.posts(flat_df, self.source))
        return with_outcome(validate_posts(self.output(search, "clean").read()))

    def _attempt(self, search: Search, stage: str, raw_df: DataFrame) -> Outcome:
        try:
            metrics = self.output(search, stage).replace(
                self.compute(search, stage, raw_df)
            )
            outcome = Outcome(stage, "succeeded", rows=metrics["rows"])
        except Exception as error:
            log.exception("Stage %s failed for search %r", stage, search.query)
            outcome = Outcome(stage, "failed", error=str(error))
        self._record(search, outcome)
        return outcome

    def _land_together(self, searches: Sequence[Search], raw_df: DataFrame) -> None:
        """Land the searches in one scan of the raw table. On failure, :meth:`run` retries them individually."""
        staging_name = f"landing-{uuid.uuid4().hex}"
        staging_dir = f"{self.path}/{staging_name}"
        indexed_searches = [
            Search(str(index), search.collections)
            for index, search in enumerate(searches)
        ]
        try:
            with_search_query(raw_df, indexed_searches).write.partitionBy(
                "search_query"
            ).parquet(staging_dir)
            staged_df = self.spark.read.schema(
                record(STAGE_SCHEMAS["land"], fields("search_query"))
            ).parquet(staging_dir)
            partition_sizes = collect_bounded(
                staged_df.groupBy("search_query").count(), len(searches), "searches"
            )
            row_counts = dict(zip(*partition_sizes.to_pydict().values()))
            for search, indexed_search in zip(searches, indexed_searches):
                partition_folder = Folder(
                    self.spark, f"{staging_dir}/search_query={indexed_search.query}"
                )
                partition_folder.create()
                self.output(search, "land").adopt(partition_folder.path)
                self._record(
                    search,
                    Outcome(
                        "land",
                        "succeeded",
                        rows=row_counts.get(indexed_search.query, 0),
                    ),
                )
        except Exception:
            log.exception("Landing %d searches together failed", len(searches))
        finally:
            Folder(self.spark, self.path).remove(staging_name)

    def run(
        self,
        raw_df: DataFrame,
        stop_before: Callable[[Search, str], bool] = lambda search, stage: False,
    ) -> dict[Search, Outcome]:
        """Run each search's pending stages and return the failures. Searches run concurrently and fail independently.

        ``stop_before`` is called before each stage, for example to stop a sweep at a deadline. All searches that
        have not landed yet share one scan of ``raw_df``.
        """
        pending_searches = (
            search
            for search in self.searches
            if not self.output(search, "land").exists()
        )
        if searches_to_land := [
            search for search in pending_searches if not stop_before(search, "land")
        ]:
            self._land_together(searches_to_land, raw_df)

        def run_pending_stages(search: Search) -> Outcome | None:
            for stage in STAGE_SCHEMAS:
                if self.output(search, stage).exists():
                    continue
                if stop_before(search, stage):
                    break
                outcome = self._attempt(search, stage, raw_df)
                if outcome.status == "failed":
                    return outcome
            return None

        failures = run_concurrently(self.spark, run_pending_stages, self.searches)
        return {search: failure for search, failure in failures.items() if failure}

    def report(self) -> DataFrame:
        """Count each search's landed, clean, loaded and quarantined rows from the stored stage outputs."""
        placeholders = [(search.query, None) for search in self.searches]
        stage_dfs = [
            self.output(search, stage)
            .read()
            .select(
                F.lit(search.query),
                F.col("outcome") if stage == "load" else F.lit(stage),
            )
            .toDF("search_query", "state")
            for search in self.searches
            for stage in STAGE_SCHEMAS
        ]
        states_df = union_all(
            [
                create_local_df(
                    self.spark, record(fields("search_query state")), placeholders
                ),
                *stage_dfs,
            ]
        )
        columns = {
            "landed_rows": "land",
            "clean_rows": "clean",
            "loaded_rows": ACCEPTED,
            "quarantined_rows": REJECTED,
        }
        return states_df.groupBy("search_query").agg(
            *(
                F.count_if(F.col("state") == state).alias(name)
                for name, state in columns.items()
            )
        )
