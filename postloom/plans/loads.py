"""End-to-end API and dataset loads, from raw documents through the clean tables into the warehouse.

Both write to the warehouse tables under the data directory ``root``, so running both integrates the sources
for downstream jobs. Each stage is idempotent and inserts only missing rows, so a failed load is recovered by
rerunning it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.cleaning import api, dataset
from postloom.labelling.labeller import Labeller
from postloom.plans.warehouse import load_star, open_warehouse, select_searches
from postloom.sources.database import Database, TableSpec
from postloom.sources.inputs import Star
from postloom.sources.searches import Search


@dataclass(frozen=True)
class LoadResult:
    warehouse: Database
    inserted: dict[str, int]


def store_clean_tables(star: Star, location: str, specs: Sequence[TableSpec]) -> Star:
    """Add a cleaned batch to the clean tables and return only that batch, not the full tables."""
    write_results = Database(star["tweets"].sparkSession, location, specs).absorb(star)
    return {name: result.offered for name, result in write_results.items()}


def load_api(
    pages: DataFrame,
    root: str,
    labeller: Labeller,
    search_query: str = api.SEARCH_QUERY,
    language: str = api.LANGUAGE,
    database: str | None = None,
    max_rejected_ratio: float | None = None,
) -> LoadResult:
    """Load API pages. Posts are filtered to the classifiers' ``language``; the other tables are not filtered."""
    clean_tables = store_clean_tables(
        api.clean_star(pages, search_query=search_query),
        f"{root}/clean_api",
        api.CLEAN_TABLES,
    )
    selected = {
        **clean_tables,
        "tweets": clean_tables["tweets"].filter(F.col("language") == language),
    }
    warehouse = open_warehouse(pages.sparkSession, root, selected, database)
    return LoadResult(
        warehouse, load_star(warehouse, selected, labeller, max_rejected_ratio)
    )


def load_dataset(
    raw_df: DataFrame,
    searches: Sequence[Search],
    root: str,
    labeller: Labeller,
    source: str = dataset.SOURCE,
    database: str | None = None,
    max_rejected_ratio: float | None = None,
    split_lists: bool = False,
) -> LoadResult:
    """Load the dataset export for all ``searches`` in one batch, without filtering by language."""
    star = dataset.clean_star(raw_df, searches, source)
    clean_tables = store_clean_tables(
        star, f"{root}/clean_dataset", dataset.CLEAN_TABLES
    )
    selected = select_searches(
        clean_tables, source, [search.query for search in searches]
    )
    if split_lists:
        selected = dataset.explode_list_fields(selected)
    warehouse = open_warehouse(raw_df.sparkSession, root, selected, database)
    return LoadResult(
        warehouse, load_star(warehouse, selected, labeller, max_rejected_ratio)
    )
