"""Side-panel filters, each scoped to some or all of the charts."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.cleaning.profiles import get_latest_profiles
from postloom.operators.joins import semi_join, union_all
from postloom.sources.inputs import LazyStar, Star
from postloom.sources.schemas import (
    CHILD_SCHEMAS,
    STAR_SCHEMAS,
    LABEL_TASKS,
    USER_COUNTS,
)

# Filter configuration passed to jobs: one mapping of :class:`Filter` fields per filter.
FilterSettings = Sequence[Mapping[str, Any]]

# Charts that count rows of the posts table, mapped to their grouping expression.
POST_CHARTS = {
    **{name: name for name in (*LABEL_TASKS, "language", "search_query", "source")},
    "day": "string(date(created_at))",
}
# Charts that count rows of a child table, mapped to that table and its grouping column.
CHILD_CHARTS = {"hashtags": ("hashtags", "tag"), "links": ("urls", "display_url")}


@dataclass(frozen=True, eq=False)
class Filter:
    """A predicate that checks whether a column ``equals`` a value, is ``one_of`` a list, or is ``between`` two bounds.

    Bounds are inclusive, and ``None`` means unbounded. The filter applies to ``charts`` (all by default),
    excluding ``except_charts``. If ``dataset`` is ``users``, it is evaluated on the current profile of the post's
    author. If it is a child table, at least one of the post's child rows must match.
    """

    column: str
    equals: Any = None
    one_of: Sequence[Any] | None = None
    between: Sequence[Any] | None = None
    charts: Collection[str] | None = None
    except_charts: Collection[str] = ()
    dataset: str = "tweets"

    def __post_init__(self) -> None:
        if (
            sum(
                criterion is not None
                for criterion in (self.equals, self.one_of, self.between)
            )
            != 1
        ):
            raise ValueError(
                f"The filter on {self.column} needs exactly one of equals, one_of and between"
            )
        if self.dataset not in STAR_SCHEMAS:
            raise ValueError(
                f"Unknown dataset {self.dataset}; the datasets are {', '.join(STAR_SCHEMAS)}"
            )

    def applies_to(self, chart: str) -> bool:
        return (
            self.charts is None or chart in self.charts
        ) and chart not in self.except_charts

    def condition(self) -> Column:
        column = F.col(self.column)
        if self.between is not None:
            low, high = self.between
            return F.lit(True if low is None else column >= low) & F.lit(
                True if high is None else column <= high
            )
        return (
            column == self.equals
            if self.one_of is None
            else column.isin(list(self.one_of))
        )


def parse_filters(settings: FilterSettings) -> list[Filter]:
    return [Filter(**config) for config in settings]


def combine_filters(filters: Iterable[Filter]) -> Column:
    return reduce(and_, (f.condition() for f in filters), F.lit(True))


def group_charts_by_filters(
    charts: Iterable[str], filters: Sequence[Filter]
) -> dict[tuple[Filter, ...], list[str]]:
    """Group charts by the filters that apply to them, so each group can share one filtered DataFrame."""
    groups = defaultdict(list)
    for chart in charts:
        groups[tuple(f for f in filters if f.applies_to(chart))].append(chart)
    return groups


def filter_posts(star: Star, filters: Sequence[Filter]) -> DataFrame:
    """Return the post records that match all filters. Filters on post columns are pushed down to the scan."""
    tweets = star["tweets"]
    for dataset in STAR_SCHEMAS:
        dataset_filters = [f for f in filters if f.dataset == dataset]
        if dataset_filters and dataset == "tweets":
            tweets = tweets.filter(combine_filters(dataset_filters))
        elif dataset_filters and dataset == "users":
            columns = dict.fromkeys(
                [
                    "user_id",
                    "username",
                    *USER_COUNTS,
                    *(f.column for f in dataset_filters),
                ]
            )
            profiles = get_latest_profiles(star["users"].select(*columns))
            tweets = semi_join(
                tweets, profiles.filter(combine_filters(dataset_filters)), ["user_id"]
            )
        elif dataset_filters:
            tweets = semi_join(
                tweets,
                star[dataset].filter(combine_filters(dataset_filters)),
                ["tweet_id"],
            )
    return tweets


def restrict_star_to_posts(star: Star, tweets: DataFrame) -> Star:
    """Restrict the star schema to the given posts and their child rows, using semi joins to avoid fan-out."""

    def load_table(name: str) -> DataFrame:
        if name in CHILD_SCHEMAS:
            return semi_join(star[name], tweets, ["tweet_id"])
        return tweets if name == "tweets" else star[name]

    return LazyStar(load_table)


def filter_star_for_chart(star: Star, settings: FilterSettings, chart: str) -> Star:
    """Apply a chart's filters to the star schema. If none apply, orphaned child rows are kept."""
    filters = [f for f in parse_filters(settings) if f.applies_to(chart)]
    return (
        restrict_star_to_posts(star, filter_posts(star, filters)) if filters else star
    )


def compute_filtered_charts(
    star: Star, charts: Sequence[str], filters: Sequence[Filter]
) -> DataFrame:
    """Return ``chart``, ``value`` and ``records`` for the given charts. Post charts share their filtered scans."""
    if not charts or set(charts) - {*POST_CHARTS, *CHILD_CHARTS}:
        raise ValueError(
            f"Choose charts among {', '.join([*POST_CHARTS, *CHILD_CHARTS])}"
        )
    post_filters = [f for f in filters if f.dataset == "tweets"]
    join_filters = [f for f in filters if f not in post_filters]
    chart_dfs = []
    for group_filters, group in group_charts_by_filters(
        filter(POST_CHARTS.get, charts), join_filters
    ).items():
        predicates = {
            chart: combine_filters(f for f in post_filters if f.applies_to(chart))
            for chart in group
        }
        value_cols = (
            F.when(predicates[chart], F.expr(POST_CHARTS[chart])).alias(chart)
            for chart in group
        )
        chart_values = (
            filter_posts(star, group_filters)
            .filter(reduce(or_, predicates.values()))
            .select(*value_cols)
        )
        chart_dfs.append(
            chart_values.unpivot([], group, "chart", "value").filter(
                "value IS NOT NULL"
            )
        )
    for group_filters, group in group_charts_by_filters(
        filter(CHILD_CHARTS.get, charts), filters
    ).items():
        filtered_star = restrict_star_to_posts(star, filter_posts(star, group_filters))
        for chart in group:
            table, col = CHILD_CHARTS[chart]
            chart_dfs.append(
                filtered_star[table]
                .select(F.lit(chart), col)
                .toDF("chart", "value")
                .filter("value <> ''")
            )
    return (
        union_all(chart_dfs)
        .groupBy("chart", "value")
        .agg(F.count("*").alias("records"))
    )
