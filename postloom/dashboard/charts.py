"""Charts that analysts define without SQL, and file-based storage for their definitions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.dashboard.filters import FilterSettings, combine_filters, parse_filters
from postloom.dashboard.workbench import Workbench
from postloom.functions.names import quoted
from postloom.functions.times import day_start, hour_start, week_start
from postloom.sources.folders import Folder

AGGREGATES = {
    "count": F.count,
    "count_distinct": F.count_distinct,
    "sum": F.sum,
    "mean": F.avg,
    "median": F.median,
    "min": F.min,
    "max": F.max,
}
GRAINS = {
    None: lambda ts: F.lit(None),
    "hour": hour_start,
    "day": day_start,
    "week": week_start,
    "month": lambda ts: F.trunc(ts.cast("date"), "month"),
    "year": lambda ts: F.trunc(ts.cast("date"), "year"),
}


@dataclass(frozen=True)
class Chart:
    """A chart that applies ``filters`` to a ``dataset`` and computes ``metrics`` by ``dimensions`` and time ``grain``.

    A metric pairs one of :data:`AGGREGATES` with a column, like ``("sum", "like_count")`` or ``("count", "*")``.
    Weeks start on Monday. The median is exact, so it stores a count for each distinct value in a group.
    """

    dataset: str
    metrics: Mapping[str, Sequence[str]]
    dimensions: Sequence[str] = ()
    grain: str | None = None
    time_column: str = "created_at"
    filters: FilterSettings = ()

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(
                f"Unknown grain {self.grain}; the grains are {', '.join(filter(None, GRAINS))}"
            )
        if not self.metrics or any(
            aggregate not in AGGREGATES for aggregate, _ in self.metrics.values()
        ):
            raise ValueError(
                f"A chart needs metrics, each one of {', '.join(AGGREGATES)}"
            )
        parse_filters(self.filters)

    def points(self, df: DataFrame) -> DataFrame:
        """Return ``period_start``, ``dimension_<n>``, ``metric`` and ``value`` for each non-empty group."""
        group_cols = {
            "period_start": GRAINS[self.grain](F.col(self.time_column)).cast(
                "timestamp_ntz"
            ),
            **{
                f"dimension_{i}": F.col(name).cast("string")
                for i, name in enumerate(self.dimensions, 1)
            },
        }
        metric_exprs = (
            AGGREGATES[aggregate](column).cast("double")
            for aggregate, column in self.metrics.values()
        )
        aggregated = (
            df.filter(combine_filters(parse_filters(self.filters)))
            .groupBy(*(column.alias(name) for name, column in group_cols.items()))
            .agg(
                F.map_from_arrays(
                    F.lit(list(self.metrics)), F.array(*metric_exprs)
                ).alias("values")
            )
        )
        return aggregated.select(
            *group_cols, F.explode("values").alias("metric", "value")
        )


class ChartLibrary:
    """Persist named charts and virtual datasets across sessions. Each save adds a small file; the last write wins."""

    def __init__(self, workbench: Workbench, folder: Folder):
        self._workbench = workbench
        self._folder = folder
        self.charts: dict[str, Chart] = {}
        for filename in sorted(folder.names()):
            payload = json.loads(folder.read(filename))
            self._define(
                payload["datasets"],
                {name: Chart(**fields) for name, fields in payload["charts"].items()},
            )

    def _define(self, datasets: Mapping[str, str], charts: Mapping[str, Chart]) -> None:
        for name, sql in datasets.items():
            self._workbench.save(name, sql)
        self.charts |= charts

    def save(self, charts: Mapping[str, Chart], datasets: Mapping[str, str]) -> None:
        """Save charts and virtual datasets (as SQL), replacing existing definitions with the same names."""
        self._define(datasets, charts)
        payload = {
            "datasets": dict(datasets),
            "charts": {name: asdict(chart) for name, chart in charts.items()},
        }
        self._folder.write_new(
            f"{len(list(self._folder.names())):06d}.json",
            json.dumps(payload, default=str).encode(),
        )

    def run(self, name: str) -> DataFrame:
        """Return a saved chart's data points, with its name in a leading ``chart`` column."""
        if name not in self.charts:
            raise ValueError(f"No chart is saved as {name}")
        df = self._workbench.query(f"SELECT * FROM {quoted(self.charts[name].dataset)}")
        return self.charts[name].points(df).select(F.lit(name).alias("chart"), "*")
