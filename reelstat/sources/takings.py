"""What each release earned in each charted year, stored beside the chart.

Rankings of one year read that year's folder alone instead of the whole chart. An append changes
the years it touches and later ones of the same releases; only those are rewritten, and the
manifest names the folder of each year. Appends are numbered: each is announced before its rows are
written and settled together with the takings. So takings that lack rows, because a run stopped in
between, are not read, and the next append computes them anew from the chart.
"""

from __future__ import annotations

import functools
import operator
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import revenue
from reelstat.session import checkpointed

ANNOUNCED, SETTLED = "chart_append", "yearly_takings"
SCHEMA = "release_id string, year int, peak_cum_gross bigint, last_week int, last_title string, year_gross bigint, chart_title string"
KEY = ["release_id", "year"]


class YearlyTakings:
    """The stored takings under ``root``, one folder per year."""

    def __init__(self, spark: SparkSession, root: str, manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def _state(self) -> tuple[int, int, dict[int, str]]:
        """The last announced and the last settled append, and the folder of each year."""
        newest = F.max(F.struct("version", "folder")).alias("v")
        rows = self.manifest.read().where(F.col("table_name").isin(ANNOUNCED, SETTLED)).groupBy("table_name", "bucket").agg(newest).collect()
        announced = max((r.v.version for r in rows if r.table_name == ANNOUNCED), default=0)
        settled = max((r.v.version for r in rows if r.table_name == SETTLED), default=0)
        return announced, settled, {r.bucket: r.v.folder for r in rows if r.v.folder}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*(os.path.join(self.root, folder) for folder in folders))

    def read(self, year: int | None = None) -> DataFrame | None:
        """Takings of one year or all; none while they lack rows of the chart."""
        announced, settled, folders = self._state()
        if not 0 < announced == settled:
            return None
        return self._read([folder for y, folder in folders.items() if year in (None, y)])

    def is_current(self) -> bool:
        announced, settled, _ = self._state()
        return 0 < announced == settled

    def announce(self) -> None:
        """Say that rows are about to be appended to the chart."""
        self.manifest.commit(ANNOUNCED, self._state()[0] + 1, None, None)

    def settle(self, appended: DataFrame) -> None:
        """Bring the takings up to date with the ``year_summaries`` of the rows just appended."""
        version, _, folders = self._state()
        before = self._read(list(folders.values())).join(appended.select("release_id").distinct(), "release_id", "left_semi")
        after = revenue.takings(before.select(*appended.columns).unionByName(appended))
        same = functools.reduce(operator.and_, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in before.columns))
        self._replace(after.alias("a").join(before.alias("b"), same, "left_anti"), version, folders)

    def rebuild(self, chart: DataFrame) -> None:
        """Compute all takings from the whole chart."""
        if not self._state()[0]:
            self.announce()
        self._replace(revenue.takings(revenue.year_summaries(chart)), self._state()[0], {})

    def _replace(self, changed: DataFrame, version: int, folders: dict[int, str]) -> None:
        """Write the years of the ``changed`` rows anew, each with its other rows from ``folders``."""
        changed = checkpointed(changed)
        years = [r.year for r in changed.select("year").distinct().collect()]
        kept = self._read([folders[y] for y in years if y in folders]).join(changed.select(*KEY), KEY, "left_anti")
        folder = self.manifest.attempt_folder(version)
        rows = kept.unionByName(changed).withColumn("of", F.col("year"))
        rows.hint("rebalance", "of").write.partitionBy("of").parquet(os.path.join(self.root, folder))
        # An append that changes no takings is settled all the same.
        self.manifest.commit_buckets(SETTLED, version, {y: (None, f"{folder}/of={y}") for y in years} or {None: (None, None)})
