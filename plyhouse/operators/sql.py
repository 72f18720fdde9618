"""Run SQL against the store: ad hoc statements, or reports from a folder of ``.sql`` files."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from functools import reduce
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, monotonically_increasing_id

from plyhouse.errors import UnknownReportError
from plyhouse.runtime import materialize

# ``monotonically_increasing_id`` numbers each partition's rows starting at the partition ID times this value.
_IDS_PER_TASK = 1 << 33


def run_sql(
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a statement against ``tables``. ``:name`` markers are bound as parameters, never interpolated.

    The tables are registered as temporary views only during analysis; any shadowed views are then restored.
    """
    spark = next(iter(tables.values())).sparkSession
    with ExitStack() as stack:
        for name, table in tables.items():
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            ):
                stack.callback(spark.table(name).createOrReplaceTempView, name)
            table.createOrReplaceTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement, args=dict(parameters or {}))


class ReportFolder:
    """A folder of named reports, one per ``.sql`` file. Defaults to the built-in reports."""

    def __init__(self, folder: str | Path | None = None):
        self._folder = (
            resources.files("plyhouse") / "reports" if folder is None else Path(folder)
        )

    def _files(self) -> dict:
        sql_files = (
            path for path in self._folder.iterdir() if path.name.endswith(".sql")
        )
        return {
            path.name.removesuffix(".sql").replace("_", "-"): path for path in sql_files
        }

    def names(self) -> list[str]:
        """Return the sorted, hyphenated report names."""
        return sorted(self._files())

    def statement(self, name: str) -> str:
        """Return a report's SQL. Hyphens and underscores in the name are interchangeable."""
        file = self._files().get(name.replace("_", "-"))
        if file is None:
            raise UnknownReportError(
                f"There is no report named {name!r}. Choose from: {', '.join(self.names())}."
            )
        return file.read_text(encoding="utf-8")

    def run(
        self,
        tables: Mapping[str, DataFrame],
        name: str,
        parameters: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Run a report against the tables, after checking that it exists."""
        return run_sql(tables, self.statement(name), parameters)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union one or more reports of any schema and size into ``report``, ``row_no`` and a string array of ``cells``.

    Rows are numbered within their partitions; only the per-partition counts go through a window to compute offsets.
    """

    def stringify(name: str, report: DataFrame) -> DataFrame:
        cells = array(*(report[column].cast("string") for column in report.columns))
        return report.select(lit(name), monotonically_increasing_id(), cells).toDF(
            "report", "id", "cells"
        )

    df = materialize(
        reduce(DataFrame.union, (stringify(*entry) for entry in reports.items()))
    )
    df = df.withColumn("task", expr(f"id div {_IDS_PER_TASK}"))
    row_offset = expr(
        "sum(count(*)) OVER (PARTITION BY report ORDER BY task) - count(*) AS before"
    )
    with_offsets = df.join(
        df.groupBy("report", "task").agg(row_offset), ["report", "task"]
    )
    return with_offsets.selectExpr(
        "report", f"int(before + id % {_IDS_PER_TASK} + 1) AS row_no", "cells"
    )
