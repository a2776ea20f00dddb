"""File-based store where launchers write their marts as CSV with headers.

Each mart has its own folder, such as ``2024-02-29_EUR`` for a currency mart or ``2024-02-29_EUR_loyal_nr_3``
for a loyalty mart, with a ``_SUCCESS`` marker once it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martloom.session import run_in_parallel
from martloom.sources import files, sinks

# The only folder in a store that is not a mart. Reports go in its subfolders, so it never has a success marker.
REPORTS_FOLDER = "reports"


@dataclass(frozen=True)
class MartStore:
    """Reads and writes marts that share one schema under ``root``."""

    spark: SparkSession
    root: str
    schema: StructType

    def is_complete(self, folder: str) -> bool:
        """Return whether a mart has a ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self._path(folder)}/{files.SUCCESS_MARKER}")

    def is_missing(self, folder: str) -> bool:
        """Return whether a mart is absent, incomplete, or header-only (built before its month's data arrived)."""
        header_bytes = len(",".join(self.schema.names) + "\r\n")
        has_rows = (
            file.size > header_bytes
            for file in files.iter_data_files(self.spark, self._path(folder))
        )
        return not (self.is_complete(folder) and any(has_rows))

    def read(self, folders: Sequence[str]) -> DataFrame:
        """Read the given marts, adding each row's source ``folder`` as a column."""
        if not folders:
            return self._no_rows().withColumn("folder", F.lit(None).cast("string"))
        df = sinks.read_csv(
            self.spark, [self._path(folder) for folder in folders], self.schema
        )
        return df.withColumn(
            "folder", F.expr("split_part(_metadata.file_path, '/', -2)")
        )

    def write(self, mart: DataFrame, folder: str) -> DataFrame:
        """Overwrite one mart and return its stored rows."""
        return sinks.write_csv(mart.selectExpr(*self.schema.names), self._path(folder))

    def write_all(self, marts: DataFrame, folders: Sequence[str]) -> None:
        """Overwrite the given marts, partitioning the rows by their ``folder`` column.

        A single Spark job computes all of them. An empty mart is written as a header-only file.
        """
        if len(folders) == 1:
            self.write(marts, folders[0])
        else:
            self.rewrite(marts, folders)

    def rewrite(self, marts: DataFrame, folders: Sequence[str]) -> None:
        """Like ``write_all``, but always stage the output, so the input can read from the marts being replaced."""
        with files.staging_folder(self.spark, self.root) as staging:
            staged_path = f"{staging}/marts"
            # Marts for the same month share customers, so they compress well when shuffled together.
            month = F.substring("folder", 1, len("yyyy-MM"))
            sinks.write_csv_partitions(
                marts.selectExpr(*self.schema.names, "folder"),
                staged_path,
                "folder",
                together=month,
            )
            run_in_parallel(
                self.spark,
                lambda folder: self._publish(f"{staged_path}/folder={folder}", folder),
                folders,
            )

    def _publish(self, staged_path: str, folder: str) -> None:
        """Publish a staged mart: move a new one into place, or overwrite an existing one with Spark's writer."""
        target_path = self._path(folder)
        if not files.exists(self.spark, staged_path):
            self.write(self._no_rows(), folder)
        elif files.exists(self.spark, target_path):
            self.write(sinks.read_csv(self.spark, staged_path, self.schema), folder)
        else:
            files.move(self.spark, staged_path, target_path)
            files.write_success_marker(self.spark, target_path)

    def _path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def _no_rows(self) -> DataFrame:
        null_columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return self.spark.range(0).selectExpr(*null_columns)
