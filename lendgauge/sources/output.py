"""Read and write the tables, models and documents in a job's output directory."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lendgauge.distributed.staging import new_run_dir, run_concurrently
from lendgauge.sources import files, versions
from lendgauge.sources.csv import WRITE_OPTIONS

# A table may be a callable, so that the Spark jobs needed to build each table run concurrently.
Table = DataFrame | Callable[[], DataFrame]
Tables = Mapping[str, Table]


def resolve_table(table: Table) -> DataFrame:
    """Return ``table`` if it is a DataFrame; otherwise call it to build one."""
    return table if isinstance(table, DataFrame) else table()


class Output:
    """Writes named results to an output directory and reads them back.

    A rerun replaces results with the same name: tables and models get a new version, which
    :meth:`read` and :meth:`load_model` then return, and single files are overwritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(output_dir) if output_dir else new_run_dir(spark)
        self.delivered: dict[str, DataFrame] = {}

    @staticmethod
    def of(spark: SparkSession, out: "Destination") -> "Output":
        """Accept a path, or ``None`` for a new folder under ``spark.checkpoint.dir``."""
        return out if isinstance(out, Output) else Output(spark, out)

    def path(self, name: str) -> str:
        """Return the output path for the result ``name``."""
        return files.join_path(self.folder, name)

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` has a committed version."""
        return versions.current(self.spark, self.path(name)) is not None

    def location(self, name: str) -> str:
        """Return the Parquet directory of the latest committed version of the table ``name``."""
        if version_path := versions.current(self.spark, self.path(name)):
            return version_path
        raise FileNotFoundError(f"no complete version of a table at {self.path(name)}")

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of the table ``name``."""
        return self.spark.read.parquet(self.location(name))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` to Parquet as a new version of the table ``name`` and read it back."""
        version_path = versions.get_next_version_path(self.spark, self.path(name))
        df.write.options(**versions.SUCCESS_MARKER_OPTIONS).parquet(
            version_path, partitionBy=list(partition_by)
        )
        self.delivered[name] = self.spark.read.schema(df.schema).parquet(version_path)
        return self.delivered[name]

    def tables(self, tables: Tables) -> dict[str, DataFrame]:
        """Build and write multiple tables concurrently."""

        def write_table(name: str) -> DataFrame:
            return self.table(name, resolve_table(tables[name]))

        written_dfs = run_concurrently(
            self.spark, [partial(write_table, name) for name in tables]
        )
        return dict(zip(tables, written_dfs, strict=True))

    def csv(self, name: str, df: DataFrame) -> str:
        """Write a report table to the single file ``<name>.csv`` and return its path.

        The file has a header even if the table is empty. It is intended for spreadsheets; use
        :meth:`table` for tables that scale with the size of the loan book.
        """
        staging_dir = new_run_dir(self.spark)
        path = self.path(f"{name}.csv")
        df.coalesce(1).write.options(**WRITE_OPTIONS, maxRecordsPerFile=0).csv(
            staging_dir
        )
        (part_file,) = files.glob_paths(
            self.spark, files.join_path(staging_dir, "part-*")
        )
        files.copy(self.spark, part_file, path)
        return path

    def text(self, name: str, content: str) -> str:
        """Write ``content`` to a single UTF-8 file and return its path."""
        files.write_text(self.spark, self.path(name), content)
        return self.path(name)

    def json(self, name: str, document: object) -> str:
        """Serialize ``document`` to ``<name>.json`` and return its path."""
        return self.text(
            f"{name}.json", json.dumps(document, indent=2, ensure_ascii=False) + "\n"
        )

    def model(self, name: str, pipeline: PipelineModel) -> None:
        """Save a fitted pipeline as a new version of the model ``name``."""
        version_path = versions.get_next_version_path(self.spark, self.path(name))
        pipeline.save(version_path)
        files.write_text(
            self.spark, files.join_path(version_path, versions.SUCCESS_MARKER), ""
        )

    def load_model(self, name: str) -> PipelineModel | None:
        """Load the latest committed version of the model ``name``, or return ``None`` if absent."""
        version_path = versions.current(self.spark, self.path(name))
        return PipelineModel.load(version_path) if version_path else None


Destination = Output | str | None
