"""Input table readers. The data folder has one ``<table>.parquet`` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendgauge.sources import files, versions
from lendgauge.sources.csv import read_loans_csv

SAMPLE_FOLDER = "sample"
SAMPLE_NAME = "loans_sample"


@dataclass(frozen=True)
class DataFolder:
    """An input data folder whose loan book can be overridden by another file or the sample dataset.

    ``book`` is a CSV or Parquet path, or a table written by another job. ``where`` is a SQL
    predicate on the cleaned columns that filters the loans for every job. ``is_clean`` indicates
    that the book was written by an ingestion job, so ``where`` can be pushed down to Parquet.
    """

    root: str
    book: str | None = None
    use_sample: bool = False
    where: str | None = None
    is_clean: bool = False

    @staticmethod
    def of(data: "Data") -> "DataFolder":
        """Convert a plain path to a ``DataFolder``, or return an existing instance unchanged."""
        return data if isinstance(data, DataFolder) else DataFolder(str(data))

    @property
    def sample_path(self) -> str:
        """Path to the sample dataset."""
        return files.join_path(self.root, SAMPLE_FOLDER, f"{SAMPLE_NAME}.csv")

    def table_path(self, name: str) -> str:
        """Return the path to the table ``name``."""
        return files.join_path(self.root, f"{name}.parquet")

    def book_path(self, spark: SparkSession) -> str:
        """Resolve the book path by priority: override, sample if requested, full book, sample."""
        if path := self._first_book(spark):
            return path
        raise FileNotFoundError(f"no loan book at {' or '.join(self._book_places())}")

    def reads_sample(self, spark: SparkSession) -> bool:
        """Return whether the sample dataset is used, either on request or as a fallback."""
        return self._first_book(spark) == self.sample_path

    def _book_places(self) -> list[str]:
        if self.book:
            return [str(self.book)]
        full_book_paths = [
            self.table_path("loans"),
            files.join_path(self.root, "loans.csv"),
        ]
        return (
            [self.sample_path]
            if self.use_sample
            else [*full_book_paths, self.sample_path]
        )

    def _first_book(self, spark: SparkSession) -> str | None:
        return next(
            (path for path in self._book_places() if files.exists(spark, path)), None
        )


Data = DataFolder | str


def has_table(spark: SparkSession, data: Data, name: str) -> bool:
    """Return whether the table ``name`` exists in the data folder."""
    return files.exists(spark, DataFolder.of(data).table_path(name))


def read_table(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return spark.read.parquet(
        files.require_path(spark, DataFolder.of(data).table_path(name))
    )


def read_loans(spark: SparkSession, data: Data) -> DataFrame:
    """Read the raw loan book as CSV if its file name contains ``.csv``, otherwise as Parquet."""
    folder = DataFolder.of(data)
    path = folder.book_path(spark)
    if ".csv" in path.rstrip("/").rpartition("/")[2].lower():
        return read_loans_csv(spark, path, multi_line=path == folder.sample_path)
    return spark.read.parquet(
        versions.resolve_current_version(spark, path) if folder.book else path
    )
