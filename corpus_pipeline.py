"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Every result is written to Parquet and read back,
so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.distributed.staging import new_run_dir
from lendgauge.llm.decontamination import decontaminate
from lendgauge.llm.line_dedup import drop_duplicate_lines
from lendgauge.llm.quality_rules import drop_low_quality
from lendgauge.llm.queries import build_packed_pieces, read_corpus_table
from lendgauge.llm.simhash import drop_near_duplicates
from lendgauge.sources.files import join_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers among their peers."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping each in one document."""
    return drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by SimHash Hamming distance <= 2."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 1,024 token IDs."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes to a subdirectory of ``out``, a new directory that defaults to one under
    ``spark.checkpoint.dir``. Nulls, duplicates, empty tables and extra columns are handled as
    documented by each stage's operator: null and empty texts are dropped in the first stage,
    duplicate rows in the third, and extra columns pass through unchanged until packing.
    """
    output_dir = out or new_run_dir(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(
            join_path(output_dir, name), compression="zstd"
        )
        docs = spark.read.parquet(join_path(output_dir, name))
    return docs
