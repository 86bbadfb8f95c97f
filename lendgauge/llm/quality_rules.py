"""Filter out documents whose text statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.staging import stage
from lendgauge.llm.corpus import null_safe_hash, exclude_documents
from lendgauge.llm.outliers import chi_squared_quantile, add_robust_distances
from lendgauge.llm.text_statistics import compute_text_statistics

LABEL_COLUMNS = ("lang", "source")

# Feature name -> (SQL expression, minimum standard deviation). The log and arcsine square root
# transforms stabilize variance. The minimums tolerate harmless differences, such as a repeated
# heading or a few phone numbers, in peer groups that otherwise have none.
FEATURES = {
    "word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.07),
    "symbols": ("asin(sqrt(n_symbols / greatest(word_chars, 1)))", 0.04),
    "capitals": ("asin(sqrt(n_capitals / greatest(word_chars, 1)))", 0.10),
    "non_letters": ("asin(sqrt(n_non_letters / greatest(word_chars, 1)))", 0.12),
    "dup_lines": ("asin(sqrt(n_dup_lines / greatest(n_lines, 1)))", 0.18),
    "repeats": ("asin(sqrt(n_repeat_words / greatest(n_words, 1)))", 0.20),
    "stutters": ("asin(sqrt(n_stutters / greatest(n_words, 1)))", 0.12),
}


@dataclass(frozen=True)
class QualityConfig:
    """Thresholds for the two base rules and parameters for the outlier test.

    ``level`` is the fraction of normally distributed documents that pass the test. ``support`` is
    the fraction of a group that must be inliers for the estimate to be reliable.
    """

    min_words: int = 20
    max_repeat_pct: int = 30
    level: float = 0.99999
    support: float = 0.6
    min_peers: int = 30


def evaluate_document_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return each row's statistics, ``base_failed``, Mahalanobis ``distance`` and ``kept`` flag.

    Documents that are too short or too repetitive fail the base rules; they get a null distance and
    are excluded from estimation. The rest are compared with the minimum covariance determinant
    estimate for their ``lang`` and ``source``. Within a language, sources with fewer than
    ``min_peers`` eligible documents are pooled into one estimate. There is no maximum length.

    Null and empty texts have no words and fail. A null language or source is a distinct value.
    Duplicates and rows with null ids get a result and count toward the estimates like any other
    row. Documents in the same peer group with equal statistics get the same result. Empty input
    returns no rows, and extra columns are ignored.
    """
    base_failed = (F.col("n_words") < config.min_words) | (
        100 * F.col("n_repeat_words") > config.max_repeat_pct * F.col("n_words")
    )
    statistics = stage(
        compute_text_statistics(docs, *LABEL_COLUMNS).withColumn(
            "base_failed", base_failed
        )
    )
    is_eligible = ~F.col("base_failed")
    features = _assign_peer_groups(
        statistics, is_eligible, config.min_peers
    ).withColumns({name: F.expr(sql) for name, (sql, _) in FEATURES.items()})
    min_stddevs = {name: min_stddev for name, (_, min_stddev) in FEATURES.items()}
    is_inlier = F.col("squared_distance") <= chi_squared_quantile(
        config.level, len(FEATURES)
    )
    return add_robust_distances(
        features, min_stddevs, is_eligible, config.support
    ).select(
        *statistics.columns,
        F.when(is_eligible, F.sqrt("squared_distance")).alias("distance"),
        (is_eligible & is_inlier).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`evaluate_document_quality`, with all columns."""
    return exclude_documents(
        docs, evaluate_document_quality(docs, config).filter("NOT kept"), *LABEL_COLUMNS
    )


def _assign_peer_groups(
    statistics: DataFrame, is_eligible: Column, min_peers: int
) -> DataFrame:
    keyed_stats = statistics.withColumn(
        "peers", null_safe_hash(*map(F.col, LABEL_COLUMNS))
    )
    large_groups = (
        keyed_stats.filter(is_eligible)
        .groupBy("peers")
        .count()
        .filter(F.col("count") >= min_peers)
    )
    group_key = F.when(F.col("count").isNull(), F.xxhash64("lang")).otherwise(
        F.col("peers")
    )
    return (
        LookupTable(large_groups, "peers")
        .attach_to(keyed_stats, "left")
        .withColumn("peers", group_key)
    )
