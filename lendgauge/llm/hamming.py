"""Find all pairs of 64-bit fingerprints within a Hamming distance using multi-index hashing.

Based on Norouzi, Punjani and Fleet (2012): if two fingerprints are within the distance threshold,
at least one of their segments is within a much smaller radius. Each segment is indexed as a hash
table, which every fingerprint probes with the small Hamming ball around its own segment value.
Candidate pairs are then verified on all 64 bits.

Pairwise comparison within a hot bucket would take quadratic time. For those buckets, index entries
and probes each also enumerate a Hamming ball of about half the radius over the remaining bits and
join on equal values. This finds the same pairs with bounded work per fingerprint, distributed
across many tasks.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable

FINGERPRINT_BITS = 64
CROWDED_BUCKET = 512


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, num_segments: int = 2
) -> DataFrame:
    """Return pairs ``a``, ``b`` of distinct fingerprints within ``max_distance``; pairs may repeat."""
    if not 2 <= num_segments <= FINGERPRINT_BITS or max_distance < 0:
        raise ValueError(
            f"segments must be 2 to {FINGERPRINT_BITS}, and max_distance must not be negative"
        )
    segment_bounds = pairwise(
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    )
    # Pigeonhole principle: if every segment exceeded its radius, the total would exceed max_distance.
    radii = {
        range(*bounds): (max_distance - index) // num_segments
        for index, bounds in enumerate(segment_bounds)
        if index <= max_distance
    }
    entries = _assign_buckets(fingerprints, dict.fromkeys(radii, 0))
    # When two fingerprints differ in a segment, only the one with the larger value probes for the other.
    probes = _assign_buckets(fingerprints, radii).filter(
        "fingerprint ^ flip <= fingerprint"
    )

    hot_buckets = _find_hot_buckets(entries, radii)
    if not hot_buckets.is_empty:
        entry_radius = max_distance // 2
        probe_radius = F.greatest(
            max_distance - entry_radius - F.bit_count("flip"), F.lit(0)
        )
        entries = _split_hot_buckets(
            hot_buckets.attach_to(entries, "left"),
            radii,
            F.lit(entry_radius),
            entry_radius,
        )
        probes = _split_hot_buckets(
            hot_buckets.attach_to(probes, "left"),
            radii,
            probe_radius,
            max_distance - entry_radius,
        )
    # Force a sort-merge join: Spark's size estimates ignore the row explosion and could trigger a broadcast.
    return (
        probes.selectExpr("bucket", "flip", "fingerprint AS a")
        .join(entries.selectExpr("bucket", "fingerprint AS b").hint("merge"), "bucket")
        .filter(f"(flip != 0 OR a > b) AND bit_count(a ^ b) <= {max_distance:d}")
        .select("a", "b")
    )


def _assign_buckets(fingerprints: DataFrame, radii: dict[range, int]) -> DataFrame:
    """Explode fingerprints by ``segment`` and ``flip`` mask within its radius, adding the ``bucket`` key."""
    flip_structs_sql = ", ".join(
        f"({index}, {_mask(bits)}L, {flip}L)"
        for index, (bits, radius) in enumerate(radii.items())
        for flip in _hamming_ball_masks(bits, radius)
    )
    exploded = fingerprints.selectExpr(
        "*", f"inline(array({flip_structs_sql})) AS (segment, mask, flip)"
    )
    return exploded.selectExpr(
        "*", "xxhash64(segment, (fingerprint ^ flip) & mask) AS bucket"
    )


def _find_hot_buckets(entries: DataFrame, radii: dict[range, int]) -> LookupTable:
    """Return a lookup table of oversized buckets and the buckets within their probe radius."""
    oversized_buckets = (
        entries.selectExpr(
            "segment AS own_segment", "fingerprint & mask AS fingerprint"
        )
        .groupBy("own_segment", "fingerprint")
        .count()
        .filter(F.col("count") > CROWDED_BUCKET)
    )
    hot_buckets = (
        _assign_buckets(oversized_buckets, radii)
        .filter("segment = own_segment")
        .select("bucket")
        .distinct()
    )
    return LookupTable(hot_buckets.withColumn("is_crowded", F.lit(True)), "bucket")


def _split_hot_buckets(
    rows: DataFrame, radii: dict[range, int], radius: Column, max_radius: int
) -> DataFrame:
    """Explode hot-bucket rows into a sub-bucket per value within ``radius`` in the remaining bits."""
    remaining_bits = [
        [bit for bit in range(FINGERPRINT_BITS) if bit not in bits] for bits in radii
    ]
    masks_by_segment = [
        [_hamming_ball_masks(bits, r) for r in range(max_radius + 1)]
        for bits in remaining_bits
    ]
    mask_lookup = F.from_json(
        F.lit(str(masks_by_segment)), "array<array<array<bigint>>>"
    )
    flip_masks = mask_lookup[F.col("segment")][
        F.when(F.col("is_crowded"), radius).otherwise(0)
    ]
    sub_bucket_sql = (
        "if(is_crowded, xxhash64(bucket, fingerprint ^ flip ^ other_flip), bucket)"
    )
    return rows.withColumn("other_flip", F.explode(flip_masks)).withColumn(
        "bucket", F.expr(sub_bucket_sql)
    )


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return all bitmasks with at most ``radius`` of the positions in ``bits`` set."""
    return [
        _mask(subset)
        for weight in range(radius + 1)
        for subset in combinations(bits, weight)
    ]


def _mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
