"""Tests that tree models for multiple training sets share one binned copy of the loans."""

from lendgauge.ml import blocks, boosting
from lendgauge.ml.features import STANDARD_FEATURES, build_training_sets
from tests.tables import make_df, make_loan


def test_training_sets_with_different_bin_edges_and_imputation_share_binned_data(
    spark, monkeypatch
):
    loans = [
        make_loan(
            loan_id,
            loan_status="Charged Off" if loan_id * 37 % 600 < loan_id else "Current",
            dti=loan_id / 1000 if loan_id % 7 else None,
        )
        for loan_id in range(600)
    ]
    examples_df = STANDARD_FEATURES.examples(make_df(spark, "loans", loans))
    training_sets = build_training_sets(examples_df, ["id < 450", "id > 150"])
    captured_blocks = []

    def spy_on_sum_over(packed_blocks, block_fn):
        captured_blocks.append(packed_blocks)
        return blocks.sum_over(packed_blocks, block_fn)

    monkeypatch.setattr(boosting, "sum_over", spy_on_sum_over)
    joint_forests = boosting.fit_forests(examples_df, training_sets)
    stored_counts = blocks.sum_over(
        captured_blocks[0], lambda block: [("loans", len(block.profile_of))]
    )
    assert stored_counts == {"loans": len(loans)}
    for training_set, forest in zip(training_sets, joint_forests, strict=True):
        assert (
            forest.trees == boosting.fit_forests(examples_df, [training_set])[0].trees
        )
