"""Tests that different model types train on the same packed feature blocks."""

from unittest import mock

import pytest

from lendgauge.ml import evaluation, models
from lendgauge.ml.features import STANDARD_FEATURES
from lendgauge.sources.tables import read_loans


def test_feature_blocks_are_packed_once_for_both_models(spark, messy_data):
    examples_df = STANDARD_FEATURES.examples(read_loans(spark, messy_data))
    folds_df = examples_df.selectExpr("*", "int(pmod(id, 3)) AS fold")
    df_class = type(examples_df)
    with mock.patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_in_arrow_spy:
        joint_models, _ = evaluation.score_out_of_fold(
            folds_df, [1], list(models.LEARNERS)
        )
    assert map_in_arrow_spy.call_count == 1
    standalone_models, _ = evaluation.score_out_of_fold(folds_df, [1], [models.BOOSTED])
    joint_importances, standalone_importances = (
        [row["importance"] for row in fitted_models[models.BOOSTED, 1].importances]
        for fitted_models in (joint_models, standalone_models)
    )
    assert joint_importances == pytest.approx(standalone_importances)
