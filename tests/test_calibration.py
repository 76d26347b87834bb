import math

import pytest

from txrisk.operators.metrics import calibration_bands
from txrisk.sources.tables import create_small_table

SCHEMA = "probability double, vd int"


def test_calibration_bands_match_hand_computed_values(spark):
    rows = [
        (0.1, 0),
        (0.2, 1),
        (0.5, 1),
        (0.5, 1),
        (0.5, 1),
        (0.5, 0),
        (1.0, 1),
        (None, 1),
        (math.nan, 0),
        (0.3, None),
    ]
    actual = sorted(
        map(
            tuple,
            calibration_bands(
                create_small_table(spark, rows, SCHEMA), bands=4
            ).collect(),
        )
    )
    expected = [
        (0, 2, 1, 0.15, 0.5, 0.7 / 0.5),
        (2, 4, 3, 0.5, 0.75, 1.0),
        (3, 1, 1, 1.0, 1.0, None),
    ]
    assert actual == [pytest.approx(band) for band in expected]


def test_handles_empty_input_and_rejects_zero_bands(spark):
    empty_df = create_small_table(spark, [], SCHEMA)
    assert calibration_bands(empty_df).count() == 0
    with pytest.raises(ValueError, match="at least one band"):
        calibration_bands(empty_df, bands=0)
