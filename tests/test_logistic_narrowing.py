from unittest.mock import patch

import numpy as np
import pytest

from txrisk.operators import lasso


def fit_and_count_rows(examples, **settings):
    """The fitted weights, and how many rows each pass read."""
    read, loss_terms = [], lasso._loss_terms

    def counted(blocks, weights, means):
        read.append(
            blocks.selectExpr("sum(length(block))").first()[0] // (8 * len(weights))
        )
        return loss_terms(blocks, weights, means)

    with patch.multiple(lasso, create=True, _loss_terms=counted, **settings):
        return lasso.fit_lasso(examples, 1, 1.0), read


def test_later_steps_read_only_the_rows_near_the_boundary(spark):
    examples = spark.range(4000, numPartitions=1).selectExpr(
        "array(double(id)) AS features", "int(id > 2400) AS label"
    )
    plain, all_read = fit_and_count_rows(examples, _MIN_ROWS_TO_NARROW=np.inf)
    narrowed, read = fit_and_count_rows(examples, _MIN_ROWS_TO_NARROW=2000)
    assert narrowed == pytest.approx(plain, rel=1e-6)
    assert read[-1] == 4000 and sum(read) < 0.8 * sum(all_read)


def test_rows_that_were_set_aside_too_early_still_decide_the_fit(spark):
    rows = spark.range(1000, numPartitions=1)
    examples = rows.selectExpr(
        "array(id % 2 * 1D) AS features", "int(id % 8 < 3) AS label"
    )
    weights, read = fit_and_count_rows(
        examples, _MIN_ROWS_TO_NARROW=1000, _SURE_MARGIN=0.5, _UNSURE_SHARE=0.9
    )
    assert min(read) < 1000
    assert 1 / (1 + np.exp(-np.cumsum(weights))) == pytest.approx(
        [249 / 500, 126 / 500], abs=1e-4
    )
