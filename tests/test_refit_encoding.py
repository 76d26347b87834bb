import pytest

from tests.support import physical_plan
from txrisk.plans import scorecard_upkeep
from txrisk.queries.models import scorecard_refit_job


class Fitting(Exception):
    """Raised to abort a job just before model fitting."""


def test_refit_reads_materialised_features_without_rebinning(
    spark, awkward_dir, monkeypatch
):
    def raise_with_plan(train_df):
        raise Fitting(physical_plan(train_df))

    monkeypatch.setattr(scorecard_upkeep, "fit_logistic", raise_with_plan)
    with pytest.raises(Fitting, match="FileScan") as exc_info:
        scorecard_refit_job(spark, awkward_dir)
    assert "bucketizer" not in str(exc_info.value).lower() and "CASE WHEN" not in str(
        exc_info.value
    )
