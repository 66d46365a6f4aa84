"""Check queries with no SQL equivalent against reference results and documented error bounds."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql, run_named_sql
from tests.sessions import simulate_large_input
from voltloom.functions.ticks import HOUR
from voltloom.plans.cycles.queries import state_of_charge
from voltloom.plans.quality.queries import approx_signal_quantiles
from voltloom.plans.signals.queries import approx_export_sizes


@pytest.fixture(params=["lab", "messy and sliced"])
def data_dir(request, spark, lab_dir, messy_dir):
    if request.param == "lab":
        yield lab_dir
    else:
        with simulate_large_input(spark, long_from=80):
            yield messy_dir


def test_signal_quantiles_are_within_rank_error_bound(spark, data_dir):
    readings_pdf = run_sql(
        "SELECT * FROM readings WHERE NOT isnan(data_value)", data_dir
    ).to_pandas()
    groups = readings_pdf.groupby(["db", "data_type"]).data_value
    actual = approx_signal_quantiles(spark, data_dir).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        group = groups.get_group(row[:2])
        assert row.n_values == len(group)
        for quantile, value in zip([0.01, 0.5, 0.99], row[3:]):
            assert (group == value).any()
            assert (group < value).sum() <= (quantile + 0.002) * len(group) + 1
            assert (group <= value).sum() >= (quantile - 0.002) * len(group) - 1


def test_export_sizes_are_estimated_within_five_percent(spark, data_dir):
    estimated = approx_export_sizes(spark, data_dir).toArrow()
    exact = run_named_sql("exact_export_sizes", data_dir)
    assert_same_rows(
        estimated.drop_columns("estimated_rows"), exact.drop_columns("n_ticks")
    )
    joined_pdf = estimated.to_pandas().merge(exact.to_pandas())
    assert (
        abs(joined_pdf.estimated_rows - joined_pdf.n_ticks)
        <= np.maximum(0.05 * joined_pdf.n_ticks, 2)
    ).all()
