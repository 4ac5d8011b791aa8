"""Revenue of closed months then and now."""

import numpy as np
import pytest

from fornada.plans import restatement
from helpers import assert_same_rows, duck


@pytest.mark.parametrize("size", ["sf0001", "sf001"])
def test_months_equal_their_sql(spark, request, size):
    folder = request.getfixturevalue(size)
    got = restatement.month_close_restatement_job(spark, folder).toPandas()
    assert_same_rows(got, duck(folder, restatement.MONTH_CLOSE_RESTATEMENT_SQL), atol=0.006)
    assert np.allclose(got.closed_revenue + got.added - got.cancelled + got.repriced, got.revenue, atol=0.01)
    assert got.added.sum() > 0
