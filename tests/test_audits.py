"""Sale audits, input readiness and index audits against their expected-results SQL, and small cases worked out by hand."""

from __future__ import annotations

import pytest

from storeroom.jobs import readiness


def test_the_nightly_run_refuses_missing_inputs(spark, small_dir):
    from storeroom.jobs.nightly import nightly_run

    assert readiness.missing_inputs(spark, small_dir, "20300101") == sorted(readiness.plan.ARRIVAL_DAY)
    with pytest.raises(RuntimeError, match="no rows arrived for 20300101"):
        nightly_run(spark, small_dir, "nowhere", "20300101", needs_inputs=True)
