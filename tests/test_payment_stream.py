"""The payment stream against one sum over all events."""

import os

import pytest
from pyspark.sql import functions as F

from creatorlens.plans import loading
from creatorlens.sources.tables import Tables
from creatorlens.streaming import payments
from tests.helpers import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streamed_totals_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(loading.stream_campaign_payments(spark, base), base, loading.STREAM_CAMPAIGN_PAYMENTS_SQL)


def test_repeats_late_events_small_batches_and_a_crash_change_nothing(spark, odd, tmp_path, monkeypatch):
    events = Tables(spark, odd).payment_events
    base, root = str(tmp_path / "landing"), str(tmp_path / "totals")

    def deliver(rows):
        rows.coalesce(1).write.mode("append").parquet(os.path.join(base, "payment_events.parquet"))

    def expected(rows):
        return [tuple(r) for r in payments.daily_totals(rows.dropDuplicates(["payment_event_id"])).collect()]

    newest_first = events.where("event_ts >= '2025-08-01'")
    for k in range(3):
        deliver(newest_first.where(F.pmod(F.xxhash64("payment_event_id"), F.lit(3)) == k))
    assert_rows_equal([tuple(r) for r in payments.stream_payments(spark, base, root, max_files=1).collect()], expected(newest_first))

    # Events of months ago arrive now, beside some that were delivered before; the job stops after it wrote the totals.
    deliver(events.where("event_ts < '2025-08-01'"))
    deliver(newest_first.limit(50))
    applied = payments.apply_events

    def stop_after(*args):
        applied(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(payments, "apply_events", stop_after)
    with pytest.raises(Exception, match="stopped for the test"):
        payments.stream_payments(spark, base, root, max_files=1)
    monkeypatch.setattr(payments, "apply_events", applied)
    for _ in range(2):
        assert_rows_equal([tuple(r) for r in payments.stream_payments(spark, base, root, max_files=1).collect()], expected(events))
