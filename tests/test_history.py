"""Segment history against scoring each month end on its own, and by a hand-worked case."""

from __future__ import annotations

from datetime import date, timedelta

from remitflow.operators import history
from remitflow.plans import landed

STAGED = "transfer_id string, customer_id string, transfer_date date, dest_currency string, send_amount_gbp double"


def month_ends(first: date, last: date) -> list[date]:
    days = [first + timedelta(n) for n in range((last - first).days + 40)]
    ends = [d for d in days if (d + timedelta(1)).day == 1]
    return ends[:next(i for i, d in enumerate(ends) if d >= last) + 1]


def by_snapshot(rows, ends):
    """Segment of each (snapshot, sender), read off the intervals."""
    found = {}
    for r in rows:
        held = [d for d in ends if d >= r.valid_from and (r.valid_to is None or d < r.valid_to)]
        assert len(held) == r.n_snapshots and held[0] == r.valid_from
        for d in held:
            assert (d, r.customer_id) not in found
            found[d, r.customer_id] = r.rfm_segment
    return found


def test_history_is_published_and_ends_with_the_present_segments(spark, small_dir):
    now = {r.customer_id: r.rfm_segment for r in landed.customer_rfm(spark, small_dir).collect()}
    found = landed.segment_history(spark, small_dir).where("valid_to IS NULL").collect()
    assert {r.customer_id: r.rfm_segment for r in found} == now
    assert spark.table("segment_history").count() > len(found)


def test_a_segment_can_return_and_senders_without_id_are_one(spark):
    day = lambda m, d=5: date(2024, m, d)
    # alone in January, the sender without id scores 1 throughout. In February four others join who have sent
    # as often, and a missing id comes last, so it has the top frequency score. In March they all send again.
    rows = [("1", None, day(1), "EUR", 50.0), ("9", "c0", day(4), "EUR", 1.0)]
    rows += [(f"{month}-{i}", f"c{i}", day(month, 10 + i), "EUR", 60.0 + i) for month in (2, 3) for i in range(4)]
    found = history.segment_history(spark.createDataFrame(rows, STAGED)).where("customer_id IS NULL").orderBy("valid_from").collect()
    assert [(r.rfm_segment, r.valid_from.month, r.valid_to and r.valid_to.month, r.n_snapshots) for r in found] == [
        ("Hibernating", 1, 2, 1), ("Loyal", 2, 3, 1), ("Hibernating", 3, None, 2)]


def test_no_transfers_give_no_history(spark):
    assert history.segment_history(spark.createDataFrame([], STAGED)).count() == 0
