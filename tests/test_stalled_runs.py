"""Stalled runs from small event files that arrive one by one, late ones and a restart included."""

from datetime import date, datetime, timedelta

from cadastre.plans.store import RUN_EVENT_SCHEMA
from cadastre.session import new_work_dir
from cadastre.streaming.stalled_runs import ACTIVITY_SCHEMA, stalled_runs, watch_runs

NOON = datetime(2025, 12, 1, 12)


def at(hours, seconds=0):
    return NOON + timedelta(hours=hours, seconds=seconds)


def run_event(number, run, time, kind="start", status=None, day=1, force=False):
    return (number, run, time, date(2025, 12, day), kind, force, status, None, None, None, None, None)


def test_only_silent_running_runs_are_stalled(spark):
    root = new_work_dir(spark, "watch-test")

    def arrive(runs, files):
        for name, rows, schema in (("runs", runs, RUN_EVENT_SCHEMA), ("files", files, ACTIVITY_SCHEMA)):
            for row in rows:
                spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")

    def stalled(per_batch):
        for query in watch_runs(spark, f"{root}/runs", f"{root}/files", f"{root}/state", f"{root}/progress", per_batch):
            query.awaitTermination()
        return sorted(map(tuple, stalled_runs(spark, f"{root}/state").collect()))

    arrive(
        [
            run_event(1, 1, at(0)),  # silent for 10 hours and a second
            run_event(2, 2, at(1), day=2),  # its file event lies exactly 6 hours back
            run_event(3, 3, at(0), day=3), run_event(4, 3, at(1), "update", "SUCESSO", day=3),
            run_event(5, 4, at(0), day=4), run_event(6, 5, at(9), day=4, force=True),  # stops run 4
        ],
        [(2, at(4, 1)), (1, at(-3)), (99, at(10, 1))],  # run 99 never started and only moves the clock
    )
    assert stalled(1) == [(1, date(2025, 12, 1), at(0), 10)]
    assert stalled(None) == [(1, date(2025, 12, 1), at(0), 10)]  # nothing new after a restart

    # Run 1 wakes up, and the clock passes the limit of run 2.
    arrive([], [(1, at(10, 2))])
    assert stalled(None) == [(2, date(2025, 12, 2), at(4, 1), 6)]
