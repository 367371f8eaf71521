"""The run-ledger stream over events arriving in several out-of-order batches."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from cadastre.operators.ledger import run_ledger
from cadastre.streaming.ledger_stream import read_run_state, run_ledger_stream
from cadastre.tables import read_table


def test_stream_equals_batch_fold_and_resumes(spark, data_dir):
    events = read_table(spark, f"{data_dir}/odd", "run_events")
    root = tempfile.mkdtemp(prefix="ledger-stream-")
    # four files in shuffled order, so a run's updates can arrive before its start
    events.orderBy(F.rand(7)).repartition(4).write.parquet(f"{root}/source")
    query = run_ledger_stream(spark, f"{root}/source", f"{root}/state", f"{root}/checkpoint", max_files_per_trigger=1)
    query.awaitTermination()
    expected = Counter(tuple(r) for r in run_ledger(events).collect())
    assert Counter(tuple(r) for r in read_run_state(spark, f"{root}/state").collect()) == expected
    # a restart from the saved progress applies nothing twice and changes nothing
    run_ledger_stream(spark, f"{root}/source", f"{root}/state", f"{root}/checkpoint").awaitTermination()
    assert Counter(tuple(r) for r in read_run_state(spark, f"{root}/state").collect()) == expected
