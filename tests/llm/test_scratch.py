import os

import pyarrow as pa

from thermostream.llm.scratch import frugal


def test_a_task_leaves_no_freed_memory_behind(spark):
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    def run(batches):
        # What is kept lies behind what is freed, so the heap can't just be made shorter.
        freed = [bytearray(1000) for _ in range(100_000)]
        kept.extend(bytearray(1000) for _ in range(1000))
        del freed
        yield from batches

    def measured(batches):
        before = resident()
        for _ in frugal(run)(batches):
            pass
        yield pa.RecordBatch.from_arrays([pa.array([resident() - before])], ["id"])

    kept = []
    assert spark.range(10).coalesce(1).mapInArrow(measured, "id long").first()[0] < 30_000_000
