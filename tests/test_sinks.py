"""Writers: once-per-batch folders and the keyed merge table."""

from __future__ import annotations

import os
import time

SCHEMA = "resolution string, day string, k string, w bigint, v double"


def test_only_own_tables_can_be_discarded(spark):
    import pytest

    from tagroll.session import discard, stored
    kept, gone = stored(spark.range(3), "kept"), stored(spark.range(4), "gone")
    folder = os.path.dirname(gone.inputFiles()[0].removeprefix("file://"))
    discard(gone)
    assert not os.path.exists(folder) and kept.count() == 3
    for other in (gone, spark.read.parquet(os.path.dirname(kept.inputFiles()[0]))):
        with pytest.raises(KeyError):
            discard(other)
    assert kept.count() == 3


def test_the_shuffle_files_of_a_stored_table_go_when_it_is_written(spark):
    from tagroll.session import stored

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(k).getName() for k in range(files.size()) if files.apply(k).getName().startswith("shuffle_")}

    before = shuffled()
    table = stored(spark.range(10_000).selectExpr("id % 100 as k").groupBy("k").count(), "grouped")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 100
