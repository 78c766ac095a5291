"""Stream tables that stay compact: file counts, repeated batches, restarts and failures in the middle."""

import random

import pytest

from lakeworks.session import run_dir, run_namespace
from lakeworks.streaming import ingest
from lakeworks.streaming.folded import FoldedTable

KIND = "k int, v string, n int"


def table(spark, path, **options):
    return FoldedTable(spark, path, spark.createDataFrame([], KIND).schema, **options)


def held(rows):
    return sorted(map(tuple, rows.select("k", "v", "n").collect()))


def live_files(folded):
    return {r.file_path: r.file_bytes for r in folded.read(with_files=True).select("file_path", "file_bytes").distinct().collect()}


def test_many_small_batches_in_few_files(spark):
    limit = 40_000
    folded, expected = table(spark, run_dir(spark, "folded"), max_file_bytes=limit), []
    rng = random.Random(4)
    for batch in range(70):
        rows = [(batch, rng.randbytes(20).hex(), i) for i in range(rng.choice([0, 3, 40, 300]))]
        expected += rows
        folded.append(spark.createDataFrame(rows, KIND), batch)
        if batch % 23 == 0:
            assert held(folded.read()) == sorted(expected)
    sizes = live_files(folded)
    assert held(folded.read()) == sorted(expected) and folded.state().closed > 0
    assert max(sizes.values()) <= limit and len(sizes) <= 10 + 2 * sum(sizes.values()) / limit


@pytest.mark.parametrize("key", [None, "k"])
@pytest.mark.parametrize("failing", ["_write", "_note"])
def test_failures_and_repeats_change_nothing(spark, monkeypatch, key, failing):
    path, expected = run_dir(spark, "failing"), []
    options = dict(key=key, order="n" if key else None, per_merge=3, max_file_bytes=3_000)
    table(spark, path, **options)
    for batch in range(14):
        rows = [((batch * 7 + i) % 5, "x" * i, batch * 10 + i) for i in range(4)]
        expected += rows
        df = spark.createDataFrame(rows, KIND)
        if batch % 3 == 2:  # this attempt ends right after writing or noting a batch or merge, and a new process repeats it
            broken = table(spark, path, **options)
            whole, calls = getattr(FoldedTable, failing), []

            def fail(self, *args):
                calls.append(whole(self, *args))
                if len(calls) == batch % 2 + 1:
                    raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(FoldedTable, failing, fail)
                with pytest.raises(RuntimeError):
                    broken.append(df, batch)
        folded = table(spark, path, **options)
        folded.append(df, batch)
        folded.append(df, batch)
        newest = {k: (k, v, n) for k, v, n in sorted(expected, key=lambda r: r[2])}
        assert held(folded.read()) == sorted(newest.values() if key else expected)


def test_readers_of_a_merged_state_finish(spark):
    folded = table(spark, run_dir(spark, "reading"), per_merge=2)
    folded.append(spark.createDataFrame([(1, "a", 1)], KIND), 0)
    before = folded.read()
    folded.append(spark.createDataFrame([(2, "b", 2)], KIND), 1)
    assert held(before) == [(1, "a", 1)] and len(held(folded.read())) == 2


def test_replaced_rows_are_dropped(spark):
    folded = table(spark, run_dir(spark, "current"), key="k", order="n", per_merge=2)
    for batch in range(12):
        folded.append(spark.createDataFrame([(k, "v", batch) for k in range(50)], KIND), batch)
    stored = spark.read.parquet(folded.path).where(folded._condition())
    assert folded.read().count() == 50 and stored.count() <= 50 * 3


def test_stream_with_many_batches(spark, tmp_path):
    folder = str(tmp_path / "in")
    for k in range(20):
        spark.createDataFrame([(k, "a", 1), (k, "a", 1)], KIND).coalesce(1).write.mode("append").parquet(folder)
    name, checkpoint = f"{run_namespace(spark, 'compact')}.rows", run_dir(spark, "compact-checkpoint")
    for _ in range(2):
        stream = ingest.read_table_stream(spark, folder, spark.read.parquet(folder).schema, max_files_per_trigger=1)
        folded = ingest.stream_append(stream, name, checkpoint)
        assert spark.table(name).count() == 40 and len(live_files(folded)) <= 8


@pytest.mark.parametrize("key", [None, "k"])
def test_large_last_batches_end_in_few_files(spark, key):
    folder, checkpoint = run_dir(spark, "large-in"), run_dir(spark, "large-checkpoint")
    name, expected = f"{run_namespace(spark, 'large')}.rows", []
    # Without joining of small partitions each batch gets as many files as a large one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for run in range(3):
            for k in range(3):
                rows = [(100 * (3 * run + k) + i, "v", i) for i in range(100)]
                expected += rows
                spark.createDataFrame(rows, KIND).coalesce(1).write.mode("append").parquet(folder)
            stream = ingest.read_table_stream(spark, folder, spark.createDataFrame([], KIND).schema, max_files_per_trigger=1)
            append = ingest.stream_upsert if key else ingest.stream_append
            folded = append(stream, name, checkpoint, *([key, "n"] if key else []))
            assert held(folded.read()) == held(spark.table(name)) == sorted(expected)
            stored = spark.read.parquet(folded.path).where(folded._condition())
            assert stored.select("_metadata.file_path").distinct().count() <= 10
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
