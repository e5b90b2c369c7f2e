"""Streaming results match a single-batch run regardless of batching, arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    build_arrow_table,
    assert_same_rows,
    day,
    add_row_ids,
    write_tables,
)
from tillwire.sources.schemas import TABLE_SCHEMAS
from tillwire.sources.tables import table_path
from tillwire.streaming import news, runs, sales

STREAMS = [
    (sales.stream_daily_totals, "sales_history"),
    (sales.stream_stale_models, "sales_history"),
    (news.stream_label_news, "news_articles"),
    (news.stream_daily_sentiment, "labelled_news"),
    (news.stream_classify_articles, "news_articles"),
    (runs.stream_confusion_counts, "scored_examples"),
    (runs.stream_best_epochs, "epoch_logs"),
]


def inject_failure_before_commit(monkeypatch):
    """Fail each micro-batch after its output is written but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, process_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_late_files_and_replayed_batch_are_counted_exactly_once(
    spark, awkward, tmp_path, monkeypatch, job, table
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    data = {
        **{name: table_path(awkward, name) for name in TABLE_SCHEMAS},
        table: str(input_dir),
    }
    rows = pq.read_table(table_path(awkward, table))
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))

    def write_chunks(*chunk_ids: int) -> None:
        for chunk_id in chunk_ids:
            pq.write_table(
                rows.take(shuffled_indices[chunk_id::4]),
                input_dir / f"{chunk_id}.parquet",
            )

    assert job(spark, data, output_dir).isEmpty()
    write_chunks(0)
    job(spark, data, output_dir)
    write_chunks(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        inject_failure_before_commit(patch)
        job(spark, data, output_dir, files_per_batch=1)
    write_chunks(3)
    resumed_rows = job(spark, data, output_dir, files_per_batch=1).collect()
    assert_same_rows(resumed_rows, job(spark, awkward).collect())
    assert_same_rows(job(spark, data, output_dir).collect(), resumed_rows)


def test_late_logs_update_and_retract_best_epoch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_logs(*logs: tuple) -> list:
        rows = [
            (log_id, 1, epoch, None, None, None, accuracy)
            for log_id, epoch, accuracy in logs
        ]
        pq.write_table(
            build_arrow_table("epoch_logs", rows), input_dir / f"{logs[0][0]}.parquet"
        )
        return runs.stream_best_epochs(
            spark, {"epoch_logs": input_dir}, tmp_path / "out"
        ).collect()

    assert ingest_logs((10, 1, 0.9), (11, 2, 0.5), (12, 3, 0.6), (13, 4, 0.7)) == [
        (1, True, 4, 1, 0.9)
    ]
    assert ingest_logs((20, 1, 0.1), (5, 2, 0.99)) == [(1, False, 4, 4, 0.7)]
    assert ingest_logs(*((30 + epoch, epoch, None) for epoch in range(1, 5))) == []


def test_batches_clean_up_temp_files_and_store_each_log_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_dir.mkdir()

    def ingest_and_list_paths(log_ids: range) -> set:
        for log_id in log_ids:
            log = (log_id, 1000 * min(log_id, 1), log_id + 1, None, None, None, 0.5)
            pq.write_table(
                build_arrow_table("epoch_logs", [log]), input_dir / f"{log_id}.parquet"
            )
        runs.stream_best_epochs(
            spark, {"epoch_logs": input_dir}, output_dir, files_per_batch=1
        )
        return {
            *checkpoint_dir.glob("*/*"),
            *output_dir.iterdir(),
            *(output_dir / "epochs" / "part=0").iterdir(),
        }

    assert ingest_and_list_paths(range(2)) == ingest_and_list_paths(range(2, 8))
    assert (
        spark.read.parquet(str(output_dir / "epochs")).count() == 8
        and not (output_dir / "checkpoint" / "state").exists()
    )


def test_staleness_resets_for_new_models(spark, tmp_path):
    data = write_tables(
        tmp_path / "in",
        sales_history=add_row_ids((day(t), 1, "TEA", 1.0) for t in range(10)),
    )
    for model_id, fit_end in ((1, 2), (2, 6)):
        write_tables(tmp_path / "in", saved_models=[(model_id, 1, "TEA", day(fit_end))])
        (row,) = sales.stream_stale_models(spark, data, tmp_path / "out").collect()
        assert (row.model_id, row.new_rows) == (model_id, 9 - fit_end)


def test_counts_are_stored_in_one_file_per_partition(spark, tmp_path):
    run_ids = range(3 * runs.RUNS_PER_PARTITION)
    data = write_tables(
        tmp_path / "in",
        scored_examples=add_row_ids((run_id, 1, [0.0, 0.0, 1.0]) for run_id in run_ids),
    )
    counts = runs.stream_confusion_counts(spark, data, tmp_path / "out").collect()
    assert sorted(counts) == [(run_id, 1, 2, 1) for run_id in run_ids]
    assert len(list((tmp_path / "out" / "counts").rglob("*.parquet"))) == 3
