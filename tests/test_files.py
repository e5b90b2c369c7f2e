"""Test job output files, rerun behaviour and recovery from interrupted runs."""

import csv
import io
import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    build_arrow_table,
    assert_same_rows,
    read_csv_records,
    day,
    read_json_records,
    add_row_ids,
    run_sql,
    read_table_rows,
    write_tables,
)
from tillwire import cli
from tillwire.plans import (
    deliveries,
    deliveries_sql,
    examples,
    labelling,
    runs,
    weekly,
    weekly_sql,
)
from tillwire.sources import keyed_table, storage
from tillwire.sources.keyed_table import KeyedTable
from tillwire.sources.tables import read_table, table_path
from tillwire.sources.workspace import Workspace


def make_adversarial_csv_records(n: int) -> list[list[str]]:
    """Generate random records from characters that stress CSV quoting, escaping and encoding."""
    rng, alphabet = random.Random(0), [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "a",
        "#",
        "📈",
    ]
    return [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(5)]
        for _ in range(n)
    ]


def test_news_ingestion_parses_python_csv_writer_output(spark, tmp_path):
    records = make_adversarial_csv_records(2500)
    files = []
    for quoting, line_end in ((csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")):
        buffer = io.StringIO()
        header = ["title", "description", "content", "publishedAt", "url"]
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
            [header, *records]
        )
        files.append(("news.csv", buffer.getvalue()))
    ingested_df = deliveries.ingest_news_files(
        spark, write_tables(tmp_path, news_files=add_row_ids(files))
    )
    assert sorted(ingested_df.collect()) == [
        (file_id, record_no, "ok", *(field or None for field in record))
        for file_id in (1, 2)
        for record_no, record in enumerate(records, 1)
    ]


def test_csv_export_round_trips_through_spark_and_python_readers(spark, tmp_path):
    articles = add_row_ids(
        [*make_adversarial_csv_records(500), ["NA", "null", "N/A", "NaN", ""]]
    )
    data = write_tables(tmp_path / "data", labelled_news=articles)
    out = tmp_path / "out"
    deliveries.export_news_csv(spark, data, out)
    rerun_df = deliveries.export_news_csv(spark, data, out)
    assert sorted(rerun_df.collect()) == [
        (*(value or None for value in row), None) for row in articles
    ]
    written = [
        list(record.values()) for record in read_csv_records(out / "labelled_news.csv")
    ]
    assert sorted((int(key), *fields) for key, *fields, _ in written) == articles
    from_csv_df = examples.training_texts(
        spark, {"labelled_news": out / "labelled_news.csv"}
    )
    assert sorted(from_csv_df.collect()) == sorted(
        examples.training_texts(spark, data).collect()
    )


def test_incremental_ingestion_adds_only_new_records(spark, awkward, tmp_path):
    files = [tuple(row.values()) for row in read_table_rows(awkward, "sales_files")]
    out = tmp_path / "out"
    deliveries.ingest_sales_files(
        spark, write_tables(tmp_path / "a", sales_files=files[:7]), out
    )
    ingested_df = deliveries.ingest_sales_files(
        spark, write_tables(tmp_path / "b", sales_files=files[5:]), out
    )
    assert_same_rows(
        ingested_df.collect(), run_sql(awkward, deliveries_sql.INGEST_SALES_FILES)[1]
    )
    quarantined = (
        spark.read.parquet(str(out / "quarantine"))
        .orderBy("file_id", "record_no")
        .first()
    )
    assert (quarantined.status, quarantined.fields) == (
        "bad_value",
        ["3", "2017-02-30", "1", "A", "1", "0"],
    )
    assert "sales" not in spark.read.parquet(str(out / "horizon")).columns


def test_incremental_merge_is_order_independent_and_idempotent(
    spark, awkward, tmp_path
):
    files = [tuple(row.values()) for row in read_table_rows(awkward, "sales_files")]
    out = tmp_path / "out"
    expected = run_sql(awkward, deliveries_sql.MERGE_SALES_FILES)[1]

    def merge(name: str, batch: list[tuple]) -> list:
        data_dir = write_tables(tmp_path / name, sales_files=batch)
        data = {
            "sales_history": table_path(awkward, "sales_history"),
            "sales_files": table_path(data_dir, "sales_files"),
        }
        return deliveries.merge_sales_files(spark, data, out).collect()

    merge("later", files[6:])
    assert_same_rows(merge("earlier", files[:6]), expected)
    assert_same_rows(merge("all", files), expected)
    (rejected,) = (
        spark.read.parquet(str(out / "rejected_files")).filter("file_id = 9").collect()
    )
    assert rejected.missing_columns == ["store_nbr", "family", "sales", "onpromotion"]


def test_incremental_merge_includes_new_history_rows(spark, tmp_path):
    for n in (2, 3):
        data = write_tables(
            tmp_path / str(n),
            sales_history=[(key,) for key in range(n)],
            sales_files=[],
        )
        merged_df = deliveries.merge_sales_files(spark, data, tmp_path / "out")
        assert sorted(row.id for row in merged_df.collect()) == list(range(n))


def make_history_delivery(*ids: int) -> list[tuple]:
    records = "".join(f"{key},,,NEW,,\n" for key in ids)
    return [
        (
            1,
            "late.csv",
            "history",
            f"id,date,store_nbr,family,sales,onpromotion\n{records}",
        )
    ]


def test_merge_reflects_overwritten_history(spark, tmp_path):
    def run_merge(*ids: int) -> dict:
        data = write_tables(
            tmp_path / "in",
            sales_history=[(key,) for key in ids],
            sales_files=make_history_delivery(9),
        )
        return dict(
            deliveries.merge_sales_files(spark, data, tmp_path / "out")[
                "id", "action"
            ].collect()
        )

    assert run_merge(1, 2, 2) == {1: "kept", 2: "kept", 9: "inserted"}
    assert run_merge(1, 3, 3) == {1: "kept", 3: "kept", 9: "inserted"}
    assert run_merge(9, 5_000_000) == {9: "updated", 5_000_000: "kept"}
    assert run_merge() == {9: "inserted"}


def test_merge_reads_only_new_history_files_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    history_dir = tmp_path / "sales history"
    out = tmp_path / "out"
    history_dir.mkdir()
    files = table_path(
        write_tables(tmp_path / "in", sales_files=make_history_delivery(9)),
        "sales_files",
    )

    def append_and_merge(filename: str, *ids: int) -> list:
        pq.write_table(
            build_arrow_table("sales_history", [(key,) for key in ids]),
            history_dir / filename,
        )
        merged_df = deliveries.merge_sales_files(
            spark, {"sales_history": history_dir, "sales_files": files}, out
        )
        return sorted(merged_df["id", "family", "action"].collect())

    assert append_and_merge("first.parquet", 5_000_000) == [
        (9, "NEW", "inserted"),
        (5_000_000, None, "kept"),
    ]
    unaffected_files = sorted((out / "history" / "part=5").iterdir())
    assert append_and_merge("second [2] 100%.parquet", 8, 9)[:2] == [
        (8, None, "kept"),
        (9, "NEW", "updated"),
    ]
    assert sorted((out / "history" / "part=5").iterdir()) == unaffected_files


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    initial_df = spark.range(30).selectExpr("id", "'old' AS value")
    table = KeyedTable(
        spark, str(tmp_path / "table"), initial_df.schema, ["id"], F.expr("id div 10")
    )
    table.upsert(initial_df)
    unaffected_files = sorted((tmp_path / "table" / "part=0").iterdir())
    original_overwrite = keyed_table._overwrite

    def interrupt_overwrite(df, path, scope):
        if scope == "dynamic":
            original_overwrite(df.limit(1), path, scope)
            raise KeyboardInterrupt
        original_overwrite(df, path, scope)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed_table, "_overwrite", interrupt_overwrite)
        table.upsert(
            spark.createDataFrame([(15, "new"), (35, "new")], initial_df.schema)
        )
    assert dict(table.read().collect()) == {
        **dict.fromkeys(range(30), "old"),
        15: "new",
        35: "new",
    }
    assert sorted((tmp_path / "table" / "part=0").iterdir()) == unaffected_files


def test_family_export_overwrites_output_and_shares_partition_on_name_collision(
    spark, awkward, small_sample, tmp_path
):
    weekly.export_family_forecasts(spark, small_sample, tmp_path)
    rows = weekly.export_family_forecasts(spark, awkward, tmp_path).collect()
    assert len(read_csv_records(tmp_path / "forecasts")) == len(rows)
    partition_records = read_csv_records(
        tmp_path / "forecasts" / "folder=forecast_PANTRY_STAPLES"
    )
    assert {record["family"] for record in partition_records} == {
        "PANTRY STAPLES",
        "PANTRY/STAPLES",
    }


def test_family_export_handles_path_unsafe_names(spark, tmp_path):
    families = ["é/" * 200, "a\r\nb", "%41", "x=y", "*{[?", "a:b", "nul\0", "..", " "]
    history = add_row_ids(
        (day(t), 1, family, 5.0, 0) for family in families for t in range(30)
    )
    horizon = add_row_ids((day(30), 1, family, 0) for family in families)
    data = write_tables(tmp_path, sales_history=history, sales_horizon=horizon)
    _, expected = run_sql(data, weekly_sql.EXPORT_FAMILY_FORECASTS)
    assert len(expected) == len(families)
    assert_same_rows(weekly.export_family_forecasts(spark, data).collect(), expected)


def test_csv_output_is_globally_sorted_across_part_files(
    spark, awkward, tmp_path, conf
):
    conf("spark.sql.adaptive.enabled", False)
    weekly.weekly_model_forecast(spark, awkward, tmp_path)
    ids = [int(record["id"]) for record in read_csv_records(tmp_path / "forecasts")]
    assert ids == sorted(ids) and len(list((tmp_path / "forecasts").glob("*.csv"))) > 1


def test_reports_and_histories_are_valid_json(spark, awkward, tmp_path):
    runs.classification_reports(spark, awkward, tmp_path)
    runs.export_training_histories(spark, awkward, tmp_path)
    scores = {"precision": 1.0, "recall": 1.0, "f1-score": 1.0, "support": 1}
    class_report = {
        "Positive": scores,
        "accuracy": 1.0,
        "macro avg": scores,
        "weighted avg": scores,
    }
    expected = {
        "run_id": 4,
        "test_accuracy": 1.0,
        "test_f1_macro": 1.0,
        "classification_report": class_report,
    }
    assert expected in read_json_records(tmp_path / "reports")
    histories = {
        record["run_id"]: record for record in read_json_records(tmp_path / "histories")
    }
    assert (histories[2]["epochs"], histories[2]["loss"]) == ([1, 3], [None, None])


def test_workspace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "metrics").write_text("someone else's")
    with pytest.raises(FileExistsError):
        Workspace(spark, tmp_path, "job")


@pytest.mark.parametrize("name", ["..", "../up", "a/b", "*", "c:d"])
def test_output_names_cannot_escape_workspace(spark, tmp_path, name):
    assert (
        Workspace(spark, tmp_path, "job").write_table(name, spark.range(3)).count() == 3
    )
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file_path, *_ = storage.materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        storage.get_shared_dir(session)
        == storage.get_shared_dir(session)
        == checkpoint_dirs[1]
    )
    assert Path(checkpoint_dirs[1]).is_dir()


def test_news_csv_without_ids_can_be_labelled_and_read_as_training_input(
    spark, tmp_path
):
    feed = tmp_path / "feed.csv"
    feed.write_bytes(
        '\ufefftitle,publishedAt\r\n"Good ""rally"",\nagain",today\r\nNA,\r\n'.encode()
    )
    labelling.label_news(
        spark, {"news_articles": feed}, tmp_path / "out", builtin_terms=True
    )
    labelled_df = read_table(
        spark, {"labelled_news": tmp_path / "out" / "labelled.csv"}, "labelled_news"
    )
    assert sorted(labelled_df.collect()) == [
        (0, 'Good "rally",\nagain', None, None, "today", None, "Positive"),
        (1, None, None, None, None, None, "Neutral"),
    ]


def test_cli_runs_job_on_csv_input(spark, tmp_path, capsys):
    history = tmp_path / "history.csv"
    out = tmp_path / "out"
    history.write_text(
        "family,id,date,store_nbr,sales\nA,1,2017-01-01,1,2.5\nA,2,2017-01-02,1.0,NA\n"
    )
    cli.main(
        [
            "zero_day_report",
            f"--input=sales_history={history}",
            f"--output={out}",
            "--holdout=0",
        ]
    )
    assert spark.read.parquet(str(out / "result")).collect() == [
        (1, "A", 2, 1, 1, True)
    ]
    assert "enough_history" in capsys.readouterr().out


def test_cli_shows_top_rows_in_requested_order(spark, tmp_path, capsys):
    data = write_tables(
        tmp_path,
        sales_history=add_row_ids((day(t), 1, f"F{t}", float(t % 5)) for t in range(9)),
    )
    cli.main(
        [
            "family_daily_totals",
            f"--data={data}",
            "--show=3",
            "--order-by",
            "sales:desc",
            "family",
        ]
    )
    assert re.findall(r"F\d", capsys.readouterr().out) == ["F4", "F3", "F8"]


@pytest.mark.parametrize("command", [[], *([name] for name in cli.JOBS)], ids=" ".join)
def test_cli_prints_help_for_every_command(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tillwire" in capsys.readouterr().out
