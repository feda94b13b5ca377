"""Tests that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from crossfoot.definitions import load_definition
from crossfoot.plans.load import REJECTED_FILES
from crossfoot.plans.updates import read_corrected_journal
from crossfoot.schemas import EXPORT_SCHEMAS, JOURNAL_COLUMNS
from crossfoot.sources.export import Export
from crossfoot.sources.folders import Folder
from crossfoot.sources.store import Table
from crossfoot.streaming import ingest, lines, monitors, queries
from crossfoot.streaming.history import History
from crossfoot.streaming.runner import read_parquet_stream
from tests.awkward_ledger import TABLES
from tests.small_ledger import JOURNAL_HEADER
from tests.support import (
    LARGE_DATA_CONF,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    settings,
    write_export,
)

NUM_BATCHES = 3


class SimulatedStreamSource:
    """File source that delivers each table's rows in random order across several batches."""

    def __init__(self, spark, base_dir: Path, tables: dict[str, list[tuple]]):
        self.spark, self.folder = spark, base_dir
        self.export = Export(spark, write_export(base_dir / "whole", **tables))
        self._rows = {
            table_name: random.Random(3).sample(rows, len(rows))
            for table_name, rows in tables.items()
        }

    def stream(self, table_name="journal_entries"):
        return read_parquet_stream(
            self.spark,
            str(self.folder / table_name),
            EXPORT_SCHEMAS[table_name],
            files_per_batch=1,
        )

    def land(self, batch_index):
        for table_name, rows in self._rows.items():
            (self.folder / table_name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table_name, rows[batch_index::NUM_BATCHES]),
                self.folder / table_name / f"{batch_index}.parquet",
            )

    def assert_gives(self, actual_df, query_name):
        assert_matches_sql(actual_df, self.export.folder, load_definition(query_name))


@pytest.fixture
def feed(spark, tmp_path):
    # Duplicate every line so that duplicates occur both within and across batches.
    return SimulatedStreamSource(
        spark, tmp_path, {**TABLES, "journal_entries": TABLES["journal_entries"] * 2}
    )


@pytest.fixture
def run_with_a_crash(tmp_path, monkeypatch):
    """Return a runner that processes one batch, crashes after the second batch's first write, and restarts."""

    def fail_after(write):
        def write_and_fail(*args):
            write(*args)
            raise OSError("made-up crash")

        return write_and_fail

    def run(land_batch, build_stream):
        checkpoint_dir = str(tmp_path / "progress")
        land_batch(0)
        build_stream().drain(checkpoint_dir)
        land_batch(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Table, "append", fail_after(Table.append))
            patch.setattr(Table, "replace", fail_after(Table.replace))
            build_stream().drain(checkpoint_dir)
        land_batch(2)
        build_stream().drain(checkpoint_dir)

    return run


def test_transform_stream_matches_batch(feed, store, run_with_a_crash):
    valid_table = store.table("valid")
    invalid_table = store.table("invalid")
    accounts = feed.export.accounts
    run_with_a_crash(
        feed.land,
        lambda: lines.transform_journal_stream(
            feed.stream(), accounts, valid_table, invalid_table
        ),
    )
    feed.assert_gives(valid_table.read(), "valid_lines")
    feed.assert_gives(
        valid_table.read().union(invalid_table.read()), "transform_journal"
    )


def test_deduplication_stream_matches_batch(feed, store, run_with_a_crash):
    deduped_table = store.table("distinct")
    run_with_a_crash(
        feed.land,
        lambda: lines.deduplicate_journal_stream(feed.stream(), deduped_table),
    )
    feed.assert_gives(deduped_table.read(), "stream_dedup_lines")


def test_deduplication_uses_state_store_and_drops_duplicates_before_shuffle(
    spark, store, tmp_path
):
    memos = [None, "", " ", "a", "A", "\u00e9", "e\u0301"]
    rows = [(1, None, 10, 5, None, None, None, memo) for memo in memos]
    export = Export(spark, write_export(tmp_path / "in", journal_entries=rows * 1000))
    deduped_table = store.table("lines")
    journal = read_parquet_stream(
        spark, export.path("journal_entries"), EXPORT_SCHEMAS["journal_entries"]
    )
    query = lines.deduplicate_journal_stream(journal, deduped_table).start(
        str(tmp_path / "progress")
    )
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert (
        state_operator.operatorName,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == ("dedupe", 0)
    assert_same_rows(deduped_table.read(), make_arrow_table("journal_entries", rows))


def hold_lines(feed, store):
    streams = feed.stream(), feed.stream("transaction_reviews")
    return lines.hold_rejected_lines(
        *streams, store.table("holds"), f"{store.path}/history"
    )


def watch_summary(feed, store):
    contribution_history = History(store.spark, f"{store.path}/shares")
    return monitors.build_account_summary_stream(
        feed.stream(),
        feed.export.accounts,
        store.table("summary"),
        contribution_history,
    )


def watch_unbalanced(feed, store):
    return monitors.monitor_unbalanced(feed.stream(), store.table("unbalanced"))


def merge_corrections(feed, store):
    return ingest.merge_correction_stream(store, feed.stream("journal_corrections"))


def test_review_holds_stream_matches_batch(feed, store, run_with_a_crash):
    run_with_a_crash(feed.land, lambda: hold_lines(feed, store))
    feed.assert_gives(store.table("holds").read(), "stream_review_holds")


def test_unbalanced_transactions_stream_matches_batch(feed, store, run_with_a_crash):
    run_with_a_crash(feed.land, lambda: watch_unbalanced(feed, store))
    feed.assert_gives(
        monitors.get_current_unbalanced(store.table("unbalanced")),
        "stream_unbalanced_transactions",
    )


def test_daily_quality_stream_matches_batch_without_broadcasting_accounts(
    spark, feed, store, run_with_a_crash
):
    metrics_table = store.table("figures")
    with settings(spark, LARGE_DATA_CONF):
        run_with_a_crash(
            feed.land,
            lambda: monitors.build_quality_monitor_stream(
                feed.stream(), feed.export.accounts, metrics_table
            ),
        )
    feed.assert_gives(
        monitors.read_quality_metrics(metrics_table), "stream_quality_gate"
    )


def test_account_summary_stream_matches_batch(feed, store, run_with_a_crash):
    run_with_a_crash(feed.land, lambda: watch_summary(feed, store))
    feed.assert_gives(
        store.table("summary").read().drop("line_count"), "account_summary"
    )


def test_account_summary_stream_adds_then_retracts_transaction(feed, store, tmp_path):
    summary_table = store.table("summary")
    landing_dir = tmp_path / "journal_entries"
    landing_dir.mkdir()
    query = watch_summary(feed, store).start(
        str(tmp_path / "progress"), every="100 milliseconds"
    )
    steps = [
        ((10, 5), []),
        ((20, -5), [("Bank", 1, 5), ("Sales", 1, -5)]),
        ((99, 1), []),
    ]
    try:
        for batch_index, (posting, expected) in enumerate(steps):
            pq.write_table(
                make_arrow_table("journal_entries", [(1, "2024-01-01", *posting)]),
                tmp_path / "next",
            )
            (tmp_path / "next").rename(landing_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
            assert_same_rows(summary_table.read(), expected)
    finally:
        query.stop()


def test_correction_stream_matches_batch(feed, store, run_with_a_crash):
    store.journal.replace(feed.export.journal.select(*JOURNAL_COLUMNS))
    run_with_a_crash(feed.land, lambda: merge_corrections(feed, store))
    feed.assert_gives(
        read_corrected_journal(store).select(*JOURNAL_COLUMNS, "revision"),
        "merge_corrections",
    )


@pytest.mark.parametrize(
    "build", [hold_lines, watch_summary, watch_unbalanced, merge_corrections]
)
def test_micro_batch_io_is_independent_of_history_size(
    feed, store, tmp_path, monkeypatch, build
):
    event_time = "2024-01-01T12:00"
    num_batches = 20
    batch_size = 256
    for batch_index in range(num_batches):
        # Every batch also includes rows for transaction 0.
        txn_ids = [0, *range(batch_index * batch_size, (batch_index + 1) * batch_size)]
        rows_by_table = {
            "journal_entries": [
                (txn_id, "2024-01-01", 10, amount, event_time)
                for txn_id in txn_ids
                for amount in (5, txn_id % 2 - 5)
            ],
            "transaction_reviews": [
                (txn_id, txn_id, event_time, True) for txn_id in txn_ids[::8]
            ],
            "journal_corrections": [
                (txn_id, batch_index, 1, "2024-01-01", 10, 0, False, event_time)
                for txn_id in txn_ids
            ],
        }
        for table_name, rows in rows_by_table.items():
            (tmp_path / table_name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table_name, rows),
                tmp_path / table_name / f"{batch_index}.parquet",
            )
            os.utime(
                tmp_path / table_name / f"{batch_index}.parquet",
                (86_400 + batch_index, 86_400 + batch_index),
            )

    def count_parquet_rows(*paths):
        return sum(
            pq.read_metadata(file).num_rows
            for path in paths
            for file in Path(path).rglob("*.parquet")
        )

    def counting_read(reader, *paths):
        rows_read[-1] += count_parquet_rows(*paths)
        return read_parquet(reader, *paths)

    def counting_store(batch_df, tag):
        rows_read.append(0)
        stream.store_batch(batch_df, tag)
        rows_written.append(count_parquet_rows(store.path) - sum(rows_written))

    stream = build(feed, store)
    read_parquet = DataFrameReader.parquet
    rows_read = []
    rows_written = []
    monkeypatch.setattr(DataFrameReader, "parquet", counting_read)
    replace(stream, store_batch=counting_store).drain(str(tmp_path / "progress"))
    assert len(rows_written) == num_batches
    # Allow for the rows of transaction 0, which accumulate by a few per batch.
    assert rows_read[-1] - rows_read[2] <= 8 * num_batches
    assert rows_written[-1] - rows_written[2] <= 8 * num_batches


def test_history_ignores_uncommitted_writes(spark, tmp_path, monkeypatch):
    history = History(spark, str(tmp_path))
    df = spark.range(-300, 300).toDF("transaction_id")
    history.add(df, "first")
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_note", lambda *_: None)
        history.add(df, "second")
    assert history.near(df, df, "third").count() == 600
    for _ in range(2):
        history.add(df, "second")
    assert [history.near(df, df, tag).count() for tag in ("second", "third")] == [
        600,
        1200,
    ]


@pytest.mark.parametrize(
    "query", [queries.stream_account_summary, queries.stream_merge_corrections]
)
def test_query_rerun_resumes_without_double_counting(spark, awkward, tmp_path, query):
    query(spark, awkward, str(tmp_path))
    assert_matches_sql(
        query(spark, awkward, str(tmp_path)), awkward, load_definition(query.__name__)
    )


def test_file_ingestion_totals_are_correct_after_restart(
    store, tmp_path, run_with_a_crash
):
    # Synthetic input files: one with a page footer, a duplicate of it, a rejected file and a header-only file.
    csv_text = (
        f"{JOURNAL_HEADER}\n1,2024-01-01,10,2.50\n\n1,2024-01-01,10,2.50\nPage 1 of 1\n"
    )
    batches = [
        {"a.csv": csv_text},
        {"b.csv": csv_text, "c.csv": "id\n1\n2"},
        {"d.csv": JOURNAL_HEADER},
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_batch(batch_index):
        for name, text in batches[batch_index].items():
            (landing_dir / name).write_text(text)
        # A file moved into the landing directory keeps its modification time, however old.
        if batch_index == 2:
            os.utime(landing_dir / "d.csv", (86_400, 86_400))

    run_with_a_crash(
        land_batch, lambda: ingest.ingest_file_stream(store, str(landing_dir))
    )
    expected = [
        ("a.csv", 2, 1, 5),
        ("b.csv", 2, 1, 5),
        ("c.csv", 0, 2, 0),
        ("d.csv", 0, 0, 0),
    ]
    assert_same_rows(ingest.file_totals(store), expected)


def test_each_landing_file_is_loaded_or_rejected_exactly_once(store, tmp_path):
    csv_text = f"{JOURNAL_HEADER}\n1,2024-01-01,10,2"
    landing_dir = tmp_path / "landing"
    (landing_dir / "north").mkdir(parents=True)
    expected = []
    for name, text, loaded_count in [
        ("_march.csv", csv_text, 0),
        ("zero.csv", "", 0),
        ("north/x.csv", csv_text, 1),
    ]:
        (landing_dir / name).write_text(text)
        ingest.ingest_file_stream(store, str(landing_dir)).drain(
            str(tmp_path / "progress")
        )
        expected.append((name, loaded_count, 0, 2 * loaded_count))
        assert_same_rows(ingest.file_totals(store), expected)
    rejected_df = store.table(REJECTED_FILES).read().drop("header")
    assert_same_rows(
        rejected_df, [("_march.csv", "hidden_name"), ("zero.csv", "empty")]
    )
