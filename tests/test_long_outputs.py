"""Test that line-level outputs for large journals are compressed and match the uncompressed content."""

import gzip
from pathlib import Path

import pytest

from crossfoot.definitions import load_definition
from crossfoot.errors import MissingTableError
from crossfoot.migration import queries
from crossfoot.migration.report import write_report_from_csv, write_sections
from crossfoot.plans.load import Ledger
from crossfoot.plans.migrate import migrate
from crossfoot.plans.queries import run_cutover
from crossfoot.plans.runs import Run
from crossfoot.sources.export import Export
from tests.small_ledger import ACCOUNTS, JOURNAL
from tests.support import assert_matches_sql, assert_same_rows, settings, write_export
from tests.test_migrate import LENIENT_SETTINGS, EXPECTED_REPORT, StopsInSummary

LONG_OUTPUT_CONF = {"spark.crossfoot.output.maxPlainLines": 10}


def list_part_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def read_gzip_parts(directory):
    return b"".join(
        gzip.decompress(part.read_bytes()) for part in list_part_files(directory)
    ).decode()


def test_cutover_compression_preserves_content_and_reduces_size(spark, tmp_path):
    lines = [
        (txn_id, "2024-01-01", 10, amount)
        for txn_id in range(500)
        for amount in (txn_id, -txn_id)
    ]
    export = write_export(tmp_path / "export", accounts=ACCOUNTS, journal_entries=lines)
    expected_df = run_cutover(spark, export, str(tmp_path / "plain"))
    with settings(spark, LONG_OUTPUT_CONF):
        assert_same_rows(
            run_cutover(spark, export, str(tmp_path / "long")), expected_df
        )
    for name in ("transformed", "clean", "report"):
        plain_dir, compressed_dir = (
            tmp_path / subdir / "run-000001" / name for subdir in ("plain", "long")
        )
        plain_text = "".join(
            part.read_text(encoding="utf-8") for part in list_part_files(plain_dir)
        )
        assert read_gzip_parts(compressed_dir) == plain_text
        assert (
            sum(part.stat().st_size for part in list_part_files(compressed_dir))
            < len(plain_text) / 3
        )


@pytest.fixture
def export(tmp_path):
    return write_export(tmp_path / "export", accounts=ACCOUNTS, journal_entries=JOURNAL)


def test_resume_does_not_rewrite_compressed_outputs(spark, store, export, tmp_path):
    ledger = Ledger.from_export(Export(spark, export))
    output_dir = str(tmp_path / "out")
    with settings(spark, LONG_OUTPUT_CONF):
        with pytest.raises(OSError, match="disk full"):
            migrate(
                StopsInSummary.new(store, output_dir), lambda: ledger, LENIENT_SETTINGS
            )
        original_mtimes = {
            part: part.stat().st_mtime_ns
            for part in list_part_files(output_dir)
            if part.suffix == ".gz"
        }
        run = migrate(Run.latest(store, output_dir), lambda: ledger, LENIENT_SETTINGS)
    assert (
        original_mtimes
        and {part: part.stat().st_mtime_ns for part in original_mtimes}
        == original_mtimes
    )
    assert read_gzip_parts(run.report_dir) == EXPECTED_REPORT
    expected_stages = [
        ("load", 1, 20),
        ("transform", 1, 20),
        ("validate", 1, 3),
        ("summary", 2, 4),
        ("report", 2, 24),
    ]
    assert_same_rows(run.stage_overview(), expected_stages)


def test_report_is_readable_only_after_all_sections_are_written(spark, store, tmp_path):
    run = Run.new(store, str(tmp_path))
    valid_df, failing_df = (
        spark.sql(f"SELECT string({expr}) AS line")
        for expr in ("'row'", "raise_error('made-up crash')")
    )
    with pytest.raises(Exception, match="made-up crash"):
        write_sections(spark, ["title", valid_df, failing_df], run.report_dir, "gzip")
    with pytest.raises(MissingTableError):
        run.output("report")
    write_sections(spark, ["title", valid_df, valid_df], run.report_dir, "gzip")
    assert_same_rows(run.output("report"), [(1, "title"), (2, "row"), (3, "row")])


def test_migration_report_is_built_from_compressed_output(spark, export, tmp_path):
    expected_df = queries.migration_report(spark, export, str(tmp_path / "plain"), 25)
    with settings(spark, LONG_OUTPUT_CONF):
        assert_same_rows(
            queries.migration_report(spark, export, str(tmp_path / "long"), 25),
            expected_df,
        )
    assert len(read_gzip_parts(tmp_path / "long/transformed").splitlines()) == 1 + len(
        JOURNAL
    )
    assert read_gzip_parts(tmp_path / "long/report") == EXPECTED_REPORT


@pytest.mark.parametrize(
    "query", [queries.transform_journal, queries.invalid_lines, queries.clean_lines]
)
def test_compressed_output_round_trips(spark, awkward, tmp_path, query):
    with settings(spark, LONG_OUTPUT_CONF):
        assert_matches_sql(
            query(spark, awkward, str(tmp_path)),
            awkward,
            load_definition(query.__name__),
        )
    assert read_gzip_parts(tmp_path).startswith("transaction_id,transaction_date,")


def test_report_from_csv_reads_compressed_outputs_without_modifying_them(
    spark, export, tmp_path
):
    output_dir = tmp_path / "earlier"
    report_dir = str(tmp_path / "report")
    output_paths = f"{output_dir}/transformed", f"{output_dir}/validation"
    with settings(spark, LONG_OUTPUT_CONF):
        queries.transform_journal(spark, export, str(output_dir))
        queries.validate_balances(spark, export, str(output_dir))
        original_contents = {
            part: part.read_bytes() for part in list_part_files(output_dir)
        }
        assert not write_report_from_csv(
            spark, *output_paths, report_dir, 1, raise_at_gate=False
        ).passed
        assert not Path(report_dir).exists()
        assert write_report_from_csv(spark, *output_paths, report_dir, 25).passed
    assert {part.suffix for part in list_part_files(output_paths[0])} == {".gz"}
    assert {
        part: part.read_bytes() for part in list_part_files(output_dir)
    } == original_contents
    assert read_gzip_parts(report_dir) == EXPECTED_REPORT
