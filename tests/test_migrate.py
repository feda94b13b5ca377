"""Test migration runs end to end: outputs, the quality gate and resuming."""

from pathlib import Path
from unittest import mock

import pytest

from crossfoot.cli import main
from crossfoot.errors import QualityGateError, ResumeError, SchemaError
from crossfoot.migration import quality
from crossfoot.migration.report import write_report_from_csv
from crossfoot.plans.load import Ledger
from crossfoot.plans.migrate import MigrationSettings, migrate, migrate_csv
from crossfoot.plans.runs import Run
from tests.small_ledger import (
    ACCOUNTS,
    JOURNAL,
    EXPECTED_SUMMARY,
    EXPECTED_UNBALANCED,
    write_delivery,
)
from tests.support import assert_same_rows, make_dataframe

LENIENT_SETTINGS = MigrationSettings(threshold_pct=25)
DIAGNOSTIC_OUTPUTS = {
    "log",
    "transformed",
    "invalid",
    "unbalanced",
    "validation",
    "summary",
}

EXPECTED_REPORT = """\
=== Data Migration Valid Transactions Report ===

Total records processed: 20
Valid records after filtering: 13
Invalid percentage: 20.00%

=== Transformed Transactions ===
transaction_id transaction_date account_number account_name debit_amount credit_amount
             1       2024-01-01             10         Bank       100.00          0.00
             1       2024-01-01             20        Sales         0.00        100.00
             2       2024-02-29             30         Fees        30.00          0.00
             2       2024-02-29             31         Fees        20.00          0.00
             2       2024-02-29             10         Bank         0.00         50.00
             5       2024-05-01             10         Bank        25.00          0.00
             7       2024-07-01             10         Bank         0.00          0.00
             7       2024-07-01             20        Sales         0.00          0.00
             8       2024-12-31             40          NaN         5.00          0.00
             8       2024-12-31             10         Bank         0.00          5.00
             9       2024-09-01             30         Fees         0.10          0.00
             9       2024-09-01             30         Fees         0.20          0.00
             9       2024-09-01             10         Bank         0.00          0.30

=== Validation Transactions ===
transaction_id total_debits total_credits
           NaN         9.00          0.00
             3        70.00         60.00
             6        15.00          0.00
"""


def list_entry_names(directory):
    return {path.name for path in Path(directory).iterdir()}


def read_report(run_dir):
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(run_dir).glob("report/*/part-*"))
    )


def test_successful_run_writes_all_outputs_and_failed_run_only_diagnostics(
    spark, tmp_path
):
    paths = (*write_delivery(tmp_path), str(tmp_path / "out"))
    run = migrate_csv(spark, *paths, LENIENT_SETTINGS)
    assert list_entry_names(run.folder) == DIAGNOSTIC_OUTPUTS | {"clean", "report"}
    assert_same_rows(run.figures(), [(20, 20, 4, 13, 20.0, True, 3, 25)])
    assert_same_rows(run.output("summary"), EXPECTED_SUMMARY)
    assert_same_rows(run.output("validation"), EXPECTED_UNBALANCED)
    assert read_report(run.folder) == EXPECTED_REPORT

    with pytest.raises(QualityGateError):
        migrate_csv(spark, *paths)
    failed_run = Run.latest(run.store, paths[-1])
    assert list_entry_names(failed_run.folder) == DIAGNOSTIC_OUTPUTS
    assert not failed_run.log.latest("load").facts["loaded"]
    assert "20.00%" in failed_run.log.latest("report").error
    assert (failed_run.gate.passed, failed_run.gate.threshold_pct) == (False, 5.0)


def test_failed_quality_gate_can_be_retried_with_new_threshold(spark, tmp_path):
    paths = (*write_delivery(tmp_path), str(tmp_path / "out"))
    failed_run = migrate_csv(spark, *paths, raise_at_gate=False)
    output_paths = f"{failed_run.folder}/transformed", f"{failed_run.folder}/unbalanced"
    retry_dir = tmp_path / "again"

    with pytest.raises(QualityGateError, match=r"20\.00%.* 6%"):
        write_report_from_csv(spark, *output_paths, f"{retry_dir}/report", 6)
    with pytest.raises(SchemaError, match="is_valid_transaction"):
        write_report_from_csv(
            spark,
            f"{failed_run.folder}/invalid",
            output_paths[1],
            f"{retry_dir}/report",
            25,
        )
    assert not retry_dir.exists()
    report_args = [
        "--transformed",
        output_paths[0],
        "--unbalanced",
        output_paths[1],
        "--output",
        f"{retry_dir}/report",
    ]
    assert main(["report", *report_args, "--threshold", "20"]) == 0
    assert read_report(retry_dir) == EXPECTED_REPORT

    resumed_run = migrate_csv(spark, *paths, LENIENT_SETTINGS, resume=True)
    assert (resumed_run.folder, read_report(resumed_run.folder)) == (
        failed_run.folder,
        EXPECTED_REPORT,
    )
    assert [
        resumed_run.log.latest(stage).attempt
        for stage in ("transform", "summary", "report")
    ] == [1, 1, 2]
    with pytest.raises(ResumeError, match="other settings"):
        migrate_csv(spark, *paths, resume=True)


def test_empty_journal_passes_quality_gate_without_report(spark, tmp_path):
    run = migrate_csv(spark, *write_delivery(tmp_path, []), str(tmp_path / "out"))
    assert list_entry_names(run.folder) == DIAGNOSTIC_OUTPUTS | {"clean"}
    assert_same_rows(run.figures(), [(0, 0, 0, 0, None, True, 0, 0)])


class StopsInSummary(Run):
    def write(self, name, df):
        if name != "summary":
            return super().write(name, df)
        # Simulate a partial file left by an interrupted write.
        Path(self.folder, name).mkdir()
        Path(self.folder, name, "part-0.csv").write_text(
            "account_name,final_balance\nBank,6"
        )
        raise OSError("disk full")


def test_resume_skips_completed_stages(spark, store, tmp_path):
    ledger = Ledger(
        make_dataframe(spark, "accounts", ACCOUNTS),
        make_dataframe(spark, "journal_entries", JOURNAL).coalesce(1),
    )

    def resume(settings):
        return migrate(Run.latest(store, str(tmp_path)), lambda: ledger, settings)

    with pytest.raises(OSError, match="disk full"):
        migrate(
            StopsInSummary.new(store, str(tmp_path)), lambda: ledger, LENIENT_SETTINGS
        )
    original_mtimes = {
        part: part.stat().st_mtime_ns
        for part in tmp_path.rglob("part-*")
        if part.parent.name != "summary"
    }

    with pytest.raises(ResumeError, match="other settings"):
        resume(MigrationSettings(year=2023))
    run = resume(LENIENT_SETTINGS)
    assert {
        part: part.stat().st_mtime_ns for part in original_mtimes
    } == original_mtimes
    assert_same_rows(run.output("summary"), EXPECTED_SUMMARY)
    assert read_report(run.folder) == EXPECTED_REPORT
    expected_stages = [
        ("load", 1, 20),
        ("transform", 1, 20),
        ("validate", 1, 3),
        ("summary", 2, 4),
        ("report", 2, 24),
    ]
    assert_same_rows(run.stage_overview(), expected_stages)

    store.journal.append(ledger.journal)
    with pytest.raises(ResumeError, match="store has changed"):
        resume(LENIENT_SETTINGS)


@pytest.mark.parametrize("is_kept", [True, False])
def test_resume_recomputes_balances_only_if_not_persisted(
    spark, store, tmp_path, is_kept
):
    # The duplicate account number makes the journal and summary balance checks disagree.
    ledger = Ledger(
        make_dataframe(spark, "accounts", [*ACCOUNTS, (30, "Dues")]),
        make_dataframe(spark, "journal_entries", JOURNAL),
    )
    baseline_run = migrate(
        Run.new(store, str(tmp_path)), lambda: ledger, LENIENT_SETTINGS
    )
    failed_run = StopsInSummary.new(store, str(tmp_path))
    if not is_kept:
        failed_run.failing_transactions = store.table("elsewhere")
    with pytest.raises(OSError, match="disk full"):
        migrate(failed_run, lambda: ledger, LENIENT_SETTINGS)

    with mock.patch.object(
        quality, "with_copies", wraps=quality.with_copies
    ) as balance_check_spy:
        resumed_run = migrate(
            Run.latest(store, str(tmp_path)), lambda: ledger, LENIENT_SETTINGS
        )
    assert balance_check_spy.call_count == (0 if is_kept else 1)
    assert (resumed_run.folder, resumed_run.gate) == (
        failed_run.folder,
        baseline_run.gate,
    )
    for name in ("summary", "clean", "report"):
        assert_same_rows(resumed_run.output(name), baseline_run.output(name))


def test_precomputation_error_is_attributed_to_its_own_stage(
    spark, store, tmp_path, monkeypatch
):
    def raise_executor_lost(*args):
        raise OSError("executor lost")

    monkeypatch.setattr("crossfoot.migration.quality.with_copies", raise_executor_lost)
    ledger = Ledger(
        make_dataframe(spark, "accounts", ACCOUNTS),
        make_dataframe(spark, "journal_entries", JOURNAL),
    )
    run = Run.new(store, str(tmp_path))
    with pytest.raises(OSError, match="executor lost"):
        migrate(run, lambda: ledger, LENIENT_SETTINGS)
    assert (
        run.log.has_finished("transform")
        and "executor lost" in run.log.latest("validate").error
    )
    assert list_entry_names(run.folder) == {"log", "transformed", "invalid"}


def test_cli_loads_migrates_and_queries(spark, tmp_path, capsys):
    accounts_path, journal_dir = write_delivery(
        tmp_path, [(txn_id, "2024-01-01", 10, "1.00") for txn_id in range(12)]
    )
    store_args = ["--store", str(tmp_path / "store")]
    load_args = ["--accounts", accounts_path, "--journal", journal_dir, *store_args]
    migrate_args = ["migrate", *load_args, "--output", str(tmp_path / "out")]

    assert main(["load", *load_args]) == 0
    assert "6 accounts and 12 lines stored" in capsys.readouterr().out
    assert main([*migrate_args, "--exclude-only-listed"]) == 0
    assert "2 of 12 lines migrated" in capsys.readouterr().out
    assert main([*migrate_args, "--year", "2023"]) == 1
    assert "100.00% of the lines are invalid" in capsys.readouterr().err
    assert (
        main(
            [
                "sql",
                "SELECT sum(amount) * :factor FROM journal_entries",
                "--param",
                "factor=1.5",
                *store_args,
            ]
        )
        == 0
    )
    assert "18.0" in capsys.readouterr().out


def test_cli_lists_and_runs_catalog_queries(spark, sample, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "trial_balance" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "validate_balances",
                "--data",
                sample,
                "--csv",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert len(next(tmp_path.glob("out/part-*")).read_text().splitlines()) == 11
