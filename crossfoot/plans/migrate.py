"""End-to-end migration pipeline: load, transform, validate, summarise, enforce the quality gate and report."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from crossfoot.defaults import MAX_LISTED_TRANSACTIONS, THRESHOLD_PCT, YEAR
from crossfoot.errors import QualityGateError, ResumeError
from crossfoot.functions.money import debit_credit_totals, total
from crossfoot.migration import balances, quality
from crossfoot.migration.report import write_report
from crossfoot.migration.transform import (
    CLEAN_COLUMNS,
    enrich_journal,
    explain_invalid_enriched,
    ledger_columns,
    validity_flag,
)
from crossfoot.operators.concurrency import meanwhile, run_concurrently
from crossfoot.operators.lineage import checkpoint, observing
from crossfoot.operators.text_table import column_width_aggs, render_table
from crossfoot.plans.load import Ledger, ensure_loaded, receive_csv
from crossfoot.plans.run_log import START_EVENT
from crossfoot.plans.runs import Run
from crossfoot.sources.deliveries import DEFAULT_RULES, CsvRules
from crossfoot.sources.store import Store


@dataclass(frozen=True)
class MigrationSettings:
    """Business rules for a migration run."""

    year: int = YEAR
    threshold_pct: float = THRESHOLD_PCT
    listed_transactions: int = MAX_LISTED_TRANSACTIONS
    # Exclude only the unbalanced transactions on the validation list, and migrate the rest.
    exclude_only_listed: bool = False


DEFAULT_SETTINGS = MigrationSettings()


def migrate_csv(
    spark: SparkSession,
    accounts_path: str,
    journal_path: str,
    output_dir: str,
    settings: MigrationSettings = DEFAULT_SETTINGS,
    *,
    store_dir: str | None = None,
    rules: CsvRules = DEFAULT_RULES,
    strict: bool = False,
    resume: bool = False,
    raise_at_gate: bool = True,
) -> Run:
    """Migrate a ledger from CSV files and write the report to a new run directory under `output_dir`.

    Args:
        settings: the year, the quality gate threshold, and which unbalanced transactions to exclude.
        store_dir: where to load the files; defaults to `output_dir/store`. A complete store is
            reused as is, so changed files must be reloaded first.
        rules: the key and amount data types, and the strings to treat as null.
        strict: fail the load if any record is rejected.
        resume: resume the latest run instead of starting a new one, optionally with a different threshold.
        raise_at_gate: see `migrate`.
    """
    store = Store(spark, store_dir or f"{output_dir}/store")
    run = Run.latest(store, output_dir) if resume else Run.new(store, output_dir)
    ledger_factory = partial(
        receive_csv, store, accounts_path, journal_path, rules, strict=strict
    )
    return migrate(run, ledger_factory, settings, raise_at_gate=raise_at_gate)


def migrate(
    run: Run,
    offer: Callable[[], Ledger],
    settings: MigrationSettings = DEFAULT_SETTINGS,
    *,
    raise_at_gate: bool = True,
) -> Run:
    """Execute the run's unfinished stages in order, stopping at the first failure.

    The ledger factory `offer` is called only if the store is incomplete. A quality gate failure is logged
    like any other, and raises `QualityGateError` unless `raise_at_gate` is false.
    """
    _check_resumable(run, settings)
    run.log.add(START_EVENT, asdict(settings))
    runner = _StageRunner(run, settings)
    stages = {
        "load": partial(_load, run, offer),
        "transform": runner.transform,
        "validate": runner.validate,
        "summary": runner.summarise,
        "report": runner.gate_and_report,
    }
    for name, stage in stages.items():
        if run.log.has_finished(name):
            continue
        try:
            metadata = stage()
        except Exception as error:
            run.log.add(name, error=f"{type(error).__name__}: {error}")
            if isinstance(error, QualityGateError) and not raise_at_gate:
                break
            raise
        run.log.add(name, metadata)
    return run


def _stored_parts(store: Store) -> dict[str, list[str]]:
    return {"accounts": store.accounts.parts(), "journal": store.journal.parts()}


def _check_resumable(run: Run, settings: MigrationSettings) -> None:
    start_event = run.log.latest(START_EVENT)
    # Only the last stage uses the threshold, so a run that failed the quality gate can resume with a new one.
    allowed_overrides = (
        {}
        if run.log.has_finished("report")
        else {"threshold_pct": settings.threshold_pct}
    )
    if start_event and start_event.facts | allowed_overrides != asdict(settings):
        raise ResumeError(
            f"{run.folder} was started with other settings: {start_event.facts}"
        )
    if run.log.has_finished("load") and run.log.latest("load").facts[
        "parts"
    ] != _stored_parts(run.store):
        raise ResumeError(f"the store has changed since {run.folder} was started")


def _load(run: Run, offer: Callable[[], Ledger]) -> dict[str, Any]:
    loaded = ensure_loaded(run.store, offer)
    return {
        "loaded": loaded,
        "parts": _stored_parts(run.store),
        "rows": run.store.journal.read().count(),
    }


class _StageRunner:
    """Runs the post-load stages, computing shared intermediate results once per attempt.

    While a stage writes, it precomputes the next stage's input. Precomputation publishes no output, and
    the next stage retries it on failure, so errors are always logged against the correct stage.
    The clean lines are deferred until the quality gate passes, since preparing them can require a journal scan.
    """

    def __init__(self, run: Run, settings: MigrationSettings):
        self._run, self._settings = run, settings

    @cached_property
    def _journal(self) -> DataFrame:
        return self._run.store.journal.lines()

    @cached_property
    def _accounts(self) -> DataFrame:
        return self._run.store.accounts.read()

    @cached_property
    def _annotated(self) -> DataFrame:
        return enrich_journal(self._journal, self._accounts)

    @cached_property
    def _transformed(self) -> DataFrame:
        return self._annotated.select(
            *ledger_columns(), validity_flag(self._settings.year)
        )

    @cached_property
    def _balance_tests(self) -> tuple[DataFrame, dict[str, int]]:
        """Transactions that are unbalanced before or after the chart lookup, and the quality gate counts.

        Computing these shuffles every transaction, so a resumed run reuses its completed validation results.
        """
        log = self._run.log
        failures_table = self._run.failing_transactions
        if log.has_finished("validate") and failures_table.exists():
            return failures_table.read(), log.latest("validate").facts
        transactions = (
            quality.with_copies(self._journal, self._accounts)
            .groupBy("transaction_id")
            .agg(
                *debit_credit_totals(),
                count("*").alias("line_count"),
                *quality.transaction_stats_aggs(self._settings.year),
                (total(balances.fanout_amount()) == 0).alias("is_counted"),
            )
        )
        is_failing = ~(col("is_balanced") & col("is_counted"))
        return observing(
            lambda df: checkpoint(df.filter(is_failing)),
            transactions,
            *quality.transaction_count_aggs(),
        )

    def _failing(self, check_col: str) -> DataFrame:
        return self._balance_tests[0].filter(~col(check_col))

    @cached_property
    def _summary(self) -> DataFrame:
        lines_with_id = balances.filter_with_transaction_id(self._journal)
        included_lines = balances.exclude_transactions(
            lines_with_id, self._failing("is_counted"), store_candidates=True
        )
        year_balances = balances.balances_by_name(
            included_lines, self._accounts
        ).filter(col("year") == self._settings.year)
        return year_balances.select("account_name", "final_balance")

    @cached_property
    def _clean_lines(self) -> DataFrame:
        only_listed = self._settings.exclude_only_listed
        excluded_transactions = (
            self._run.output("validation")
            if only_listed
            else self._failing("is_balanced")
        )
        return quality.clean(
            self._transformed, excluded_transactions, store_candidates=True
        )

    def _write(self, **outputs: DataFrame) -> None:
        run_concurrently(
            self._run.spark,
            *(partial(self._run.write, name, df) for name, df in outputs.items()),
        )

    def transform(self) -> None:
        """Write all lines with their validity flag, and the invalid lines with their failure reasons."""
        with meanwhile(self._run.spark, lambda: self._balance_tests):
            self._write(
                transformed=self._transformed,
                invalid=explain_invalid_enriched(self._annotated, self._settings.year),
            )

    def validate(self) -> dict[str, int]:
        """Write all unbalanced transactions and the validation list, and save the check results for resumed runs."""
        run, (failures, counts) = self._run, self._balance_tests
        unbalanced = balances.with_difference(self._failing("is_balanced"))
        validation_list = balances.build_validation_list(
            unbalanced, self._settings.listed_transactions
        )
        write_outputs = partial(
            self._write, unbalanced=unbalanced, validation=validation_list
        )
        with meanwhile(run.spark, lambda: self._summary):
            run_concurrently(
                run.spark,
                write_outputs,
                partial(run.failing_transactions.replace, failures),
            )
        return counts

    def summarise(self) -> None:
        """Write the final balance per account name."""
        self._write(summary=self._summary)

    def gate_and_report(self) -> None:
        """Log the quality gate metrics, then write the clean lines and the report only if the gate passes."""
        run = self._run
        threshold_pct = self._settings.threshold_pct
        validation = self._run.output("validation")
        if self._settings.exclude_only_listed:
            gate = quality.Gate.measure(self._transformed, validation, threshold_pct)
        else:
            gate = quality.Gate.of(self._balance_tests[1], threshold_pct)
        run.log.add("gate", asdict(gate))
        gate.enforce()
        clean_lines, max_lengths = observing(
            partial(run.write, "clean"),
            self._clean_lines,
            *column_width_aggs(CLEAN_COLUMNS),
        )
        if gate.has_report:
            line_count = write_report(
                gate, render_table(clean_lines, max_lengths), validation, run.report_dir
            )
            run.log_output("report", line_count)
