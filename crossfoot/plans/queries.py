"""Jobs that store an export and then process it. See `crossfoot.catalog` for their common arguments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, isnotnull, lit, size

from crossfoot.migration.corrections import apply_revisions, get_latest_revisions
from crossfoot.operators.lineage import checkpoint
from crossfoot.plans import repairs, updates
from crossfoot.plans.cutover import LINES_WITHOUT_ID, Updates, cut_over
from crossfoot.plans.load import Ledger, quarantine
from crossfoot.plans.migrate import MigrationSettings, migrate
from crossfoot.plans.monthly import MonthlyJournal
from crossfoot.plans.runs import Run
from crossfoot.schemas import JOURNAL_COLUMNS, quoted_col
from crossfoot.session import resolve_work_dir
from crossfoot.sources.deliveries import CsvRules, parse_files
from crossfoot.sources.export import Export
from crossfoot.sources.store import ORIGIN_COLUMNS, Store


def run_migration_gate_stop(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold_pct: float = 1.0,
) -> DataFrame:
    """Migrate the export with a strict quality gate threshold, and list which outputs were published."""
    output_dir = resolve_work_dir(spark, work_dir)
    ledger = Ledger.from_export(Export(spark, data_dir))
    run = Run.new(Store(spark, f"{output_dir}/store"), output_dir)
    migrate(
        run,
        lambda: ledger,
        MigrationSettings(threshold_pct=threshold_pct),
        raise_at_gate=False,
    )
    return run.output_overview()


def run_cutover(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the ledger, apply corrections, a late delivery and chart changes, migrate it, and return the summary."""
    export = Export(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir)
    late_updates = Updates(
        export.table("journal_corrections"),
        export.table("journal_csv"),
        export.table("account_changes"),
    )
    run = cut_over(
        Store(spark, f"{output_dir}/store"),
        Ledger.from_export(export),
        late_updates,
        output_dir,
        raise_at_gate=False,
    )
    return run.output("summary").select("*", *run.gate.columns()).drop("invalid_pct")


def load_extra_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store all of the delivery's columns, and return each line with its origin, memo, source and extra value count."""
    store = Store(spark, resolve_work_dir(spark, work_dir))
    delivery = parse_files(
        Export(spark, data_dir).table("journal_csv"), CsvRules(extra_columns="text")
    )
    quarantine(store, delivery)
    store.journal.replace(delivery.accepted)

    journal = store.journal.read()
    extra_cols = {
        name: quoted_col(name)
        for name in journal.columns
        if name not in (*JOURNAL_COLUMNS, *ORIGIN_COLUMNS)
    }
    selected_cols = (
        extra_cols.get(name, lit(None).cast("string")).alias(name)
        for name in ("memo", "source_system")
    )
    extra_value_count = size(array_compact(array(*extra_cols.values()))).alias(
        "extra_values"
    )
    return journal.select(
        "file_name", "line_no", *JOURNAL_COLUMNS, *selected_cols, extra_value_count
    )


def merge_corrections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the journal, then replace restated transactions and remove cancelled ones."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    store.journal.replace(export.journal.select(*JOURNAL_COLUMNS))
    updates.merge_into_journal(store, export.table("journal_corrections"))
    return store.journal.read().select(*JOURNAL_COLUMNS, "revision")


def merge_new_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the journal, then insert the delivered transactions not already in it, flagged with `is_new`."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    store.journal.replace(export.journal.select(*JOURNAL_COLUMNS))
    updates.insert_new_transactions(
        store,
        parse_files(export.table("journal_csv")).accepted,
        f"{store.path}/{LINES_WITHOUT_ID}",
    )
    return store.journal.read().select(
        *JOURNAL_COLUMNS, isnotnull("file_name").alias("is_new")
    )


def upsert_accounts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the chart of accounts, then apply its change log to open, rename and close accounts."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    store.accounts.replace(export.accounts)
    updates.merge_into_chart(store, export.table("account_changes"))
    return store.accounts.read()


def refresh_account_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the account summary, refresh it with the corrections, and return the change in each balance."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    updates.store_summary(store, export.journal, export.accounts)
    return updates.refresh_summary(
        store, export.journal, export.accounts, export.table("journal_corrections")
    )


def reprocess_invalid_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Revalidate invalid lines with lenient date parsing and the updated chart, and release those that pass."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    return updates.release_invalid_lines(
        store, export.journal, export.accounts, export.table("account_changes")
    )


def reload_month(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    month: str = "2024-06",
) -> DataFrame:
    """Store the journal partitioned by month, reload one month with corrections applied, and return monthly totals."""
    export = Export(spark, data_dir)
    monthly_journal = MonthlyJournal(
        spark, f"{resolve_work_dir(spark, work_dir)}/journal_by_month"
    )
    monthly_journal.write(export.journal)
    revisions = checkpoint(get_latest_revisions(export.table("journal_corrections")))
    monthly_journal.reload(apply_revisions(export.journal, revisions), month)
    return monthly_journal.totals().withColumn("reloaded", col("period") == month)


def repair_journal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the journal with dates normalized, accounts renumbered, ids restored and unbalancing duplicates dropped."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    store.journal.replace(
        repairs.apply_repairs(
            export.journal, export.accounts, export.table("account_mappings")
        )
    )
    return store.journal.read().drop(*ORIGIN_COLUMNS)


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate metrics after each automatic repair, to help decide which repairs to approve."""
    export = Export(spark, data_dir)
    return repairs.compute_gate_metrics_by_repair(
        export.journal, export.accounts, export.table("account_mappings")
    )
