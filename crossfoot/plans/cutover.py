"""Final cutover: apply all changes since the export to a store, then migrate it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crossfoot.plans.load import Ledger, ensure_loaded, quarantine, ingest_journal
from crossfoot.plans.migrate import DEFAULT_SETTINGS, MigrationSettings, migrate
from crossfoot.plans.runs import Run
from crossfoot.plans.updates import (
    insert_new_transactions,
    merge_into_chart,
    merge_into_journal,
)
from crossfoot.sources.deliveries import parse_files
from crossfoot.sources.store import Store

# CSV directory in the store for delivered lines that have no transaction ID.
LINES_WITHOUT_ID = "lines_without_id"


@dataclass(frozen=True)
class Updates:
    """Restated transactions, a late-arriving delivery (a CSV path or numbered raw lines) and chart changes."""

    corrections: DataFrame
    delivery: str | DataFrame
    chart_changes: DataFrame


def cut_over(
    store: Store,
    ledger: Ledger,
    updates: Updates,
    output_dir: str,
    settings: MigrationSettings = DEFAULT_SETTINGS,
    *,
    raise_at_gate: bool = True,
) -> Run:
    """Load the ledger if it is not already stored, apply the updates in order, and migrate the result in a new run.

    Every update is idempotent, so this is safe to rerun after an interruption or when more data arrives.
    """
    ensure_loaded(store, lambda: ledger)
    merge_into_journal(store, updates.corrections)
    insert_new_transactions(
        store,
        _ingest_delivery(store, updates.delivery),
        f"{store.path}/{LINES_WITHOUT_ID}",
    )
    merge_into_chart(store, updates.chart_changes)
    return migrate(
        Run.new(store, output_dir),
        lambda: ledger,
        settings,
        raise_at_gate=raise_at_gate,
    )


def _ingest_delivery(store: Store, delivery: str | DataFrame) -> DataFrame:
    if isinstance(delivery, str):
        return ingest_journal(store, delivery)
    parsed = parse_files(delivery, store_records=True)
    quarantine(store, parsed)
    return parsed.accepted
