"""A synthetic ledger small enough to calculate expected results by hand."""

from decimal import Decimal
from pathlib import Path

ACCOUNTS = [
    (10, "Bank"),
    (20, "Sales"),
    (30, "Fees"),
    (31, "Fees"),
    (40, None),
    (50, "Dormant"),
]

JOURNAL = [
    (1, "2024-01-01", 10, "100.00"),
    (1, "2024-01-01", 20, "-100.00"),
    # Two accounts with the same name.
    (2, "2024-02-29 08:15:00", 30, "30.00"),
    (2, "2024-02-29", 31, "20.00"),
    (2, "2024-02-29", 10, "-50.00"),
    # Valid but unbalanced.
    (3, "2024-03-01", 10, "70.00"),
    (3, "2024-03-01", 20, "-60.00"),
    # Outside the reporting year.
    (4, "2023-12-31", 10, "40.00"),
    (4, "2023-12-31", 20, "-40.00"),
    # One line has an unknown account; the other is still valid.
    (5, "2024-05-01", 10, "25.00"),
    (5, "2024-05-01", 99, "-25.00"),
    # Invalid and unbalanced.
    (6, "06/01/2024", 10, "15.00"),
    (7, "2024-07-01", 10, None),
    (7, "2024-07-01", 20, "0.00"),
    # A known account with a null name.
    (8, "2024-12-31", 40, "5.00"),
    (8, "2024-12-31", 10, "-5.00"),
    # Balanced in decimal, but not in floating point.
    (9, "2024-09-01", 30, "0.10"),
    (9, "2024-09-01", 30, "0.20"),
    (9, "2024-09-01", 10, "-0.30"),
    (None, "2024-10-01", 10, "9.00"),
]

EXPECTED_UNBALANCED = [(None, 9, 0), (3, 70, 60), (6, 15, 0)]
EXPECTED_SUMMARY = [
    ("Bank", Decimal("69.70")),
    ("Fees", Decimal("50.30")),
    ("Sales", -100),
    (None, 5),
]

JOURNAL_HEADER = "transaction_id,transaction_date,account_number,amount"


def format_csv(header: str, rows: list[tuple]) -> str:
    """Format rows as CSV with no trailing newline. Values must not require quoting."""
    return "\n".join(
        [
            header,
            *(
                ",".join("" if value is None else str(value) for value in row)
                for row in rows
            ),
        ]
    )


def write_delivery(output_dir: Path, journal: list[tuple] = JOURNAL) -> tuple[str, str]:
    """Write the chart of accounts and a journal as CSV, and return the accounts file and journal directory paths."""
    (output_dir / "journal").mkdir(parents=True, exist_ok=True)
    (output_dir / "accounts.csv").write_text(
        format_csv("account_number,account_name", ACCOUNTS)
    )
    (output_dir / "journal" / "lines.csv").write_text(
        format_csv(JOURNAL_HEADER, journal)
    )
    return str(output_dir / "accounts.csv"), str(output_dir / "journal")
