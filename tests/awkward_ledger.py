"""A small synthetic test export in which nearly every row is an edge case."""

MAX_AMOUNT = "9999999999999999.99"
NOON = "2024-06-15T12:00"

ACCOUNTS = [
    (10, "Bank"),
    (20, "Sales"),
    (21, "sales "),
    (22, "Sale"),
    (23, "Soles"),
    (30, "Fees"),
    (31, "Fees"),
    (40, None),
    (41, ""),
    (42, "  "),
    (43, "NA"),
    (44, None),
    (50, "Dormant"),
    (60, "Twice"),
    (60, "Twice"),
    (60, "Thrice"),
    (70, 'Tips, "loose"\\'),
    (71, "Two\r\nlines\n"),
    (72, "Caf\u00e9"),
    (73, "CAFE\u0301"),
    (74, "Caf\U0001f375"),
    (None, "Bank"),
]

DATE_STRINGS = [
    None,
    "",
    "2024",
    "2024-3-5",
    "2024-03-5 ",
    " 2024-03-05",
    "2024-03-05\n",
    "2024-03-05Z",
    "2024-02-29",
    "2024-02-30",
    "0000-01-01",
    "1500-03-01",
    "2023-12-31T23:30-00:30",
    "2024-12-31T23:30:00.123456789012-05:00",
    "2024-01-01 17:59+18:00",
    "2024-03-05T10:00+18:01",
    "2024-03-05T24:00",
    "2024-03-05T23:59:60Z",
    "03/05/2024",
    "13/5/2024",
    "31.12.2024",
    "20240305",
    "5-mAr-2024",
    "5-Mrz-2024",
    "2024/3/05",
    "\u0662\u0660\u0662\u0664-03-05",
]


def make_transfer_lines(
    transaction_id, date, debit_account, credit_account, amount, related_id=None
):
    return [
        (
            transaction_id,
            date,
            debit_account,
            amount,
            NOON,
            "till",
            related_id,
            "counter sale",
        ),
        (
            transaction_id,
            date,
            credit_account,
            f"-{amount}",
            NOON,
            "till",
            None,
            ' "quoted",\nbroken ',
        ),
    ]


JOURNAL = [
    *(
        line
        for index, date_string in enumerate(DATE_STRINGS)
        for line in make_transfer_lines(100 + index, date_string, 10, 20, "12.34")
    ),
    *(
        line
        for account, _ in ACCOUNTS[2:]
        for line in make_transfer_lines(
            200 + (account or 0), "2024-06-30", account, 10, "0.07"
        )
    ),
    # Balanced only in exact arithmetic; only null and zero amounts; only null values.
    *(
        (1, "2024-01-01", 30, amount, "2024-01-31T23:59:59.999999", "Till ")
        for amount in ("0.10", "0.20", "-0.30")
    ),
    (2, "2024-01-31", 10, None, "2024-02-01T00:00", None, 2, ""),
    (2, "2024-12-31", 20, 0, "2024-02-01T00:00", None, 999, "   "),
    (3, "2024-05-05", 10, None),
    (None,),
    # Lines with a null transaction ID that sum to zero.
    *make_transfer_lines(None, "2024-10-01", 10, 20, "9.00", related_id=1),
    # One transaction for each cause of imbalance.
    *make_transfer_lines(10, "2024-03-01", 10, 20, "5.00")
    + [(10, "2024-03-01", 10, "5.00", NOON, "till", None, "counter sale")],
    *[(11, "2024-03-01", 10, "4.00"), (11, "2024-03-01", 20, "4.00")],
    *[(12, "2024-03-01", 10, "-5.00")],
    *[(13, "2024-03-01", 10, "1.05"), (13, "2024-03-01", 20, "-1.00")],
    *[(14, "2024-03-01", 10, "21.00"), (14, "2024-03-01", 20, "-12.00")],
    *[(15, "2024-03-01", 10, "2.00"), (15, "2024-03-02", 20, "-7.00")],
    *[(16, "2024-03-01", None, "5.00"), (16, "2024-03-01", None, None)],
    # Unknown account numbers, some one edit away from an entry in the chart of accounts.
    *(
        line
        for account in (11, 32, 99, 100, -1)
        for line in make_transfer_lines(
            400 + account, "2024-04-01", account, 20, "25.00"
        )
    ),
    # Duplicates, reversals, a transaction that matches its own reversal, and a cycle of related IDs.
    *make_transfer_lines(500, "2024-10-02", 10, 30, "60000.00", related_id=502),
    *make_transfer_lines(501, "2024-10-02T08:00Z", 10, 30, "60000.00", related_id=500),
    *make_transfer_lines(502, "2024-11-01", 30, 10, "60000.00", related_id=501),
    *make_transfer_lines(503, "2024-12-01", 10, 10, "3.00", related_id=12),
    *make_transfer_lines(504, "2024-12-01", 10, 10, "3.00", related_id=999),
    # Boundary values for IDs and amounts.
    *make_transfer_lines(-65, "2024-07-01", 31, 21, MAX_AMOUNT),
    *make_transfer_lines(-64, "2024-07-01", 31, 21, MAX_AMOUNT),
    *make_transfer_lines(2**62, "2024-07-01", 10, 21, "9999999999999999.98"),
]

HEADER = "transaction_id,transaction_date,account_number,amount"

# The malformed headers and rows in these files are intentional.
CSV_FILES = {
    "plain.csv": [
        HEADER,
        "1,2024-01-01 00:00,30,0.10",
        "1,2024-01-01,30,0.2",
        "1,2024-01-01,30,-0.30",
        "12,2024-03-01,10,-5.50",
        "",
        HEADER,
        "+700,2024-01-01,10.0,1.005",
        '0700,"2024-01-01",20,-1.005',
        'NA,"N/A",NULL,""',
        "701, 2024-01-01,10,NaN",
        "701,2024-01-01,10.00,1",
        "701,2024-01-01, 10,1",
        "701,2024-01-01,10,1.",
        "701,2024-01-01,10,.5",
        "701,2024-01-01,10,1e3",
        "701,2024-01-01,10,9999999999999999.994",
        "701,2024-01-01,10,9999999999999999.995",
        "9223372036854775807,x,-9223372036854775808,0",
        "9223372036854775808,x,10,0",
        '702,"a ""b"", c",10,1',
        '702,a"b,10,1',
        '702,"a"b,10,1',
        '702,"open,10,1',
        "702,2024-01-01,10",
        "702,2024-01-01,10,1,",
        " ",
    ],
    "a b+%.csv": [
        '\ufeff"amount",memo,account_number,transaction_date,transaction_id',
        '2.5,"x,y",10,2024-02-02,703',
    ],
    "extras.csv": [
        f"Memo,{HEADER},memo,memo,,a.`b,line_no,account_name",
        "A,222,2024-02-02,10,1,NA,b,c, ,e,f",
    ],
    "first.csv": [HEADER, "704,2024-01-01,10,1", "704,2024-01-01,20,-1"],
    "second.csv": [HEADER, "704,2024-01-01,10,1", "704,2024-01-01,20,-1"],
    "shuffled.csv": [HEADER, "704,2024-01-01,20,-1", "704,2024-01-01,10,1"],
    "_header_only.csv": [HEADER],
    "repeats.csv": [f"{HEADER},amount,", "1,2,3,4,5,"],
    "misspelt.csv": [
        "Transaction_ID,transaction_date, account_number,amount",
        "1,2,3,4",
    ],
    "broken.csv": [f'"{HEADER}', "1,2,3,4"],
    "headless.csv": ["", HEADER],
}

CORRECTIONS = [
    (11, 1, 1, "2024-06-01", 10, "4.00", False, NOON),
    (11, 1, 1, "2024-06-01", 10, "4.00", False, NOON),
    (11, 1, 2, "2024-06-01", 50, "-2.00", False, NOON),
    (11, 1, 3, "2024-06-01", 50, "-2.00", False, NOON),
    (222, 2, 1, None, None, None, True, "2024-01-01T00:00"),
    (222, 1, 1, "2024-06-30", 22, "1.00", False, NOON),
    (223, 1, 1, None, None, None, True, NOON),
    (223, 3, 1, "2024-07-01", 23, "1.00", False, NOON),
    (900, 1, 1, "2024-06-02", 60, None, False, NOON),
]

REVIEWS = [
    (1, 500, NOON, True),
    (2, 500, "2024-06-29T12:00", True),
    (3, 500, "2024-06-29T12:00:00.000001", True),
    (4, 501, "2024-06-15T11:59:59.999999", True),
    (5, 502, NOON, False),
    (6, 502, "2024-12-01T00:00", None),
    (7, None, NOON, True),
    (8, 3, "2024-10-01T00:00", True),
    (9, 12345, NOON, True),
]

ACCOUNT_CHANGES = [
    (1, 10, "rename", "Old bank", "2024-01-01T00:00"),
    (3, 10, "rename", "Main bank", NOON),
    (3, 10, "rename", "Main bank", NOON),
    (2, 10, "close", None, NOON),
    (4, 20, "close", None, NOON),
    (5, 20, "open", None, "2024-06-15T12:00:00.000001"),
    (6, 99, "open", "New", "2024-02-01T00:00"),
    (7, 11, "Close", "Not a close", "2024-12-01T00:00"),
    (8, 77, "close", None, NOON),
    (9, None, "open", "Nowhere", NOON),
    (10, 30, "close", None, "2024-03-01T00:00"),
]

ACCOUNT_MAPPINGS = [
    *((account, account + 1, NOON) for account in range(100, 120)),
    (120, 10, None),
    (10, 20, NOON),
    (11, 20, None),
    (11, 12, NOON),
    (11, 13, NOON),
    (13, 14, NOON),
    (14, 13, NOON),
    (15, 15, NOON),
    (32, 33, NOON),
    (32, None, "2025-01-01T00:00"),
    (None, 10, NOON),
]

ACCOUNT_HIERARCHY = [
    (10, 1),
    (10, 1),
    (10, 2),
    (1, 3),
    (2, 3),
    (20, 4),
    (4, 5),
    (5, 4),
    (30, 30),
    (None, 6),
    (3, None),
    (60, 10),
]

ACCOUNT_TYPES = [
    *[(10, "asset"), (10, " Asset "), (10, "cash"), (10, None)],
    *[
        (20, "INCOME"),
        (21, "income"),
        (22, "\u0131ncome"),
        (23, "income\n"),
        (30, "expense"),
        (31, "expense"),
    ],
    *[
        (40, "asset"),
        (40, "liability"),
        (41, ""),
        (60, "liability"),
        (70, "equity"),
        (99, "expense"),
        (None, "equity"),
    ],
]

TABLES = {
    "accounts": ACCOUNTS,
    "journal_entries": JOURNAL,
    # Line numbers use a different start and step in each file.
    "journal_csv": [
        (file_name, step * (index + 1), text)
        for step, (file_name, lines) in enumerate(CSV_FILES.items(), start=1)
        for index, text in enumerate(lines)
    ],
    "journal_corrections": CORRECTIONS,
    "transaction_reviews": REVIEWS,
    "account_changes": ACCOUNT_CHANGES,
    "account_mappings": ACCOUNT_MAPPINGS,
    "account_tree": ACCOUNT_HIERARCHY,
    "account_types": ACCOUNT_TYPES,
}
