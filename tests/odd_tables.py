"""Small input tables that cover edge cases. All data is synthetic, including the corrupted CSV lines.

The tables contain NULLs in every nullable column, duplicate rows, loans with multiple owners or none, skewed keys
that account for a third of a table, an applicant present in both application tables, and strings that differ only
in case, whitespace or Unicode normalization form.
"""

import random

from lendwright import schemas

TEXTS = [
    "a",
    "A",
    " a",
    "",
    "Caf\u00e9",
    "Cafe\u0301",
    '"x", twice',
    "it's \\ `x`",
    "\uff5a",
    "\U0001f600",
    "y" * 3000,
]
SCORES = [
    0.0,
    0.03,
    0.05,
    0.07,
    0.1,
    0.2,
    0.29,
    0.3,
    0.5,
    0.57,
    0.58,
    1.0,
    0.049999999999999996,
    5e-324,
]

INTEGER_FIELDS = ["0", "-7", "007", '"12"', "999999999999999999"]
DECIMAL_FIELDS = [*INTEGER_FIELDS, "1.5", "-0.25", "1e3", "2.5E-2", '"3.75"']
TEXT_FIELDS = [
    "Active",
    " Active",
    '"a, b"',
    '"say ""x"""',
    '""""',
    "back\\slash",
    "na",
    "Caf\u00e9",
    "12",
]
MISSING_FIELDS = ["", "NA", "N/A", "NULL", "null", "NaN", '""', '"NA"']
BAD_NUMBERS = [
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1d",
    "Infinity",
    '"1,5"',
    "1234567890123456789",
    "\u0663",
    "1\u2028",
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)

    def pick_or_null(*values):
        return None if rng.random() < 0.12 else rng.choice(values)

    def skewed_key(max_key: int):
        return 1 if rng.random() < 0.33 else pick_or_null(*range(1, max_key + 1))

    def amount():
        return pick_or_null(
            0.0,
            -40.5,
            75_000.0,
            200_000.0,
            *(rng.randrange(8_000_000) / 4 for _ in range(4)),
        )

    def day_offset():
        return pick_or_null(0, -30, -31, *(-rng.randrange(200) for _ in range(4)))

    def month_offset():
        return pick_or_null(*range(-6, 1))

    def generate_with_duplicates(count: int, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def make_application(texts: list[str], guarantor) -> tuple:
        terms = (
            amount(),
            amount(),
            amount(),
            amount(),
            pick_or_null(0, -7300, -10_949, -10_950, 400),
            pick_or_null(99_999, 0, -500),
        )
        categories = (
            pick_or_null(*texts),
            pick_or_null("B1", "B1", "b1", "B2"),
            pick_or_null("F", "M"),
            None,
            pick_or_null(*texts),
        )
        ratings = (
            pick_or_null(0.5),
            pick_or_null(rng.random()),
            pick_or_null(0.0, 3.0, 12.0),
            guarantor,
        )
        return (*terms, pick_or_null(0.0, 1.0, 3.0), *categories, *ratings)

    def make_bureau_loan() -> tuple:
        categories = (
            pick_or_null("Active", "active", "Closed", "Closed "),
            pick_or_null("Mortgage", "Consumer credit", "MORTGAGE"),
        )
        return (
            skewed_key(60),
            skewed_key(85),
            *categories,
            amount(),
            amount(),
            pick_or_null(0.0, 0.0, 250.0, -250.0),
            pick_or_null(0, 45),
            day_offset(),
        )

    def make_previous_application() -> tuple:
        categories = (
            pick_or_null("Approved", "Refused", " Approved"),
            pick_or_null("Cash loans", "Consumer loans", "cash loans"),
        )
        return (
            skewed_key(60),
            skewed_key(85),
            *categories,
            amount(),
            day_offset(),
            pick_or_null(*TEXTS),
        )

    labelled_ids = [*range(1, 61), 2**63 - 1, -(2**63)]
    new_ids = range(60, 81)
    files, lines = _build_archive(rng)
    return {
        schemas.LABELLED_APPLICATIONS: [
            (applicant_id, int(rng.random() < 0.3), *make_application(TEXTS, None))
            for applicant_id in labelled_ids
        ],
        schemas.NEW_APPLICATIONS: [
            (applicant_id, *make_application(["a", "unseen"], amount()))
            for applicant_id in new_ids
        ],
        schemas.BUREAU_LOANS: generate_with_duplicates(120, make_bureau_loan),
        schemas.BUREAU_MONTHS: generate_with_duplicates(
            200,
            lambda: (
                skewed_key(70),
                month_offset(),
                pick_or_null("0", "1", "5", " 2", "C", "6"),
            ),
        ),
        schemas.PREVIOUS_APPLICATIONS: generate_with_duplicates(
            120, make_previous_application
        ),
        schemas.PAYMENTS: generate_with_duplicates(
            160,
            lambda: (
                skewed_key(70),
                pick_or_null(1, 2, 3),
                day_offset(),
                day_offset(),
                amount(),
                amount(),
            ),
        ),
        schemas.POS_MONTHS: generate_with_duplicates(
            120,
            lambda: (
                skewed_key(70),
                month_offset(),
                pick_or_null(0, 0, 4, 95),
                pick_or_null("Active", "Completed", "ACTIVE"),
            ),
        ),
        schemas.CARD_MONTHS: generate_with_duplicates(
            80, lambda: (skewed_key(70), month_offset(), *(amount() for _ in range(5)))
        ),
        schemas.SCORECARD: [
            (applicant_id, pick_or_null(*SCORES))
            for applicant_id in [*range(3, 90), 2**63 - 1, -(2**63)]
        ],
        schemas.ARCHIVED_FILES: files,
        schemas.ARCHIVED_LINES: lines,
    }


def _build_archive(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Build two CSV deliveries. The first omits the card file; the second omits the POS file and alters all headers."""

    def make_field(name: str, dtype: str) -> str:
        if rng.random() < 0.1:
            return rng.choice(MISSING_FIELDS)
        if dtype != "string" and rng.random() < 0.02:
            return rng.choice([*BAD_NUMBERS, "1.0"])
        if name == schemas.LABEL:
            return rng.choice("0001112")
        if name.startswith("sk_id"):
            return str(rng.randrange(25))
        return rng.choice(
            {"bigint": INTEGER_FIELDS, "double": DECIMAL_FIELDS, "string": TEXT_FIELDS}[
                dtype
            ]
        )

    files, lines = [], [(999, "a line of no known file")]
    for delivery, missing_file in (
        (3, "credit_card_balance.csv"),
        (10, "POS_CASH_balance.csv"),
    ):
        for file_name, table in schemas.DELIVERY_FILES.items():
            if file_name == missing_file:
                continue
            columns = list(schemas.TABLE_COLUMNS[table].items())
            if delivery == 10:
                columns = [("reason", "string"), *reversed(columns[:-1])]
            header = ",".join(name.upper() for name, _ in columns)
            records = [
                ",".join(make_field(*column) for column in columns) for _ in range(40)
            ]
            records += [
                "",
                " ",
                "5",
                records[0],
                records[1] + ",",
                records[2] + ',"x,y"',
                header,
                "," * len(columns),
            ]
            files.append((len(files), delivery, file_name, header))
            lines += [(len(files) - 1, record) for record in records]
    files += [
        (50, 10, "Bureau.csv", "NOTE,AMOUNT,NOTHING"),
        (51, 10, "no_lines.csv", "A,B"),
    ]
    lines += [(50, '"' + 'long, ""quoted"" ' * 4000 + '",1e3'), (50, "short,4,NA")]
    rng.shuffle(lines)
    return files, [(line_id, *line) for line_id, line in enumerate(lines)]
