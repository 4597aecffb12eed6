"""Generate small bank tables that cover the edge cases their constraints allow.

All data is synthetic. IDs reach the 64-bit limits, one hot account holds a third of the rows in
most tables, dates cluster around the load and reporting dates, and strings contain characters
that are special in CSV, SQL or file paths.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dimflow.queries.bank import SCHEMAS, table_path
from dimflow.schema import as_struct
from tests.support import OPEN_END_DATE

HOT_ACCOUNT = 2**62 + 1
ACCOUNTS = [-(2**63), -7, 0, 65_535, 65_536, 2**63 - 1, *range(2**62, 2**62 + 30)]
SEGMENTS = [
    None,
    "",
    " ",
    "Retail",
    "retail",
    "SME",
    "SME ",
    "a/b=c%2F",
    "it's \\ ${x}",
    "007",
]
TEXTS = [
    *[
        None,
        "",
        " ",
        " padded ",
        "Ada",
        "ADA",
        "a||b",
        "a",
        "b",
        "||",
        "comma, here",
        "#hash",
    ],
    *[
        'say "hi"',
        '"',
        "back\\slash",
        "end\\",
        '\\"',
        "\\\\",
        "\\N",
        "\\NN",
        "null",
        "tab\t",
    ],
    *[
        "two\nlines",
        "two\r\nlines",
        "é",
        "e\u0301",
        "\uff5e",
        "\U0001f33f" * 21,
        "x" * 2500,
    ],
]
SYSTEMS = [None, "", "CORE", "core", "CARDS", "LOANS", "UNLISTED"]
VERSION_DAYS = [
    *[date(2020, 12, 31), date(2021, 1, 31), date(2024, 2, 29), date(2025, 2, 25)],
    *[date(2025, 2, 26), date(2026, 1, 30), date(2026, 1, 31), date(2026, 2, 1)],
    *[date(2026, 2, 24) + timedelta(days) for days in range(8)],
]
FACT_DAYS = [None, date(1999, 1, 1), date(2026, 1, 31), *VERSION_DAYS[-8:]]
CREDIT_LIMIT_TEXTS = [
    *[
        None,
        "",
        " ",
        "12",
        " 12 ",
        "12\n",
        "\t12",
        "+12.9",
        "-12.90",
        "12.00",
        "12.",
        ".5",
        "-0.4",
    ],
    *[
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "0" * 50 + "7",
        "1e3",
        "1,000",
        "\u0661\u0662",
    ],
]
DAY_TEXTS = [
    *[
        None,
        "",
        "2024-02-29",
        " 2024-02-29 ",
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "20240229",
    ],
    *["2024-02-29\n", "2024-02-29 10:00", "0000-01-01", "9999-12-31"],
]
ID_TEXTS = [
    *["", " ", "0", " 65535 ", "00065536", "-7", "+7", "7.0", "x", "7\n", "\u0661"],
    *[str(2**63 - 1), str(2**63), *map(str, range(2**62, 2**62 + 35))],
]
FOLDERS = [
    *[
        "customers",
        "customers/zone=north",
        "customers/zone=a b/day=1/deep",
        "customers/Zone=x",
    ],
    *[
        "customers/old/zone=x",
        "customers/a+b%20c",
        "customers/zone=[x]{y}",
        "customers_old",
    ],
    *["archive/customers", "customers/zone=n/_late", "customers/zone=n/.old/a,b/_{x}"],
]


def write_edge_case_tables(output_dir, seed=0):
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        schema = as_struct(SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(output_dir), name))


def csv_line(values, quote_all=False):
    def format_field(value):
        if quote_all or set(value or "") & set(',"\\\r\n'):
            return '"' + (value or "").replace("\\", "\\\\").replace('"', '\\"') + '"'
        return value or ""

    return ",".join(map(format_field, values))


class _EdgeCaseGenerator(random.Random):
    def tables(self):
        history_keys = {
            (self.account(nulls=False), self.choice(VERSION_DAYS), self.randrange(3))
            for _ in range(150)
        }
        posting_keys = {
            (self.posting_id(), self.choice([0, 0, 1, 5])) for _ in range(400)
        }
        return {
            "customer_batch": self.with_copies(map(self.batch_row, range(-5, 55))),
            "customer_feed": self.with_copies(map(self.feed_row, range(120))),
            "dim_customer": self.with_copies(
                self.version(self.account(), self.choice(VERSION_DAYS))
                for _ in range(170)
            ),
            "dim_customer_hist": self.with_copies(
                (
                    *self.version(account, start_date),
                    VERSION_DAYS.index(start_date) + 4 * delay,
                )
                for account, start_date, delay in sorted(history_keys)
            ),
            "dim_customer_active": [
                (
                    account,
                    *self.attributes(),
                    self.choice(VERSION_DAYS),
                    OPEN_END_DATE,
                    "Y",
                )
                for account in self.sample(ACCOUNTS, 28)
            ],
            "customer_files": [
                *map(self.file_row, range(45)),
                ("customers/zone=north/_DONE", self.moment(), ""),
                ("customers/zone=north/delta_empty.csv", self.moment(), ""),
            ],
            "postings": self.with_copies(
                self.posting_row(*key) for key in sorted(posting_keys)
            ),
            "ledger_entries": list(map(self.ledger_row, range(250))),
            "load_runs": self.with_copies(map(self.run_row, range(120))),
            "table_files": list(map(self.table_file_row, range(150))),
            "source_systems": [
                ("CORE", "Core", "Retail", 1),
                ("CARDS", "Cards", "", 0),
                ("LOANS", "Loans", None, None),
                ("SILENT", "Silent", "Retail", 2**31 - 1),
            ],
            "customer_extracts": self.with_copies(
                (record_id, self.randrange(7), self.account(), *self.attributes())
                for record_id in range(300)
            ),
            "extract_manifest": [
                *[(5, VERSION_DAYS[-5], "FULL"), (1, VERSION_DAYS[-4], "PARTIAL")],
                *[(2, VERSION_DAYS[-4], "FULL"), (3, VERSION_DAYS[-2], None)],
                *[(4, VERSION_DAYS[-2], "full"), (9, VERSION_DAYS[-1], "FULL")],
            ],
        }

    def with_copies(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 4)
        self.shuffle(rows)
        return rows

    def account(self, nulls=True):
        if nulls and self.random() < 0.08:
            return None
        return HOT_ACCOUNT if self.random() < 1 / 3 else self.choice(ACCOUNTS)

    def posting_id(self):
        return self.choice([-(2**63), 0, 2**63 - 100]) + self.randrange(90)

    def attributes(self):
        return (
            self.choice(TEXTS),
            self.choice(TEXTS[:10]),
            self.choice(SEGMENTS[:4] + SEGMENTS),
        )

    def amount(self):
        return self.choice([None, 0, 1, -1, 2**40, -(2**53) - 1])

    def moment(self):
        """Return a timestamp around month end, on or adjacent to an hour or second boundary."""
        return datetime(2026, 2, 28) + timedelta(
            hours=self.choice([0, 1, 24, 25]),
            seconds=self.choice([0, 0, 60, 61]),
            microseconds=self.choice([-1, 0, 0, 1]),
        )

    def version(self, account, start_date):
        end_date = self.choice(
            [OPEN_END_DATE, OPEN_END_DATE, start_date, *self.sample(VERSION_DAYS, 3)]
        )
        current_flag = (
            "Y" if (end_date == OPEN_END_DATE) == (self.random() < 0.85) else "N"
        )
        return account, *self.attributes(), start_date, end_date, current_flag

    def batch_row(self, record_id):
        grade = self.choice([None, 0, 1, 10, 11])
        raw_fields = (
            self.choice(CREDIT_LIMIT_TEXTS),
            self.choice(DAY_TEXTS),
            self.choice([None, True, False]),
        )
        return (
            record_id,
            self.account(),
            *self.attributes(),
            self.choice(SYSTEMS),
            grade,
            *raw_fields,
        )

    def feed_row(self, feed_id):
        source_metadata = self.choice(SYSTEMS), self.choice(VERSION_DAYS), self.moment()
        return feed_id, self.account(), *self.attributes(), *source_metadata

    def posting_row(self, posting_id, revision):
        booking_fields = self.account(), self.choice(FACT_DAYS), self.amount()
        codes = self.choice([None, "BOOKED", "booked", "VOID"]), self.choice(SEGMENTS)
        timestamps = self.choice([None, self.moment(), self.moment()]), self.moment()
        system = self.choice(SYSTEMS)
        narrative = self.choice(TEXTS)
        return (
            posting_id,
            revision,
            *booking_fields,
            *codes,
            system,
            *timestamps,
            narrative,
        )

    def ledger_row(self, entry_id):
        posting_id = None if self.random() < 0.1 else self.posting_id()
        booking_fields = (
            self.account(),
            self.choice([*FACT_DAYS, date(2027, 1, 1)]),
            self.amount(),
        )
        return (
            entry_id,
            posting_id,
            *booking_fields,
            self.choice(SYSTEMS),
            self.moment(),
        )

    def run_row(self, run_id):
        job_fields = (
            self.choice(["ingest", "ingest", "Ingest", "it's"]),
            f"table_{self.randrange(30)}",
        )
        timestamps = self.moment(), self.choice([None, self.moment(), self.moment()])
        status = self.choice(["SUCCEEDED", "SUCCEEDED", "FAILED", "RUNNING"])
        metrics = [self.choice([None, 0, 10, 2**62]) for _ in range(3)]
        source_metadata = self.choice(SYSTEMS), self.choice(VERSION_DAYS[-10:])
        return run_id, *job_fields, *source_metadata, 1, *timestamps, status, *metrics

    def table_file_row(self, index):
        file_id = self.choice([-(2**63), -200, 65_500, 2**32 - 70, 2**62]) + index
        partition = self.choice(["dim_customer", "DIM_CUSTOMER"]), self.choice(
            [None, "", "2026"]
        )
        size = self.choice([0, 2**27 - 1, 2**27, 2**29 + 1, self.randrange(2**27)])
        key_bounds = self.choice([None, *ACCOUNTS[:9]]), self.choice([None, *ACCOUNTS])
        timestamps = self.moment(), self.choice([None, None, None, self.moment()])
        return file_id, *partition, size, None, *key_bounds, *timestamps

    def file_row(self, index):
        line_end = self.choice(["\n", "\r\n"])
        quote_all = self.random() < 0.3
        texts = [text for text in TEXTS if "\n" not in (text or "")] + [
            f"a{line_end * 2}b",
            "cr\r",
        ]
        lines = [csv_line(["customer_id", "customer_name", "city"], quote_all)]
        for _ in range(self.choice([0, 1, 2, 12])):
            values = [self.choice(ID_TEXTS), *self.choices(texts, k=3)]
            lines.append(
                csv_line(values[: self.choice([0, 1, 2, 3, 3, 3, 3, 4])], quote_all)
            )
        text = (
            self.choice(["", "\ufeff"])
            + line_end.join(lines)
            + self.choice(["", line_end])
        )
        prefix = self.choice(
            ["delta_", "delta_9:", "Delta_", "fix+100%_", "branch list ", "é*"]
        )
        return f"{self.choice(FOLDERS)}/{prefix}{index}.csv", self.moment(), text
