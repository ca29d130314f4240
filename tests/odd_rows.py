"""Generate a small export of dirty test data. All values are synthetic, and many are deliberately malformed."""

import random
from datetime import datetime, timedelta

from tillhouse.tables import SOURCE_TABLES, file_name

INTEGERS = [
    "03",
    "+2",
    "2.0",
    "1.9",
    "-0.4",
    ".5",
    "4.",
    "\t2\n",
    "-1",
    "0",
    "6",
    "1e0",
    "x",
    "2147483648",
    "٣",
    ".",
]
AMOUNTS = [
    "0",
    "12.905",
    "12.9049",
    "-0.004",
    "-0.005",
    "1e2",
    "1E-1",
    ".5",
    "+7",
    "12,90",
    "NaN",
    "10000000000",
    "-3",
]
TIMES = [
    "1970-01-01 00:00:00",
    "2099-12-31 00:00:00",
    "2014-12-31 23:59:59",
    "2021-03-14 02:30:00",
    "2021-02-30 00:00:00",
    "0000-00-00 00:00:00",
    "2021-3-7 8:05:09",
    "2021-03-07",
    "2021-03-07T08:05:09",
    "2021-03-07 08:05:09\n",
]
CITIES = [
    "old port",
    "old  port",
    "\told port",
    "old\N{NO-BREAK SPACE}port",
    "Ávila",
    "zed",
    "😀",
    "￮",
]
STATES = ["aa", "AA", "bb", "Cc", "toolong"]
STATUSES = ["delivered"] * 5 + [
    "DELIVERED",
    "shipped",
    "Canceled",
    "unavailable",
    "processing",
]
CATEGORIES = ["tools", "Tools", "toys", "pet  food", "pet food", "garden", "unlisted"]
COMMENTS = ['a "fine", thing', "back\\slash", "\t", "two\nlines", "x" * 2001]
RUNS = [
    datetime(2020, 12, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 6, 1),
    datetime(2021, 9, 1, 0, 0, 0, 5),
]


class DirtyValueGenerator(random.Random):
    """Generates random values, occasionally making them malformed, padded, blank or null."""

    def spoiled(self, value: str, edge_cases: list[str] | None = None) -> str | None:
        if edge_cases and self.random() < 0.15:
            value = self.choice(edge_cases)
        return self.choices([value, f"  {value} ", None, "", " "], [85, 7, 5, 2, 1])[0]

    def pick(self, values: list[str]) -> str | None:
        return self.spoiled(self.choice(values))

    def identifier(self, prefix: str, cardinality: int) -> str | None:
        return self.spoiled(f"{prefix}{self.randrange(cardinality)}")

    def integer(self, max_value: int) -> str | None:
        return self.spoiled(str(self.randint(1, max_value)), INTEGERS)

    def amount(self) -> str | None:
        return self.spoiled(self.choice(["5.00", "10.00", "15.00", "99.90"]), AMOUNTS)

    def time(self, base_time: datetime, days: int) -> str | None:
        return self.spoiled(
            str(base_time + timedelta(days=days, hours=self.randint(-60, 60))), TIMES
        )

    def address(self) -> tuple:
        return (
            self.pick(["00123", "123", "99999"]),
            self.pick(CITIES),
            self.pick(STATES),
        )

    def customer(self, customer_number: int) -> tuple:
        return (
            self.spoiled(f"c{customer_number}"),
            self.identifier("u", 40),
            *self.address(),
        )

    def order(self, order_number: int, statuses: list[str]) -> tuple:
        timestamps = (
            self.time(purchase_time(order_number), days) for days in (0, 1, 3, 9, 9)
        )
        return (
            self.spoiled(f"o{order_number}"),
            self.identifier("c", 33),
            self.pick(statuses),
            *timestamps,
        )

    def item(self) -> tuple:
        order_number = self.randrange(90) if self.random() < 0.7 else 0
        keys = (
            self.spoiled(f"o{order_number}"),
            self.integer(2),
            self.identifier("p", 22),
            self.identifier("s", 6),
        )
        return (
            *keys,
            self.time(purchase_time(order_number), 3),
            self.amount(),
            self.amount(),
        )

    def payment(self) -> tuple:
        payment_type = self.pick(["card", "CARD", "voucher", "Überweisung"])
        return (
            self.identifier("o", 90),
            self.integer(2),
            payment_type,
            self.integer(14),
            self.amount(),
        )

    def review(self) -> tuple:
        order_number = self.randrange(90)
        keys = (
            self.identifier("r", 150),
            self.spoiled(f"o{order_number}"),
            self.integer(5),
        )
        timestamps = (
            self.time(purchase_time(order_number), days)
            for days in (10, self.choice([9, 12, 39]))
        )
        return *keys, self.pick(COMMENTS), self.pick(COMMENTS), *timestamps

    def product(self) -> tuple:
        return (
            self.identifier("p", 20),
            self.pick(CATEGORIES),
            *(self.integer(3) for _ in range(7)),
        )

    def change(self, change_id: int) -> tuple:
        changed_at = datetime(2021, 12, 30) + timedelta(hours=12 * self.randrange(14))
        loaded_at = changed_at.replace(hour=0) + timedelta(days=self.randint(1, 5))
        return (
            change_id,
            *self.order(self.randrange(60, 100), [*STATUSES, "approved"]),
            changed_at,
            loaded_at,
        )

    def visit(self, visit_id: int) -> tuple:
        offers = self.choices([None, -2, 0, 1, 3, 12], k=self.randrange(4))
        return (
            visit_id,
            self.choice([None, offers, offers]),
            self.choice([None, self.identifier("o", 100)]),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def purchase_time(order_number: int) -> datetime:
    return datetime(2020, 11, 1) + timedelta(days=4 * order_number)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = DirtyValueGenerator(seed)
    customers = [rng.customer(index) for index in range(30)]
    extracts = [(None, "u1", None, None, None, datetime(2021, 4, 1), "nobody.csv")] * (
        seed & 1
    )
    for run_ts in (*RUNS, datetime(2022, 6, 1)):
        customers = [
            row if rng.random() < 0.75 else rng.customer(index)
            for index, row in enumerate(customers)
        ]
        extract_rows = rng.sample(customers, 26) + [
            rng.customer(rng.randrange(30)) for _ in range(3)
        ]
        extracts += [
            (*row, run_ts, rng.choice(["a.csv", " b.csv", None]))
            for row in rng.with_copies(extract_rows)
        ]

    english_categories = ["tools", "toys", "pets", "pets", None]
    tables = {
        "raw_customers": rng.sample(customers, 27)
        + [rng.customer(rng.randrange(32)) for _ in range(5)],
        "raw_orders": [rng.order(rng.randrange(85), STATUSES) for _ in range(170)],
        "raw_order_items": [rng.item() for _ in range(500)],
        "raw_order_payments": [rng.payment() for _ in range(150)],
        "raw_order_reviews": [rng.review() for _ in range(200)],
        "raw_products": [rng.product() for _ in range(45)],
        "raw_sellers": [(rng.identifier("s", 5), *rng.address()) for _ in range(12)],
        "raw_category_translation": [
            (rng.pick(CATEGORIES[:-1]), rng.choice(english_categories))
            for _ in range(8)
        ],
        "order_changes": [rng.change(index) for index in range(120)],
    }
    tables = {name: rng.with_copies(rows) for name, rows in tables.items()}
    return {
        **tables,
        "customer_extracts": extracts,
        "source_lines": _generate_deliveries(rng, list(tables.values())),
        "checkout_visits": rng.with_copies([rng.visit(index) for index in range(200)]),
    }


def _generate_deliveries(
    rng: DirtyValueGenerator, raw_tables: list[list[tuple]]
) -> list[tuple]:
    def format_csv_field(value: str | None) -> str:
        value = value or ""
        needs_quotes = any(char in value for char in ',"\n') or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    rows = []
    for delivery in ("plain", "007", "", "odd name/é+%*="):
        for table, raw_rows in zip(SOURCE_TABLES, raw_tables):
            column_indices = rng.sample(
                range(len(table.columns)), len(table.columns) - rng.choice([0, 0, 1])
            )
            header_names = [
                rng.choice([name, f" {name.upper()}\t"])
                for name in (table.columns[index] for index in column_indices)
            ]
            header = ",".join(
                map(
                    format_csv_field,
                    header_names
                    + rng.choice([[], ["Export Batch", "", header_names[0]]]),
                )
            )
            body = [
                ",".join(format_csv_field(row[index]) for index in column_indices)
                for row in rng.choices(raw_rows, k=12)
            ]
            body += ["", "  ", "short", body[0] + ",long,er,still,more"]
            text = rng.choice(["", "\N{BYTE ORDER MARK}", "\n \n"]) + "\n".join(
                [header, *body]
            )
            text = rng.choices([text, header, "\n"], [8, 1, 1])[0]
            name = rng.choices([file_name(table), file_name(table).upper()], [9, 1])[0]
            rows += [
                (delivery, name, line_no, line)
                for line_no, line in enumerate(text.split("\n"), 1)
            ]
    rng.shuffle(rows)
    return rows
