"""Generate small edge-case versions of all landing tables, within their key constraints.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from short lists
so that ties, duplicates and boundary values are common. Each table is skewed, with about a third
of its rows on one hot key, and rows are unordered.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillbook.sources.schemas import LANDING_SCHEMAS

COUNTRY_CODES = ["SK", "SK", "HU", "HU", "CZ", "sk", "CZ ", ""]
POSTAL_CODES = ["01001", "1001", "9437", "81101", "123"]
RAW_POSTAL_CODES = [
    *POSTAL_CODES,
    *[
        "1001.0",
        "9437.0",
        "811 01",
        "\t811-01",
        "1001\u00a0",
        "9437.0 ",
        "9437.0\n",
        "9437.0.0",
    ],
    *["９４３７", "94\u00a037", "123456", "", " ", 'gate "B",\r\nback door\\'],
]
NUMBERS = [
    "1",
    "2",
    "3",
    "10",
    "12.5",
    "0.00005",
    "1.00005",
    "2.",
    ".5",
    "+4",
    " 7 ",
    "1.25e1",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-1",
    "1,5",
    "NaN",
    "Infinity",
    "1d",
    "１",
    "1e30",
    "1e-30",
    "",
]
MONEY = [
    "8.00",
    "9.00",
    "10.00",
    "10.00",
    "11.00",
    "12.50",
    "7.50",
    "7.99",
    "0.01",
    "0",
    "-1",
]
WORDS = "whey Whey protein bar crème creme choco vanilla max pro 90 caps zinc 25mg b12".split()
WEIGHTS = [
    "",
    "",
    "500g",
    "1,5 kg",
    "~300G",
    "1kg",
    "0g",
    "5g 500 g",
    "2x250g",
    "0.0004 kg",
]
NAMES = ["Alfa", "Béta", "béta", "", "Žiar", "x" * 256]
QUARTER_BOUNDARIES = [
    "2023-12-31 23:59:59",
    "2024-01-01",
    "2024-03-31 23:59:59.9",
    "2024-04-01",
]
ORDER_IDS = [number * 100_003 for number in range(155)]
PRODUCTS = [f"p{number:02d}" for number in range(60)]

# One product's margin is forced to decline over these months, as random data would not do so.
DECLINING_MONTHS = range(5, 9)


class RandomDataGenerator(random.Random):
    def of(self, values):
        """Return a random element of ``values``, or None with 6% probability."""
        return None if self.random() < 0.06 else self.choice(values)

    def key(self, values):
        """Return the hot key ``values[0]`` a third of the time, otherwise a random element."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def reference(self, values):
        return self.of([self.key(values)])

    def day(self, start_date=date(2024, 8, 1), days=300):
        return start_date + timedelta(self.randrange(0, days, 3))

    def moment(self):
        return datetime.combine(self.day(), datetime.min.time()) + timedelta(
            seconds=self.choice([0, 1800, 86399.5])
        )

    def title(self):
        words = self.sample(WORDS, self.choice([0, 1, 2, 3, 3, 4, 4, 6, 8, 9, 11]))
        return self.of(
            [self.choice([" ", " - ", ", "]).join([*words, self.choice(WEIGHTS)])]
        )

    def with_copies(self, records, *key_columns):
        """Deduplicate records on ``key_columns``, then append 20% exact duplicates."""
        distinct = list(
            {tuple(r[name] for name in key_columns): r for r in records}.values()
        )
        return distinct + self.choices(distinct, k=len(distinct) // 5)


def _generate_sales_orders(rng):
    timestamps = [f"2024-{month:02d}-08 00:30:00" for month in range(5, 13)] + [
        "2025-01-31T23:59:59.5"
    ]
    for row_no in rng.sample(range(10_000), 600):
        yield {
            "row_no": row_no,
            "pk_sales_order": rng.reference(
                [f"o{n}" for n in range(300)] + ["", "o1 "]
            ),
            "postal_code": rng.of(RAW_POSTAL_CODES),
            "country_code": rng.of(COUNTRY_CODES),
            "currency": rng.of(["EUR", "HUF"]),
            "currency_rate": rng.of(
                ["1", "1", "1", "1.1", "0.04", "2.55e-3", "0", "0,04"]
            ),
            "created_at": rng.of(
                [*timestamps, "2024-02-30 10:00:00", "2024-03-01", " " + timestamps[0]]
            ),
            "loaded_on": rng.day(),
        }
    for month in DECLINING_MONTHS:
        order = {
            "pk_sales_order": f"m{month}",
            "created_at": f"2024-0{month}-01 12:00:00",
        }
        yield order | {"row_no": 10_000 + month, "loaded_on": date(2024, 8, 1)}


def _generate_sales_lines(rng):
    for month in DECLINING_MONTHS:
        yield {
            "row_no": 100_000 + month,
            "pk_sales_order_item": f"m{month}",
            "fk_sales_order": f"m{month}",
            "fk_item": "falling",
            "product_price_local_currency": "10",
            "product_cost_eur": str(month),
            "sold_qty": "1",
            "loaded_on": date(2024, 8, 1),
        }
    for row_no in rng.sample(range(100_000), 3000):
        yield {
            "row_no": row_no,
            "pk_sales_order_item": rng.reference([f"l{n}" for n in range(4000)] + [""]),
            "fk_sales_order": rng.reference([f"o{n}" for n in range(320)] + [""]),
            "fk_item": rng.reference([*PRODUCTS, *PRODUCTS[1:3] * 30, "unlisted"]),
            "product_price_local_currency": rng.of(NUMBERS * 3 + EDGE_CASE_NUMBERS),
            "product_cost_eur": rng.of(NUMBERS[:3] * 9 + EDGE_CASE_NUMBERS),
            "sold_qty": rng.of(NUMBERS * 3 + EDGE_CASE_NUMBERS),
            "loaded_on": rng.day(),
        }


def _generate_gazetteer(rng):
    for place_id in range(12):
        yield {
            "place_id": place_id,
            "country_code": rng.choice(COUNTRY_CODES),
            "postal_code": rng.choice(POSTAL_CODES),
            "place_name": rng.of([*NAMES, None]),
            "state_name": rng.of([*NAMES, None]),
            "latitude": rng.of([47.5, 48.0]),
            "longitude": rng.of([19.0, 0.0]),
        }


def _generate_geocoder_responses(rng):
    for reply_id in range(70):
        fields = rng.sample(["city", "town", "village", "municipality", "state"], 2)
        result = {
            "lat": rng.of(["48.1", 48.25, "4.81e1", 48] * 3 + ["north", "inf"]),
            "lon": rng.of(["17.1", -17]),
            "display_name": rng.of(["\u00a0Lúka , Kraj", "Most", ", x"]),
            "address": rng.of([{field: rng.of(NAMES) for field in fields}]),
        }
        body = json.dumps([result, *rng.choice([[], [7], [{"lat": []}]])])
        invalid_bodies = [
            "",
            "[]",
            "<html>",
            body[:-2],
            body + "]",
            json.dumps(result),
            f"[{body}]",
        ]
        yield {
            "reply_id": reply_id,
            "country_code": rng.choice(COUNTRY_CODES),
            "postal_code": rng.choice(POSTAL_CODES),
            "fetched_on": rng.day(),
            "body": rng.of([body] * 20 + invalid_bodies),
        }


def _generate_price_list(rng):
    for product_id in PRODUCTS:
        yield {
            "product_id": product_id,
            "name": rng.title(),
            "category": rng.of(["protein", " Creatine ", "vitamins", "protein\t"]),
            "pack_grams": rng.of([500, 1000, 300, 0, None]),
            "price": rng.of([*MONEY, "2500.00", "99999999.99"]),
            "unit_cost": rng.of(MONEY + ["3.00"] * 6),
            "last_priced_on": rng.of(
                ["2025-05-26", "2025-05-27", "2025-05-02", "2025-01-31"]
            ),
        }


def _generate_competitor_offers(rng):
    titles = [rng.title() for _ in range(80)] + ["", "  "]
    for offer_id in range(900):
        yield {
            "offer_id": offer_id,
            "competitor": rng.choice(["north", "North", "south"]),
            "title": rng.key(titles),
            "price": rng.of(MONEY),
            "is_promo": rng.of([False, False, True]),
            "observed_on": rng.day(date(2025, 4, 20), 30),
            "product_id": rng.choice([None, rng.key([*PRODUCTS, "unlisted"])]),
            "loaded_on": rng.day(date(2025, 4, 20), 30),
        }


def _generate_shop_categories(rng):
    for category_id in range(40):
        parent_id = rng.choice(
            [category_id - 1, category_id - 1, rng.randrange(42), None]
        )
        yield {
            "category_id": category_id,
            "name": rng.of(NAMES),
            "parent_id": parent_id,
        }


def _generate_shop_products(rng):
    for _ in range(200):
        yield {
            "product_id": rng.key(range(25)),
            "name": rng.of(NAMES),
            "price": rng.of([*MONEY[:3], "100000000.00"]),
            "description": rng.of(NAMES),
            "is_available": rng.of([True, False]),
            "category_id": rng.of(range(43)),
            "created_at": rng.of([rng.moment()]),
            "updated_at": rng.moment(),
            "loaded_on": rng.day(),
        }


def _generate_shop_customers(rng):
    for _ in range(40):
        yield {
            "customer_id": rng.key(range(30)),
            "full_name": rng.of(NAMES),
            "email": rng.of(["a@mail.example", "A@mail.example", "b@mail.example", ""]),
            "registered_at": rng.of([rng.day()]),
        }


def _generate_shop_addresses(rng):
    addresses = [
        {
            "customer_id": rng.of(range(32)),
            "street": rng.of(NAMES),
            "city": rng.choice(["", None, NAMES[-1]]),
            "postal_code": rng.of(RAW_POSTAL_CODES),
            "country_code": rng.of(COUNTRY_CODES),
        }
        for _ in range(42)
    ]
    for _ in range(250):
        address_id = rng.key(range(40))
        yield addresses[address_id + rng.randrange(3)] | {
            "address_id": address_id,
            "is_default": rng.of([True, False]),
            "updated_at": rng.moment(),
            "loaded_on": rng.day(),
        }


def _generate_shop_orders(rng):
    for _ in range(400):
        yield {
            "order_id": rng.key(ORDER_IDS[:-5]),
            "customer_id": rng.reference(range(32)),
            "address_id": rng.reference(range(43)),
            "ordered_at": rng.of([rng.moment()] * 12 + QUARTER_BOUNDARIES),
            "status": rng.of(["pending", "delivered", "Shipped", "", "held" * 13]),
            "updated_at": rng.moment(),
            "loaded_on": rng.day(),
        }


def _generate_shop_order_items(rng):
    for item_id in range(700):
        yield {
            "item_id": item_id,
            "order_id": rng.reference(ORDER_IDS),
            "product_id": rng.reference(range(27)),
            "quantity": rng.of([1, 2, 3, 5] * 4 + [0, -1]),
            "unit_price": rng.of(MONEY * 2 + ["99999999.99", "-100000000.00"]),
            "unit_cost": rng.of(MONEY * 2 + ["100000000.00"]),
            "loaded_on": rng.day(),
        }


def _generate_shop_transactions(rng):
    for transaction_id in range(300):
        yield {
            "transaction_id": transaction_id,
            "order_id": rng.reference(ORDER_IDS),
            "transacted_at": rng.of([rng.moment()]),
            "payment_method": rng.of(["card", "Card", "card" * 13]),
            "amount": rng.of([*MONEY, "-10.00", "100000000.00"]),
            "status": rng.of(
                ["completed"] * 4 + ["failed", "Completed", "completed ", ""]
            ),
            "loaded_on": rng.day(),
        }


def _generate_price_approvals(rng):
    for approval_id in range(150):
        yield {
            "approval_id": approval_id,
            "product_id": rng.reference([*PRODUCTS, "unlisted"]),
            "cycle_date": rng.choice(["2025-06-02"] * 4 + ["2025-05-26"]),
            "verdict": rng.of(
                ["approved", "approved", "refused", "Approved", " refused"]
            ),
            "decided_at": rng.choice(
                ["2025-06-03 23:59:59", "2025-06-04", "2025-06-05"]
            ),
        }


def write_edge_case_tables(output_dir, seed):
    """Write all tables to ``output_dir`` and return its path. Deterministic for a given seed."""
    rng = RandomDataGenerator(seed)
    tables = {
        "sales_order": _generate_sales_orders(rng),
        "sales_order_item": _generate_sales_lines(rng),
        "gazetteer": _generate_gazetteer(rng),
        "geocoder_replies": _generate_geocoder_responses(rng),
        "price_list": _generate_price_list(rng),
        "competitor_offers": rng.with_copies(
            _generate_competitor_offers(rng), "offer_id"
        ),
        "shop_categories": _generate_shop_categories(rng),
        "shop_products": rng.with_copies(
            _generate_shop_products(rng), "product_id", "updated_at"
        ),
        "shop_customers": _generate_shop_customers(rng),
        "shop_addresses": rng.with_copies(
            _generate_shop_addresses(rng), "address_id", "updated_at"
        ),
        "shop_orders": rng.with_copies(
            _generate_shop_orders(rng), "order_id", "updated_at"
        ),
        "shop_order_items": rng.with_copies(_generate_shop_order_items(rng), "item_id"),
        "shop_transactions": rng.with_copies(
            _generate_shop_transactions(rng), "transaction_id"
        ),
        "price_approvals": rng.with_copies(
            _generate_price_approvals(rng), "approval_id"
        ),
    }
    for name, records in tables.items():
        pq.write_table(
            create_arrow_table(LANDING_SCHEMAS[name], list(records)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
