"""Small marketplace test datasets. All rows, comments, log lines and corrupt files are synthetic."""

import random
from datetime import datetime, timedelta

from shopmood.sources.schemas import (
    CUSTOMERS,
    DELIVERIES,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    RUN_LOG,
    SCHEMAS,
    SELLERS,
    TRANSLATIONS,
)

NAN = float("nan")
Tables = dict[str, list[dict]]


def make_row(table_name: str, *values) -> dict:
    """Build a row by assigning values to the table's leading columns in schema order."""
    return dict(zip(SCHEMAS[table_name].names, values, strict=False))


def csv_header(feed: str) -> str:
    return ",".join(SCHEMAS[feed].names)


def make_delivery(delivery_id, file_name, feed, *records):
    return make_row(
        DELIVERIES,
        delivery_id,
        file_name,
        feed,
        datetime(2018, 1, delivery_id),
        "\n".join([csv_header(feed), *records]),
    )


def make_four_order_tables() -> Tables:
    """Build tables for four customers with one order each, small enough to verify by hand."""

    def make_order(index, purchased_at, delivered_at, estimated_delivery):
        return make_row(
            ORDERS,
            f"o{index}",
            f"c{index}",
            "delivered",
            purchased_at,
            None,
            None,
            delivered_at,
            estimated_delivery,
        )

    return {
        ORDERS: [
            make_order(
                1,
                datetime(2018, 1, 1, 10),
                datetime(2018, 1, 9, 23),
                datetime(2018, 1, 10),
            ),
            make_order(
                2,
                datetime(2018, 2, 1, 8),
                datetime(2018, 2, 10, 18),
                datetime(2018, 2, 10),
            ),
            make_order(
                3,
                datetime(2018, 7, 1, 12),
                datetime(2018, 7, 20, 6),
                datetime(2018, 7, 15),
            ),
            make_order(4, datetime(2018, 3, 1), None, datetime(2018, 3, 20)),
        ],
        ITEMS: [
            make_row(ITEMS, "o1", 1, "p1", "s1", None, 100.0, 10.0),
            make_row(ITEMS, "o1", 2, "p2", "s1", None, 50.0, 5.0),
            make_row(ITEMS, "o2", 1, "p1", "s1", None, 120.0, 12.0),
            make_row(ITEMS, "o3", 1, "p2", "s2", None, 40.0, 4.0),
        ],
        PAYMENTS: [
            make_row(PAYMENTS, "o1", 1, "credit_card", 1, 140.0),
            make_row(PAYMENTS, "o1", 2, "voucher", 1, 25.0),
            make_row(PAYMENTS, "o2", 1, "bank_slip", 1, 132.0),
            make_row(PAYMENTS, "o3", 1, "credit_card", 2, 44.0),
        ],
        REVIEWS: [
            make_row(REVIEWS, f"r{index}", f"o{index}", score)
            for index, score in ((1, 5), (2, 3), (3, 1))
        ],
        PRODUCTS: [],
        SELLERS: [],
        CUSTOMERS: [],
    }


def make_edge_case_tables(seed: int = 7, orders: int = 90) -> Tables:
    """Build a full set of tables that combines all data quality edge cases.

    Includes duplicate rows, nulls and NaN, IDs that collide after trimming or resemble null tokens, orphaned foreign
    keys, out-of-range scores, and skew: one order, customer, product and seller each get a third of the rows.
    """
    rng = random.Random(seed)
    customer_ids = [f"c{n}" for n in range(orders // 2)] + [
        "",
        "NA",
        'a,"b"\r\nc',
        "unknown",
        "\U0001f600",
        "\uff21",
    ]
    product_ids = [f"p{n}" for n in range(12)] + ["unknown"]
    seller_ids = [f"s{n}" for n in range(6)]
    order_ids = [f"o{n}" for n in range(orders)]

    def pick(*choices):
        return rng.choice(choices)

    def maybe_replace(value, *replacements):
        return pick(*replacements) if rng.random() < 0.12 else value

    def maybe_pad(text):
        return maybe_replace(text, f" {text}", f"\t{text}\u00a0", f"{text}\u3000\n")

    def random_foreign_key(ids):
        return maybe_pad(
            ids[0] if rng.random() < 1 / 3 else maybe_replace(pick(*ids), "nowhere")
        )

    def random_amount():
        return maybe_replace(round(rng.uniform(1, 300), 2), None, NAN, 0.0, -3.5, 0.7)

    def random_timestamp():
        timestamp = datetime(2016, 9, 1) + timedelta(
            seconds=rng.randrange(860 * 86_400)
        )
        edge_cases = (
            datetime(2017, 10, 15, 0, 30),
            datetime(2018, 1, 31, 23, 59, 59),
            datetime(2018, 2, 1),
        )
        return maybe_replace(timestamp, *edge_cases)

    def random_timestamp_str():
        text = str(random_timestamp())
        return maybe_pad(
            maybe_replace(
                maybe_replace(text, text[:10]),
                "",
                "nan",
                "2018-02-30",
                "31/12/2017 10:15",
                "0000-01-01",
            )
        )

    def make_order(order_id):
        purchased_at = random_timestamp()
        estimated_delivery = purchased_at + timedelta(days=rng.randrange(5, 20))
        delay = maybe_replace(
            timedelta(hours=rng.randrange(-600, 200)),
            timedelta(days=1),
            timedelta(microseconds=-1),
        )
        timestamps = [
            maybe_replace(ts, None)
            for ts in (
                purchased_at,
                random_timestamp_str(),
                random_timestamp_str(),
                estimated_delivery + delay,
                estimated_delivery,
            )
        ]
        return make_row(
            ORDERS,
            order_id,
            maybe_replace(random_foreign_key(customer_ids), None),
            maybe_pad("delivered"),
            *timestamps,
        )

    def make_item(index):
        foreign_keys = (
            maybe_replace(random_foreign_key(product_ids), None),
            maybe_replace(random_foreign_key(seller_ids), None),
        )
        return make_row(
            ITEMS,
            random_foreign_key(order_ids),
            index % 5,
            *foreign_keys,
            random_timestamp_str(),
            random_amount(),
            random_amount(),
        )

    def make_payment(index):
        method = maybe_replace(
            maybe_pad(
                pick("credit_card", "credit_card", "voucher", "bank_slip", "wallet")
            ),
            None,
            "VOUCHER",
        )
        return make_row(
            PAYMENTS,
            maybe_pad(pick(*order_ids)),
            index % 3,
            method,
            maybe_replace(pick(1, 2, 6), None, 0),
            random_amount(),
        )

    def make_review(index):
        score = maybe_replace(pick(1, 2, 3, 4, 5, 5), None, None, 0, 7)
        comments = [
            pick(None, "", "N/A", ' a, "b"\\\r\nc\r', "\u00e9\U0001f600\n")
            for _ in range(2)
        ]
        return make_row(
            REVIEWS,
            maybe_pad(f"r{index}"),
            maybe_pad(pick(*order_ids)),
            score,
            *comments,
            random_timestamp_str(),
            random_timestamp_str(),
        )

    def random_address():
        return [
            maybe_replace(maybe_pad(text), None)
            for text in ("01234", pick("north", "NORTH"), pick("QA", "QB", "qb"))
        ]

    def make_product(product_id):
        category = maybe_replace(
            maybe_pad(pick("casa", "CASA", "jardim", "livros")), None
        )
        return make_row(
            PRODUCTS,
            product_id,
            category,
            maybe_replace(pick(1, 2), None),
            *(random_amount() for _ in range(4)),
        )

    def make_geolocation():
        zip_prefix, city, state = random_address()
        return make_row(
            GEOLOCATION, zip_prefix, random_amount(), random_amount(), city, state
        )

    def with_collisions(ids):
        return [*ids, f"{ids[0]} ", f"\t{ids[1]}", f" {ids[1]} "]

    def random_person_id():
        return maybe_replace(f"person{rng.randrange(20)}", None, "unknown")

    tables = {
        ORDERS: [make_order(order_id) for order_id in with_collisions(order_ids)],
        ITEMS: [make_item(index) for index in range(2 * orders)],
        PAYMENTS: [make_payment(index) for index in range(orders + 30)],
        REVIEWS: [make_review(index) for index in range(orders + 50)],
        PRODUCTS: [
            make_product(product_id) for product_id in with_collisions(product_ids)
        ],
        SELLERS: [
            make_row(SELLERS, seller_id, *random_address())
            for seller_id in with_collisions(seller_ids)
        ],
        CUSTOMERS: [
            make_row(CUSTOMERS, customer_id, random_person_id(), *random_address())
            for customer_id in with_collisions(customer_ids)
        ],
        GEOLOCATION: [make_geolocation() for _ in range(40)] + [{}],
    }
    tables_with_duplicates = {
        name: rows + rng.choices(rows, k=len(rows) // 6) + [rows[2]] * 4
        for name, rows in tables.items()
    }
    category_translations = {"casa": "house", " casa": "home", "jardim": "yard"}
    return tables_with_duplicates | {
        TRANSLATIONS: [
            make_row(TRANSLATIONS, *names) for names in category_translations.items()
        ],
        DELIVERIES: make_edge_case_deliveries(),
        RUN_LOG: [
            make_row(RUN_LOG, index, pick("a.log", "a.log", "b.log"), pick(*_LOG_LINES))
            for index in range(60)
        ]
        + [make_row(RUN_LOG, 60, "quiet.log", "nothing happened")],
    }


_LOG_LINES = (
    None,
    "",
    "[WARN] slow",
    "Error: x",
    "INFORMATIVO",
    "INFO then ERROR",
    "WARNING INFO",
    " CRITICAL\n",
)


def make_edge_case_deliveries() -> list[dict]:
    """Build file deliveries covering the accepted CSV variations and every validation failure."""
    payments_header = csv_header(PAYMENTS)
    reviews_header = csv_header(REVIEWS)
    uppercase_header = ",".join(f'"{name.upper()}"' for name in SCHEMAS[PAYMENTS].names)
    order_record = "new1,new customer,ok, 2018-01-05 ,2018-01-05 24:00:00,x,2018-01-20 10:00:00,2018-02-30"
    review_records = 'r,o5,4," a\r\nb\n""c"",\\",N/A,2018-03-01,\nr,"NULL", 5 ,"""",""\n"",o6,4.0\n""\n \n'
    files = [
        (
            "plain.csv",
            PAYMENTS,
            1,
            f"{payments_header}\no3,9,voucher,1,10.5\no3,9,voucher,1,10.5\n",
        ),
        (
            "habits.csv",
            PAYMENTS,
            1,
            f"\ufeff\r\nextra,{uppercase_header}\r\n\r\nx,o4,8\ry,,1",
        ),
        ("twice.csv", PAYMENTS, 1, f"{payments_header},order_id\no4,7,a,1,2,other\n"),
        (
            "numbers.csv",
            PAYMENTS,
            1,
            f'{payments_header}\no5, -7\t,NA,99999999999999999999,"12,50"\no5,+1, NA,1e3,5.\n',
        ),
        (
            "huge.csv",
            PAYMENTS,
            1,
            f"{payments_header}\no5,\u0663,,007,{'9' * 400}\no5,1,,,-0.25",
        ),
        (
            "orders.csv",
            ORDERS,
            1,
            f"{csv_header(ORDERS)}\n{order_record}\n{order_record}\no7,c9\n,c1\n",
        ),
        (
            "items.csv",
            ITEMS,
            1,
            f"{csv_header(ITEMS)}\nnew1,1,p1,s1,,1000,\no8,1,p2,s2,,,3\n",
        ),
        ("reviews.csv", REVIEWS, 1, f"{reviews_header}\n{review_records}"),
        ("repaired.csv", PAYMENTS, 1, f'{payments_header}\no1,1,"cut off'),
        ("repaired.csv", PAYMENTS, 2, f"{payments_header}\no9,5,wallet,1,3\n"),
        ("damaged.csv", PAYMENTS, 3, f"{payments_header}\no1,1,a,1,2,3\n"),
        ("damaged.csv", PAYMENTS, 1, f"{payments_header}\no1,1,a,1,2\n"),
        ("tied.csv", PAYMENTS, 1, f"{payments_header}\no2,4,a,1,2\n"),
        ("tied.csv", PAYMENTS, 1, f"{payments_header}\no2,4,a,1,2\no2,5,a,1,2\n"),
        *(
            ("resent.csv", PAYMENTS, day, f"{payments_header}\no2,{day // 4},b\n")
            for day in range(1, 15)
        ),
        *(("lost.csv", PAYMENTS, day, None) for day in (1, 2)),
        ("stray.csv", PAYMENTS, 1, f'{payments_header}\no1,1,a"b",1,2\n'),
        ("trailing.csv", PAYMENTS, 1, f'{payments_header}\no1,1,"a" ,1,2\n'),
        ("padded.csv", PAYMENTS, 1, f" {payments_header}\no1\n"),
        ("header.csv", PAYMENTS, 1, f"{payments_header}\n\n"),
        ("empty.csv", PAYMENTS, 1, ""),
        ("other.CSV", "Order_Payments", 1, f"{payments_header}\no1\n"),
        ("nameless.txt", None, 1, '"'),
    ]
    return [
        make_row(
            DELIVERIES,
            delivery_id,
            file_name,
            feed,
            datetime(2017, 10, day, 0, 30, 0, 123_456),
            content,
        )
        for delivery_id, (file_name, feed, day, content) in enumerate(files)
    ]
