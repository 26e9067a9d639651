"""Small synthetic test tables with a high density of edge cases.

Timestamps fall on a coarse grid, or one microsecond off it, so ties and exact boundary values such as a
30-minute gap are common. Keys are low-cardinality and skewed, and nullable columns are frequently null.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAN, INFINITY = float("nan"), float("inf")
ONE_MICROSECOND = timedelta(microseconds=1)

USERS = [1] * 12 + [-5, 0, 2**63 - 1, 2**63 - 2, -(2**63), *range(2, 24)]
DEVICES = [1] * 8 + [-1, 0, *range(2, 12)]
PRODUCTS = [1] * 14 + [-3, 0, *range(2, 20)]
EVENT_TYPES = (
    ["view"] * 5
    + ["click", "cart", "purchase", "error"] * 3
    + ["VIEW", "purchase ", "", "ａ", "😀"]
)
DAYS = [
    datetime(2024, 2, 18) + timedelta(days=n)
    for n in (0, 1, 7, 8, 20, 21, 21, 21, 22, 28, 29, 35)
]
URLS = [
    "https://shop.example/?utm_campaign=Spring",
    "/p?x=1&utm_campaign=a%20b&utm_campaign=second",
    "/p?utm_campaign=&utm_campaign=hidden",
    "/p#top?utm_campaign=fragment",
    "/p?xutm_campaign=no&UTM_CAMPAIGN=no",
    "/p?q=?utm_campaign=no",
    "/p&utm_campaign=no",
    "not a url?utm_campaign=Ünï?x=1#end",
    "/p?a\nb&utm_campaign=line\nbreak",
    "",
]
PROPS = [
    '{"k":1,"K":"1","o":{"k":[1]},"a":[],"t":true,"n":null}',
    ' { "k" : "16" , "k" : -1.5e3 } ',
    '{"\\u006b":false,"":0,"é 😀":"#"}',
    "{}",
    '{"k":1}{"k":2}',
    '{"k":1,}',
    '{"k":NaN}',
    "{'k':1}",
    '[{"k":1}]',
    '{"k":"cut',
    "null",
    "",
]
EDGE_CASE_DOUBLES = [
    NAN,
    INFINITY,
    -INFINITY,
    1e10,
    -1e10,
    9999999999.996,
    1.005,
    2.675,
    -0.125,
    0.0,
]


def generate_edge_case_tables(seed):
    """Return a mapping from each input table name to a list of row dicts."""
    rng = random.Random(seed)
    choice = rng.choice

    def nullable(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def random_timestamp():
        return (
            choice(DAYS)
            + timedelta(minutes=5 * choice(range(-3, 40)))
            + ONE_MICROSECOND * choice([0, 0, 0, 0, 1, -1])
        )

    def random_amount():
        return Decimal(rng.randrange(-2000, 20000)).scaleb(-2)

    def random_double():
        return nullable(
            choice(EDGE_CASE_DOUBLES) if rng.random() < 0.2 else float(random_amount())
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 4)
        return rng.sample(rows, len(rows))

    def make_account_attributes():
        tier = nullable(choice(["free", "pro", "Pro"]), 0.3)
        country = nullable(choice(["de", ""]), 0.3)
        return {
            "tier": tier,
            "country": country,
            "email": nullable(f"user{rng.randrange(3)}@mail.example"),
        }

    centroids = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(4)]

    def random_embedding():
        centroid = choice(centroids)
        edge_cases = [
            None,
            [0.0] * 64,
            centroid[:63],
            centroid + [1.0],
            [NAN, *centroid[1:]],
            [None, *centroid[1:]],
            [],
            [INFINITY] * 64,
        ]
        valid_vectors = [
            centroid,
            [4 * x for x in centroid],
            *([x + rng.gauss(0, 0.7) for x in centroid] for _ in range(4)),
        ]
        return choice(edge_cases if rng.random() < 0.2 else valid_vectors)

    def make_event(event_id):
        ts = random_timestamp()
        delay = timedelta(
            minutes=choice([0, 0, 0, 1, 5, 5, 10, 10, 60, 1440, 4320, -5])
        ) + ONE_MICROSECOND * choice([0, 0, 0, 1])
        return {
            "event_id": event_id,
            "ts": nullable(ts, 0.02),
            "received_at": ts + delay,
            "user_id": nullable(choice(USERS)),
            "device_id": nullable(choice(DEVICES)),
            "event_type": nullable(choice(EVENT_TYPES), 0.02),
            "product_id": nullable(choice([*PRODUCTS, 999])),
            "amount": nullable(random_amount(), 0.3),
            "load_ms": nullable(rng.randrange(-1, 60), 0.3),
            "url": nullable(choice(URLS), 0.7),
            "props": nullable(choice(PROPS)),
        }

    def make_account_change(change_id):
        changed_at = random_timestamp()
        received_at = changed_at + timedelta(days=choice([0, 0, 1, 20]))
        timestamps = {"changed_at": changed_at, "received_at": received_at}
        return {
            "change_id": change_id,
            "user_id": choice(USERS[:-4]),
            "op": choice("IUUUDDd"),
            **timestamps,
            **make_account_attributes(),
        }

    def make_login(device_id, user_id):
        return {
            "device_id": device_id,
            "user_id": user_id,
            "login_at": random_timestamp(),
        }

    def make_product(product_id):
        tags = [
            nullable(choice(["sale", " Sale ", "\tsale", "", " ", "café", "CAFÉ"]))
            for _ in range(choice(range(4)))
        ]
        return {
            "product_id": product_id,
            "category_id": nullable(choice([*category_parents, 998])),
            "tags": nullable(tags),
            "parcel": nullable({"weight_g": nullable(choice([1, 250, 2**31 - 1]))}),
            "embedding": random_embedding(),
        }

    def make_promotion(promo_id):
        starts_at = random_timestamp()
        ends_at = nullable(
            choice(
                [
                    random_timestamp(),
                    random_timestamp(),
                    starts_at,
                    starts_at + timedelta(minutes=45),
                ]
            )
        )
        offer = {
            "product_id": choice(PRODUCTS),
            "percent_off": nullable(choice([0, 1, 5, 5, 20, 62, 63, 100, 101])),
        }
        return {
            "promo_id": promo_id,
            "starts_at": starts_at,
            "ends_at": ends_at,
            **offer,
        }

    def make_order_export(line_id):
        field_values = [
            (
                ["1", "2", "03", " 3 ", '"4"', "9" * 18],
                ["", "9" * 19, "-1", "１", "1\n"],
            ),
            (["", "7", '""', '" 8 "'], ["guest", "1.0"]),
            (
                ["2024-02-29", " 1999-12-31"],
                ["2023-02-29", "2024-2-1", "0000-01-01", "", "2024-01-01T00"],
            ),
            (["open", " PAID ", '"Shipped"'], ["", "lost", "opened"]),
            (
                ["1", "0012.5", '"9999999999.99"'],
                ["1.", ".5", "1.234", "-1", "1e2", "12345678901", '"1,5"'],
            ),
            (
                ["", " x ", '"a, ""b"""', '"two\nlines"', "back\\", "\t"],
                ['a"b', ' "a"', '"a" ', '"open', "a,b"],
            ),
        ]
        line = ",".join(
            choice(invalid if rng.random() < 0.08 else valid)
            for valid, invalid in field_values
        )
        line = choice(
            [line] * 12
            + [None, "", "1,2,3", "order_id,user_id,order_date,status,total,note"]
        )
        file_index = rng.randrange(6)
        return {
            "line_id": line_id,
            "file_name": f"{file_index}.csv",
            "exported_at": DAYS[file_index % 4],
            "raw_line": line,
        }

    def make_collector_line(line_id):
        line = f'{{"event_id":{rng.randrange(30)},"ts":"{random_timestamp().isoformat()}Z"}}'
        line = choice([line, line, line, None, choice(PROPS)])
        return {
            "line_id": line_id,
            "file_name": f"{line_id % 3}.jsonl",
            "received_at": random_timestamp(),
            "raw_line": line,
        }

    def make_customer(key):
        return {
            "c_custkey": key,
            "c_name": nullable(f"c{key}"),
            "c_nationkey": nullable(choice([0, 0, 0, 1, 2, 3, 9])),
        }

    def make_order(key):
        order_date = datetime(
            choice([1996, 1997, 1997, 1998]), choice([1, 1, 2, 7, 12]), 1
        ) - ONE_MICROSECOND * choice([0, 1])
        customer_key = nullable(choice([0] * 10 + list(range(32))))
        return {
            "o_orderkey": key,
            "o_custkey": customer_key,
            "o_totalprice": random_double(),
            "o_orderdate": nullable(order_date),
        }

    def make_line_item():
        return {
            "l_orderkey": (
                choice([1, 2, 3]) if rng.random() < 0.4 else rng.randrange(320)
            ),
            "l_partkey": nullable(rng.randrange(120)),
            "l_extendedprice": random_double(),
            "l_discount": nullable(
                choice([0.0, 0.05, 0.1, 0.045, -0.005, 99.996, 100.0, -100.0, NAN])
            ),
            "l_shipdate": nullable(random_timestamp()),
        }

    # Covers a 22-level hierarchy, a second root, a cycle with descendants, a missing parent and a self-reference.
    category_parents = {
        1: None,
        **{n: n - 1 for n in range(2, 23)},
        30: None,
        31: 30,
        32: 30,
        40: 41,
        41: 42,
        42: 40,
    }
    category_parents |= {43: 40, 44: 43, 50: 997, 51: 50, 60: 60}
    return {
        "activity_log": with_duplicates(
            [make_event(n) for n in rng.sample(range(-50, 5000), 2500)]
        ),
        "accounts": [
            {
                "user_id": user_id,
                "created_at": random_timestamp(),
                **make_account_attributes(),
            }
            for user_id in sorted(set(USERS))[::2]
        ],
        "account_changes": with_duplicates(
            [make_account_change(n) for n in range(250)]
        ),
        "device_logins": with_duplicates(
            [make_login(choice(DEVICES), nullable(choice(USERS))) for _ in range(60)]
            + [
                make_login(100 + n // 2, 100 + (n + 1) // 2 * 37 % 101)
                for n in range(150)
            ]
            + [make_login(900 + n, 901 - n % 2) for n in range(3)]
        ),
        "products": [make_product(n) for n in range(-3, 120)],
        "categories": [
            {"category_id": n, "parent_id": parent_id, "title": nullable(f"c{n % 5}")}
            for n, parent_id in category_parents.items()
        ],
        "search_vectors": [
            {"query_id": n, "embedding": random_embedding()} for n in range(25)
        ],
        "price_changes": [
            {
                "price_id": n,
                "product_id": choice(PRODUCTS[:-3]),
                "valid_from": random_timestamp()
                - timedelta(days=choice([0, 0, 0, 90, 90, 200, -40])),
                "price": nullable(abs(random_amount()), 0.2),
            }
            for n in range(160)
        ],
        "promotions": [make_promotion(n) for n in range(200)],
        "stock_snapshots": [
            {
                "snapshot_date": choice(
                    [date(2024, 2, 18), date(2024, 2, 19), date(2024, 3, 10)]
                ),
                "product_id": choice([1, 1, 2, 19, 999]),
                "warehouse": choice(["north", "North"]),
                "shelf": choice([None, "", "A"]),
                "on_hand": choice([None, 0, -2, 2**31 - 1]),
            }
            for _ in range(300)
        ],
        "order_exports": [make_order_export(n) for n in range(400)],
        "collector_lines": [make_collector_line(n) for n in range(80)],
        "events": with_duplicates(
            [{**make_event(n % 200), "value": random_double()} for n in range(300)]
        ),
        "region": [{"r_regionkey": n, "r_name": f"region {n}"} for n in range(2)],
        "nation": [
            {"n_nationkey": n, "n_name": f"nation {n}", "n_regionkey": n % 3}
            for n in range(4)
        ],
        "customer": [make_customer(n) for n in range(30)],
        "orders": [make_order(n) for n in range(300)],
        "lineitem": with_duplicates([make_line_item() for _ in range(900)]),
        "purchase_quantities": [
            {"event_id": n, "quantity": choice([None, -1, 0, 1, 3])}
            for n in range(-50, 5000, 2)
        ],
    }
