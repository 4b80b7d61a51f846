"""Random raw tables sampled from small pools of edge-case values, so every join hits edge cases.

All IDs, names and searches here, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from aislewise.domain import FOOD_COUNTERS, FUNNEL_STEPS, QC_COUNTERS
from tests.support import write_tables

DAYS = [
    date(2022, month, day)
    for month, days in {
        8: [31],
        9: [1, 5, 11, 12, 19, 30],
        10: [1, 7, 8, 30, 31],
        11: [1],
    }.items()
    for day in days
]
TIMES = [
    time(0),
    time(10),
    time(10, 0, 30),
    time(10, 1),
    time(12),
    time(23, 59, 59, 999999),
]
LOAD_TIMES = [
    datetime(2022, *day)
    for day in [(8, 31), (9, 1), (10, 1), (10, 14), (10, 15), (11, 1)]
]

ACCOUNTS = list(range(60))
EDGE_CASE_USER_IDS = ["NOT_SET", "not_yet", "", "not_set", "07", "7 ", "7.0", "9" * 25]
COUNTRIES = ["Norte", "Norte", "Ésur", "Vacía", "NORTE", ""]
VERTICALS = ["market", "market", "pharmacy", "drinks", "groceries", "Market"]
SHOP_NAMES = ["Market", "Market", "MARKET", "Pharmacy", "Drinks ", "Groceries", ""]

KNOWN_WORDS = (
    "aceite oliva leche entera pan queso agua vino tinto azucar cafe ml kg nada".split()
)
LONG_WORD = "electroencefalografistas"
TEXTS = [
    *(
        "Aceite de Oliva 500 ml",
        "oliva aceite",
        "aceite",
        "aceite aceite aceite",
        "aciete",
    ),
    *(
        "Leche Entera 1.5L",
        "leche",
        "lehce enterra",
        "LECHE x 6",
        "pan & queso",
        "queso 1kg",
    ),
    *(
        "Azúcar",
        " azucar?",
        "azúcar 2 kg",
        "Café\ttinto\r\nvino",
        "agua\x1cvino",
        "vino",
    ),
    *(
        "",
        " ",
        "123",
        "NULL",
        "nada",
        "zzzz",
        "молоко",
        "抹茶 🍕",
        "ＡＧＵＡ ½",
        "Œuf ßøł ﬁno",
    ),
    *('pan, "queso" \\', "clean_text", "Vitamina C", "pack_12"),
    *(LONG_WORD, f"x{LONG_WORD[:-1]}", "!" * 33 + '",<pan>\\', "a 1 \n" * 40 + "agua"),
]
CATEGORY_PATHS = [
    "Almacén > Aceites",
    "Almacén > Pan",
    "Frescos > Leche",
    "Bebidas > Vino",
    "bebidas",
    "",
]
EDGE_CASE_PRODUCT_IDS = [
    "",
    " 7 ",
    "007",
    "-7",
    "7.5",
    "SKU-7",
    "7\n",
    "9" * 18,
    "9" * 19,
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write all raw tables to `folder` and return its path."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_rows(count: int, row_factory) -> list[dict]:
        rows = [
            {
                column: None if rng.random() < 0.04 else value
                for column, value in row_factory().items()
            }
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 5)
        return [row | {"loaded_at": pick(LOAD_TIMES)} for row in rows]

    def pick_user_id() -> str:
        return pick([*map(str, ACCOUNTS), *EDGE_CASE_USER_IDS, *["7"] * 15])

    visits = [
        {
            "session_date": pick(DAYS),
            "visitor_id": str(rng.randrange(150)),
            "visit_id": pick([1, 2]),
            "platform": pick(["Android", "Android", "iOS", "ios"]),
            "user_id": pick_user_id(),
            "country": pick(COUNTRIES),
        }
        for _ in range(160)
    ]

    def make_funnel_row() -> dict:
        flags = {step: pick([0] * 32 + [1] * 8 + [2, -1]) for step in FUNNEL_STEPS}
        tribe = pick(["Groceries"] * 6 + ["Food", "groceries"])
        return pick(visits) | flags | {"vertical": pick(VERTICALS), "tribe": tribe}

    def make_web_session() -> dict:
        overrides = (
            {"user_id": pick_user_id(), "country": pick(COUNTRIES)}
            if rng.random() < 0.03
            else {}
        )
        return (
            pick(visits)
            | overrides
            | {"export_id": pick(["e0", "e0", "e1", "e2", "E0"])}
        )

    def make_menu_search() -> dict:
        visit = pick(visits)
        ts = datetime.combine(visit["session_date"], pick(TIMES))
        ts += timedelta(days=rng.random() < 0.05)
        return visit | {
            "search_ts": ts,
            "shop_id": pick(range(7)),
            "search_text": pick(TEXTS),
        }

    def make_nested_search() -> dict:
        visit = pick(visits)
        search = {"vertical": pick(VERTICALS), "search_text": pick(TEXTS)}
        return visit | search | {"search_date": visit["session_date"]}

    def make_snapshot() -> dict:
        day = pick(DAYS)
        return {
            "shop_id": pick(range(6)),
            "snapshot_date": day,
            "business_name": pick(SHOP_NAMES),
        }

    def make_account() -> dict:
        return {
            "user_id": pick(ACCOUNTS),
            "customer_id": pick([1, 2]),
            "registered_date": pick(DAYS[:2]),
            "is_deleted": rng.random() < 0.2,
        }

    def make_order() -> dict:
        day = pick([*DAYS, date(2021, 1, 1), date(2022, 11, 30), date(2022, 12, 1)])
        return {
            "user_id": pick([*ACCOUNTS, *[7] * 30]),
            "order_id": pick([-5, 1, 2, 3, 1 << 40]),
            "ordered_at": datetime.combine(day, pick(TIMES))
            + timedelta(days=pick([0, 0, 1])),
            "order_date": day,
            "business_type_id": rng.randrange(15),
            **{counter: pick([0, 0, 0, 3]) for counter in FOOD_COUNTERS},
            **{counter: pick([0] * 14 + [1, -1]) for counter in QC_COUNTERS},
        }

    def make_product() -> dict:
        words = " ".join(rng.choices(KNOWN_WORDS, k=rng.randint(1, 3)))
        return {
            "product_id": pick([*map(str, range(90)), *EDGE_CASE_PRODUCT_IDS]),
            "country_id": pick([1, 1, 1, 2, 9]),
            "product_name": pick(
                [pick(TEXTS[::2]), pick(TEXTS[::2]), words, words, "Pan 1 kg"]
            ),
            "category_path": pick(CATEGORY_PATHS),
        }

    vectors = {word: [rng.gauss(0, 2) for _ in range(6)] for word in KNOWN_WORDS}
    vectors |= {"nada": [0.0] * 6, "tinto": vectors["vino"]}
    return write_tables(
        folder,
        funnel_sessions=generate_rows(400, make_funnel_row),
        web_sessions=generate_rows(250, make_web_session),
        menu_searches=generate_rows(500, make_menu_search),
        nested_searches=generate_rows(300, make_nested_search),
        partner_snapshots=generate_rows(90, make_snapshot),
        app_users=generate_rows(80, make_account),
        customer_orders=generate_rows(350, make_order),
        products=generate_rows(320, make_product),
        word_vectors=[
            {"word": word, "vector": vector} for word, vector in vectors.items()
        ],
        countries=[
            {"country_id": country_id, "country": name}
            for country_id, name in enumerate(["Norte", "Ésur", "Vacía"], start=1)
        ],
    )
