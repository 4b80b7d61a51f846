"""Tests for the non-converter study: hand-computed results and resuming interrupted runs."""

from datetime import date, datetime

import pytest

from aislewise.period import STUDY_PERIOD
from aislewise.plans import audiences, demand, orders, study
from aislewise.sources.inputs import InputTables, SchemaError
from tests.support import (
    append_file,
    sort_rows,
    read_table,
    collect_sorted,
    write_tables,
)

DAY = date(2022, 9, 10)
NOON = datetime(2022, 9, 10, 12)
NEITHER = "N_Food_&_N_QC"
FOOD_ONLY = "Y_Food_&_N_QC"

# user ID, vertical, funnel steps reached
BROWSING = [
    ("1", "market", "product_clicked"),
    ("1", "pharmacy", "add_to_cart"),
    ("2", "market", "shop_list"),
    ("2", "drinks", "shop_list"),
    ("3", "market", "product_clicked transacted"),
    ("4", "market", "shop_list"),
    ("5", "market", "shop_list"),
    ("6", "pharmacy", ""),
    ("7", "market", "shop_list"),
    ("NOT_SET", "market", "shop_list"),
]

# user ID, order ID, (month, day), business type ID, count column
ORDERS = [
    (1, 10, (9, 1), 1, "n_restaurant"),
    (1, 10, (9, 1), 1, "n_restaurant"),
    (1, 11, (10, 31), 7, "n_coffee"),
    (2, 20, (9, 5), 9, "n_market"),
    (2, 21, (9, 6), None, "n_market"),
    (2, 22, (11, 1), 2, "n_market"),
    (3, 30, (8, 31), 2, "n_market"),
    (4, 40, (9, 5), 1, "n_restaurant"),
    (4, 41, (9, 5), 3, "n_pharmacy"),
    (5, 50, (9, 7), 4, "n_drinks"),
]

EXPECTED_SUMMARY = [
    ("cohort_searches", 4, 3),
    ("interaction_report", 3, 4),
    ("user_base", 7, 5),
]


def make_visit(user_id):
    session = {
        "visitor_id": f"v{user_id}",
        "visit_id": 1,
        "platform": "Android",
        "user_id": user_id,
    }
    return session | {"session_date": DAY, "search_date": DAY, "search_ts": NOON}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        funnel_sessions=[
            make_visit(user_id)
            | {"country": "AR", "vertical": vertical}
            | {"tribe": "Food" if user_id == "7" else "Groceries"}
            | dict.fromkeys(steps.split(), 1)
            for user_id, vertical, steps in BROWSING
        ],
        customer_orders=[
            {
                "user_id": user_id,
                "order_id": order_id,
                "business_type_id": type_id,
                count_column: 1,
            }
            | {"order_date": date(2022, *day), "ordered_at": datetime(2022, *day)}
            for user_id, order_id, day, type_id, count_column in ORDERS
        ],
        app_users=[
            {"user_id": user_id, "is_deleted": user_id == 3} for user_id in range(1, 8)
        ],
        partner_snapshots=[
            {"shop_id": 1, "snapshot_date": DAY, "business_name": "Pharmacy"},
            {
                "shop_id": 2,
                "snapshot_date": date(2022, 9, 9),
                "business_name": "Market",
            },
        ],
        menu_searches=[
            make_visit(user_id) | {"shop_id": shop_id, "search_text": text}
            for user_id, shop_id, text in [
                ("1", 1, "aspirina"),
                ("3", 2, None),
                ("6", 1, "pan"),
            ]
        ],
        nested_searches=[
            make_visit(user_id) | {"vertical": "groceries", "search_text": text}
            for user_id, text in [("2", "aceite"), ("2", None), ("3", "leche")]
        ],
        web_sessions=[
            make_visit(user_id) | {"export_id": export_id, "country": country}
            for user_id, export_id, country in [
                ("1", "zz", "AR"),
                ("2", "e0", "AR"),
                ("2", "e0", "UY"),
            ]
        ],
    )


def get_table_versions(spark, input_dir, store_dir, period=STUDY_PERIOD):
    stored_study = study.Study(InputTables(spark, input_dir), period, store_dir)
    names = ["user_base", "interaction_report", "cohort_searches"]
    return [stored_study.table(name).version for name in names]


def test_study_matches_hand_computed_results(spark, worked_dir, tmp_path):
    store_kwargs = {"store_dir": str(tmp_path)}
    user_base = study.user_base_build(spark, worked_dir, **store_kwargs)
    assert collect_sorted(
        user_base.select("user_id", "vertical", "searched", "market_before", "segment")
    ) == [
        ("1", "market", 0, 0, FOOD_ONLY),
        ("1", "pharmacy", 1, 0, FOOD_ONLY),
        ("2", "drinks", 0, 0, NEITHER),
        ("2", "market", 1, 0, NEITHER),
        ("3", "market", 0, 1, NEITHER),
        ("4", "market", 0, 0, "Y_Food_&_Y_QC"),
        ("5", "market", 0, 0, "N_Food_&_Y_QC"),
    ]
    assert collect_sorted(
        study.interaction_report(spark, worked_dir, **store_kwargs)
    ) == [
        (NEITHER, 0, 1),
        (NEITHER, 1, 2),
        (FOOD_ONLY, 1, 1),
    ]
    assert collect_sorted(
        study.cohort_searches_build(spark, worked_dir, **store_kwargs)
    ) == [
        ("1", None, "pharmacy", "aspirina"),
        ("2", "UY", "market", "aceite"),
        ("2", "UY", "market", "aceite"),
        ("3", None, None, None),
    ]
    assert collect_sorted(
        audiences.strict_non_converters(spark, worked_dir, **store_kwargs)
    ) == [("2", NEITHER, 0, ["market"])]


def test_order_sequence_matches_hand_computed_results(spark, worked_dir):
    sequence = orders.order_sequence_latency(spark, worked_dir)
    assert collect_sorted(
        sequence.select("order_id", "order_number", "latency_days")
    ) == sort_rows([(10, 1, 0), (11, 2, 60), (40, 1, 0), (41, 2, 0), (50, 1, 0)])


def test_export_feed_platform_mapping_is_configurable(spark, worked_dir):
    headers = study.session_headers(spark, worked_dir, platforms={"zz": "Kiosk"})
    assert collect_sorted(headers) == [
        (DAY, "v1", 1, "Kiosk", "AR"),
        (DAY, "v2", 1, None, "UY"),
    ]


@pytest.mark.parametrize(
    ("stops_at", "finished"),
    [("non_converter_counts", [1, 0, 0]), ("searches_of", [1, 1, 0])],
)
def test_resumed_run_builds_only_unfinished_tables(
    spark, worked_dir, tmp_path, monkeypatch, stops_at, finished
):
    def interrupt(*_):
        raise KeyboardInterrupt

    store_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(study, stops_at, interrupt)
        study.browse_study_run(spark, worked_dir, store_dir=store_dir)
    assert get_table_versions(spark, worked_dir, store_dir) == finished

    for _ in range(2):
        assert (
            collect_sorted(
                study.browse_study_run(spark, worked_dir, store_dir=store_dir)
            )
            == EXPECTED_SUMMARY
        )
        assert get_table_versions(spark, worked_dir, store_dir) == [1, 1, 1]


def test_reports_reuse_stored_study_until_user_base_changes(
    spark, worked_dir, tmp_path
):
    store_dir = str(tmp_path)
    study.browse_study_run(spark, worked_dir, store_dir=store_dir)
    top_terms = demand.cohort_top_terms(spark, worked_dir, store_dir=store_dir)
    assert all("/cohort_searches/" in name for name in top_terms.inputFiles())

    study.user_base_build(spark, worked_dir, store_dir=store_dir)
    study.browse_study_run(spark, worked_dir, store_dir=store_dir)
    assert get_table_versions(spark, worked_dir, store_dir) == [2, 2, 2]


def test_periods_do_not_share_tables(spark, worked_dir, tmp_path):
    store_dir = str(tmp_path)
    september, october = STUDY_PERIOD.months()
    transitions = collect_sorted(
        audiences.segment_transitions(spark, worked_dir, store_dir=store_dir)
    )
    assert {transition[1] for transition in transitions} == {"absent"}

    study.user_base_build(spark, worked_dir, september, store_dir)
    october_summary = study.browse_study_run(spark, worked_dir, october, store_dir)
    assert [row[1:] for row in collect_sorted(october_summary)] == [(0, 0)] * 3
    assert get_table_versions(spark, worked_dir, store_dir, september) == [2, 0, 0]
    assert get_table_versions(spark, worked_dir, store_dir, october) == [1, 1, 1]


def test_invalid_source_schema_fails_before_any_write(spark, worked_dir, tmp_path):
    for name in study.BASE_TABLES:
        table = read_table(worked_dir, name)
        append_file(
            tmp_path,
            name,
            table.drop_columns(["country"] if name == "web_sessions" else []),
        )
    with pytest.raises(SchemaError, match="web_sessions: country"):
        study.browse_study_run(spark, str(tmp_path), store_dir=str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()
