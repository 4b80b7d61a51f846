"""Tests for the classifiers and the purchase propensity model, evaluated on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow.compute as pc
import pytest

from aislewise.models import naive_bayes
from aislewise.plans import predictions
from aislewise.plans.audiences_sql import BROWSERS, LATER_BUYERS
from aislewise.plans.catalog_sql import CURRENT_PRODUCTS
from aislewise.plans.loads import DAY_COLUMNS
from aislewise.plans.terms_sql import LOGGED_TERMS
from aislewise.sources.inputs import SCHEMAS
from tests.support import (
    assert_matches_sql,
    append_file,
    get_executed_plan,
    read_table,
    collect_shuffle_stats,
    sql_rows,
    collect_sorted,
    write_tables,
)


def test_every_named_product_gets_category_from_training_set(spark, data_dir):
    result = predictions.product_category_classifier(spark, data_dir)
    expected = f"""
    SELECT country_id, product_id, category_path,
           category_path <> '' AND loaded_at < DATE '2022-09-01' AS is_training
    FROM ({CURRENT_PRODUCTS}) WHERE clean_text <> ''
    """
    assert_matches_sql(result.drop("predicted_path"), data_dir, expected)
    rows = result.collect()
    assert {r.predicted_path for r in rows} <= {
        r.category_path for r in rows if r.is_training
    }


def test_category_classifier_accuracy_on_held_out_listings(spark, medium_dir):
    rows = predictions.product_category_classifier(spark, medium_dir).collect()
    held_out = [row for row in rows if row.category_path and not row.is_training]
    assert np.mean([row.predicted_path == row.category_path for row in held_out]) >= 0.8


@pytest.mark.parametrize(
    ("trained_before", "expected"),
    [
        (datetime(2022, 9, 1), ["A", "A", "B", "B", "A"]),
        (datetime(2020, 1, 1), [None] * 5),
    ],
)
def test_category_classifier_fits_only_training_rows(
    spark, tmp_path, trained_before, expected
):
    listings = [("pan", "A", 8), ("pan negro", "A", 8), ("vino", "B", 8)]
    listings += [("vino", "C", 9), ("desconocido", "C", 9)]
    products = [
        {
            "product_id": str(i),
            "country_id": 1,
            "product_name": name,
            "category_path": path,
        }
        | {"loaded_at": datetime(2022, month, 1)}
        for i, (name, path, month) in enumerate(listings)
    ]
    input_dir = write_tables(tmp_path, products=products)
    result = predictions.product_category_classifier(
        spark, input_dir, trained_before=trained_before
    )
    assert [row[-1] for row in collect_sorted(result)] == expected


def test_feature_shared_by_all_labels_is_shuffled_once_per_block(spark, monkeypatch):
    monkeypatch.setattr(naive_bayes, "FEATURES_PER_BLOCK", 500, raising=False)
    rows = [
        (["de", f"w{n % 70}", f"v{n % 9}"], f"L{n % 60:02}", 1.0 + n % 4)
        for n in range(240)
    ]
    model = naive_bayes.fit(
        spark.createDataFrame(rows, ["features", "label", "weight"])
    )
    texts = {f"t{n}": ["de", f"w{n % 83}", f"v{n % 11}"] for n in range(2000)}
    texts |= {
        "new": ["new"],
        "empty": [],
        "null": None,
        "twice": ["w1", None, "w2", "w2"],
    }
    df = spark.createDataFrame(
        list(texts.items()), "text string, features array<string>"
    )
    predicted = naive_bayes.predict(df, model)

    by_feature = defaultdict(list)
    for row in model.collect():
        by_feature[row.feature].append(row)

    def reference_predict(features):
        gains = Counter()
        for row in (
            row for feature in ["", *(features or [])] for row in by_feature[feature]
        ):
            gains[row.label, row.prior] += int(row.gain * 1e6)
        return min(
            (-(prior + gain / 1e6), label) for (label, prior), gain in gains.items()
        )[1]

    assert collect_sorted(predicted) == sorted(
        (text, reference_predict(features)) for text, features in texts.items()
    )
    assert max(n_rows for _, n_rows in collect_shuffle_stats(predicted)) < 4 * len(
        texts
    )
    assert "inline" not in get_executed_plan(predicted)


def test_rare_label_retains_gain_for_shared_feature(spark):
    rows = [(["leche"], "Dairy", 1000.0), (["leche", "solar"], "Sun care", 1.0)]
    model = naive_bayes.fit(
        spark.createDataFrame(rows, ["features", "label", "weight"])
    )
    gains = {row.label: row.gain for row in model.filter("feature = 'leche'").collect()}
    assert gains.keys() == {"Dairy", "Sun care"} and gains["Sun care"] > 1


def test_every_term_gets_vertical_from_training_set(spark, data_dir):
    result = predictions.search_vertical_classifier(spark, data_dir)
    is_training = "vertical IS NOT NULL AND month(search_date) = 9"
    expected = f"""
    SELECT term, count(*) FILTER ({is_training}) AS n_training,
           count(*) FILTER (vertical IS NULL) AS n_unknown
    FROM ({LOGGED_TERMS}) GROUP BY ALL
    """
    assert_matches_sql(result.drop("predicted_vertical"), data_dir, expected)
    train_rows = sql_rows(
        data_dir, f"SELECT vertical FROM ({LOGGED_TERMS}) WHERE {is_training}"
    )
    assert {row.predicted_vertical for row in result.collect()} <= {
        r["vertical"] for r in train_rows
    }


def test_vertical_classifier_accuracy_on_next_month(spark, medium_dir):
    result = predictions.search_vertical_classifier(spark, medium_dir)
    predicted = dict(result.select("term", "predicted_vertical").collect())
    held_out_sql = (
        f"FROM ({LOGGED_TERMS}) WHERE vertical IS NOT NULL AND month(search_date) = 10"
    )
    hits = [
        predicted[row["term"]] == row["vertical"]
        for row in sql_rows(medium_dir, held_out_sql)
    ]
    assert np.mean(hits) >= 0.75


def test_every_browser_gets_propensity_score(spark, data_dir):
    result = predictions.qc_purchase_propensity(spark, data_dir)
    expected = f"""
    SELECT user_id, segment, (first_day IS NOT NULL)::INT AS bought_later
    FROM ({BROWSERS}) LEFT JOIN ({LATER_BUYERS}) USING (user_id)
    """
    assert_matches_sql(result.drop("score"), data_dir, expected)
    assert all(0 < row.score < 1 for row in result.collect())


def test_propensity_meets_auc_threshold_without_data_leakage(
    spark, medium_dir, tmp_path
):
    rows = predictions.qc_purchase_propensity(spark, medium_dir).collect()
    pos_scores, neg_scores = (
        np.array([r.score for r in rows if r.bought_later == label]) for label in (1, 0)
    )
    assert np.mean(np.sign(pos_scores[:, None] - neg_scores)) / 2 + 0.5 >= 0.75

    date_columns = DAY_COLUMNS | {"customer_orders": "order_date"}
    for name in SCHEMAS:
        table = read_table(medium_dir, name)
        if name in date_columns:
            table = table.filter(
                pc.field(date_columns[name]).cast("date32") <= date(2022, 10, 31)
            )
        append_file(tmp_path, name, table)
    cutoff_rows = predictions.qc_purchase_propensity(spark, str(tmp_path)).collect()
    assert {r.user_id: r.score for r in cutoff_rows} == {
        r.user_id: r.score for r in rows
    }
