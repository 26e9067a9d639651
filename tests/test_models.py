"""Tests for model quality on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_event,
    run_sql,
    shuffled_rows,
    write_tables,
)
from tillwright.functions.times import timestamp_literal
from tillwright.operators.classifier import fit_ridge, predict
from tillwright.plans.engagement.users import read_user_activity
from tillwright.plans.models import returning
from tillwright.plans.models.departments import (
    predict_product_department,
    score_new_products,
)
from tillwright.plans.models.forecast import forecast_hourly_traffic
from tillwright.plans.models.recommendations import recommend_products
from tillwright.plans.models.report import read_quality
from tillwright.sources.tables import read_table, read_vectors, create_small_dataframe

CUTOFF = datetime(2024, 3, 11)
FORECAST_WEEK = datetime(2024, 3, 18)
ALL_TABLES = pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "awkward", "empty"])


def copy_data_before_cutoff(spark, data_dir, cutoff, output_dir):
    pre_cutoff_df = read_table(spark, data_dir, "activity_log").filter(
        F.col("ts") < timestamp_literal(cutoff)
    )
    pre_cutoff_df.repartition(3).write.parquet(f"{output_dir}/activity_log.parquet")
    read_table(spark, data_dir, "products").write.parquet(
        f"{output_dir}/products.parquet"
    )
    return str(output_dir)


@ALL_TABLES
def test_department_model_uses_root_category_labels_and_meets_accuracy_threshold(
    spark, data_dirs, store, tables
):
    expected = run_sql(
        data_dirs[tables],
        """WITH RECURSIVE tree(category_id, root) AS (
               SELECT category_id, category_id FROM categories WHERE parent_id IS NULL
               UNION ALL SELECT c.category_id, root FROM tree t JOIN categories c ON c.parent_id = t.category_id)
           SELECT product_id, root FROM products LEFT JOIN tree USING (category_id)
           WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
             AND len(list_filter(embedding, lambda x: x <> 0)) > 0""",
    )
    rows = predict_product_department(
        spark, data_dirs[tables], str(store.root)
    ).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    labels = {row.department_id for row in rows} - {None}
    assert all(row.predicted_id in labels and 0 <= row.confidence <= 1 for row in rows)

    rescored_df = score_new_products(
        store, read_vectors(spark, data_dirs[tables], "products", "product_id")
    )
    unlabelled = [
        (row.product_id, *row[2:]) for row in rows if row.department_id is None
    ]
    assert_same_rows(
        rescored_df.filter(F.col("id").isin([row[0] for row in unlabelled])), unlabelled
    )
    if tables.startswith("sf"):
        accuracy = np.mean(
            [
                row.predicted_id == row.department_id
                for row in rows
                if row.department_id is not None
            ]
        )
        assert accuracy >= 0.85 and read_quality(store)[
            "held_out_accuracy"
        ] == pytest.approx(accuracy)


def test_leave_one_out_matches_refitting_without_each_example(spark):
    vectors = np.random.default_rng(5).normal(size=(7, 4)).tolist()
    rows = list(zip(range(7), [0, 0, 3, 3, 3, 9, None], vectors, strict=True))
    examples_df = create_small_dataframe(
        spark, rows, "id long, label long, vector array<float>"
    )
    models = [fit_ridge(examples_df.filter(F.col("id") != n), 4) for n in range(7)]
    expected = [
        predict(examples_df.filter(F.col("id") == n), model).first()
        for n, model in enumerate(models)
    ]
    assert_same_rows(
        predict(examples_df, fit_ridge(examples_df, 4), leave_out=True), expected
    )


def test_single_labelled_product_gets_null_held_out_prediction(spark, tmp_path):
    products = [
        {"product_id": n, "category_id": n, "embedding": [1.0] * 64} for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, products=products, categories=[{"category_id": 1}]
    )
    assert_same_rows(
        predict_product_department(spark, data_dir),
        [(1, 1, None, None), (2, None, 1, 1.0)],
    )


@ALL_TABLES
def test_returning_user_model_meets_auc_threshold(spark, data_dirs, store, tables):
    expected = run_sql(
        data_dirs[tables],
        f"""SELECT user_id, count(DISTINCT event_id) FILTER (ts < '{CUTOFF}') AS n, max(ts) FILTER (ts < '{CUTOFF}'),
                   bool_or(ts >= '{CUTOFF}' AND ts < '{CUTOFF + timedelta(days=14)}')
            FROM activity_log WHERE user_id IS NOT NULL GROUP BY user_id HAVING n > 0""",
    )
    rows = returning.predict_returning_users(
        spark, data_dirs[tables], str(store.root)
    ).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)

    features_df = returning.build_user_features(
        returning.aggregate_user_days(read_user_activity(spark, data_dirs[tables])),
        CUTOFF.date(),
    )
    rescored_df = features_df.select(
        "user_id", returning.return_probability(returning.read_return_model(store))
    )
    assert_same_rows(rescored_df, [(row.user_id, row.probability) for row in rows])
    if tables.startswith("sf"):
        positive_scores, negative_scores = (
            np.array([row.probability for row in rows if row.returned == label])
            for label in (True, False)
        )
        auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert auc >= 0.78 and read_quality(store)["area_under_roc"] == pytest.approx(
            auc, abs=0.005
        )


def test_return_probability_handles_single_class_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        activity_log=[make_event(n, datetime(2024, 1, 5), user_id=n) for n in range(3)],
    )
    probabilities = [
        row.probability
        for row in returning.predict_returning_users(spark, data_dir).collect()
    ]
    assert len(probabilities) == 3 and all(
        0 < probability < 0.5 for probability in probabilities
    )


def test_return_probability_equals_base_rate_for_constant_features(spark, tmp_path):
    initial_events = [make_event(n, datetime(2024, 1, 5), user_id=n) for n in range(4)]
    data_dir = write_tables(
        tmp_path,
        activity_log=[*initial_events, make_event(9, datetime(2024, 3, 1), user_id=0)],
    )
    probabilities = [
        row.probability
        for row in returning.predict_returning_users(spark, data_dir).collect()
    ]
    assert probabilities == pytest.approx([0.25] * 4, abs=1e-3)


@ALL_TABLES
def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, data_dirs, store, tables
):
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    for user, product, is_before_cutoff in run_sql(
        data_dirs[tables],
        f"""SELECT user_id, product_id, ts < '{CUTOFF}' FROM activity_log JOIN products USING (product_id)
            WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('view', 'click', 'cart', 'purchase')""",
    ):
        (train_products if is_before_cutoff else holdout_products)[user].add(product)
    popularity = Counter(
        product for products in train_products.values() for product in products
    )
    by_popularity = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    recommendations = defaultdict(list)
    for row in sorted(
        recommend_products(spark, data_dirs[tables], str(store.root)).collect()
    ):
        recommendations[row.user_id].append(row)

    hits = Counter(model_hits=0, popularity_hits=0)
    for user, seen in train_products.items():
        rows, candidates = recommendations.pop(user, []), [
            product for product in by_popularity if product not in seen
        ]
        products = {row.product_id for row in rows}
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(products) == len(rows) and products <= set(candidates)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.product_id))
        hits["model_hits"] += bool(products & holdout_products[user])
        hits["popularity_hits"] += bool(set(candidates[:10]) & holdout_products[user])
    assert not recommendations and read_quality(store) == dict(hits)
    if tables.startswith("sf"):
        assert hits["model_hits"] >= 1.1 * hits["popularity_hits"] >= 55


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_recommendations_match_brute_force_scoring(spark, data_dirs, tables):
    histories, category = defaultdict(list), {}
    for user, product, category[product] in run_sql(
        data_dirs[tables],
        f"""SELECT user_id, product_id, category_id FROM activity_log JOIN products USING (product_id)
            WHERE user_id IS NOT NULL AND ts < '{CUTOFF}' AND event_type IN ('view', 'click', 'cart', 'purchase')
            GROUP BY ALL ORDER BY min(ts), product_id""",
    ):
        histories[user].append(product)
    n_users = Counter(product for seen in histories.values() for product in seen)
    transition_counts = defaultdict(Counter)
    category_popularity = Counter(category[product] for product in n_users.elements())
    for seen in histories.values():
        transitions = set(pairwise(category[product] for product in seen))
        for source, target in transitions | {
            transition[::-1] for transition in transitions
        }:
            transition_counts[source][target] += 1

    expected = []
    for user, seen in histories.items():
        affinity = Counter()
        for outgoing_counts in (
            transition_counts[category[product]] for product in seen
        ):
            n_transitions = outgoing_counts.total()
            affinity.update(
                {target: n / n_transitions for target, n in outgoing_counts.items()}
            )
        scores = {
            p: affinity[category[p]] * n / category_popularity[category[p]] or -1 / n
            for p, n in n_users.items()
            if p not in seen
        }
        top_products = sorted(
            scores, key=lambda product: (-round(scores[product], 12), product)
        )[:10]
        expected += [
            (user, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]
    assert_same_rows(recommend_products(spark, data_dirs[tables]), expected)


@ALL_TABLES
def test_forecast_covers_full_week_and_beats_seasonal_naive_baseline(
    spark, data_dirs, store, tables
):
    sql = "SELECT date_trunc('hour', ts), count(DISTINCT event_id) FROM activity_log GROUP BY ALL"
    counts = Counter(dict(run_sql(data_dirs[tables], sql)))
    hours = [FORECAST_WEEK + timedelta(hours=n) for n in range(168)]
    rows = sorted(
        forecast_hourly_traffic(spark, data_dirs[tables], str(store.root)).collect()
    )
    assert [row[:3] for row in rows] == [
        (hour, counts[hour], counts[hour - timedelta(days=7)]) for hour in hours
    ]
    assert all(0 <= row.forecast < float("inf") for row in rows)
    errors = {
        f"{name}_rmse": np.sqrt(
            np.mean([(row[name] - row.actual) ** 2 for row in rows])
        )
        for name in ("forecast", "week_before")
    }
    assert read_quality(store) == pytest.approx(errors)
    if tables.startswith("sf"):
        assert errors["forecast_rmse"] < errors["week_before_rmse"]


@pytest.mark.parametrize(
    ("job", "moment", "learned"),
    [
        (returning.predict_returning_users, CUTOFF, ["user_id", "probability"]),
        (recommend_products, CUTOFF, ["user_id", "rank", "product_id", "score"]),
        (forecast_hourly_traffic, FORECAST_WEEK, ["hour_start", "forecast"]),
    ],
)
def test_post_cutoff_events_do_not_leak_into_model(
    spark, data_dirs, tmp_path, job, moment, learned
):
    pre_cutoff_dir = copy_data_before_cutoff(
        spark, data_dirs["sf0.01"], moment, tmp_path
    )
    assert_same_rows(
        job(spark, pre_cutoff_dir).select(learned),
        job(spark, data_dirs["sf0.01"]).select(learned).collect(),
    )


def test_recommendations_do_not_shuffle_user_category_cross_join(spark, tmp_path):
    n_users = 1000
    n_categories = 100
    rng = np.random.default_rng(0)
    products = [
        {"product_id": n, "category_id": n % n_categories}
        for n in range(10 * n_categories)
    ]
    events = [
        make_event(
            n,
            CUTOFF - timedelta(minutes=n + 1),
            user_id=n // 6,
            product_id=product,
            event_type="view",
        )
        for n, product in enumerate(
            rng.integers(len(products), size=6 * n_users).tolist()
        )
    ]
    with shuffled_rows() as shuffle_row_counts:
        recommendations_df = recommend_products(
            spark, write_tables(tmp_path, activity_log=events, products=products)
        )
    assert recommendations_df.count() == 10 * n_users
    assert max(shuffle_row_counts) < n_users * n_categories / 2
