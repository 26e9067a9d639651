"""Classification of products into departments based on their embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.classifier import RidgeModel, fit_ridge, predict
from tillwright.operators.graphs import find_ancestor_paths
from tillwright.operators.joins import lookup_join
from tillwright.plans.models.report import report_quality
from tillwright.sources.schemas import EMBEDDING_SIZE
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import read_table, read_vectors

MODEL = Table("department_model", "department_id bigint, weights array<double>")
PREDICTIONS = Table(
    "department_predictions",
    "product_id bigint, department_id bigint, predicted_id bigint, confidence double",
)


def predict_product_department(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a department classifier on product embeddings, to fill missing categories and flag mislabelled products.

    A department is a root of the category tree. Labelled products get leave-one-out predictions, so a
    wrong label cannot leak into its own prediction and the reported accuracy is a held-out estimate.
    """
    tree = find_ancestor_paths(
        read_table(spark, data_dir, "categories"), "category_id", "parent_id"
    )
    departments = tree.select("category_id", F.col("root").alias("label"))
    products = read_vectors(spark, data_dir, "products", "product_id", "category_id")
    examples = lookup_join(products, departments, "category_id", "left").select(
        "id", "label", "vector"
    )
    model = fit_ridge(examples, EMBEDDING_SIZE)
    predictions = predict(examples, model, leave_out=True)

    store = TableStore(spark, output_dir)
    with store.transaction() as tx:
        tx.replace_with_rows(MODEL, list(zip(model.labels, model.weights, strict=True)))
        tx.replace(
            PREDICTIONS,
            predictions.toDF(
                "product_id", "department_id", "predicted_id", "confidence"
            ),
        )
        metrics = tx.read(PREDICTIONS).agg(
            F.count("department_id").alias("n_labelled"),
            F.avg((F.col("predicted_id") == F.col("department_id")).cast("int")).alias(
                "held_out_accuracy"
            ),
        )
        report_quality(tx, metrics.first().asDict())
    return store.read(PREDICTIONS)


def score_new_products(store: TableStore, vectors: DataFrame) -> DataFrame:
    """Replace ``vector`` with the ``predicted`` department and a ``confidence``, using the stored model."""
    model_columns = store.read(MODEL).toArrow().to_pydict().values()
    return predict(vectors, RidgeModel(*map(np.array, model_columns)))
