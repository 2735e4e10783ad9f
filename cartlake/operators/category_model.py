"""A naive Bayes classifier that predicts category groups from the words in product names."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    lower,
    posexplode,
    split,
)

from cartlake.functions.base import sql_literal
from cartlake.functions.categories import UNKNOWN_GROUP
from cartlake.functions.money import percent
from cartlake.operators.joins import lookup

# Smoothing pseudo-counts: the number of examples at which a feature's counts weigh as much as the class priors.
# Product names start with the jewellery type, followed by model names, which are rare and mostly uninformative.
_FIRST_WORD_SMOOTHING = 1
_OTHER_WORD_SMOOTHING = 30

# Log odds are stored as fixed-point integers so their sums do not depend on row order.
_SCALE = 1_000_000


def label_products(products: DataFrame) -> DataFrame:
    """Return the successfully crawled staging products that have a name, with ``known_group`` and ``data_split``.

    A quarter of the labelled products, selected by a hash of the id, is held out as the test split.
    """
    return products.filter("is_crawl_success AND product_name IS NOT NULL").selectExpr(
        "product_id",
        "product_name",
        f"""CASE WHEN category_group_name = '{UNKNOWN_GROUP}' THEN 'unlabelled'
                 WHEN sha2(product_id, 256) < '4' THEN 'test'
                 ELSE 'train' END AS data_split""",
        f"nullif(category_group_name, '{UNKNOWN_GROUP}') AS known_group",
    )


def _explode_word_features(products: DataFrame) -> DataFrame:
    """Explode each product name into one row per distinct ``word``, flagging the first with ``is_first``."""
    words = array_distinct(split(lower("product_name"), r"(?U)\s+"))
    exploded = products.select("*", posexplode(words).alias("is_first", "word"))
    return exploded.withColumn("is_first", col("is_first") == 0)


@dataclass(frozen=True)
class CategoryModel:
    """A naive Bayes model holding the class priors and the log odds each word contributes to each group."""

    priors: dict[str, float]
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "CategoryModel":
        """Fit the model on rows with ``product_name`` and ``known_group``. Expects at most six distinct groups."""
        class_counts = dict(sorted(examples.groupBy("known_group").count().collect()))
        priors = {
            group: count / sum(class_counts.values())
            for group, count in class_counts.items()
        }
        smoothing = f"if(is_first, {_FIRST_WORD_SMOOTHING}, {_OTHER_WORD_SMOOTHING})"
        log_odds = ", ".join(
            f"bigint({_SCALE} * ln((count_if(known_group = {sql_literal(group)}) / double({prior!r}) + {smoothing})"
            f" / (count(*) + {smoothing})))"
            for group, prior in priors.items()
        )
        weights = (
            _explode_word_features(examples)
            .groupBy("is_first", "word")
            .agg(expr(f"array({log_odds}) AS odds"))
        )
        return cls(priors, weights)

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_group`` to distinct rows with a ``product_name``; null if the training set was empty."""
        if not self.priors:
            return products.withColumn("predicted_group", lit(None).cast("string"))
        costs = ", ".join(
            f"struct({int(-_SCALE * math.log(prior))} - coalesce(sum(odds[{index}]), 0) AS cost, "
            f"{sql_literal(group)} AS name)"
            for index, (group, prior) in enumerate(self.priors.items())
        )
        weighted_features = lookup(
            _explode_word_features(products), self.weights, ["is_first", "word"]
        )
        return weighted_features.groupBy(*products.columns).agg(
            expr(f"array_min(array({costs})).name AS predicted_group")
        )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the size of the test split and its accuracy as a percentage."""
    counts = predictions.filter("data_split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "count_if(predicted_group = known_group) AS correct_rows",
    )
    return counts.withColumn("accuracy_pct", percent("correct_rows", "test_rows"))
