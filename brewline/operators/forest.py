"""Deterministic random forest classification that handles missing and non-finite features."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit

from brewline.functions.numbers import finite_or_null
from brewline.session import cached

_TREES = 16
_DEPTH = 8
_BINS = 64
_ROWS_PER_TASK = 1_000_000
_MIN_TASKS = 8

# Valid feature values are non-negative, so this sentinel lets a tree split off missing values.
_MISSING = -1.0


def with_class_probabilities(
    df: DataFrame,
    id_column: str,
    features: Sequence[Column],
    label: Column,
    num_classes: int,
    model_path: str,
) -> DataFrame:
    """Train on rows with a non-null ``label`` (0 to ``num_classes`` - 1), then score all rows.

    Adds ``probabilities``, an array with one entry per class, and saves the model to
    ``model_path``. If there are no labelled rows, no model is saved and the column is null.
    """
    imputed = (
        coalesce(finite_or_null(feature.cast("double")), lit(_MISSING))
        for feature in features
    )
    inputs = df.withColumn("features", array_to_vector(array(*imputed)))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    labelled = inputs.filter(label.isNotNull()).select(
        id_column,
        "features",
        label.cast("double").alias("label", metadata=label_metadata),
    )
    labelled_count = labelled.count()
    if labelled_count == 0:
        return df.withColumn("probabilities", lit(None).cast("array<double>"))

    # Bagging samples by position, so partitioning and order must depend only on the training rows.
    num_partitions = max(_MIN_TASKS, math.ceil(labelled_count / _ROWS_PER_TASK))
    classifier = RandomForestClassifier(
        numTrees=_TREES, maxDepth=_DEPTH, maxBins=_BINS, seed=0
    )
    with cached(
        labelled.repartition(num_partitions, id_column).sortWithinPartitions(id_column)
    ) as training:
        model = classifier.fit(training)
    model.save(model_path)
    scored = model.transform(inputs)
    return scored.select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )
