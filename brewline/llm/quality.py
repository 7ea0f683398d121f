"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Scoring is a single pass without a
shuffle, and each score depends only on the document's text.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from brewline.llm.batches import split_batches_by_size
from brewline.llm.byte_network import ByteNetwork, train
from brewline.llm.corpus import select_id_and_bytes, null_to_empty

THRESHOLD = 0.5


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    example_bytes: int = 1024,
    steps: int = 1000,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier on ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    Up to ``max_examples`` labelled documents are sampled by a seeded hash, and each is randomly
    cropped to at most ``example_bytes``. Labels that are null or not 0 or 1 are ignored, as are
    labels with an unknown or null id. With no training examples, the model scores every text 0.5.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id", "quality")
        .limit(max_examples)
    )
    num_offsets = greatest(length("text") - example_bytes, lit(0)) + 1
    crop_start = pmod(xxhash64(lit(seed), "text"), num_offsets).cast("int") + 1
    examples = (
        select_id_and_bytes(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            substring("text", crop_start, example_bytes).alias("text"),
        )
        .orderBy(sample_key, "doc_id", "quality", "text")
        .limit(max_examples)
        .toArrow()
    )
    return train(
        examples["text"].to_pylist(), examples["quality"].to_pylist(), steps, seed
    )


def quality_score(model: ByteNetwork, text: Column | str) -> Column:
    """Return the probability of label 1 for a full text of any length, treating null as empty."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = split_batches_by_size([pa.record_batch({"text": texts})], "text")
            scores = [
                model.probabilities(batch["text"].to_pylist()) for batch in slices
            ]
            yield pa.chunked_array(scores, pa.float64()).combine_chunks()

    return score(null_to_empty(text).cast("binary"))


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= THRESHOLD``, otherwise 0).

    Every row is scored on its full text, including null, empty and very long texts and rows with
    null or duplicate ids. Other columns are ignored, and empty input produces no rows.
    """
    scored = documents.select("doc_id", quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the documents that score at least ``threshold``."""
    return documents.filter(quality_score(model, "text") >= threshold)
