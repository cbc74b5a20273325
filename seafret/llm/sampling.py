"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the number of texts (``rows``) and their total size (``n_bytes``)."""

    rows: int = 2000
    n_bytes: int = 8 << 20


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of ``docs`` (doc_id, text) joined to ``labels`` (doc_id, label).

    Return the texts and a mask that is true where the label is 1. Rows are sampled by a hash of
    their id, so the result does not depend on partitioning. Duplicate rows count once. Null ids,
    null texts and labels other than 0 and 1 are skipped.
    """
    hashed_labels = labels.select(
        "doc_id", col("label").cast("int"), xxhash64("doc_id").alias("turn")
    )
    negatives, positives = (
        hashed_labels.filter(col("label") == label)
        .dropna()
        .distinct()
        .orderBy("turn")
        .limit(limits.rows)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(octet_length("text") <= limits.n_bytes)
        .join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("label", "turn")
        .agg(F.min("text").alias("text"))
    )
    running_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("turn")
    )
    sample = (
        texts.withColumn("used", running_bytes)
        .filter(col("used") <= limits.n_bytes)
        .toArrow()
    )
    sample = sample.sort_by([("turn", "ascending"), ("label", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
