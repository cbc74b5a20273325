"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory, which
holds the labelled documents used to train the two classifiers. Filtering and mixing stages preserve
the input schema. See each operator's docstring for how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seafret.llm import jaccard_join, line_quality, mixing, recipe, toxicity
from seafret.llm.tables import read_table, materialise
from seafret.llm.words import word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    score = recipe.fit_toxicity_model(spark, data_dir).score(col("text"))
    return docs.filter(score < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or mostly boilerplate."""
    metrics = line_quality.compute_quality_metrics(
        col("text"), recipe.fit_line_model(spark, data_dir)
    )
    return docs.filter(line_quality.passes_quality_filter(metrics))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the target source mix. A document appears up to three times with the same id."""
    inventory, targets = recipe.compute_source_targets(docs, word_count(col("text")))
    return mixing.explode_sampled_docs(inventory.draw(targets))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the sequences. Duplicates are packed separately."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
