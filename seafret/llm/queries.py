"""Corpus jobs that each apply one operator to a whole table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit

from seafret.llm import (
    embedding_dedup,
    jaccard_join,
    licenses,
    line_quality,
    recipe,
    style_tree,
    toxicity,
    url_rules,
)
from seafret.llm.language_model import BloomModel, UnigramBaseline
from seafret.llm.license_templates import build_common_templates
from seafret.llm.tables import read_table, materialise
from seafret.llm.words import word_count
from seafret.session import create_local_dataframe


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using its host's style tree."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = style_tree.extract_main_text(pages, style_tree.build_style_trees(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, defaulting to allow."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_dataframe(spark, recipe.URL_RULES, url_rules.RULE_SCHEMA)
    return url_rules.apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document and classify how restrictive their terms are."""
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), build_common_templates()
    )
    return scanned.select("doc_id", "license", "dice", "terms", "licenses")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each piece."""
    return recipe.build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources at their target weights and return the word count sampled per document."""
    size = word_count(col("text")).alias("size")
    docs = materialise(
        read_table(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    inventory, targets = recipe.compute_source_targets(docs, col("size"))
    plan = [
        (source, size, targets[source])
        for source, size in inventory.source_sizes.items()
    ]
    plan = create_local_dataframe(
        spark, plan, "planned string, source_size long, target double"
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return (
        inventory.draw(targets, seed=seed)
        .select("row.*", F.size("drawn_for").alias("copies"))
        .join(broadcast(plan), col("source").eqNullSafe(col("planned")))
        .select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    held_out = recipe.in_fold(7, 2).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out)
    train_docs = docs.filter(~col("held_out"))
    model = BloomModel.train(train_docs)
    baseline = UnigramBaseline.train(train_docs)
    train_tokens = lit(baseline.table.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs, baseline=baseline).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    score = recipe.fit_toxicity_model(spark, data_dir).score(col("text"))
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id", recipe.is_label_held_out().alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they pass the base rules and their lines are mostly content."""
    metrics = line_quality.compute_quality_metrics(
        col("text"), recipe.fit_line_model(spark, data_dir)
    )
    metrics_df = read_table(spark, data_dir, "documents").select(
        "doc_id", metrics.alias("m")
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return metrics_df.select(
        "doc_id",
        *(f"m.{name}" for name in count_fields),
        line_quality.fails_base_rules(col("m")).alias("base_failed"),
        line_quality.passes_quality_filter(col("m")).alias("kept"),
        "m.content_share",
        F.size("m.boilerplate_lines").cast("long").alias("n_boilerplate_lines"),
    )
