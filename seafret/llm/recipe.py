"""Production settings shared by the corpus jobs and the pipeline."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32

from seafret.llm import line_quality, mixing, packing, tokens, toxicity
from seafret.llm.crf import ChainField
from seafret.llm.tables import read_table

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Weights are assigned round-robin to sources sorted by name, nulls last.
SOURCE_WEIGHTS = (5, 2, 1)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id modulo ``n_folds`` is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_label_held_out() -> Column:
    """Return whether a document's labels are held out of classifier training for evaluation."""
    return in_fold(5, 0)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labelled documents that are not held out."""
    return toxicity.train(*_load_docs_and_labels(spark, data_dir, "toxic"))


def fit_line_model(spark: SparkSession, data_dir: str) -> ChainField:
    """Fit the line classifier on the labelled documents that are not held out."""
    return line_quality.train(*_load_docs_and_labels(spark, data_dir, "quality"))


def compute_source_targets(
    docs: DataFrame, size: Column
) -> tuple[mixing.Inventory, dict[mixing.Source, float]]:
    """Return the inventory of ``docs`` and per-source targets for a mix of the same total size."""
    inventory = mixing.Inventory.of(docs, array("source"), size)
    sizes = inventory.source_sizes
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle(SOURCE_WEIGHTS)))
    return inventory, mixing.compute_capped_targets(sizes, weights, sum(sizes.values()))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into pieces of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.tokenize_and_split(
        docs, tokenizer_file, end_id=END_ID, max_tokens=SEQUENCE_TOKENS
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` and return each piece's position, with a checksum in place of its token ids."""
    pieces = tokenize_documents(docs, tokenizer_dir).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return packing.pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def _load_docs_and_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~is_label_held_out())
    labels = labels.select("doc_id", col(label_col).alias("label"))
    return read_table(spark, data_dir, "documents"), labels
