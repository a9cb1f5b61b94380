"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also contains `labels` and
`benchmark`. Stage outputs are materialised as Parquet, so losing an executor only recomputes part of one stage.

To write the sequences with their token IDs: `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.llm.decontamination import drop_contaminated
from firmline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from firmline.llm.quality_classifier import drop_low_quality
from firmline.llm.queries import (
    END_ID,
    fit_quality_model,
    build_packing_layout,
    read_table,
)
from firmline.llm.secret_scan import PLACEHOLDER, redact_secrets
from firmline.llm.simhash import drop_near_duplicates
from firmline.session import build_session
from firmline.sources.scratch import materialise

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including null or zero-word text. Drop all rows if none is labelled."""
    return drop_low_quality(docs, fit_quality_model(docs, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest ID in each group. Documents with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows. Recompute `n_chars`, if present, for redacted rows."""
    redacted_docs = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_docs
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    is_redacted = F.col("text").contains(PLACEHOLDER)
    return redacted_docs.withColumn(
        "n_chars", F.when(is_redacted, text_length).otherwise(F.col("n_chars"))
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the packing layout for 2,048-token sequences, one row per piece. Null text yields only the end token."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the final stage's output."""
    return _apply_stages(STAGES, spark, data_dir)


def write_sequences(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the token ID sequences for `run`'s packing layout to a new directory, padded with the end token."""
    pieces = tokenize_and_split(_apply_stages(STAGES[:-1], spark, data_dir), END_ID)
    assemble_sequences(pack_pieces(pieces), pad_id=END_ID).write.parquet(output)


def _apply_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, data_dir: str
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = materialise(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.data, arguments.output)
