"""Report queries that run the corpus operators on a data directory with default settings.

Each query takes a session and a directory containing its input tables as `<name>.parquet`: `documents` (doc_id, text,
lang), `labels` (doc_id, quality), `benchmark` (item_id, text) or `pages` (page_id, url). Long outputs are reported as
digests to make runs easy to compare.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.llm.decontamination import find_contamination
from firmline.llm.packing import tokenize_and_split, pack_pieces
from firmline.llm.quality_classifier import (
    NeighbourModel,
    classify_quality,
    fit_neighbour_model,
)
from firmline.llm.quality_rules import apply_quality_rules
from firmline.llm.secret_scan import BASE_RULES, FORMAT_RULES, scan_secrets
from firmline.llm.sharding import assign_shards, document_bytes
from firmline.llm.simhash import find_near_duplicate_groups
from firmline.llm.token_counts import compute_length_histogram
from firmline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    fit_url_model,
    classify_urls,
)
from firmline.sources.scratch import materialise

SHARDS = 40
END_ID = 1
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the 25% of ids whose labels are held out of classifier training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(documents: DataFrame, data_dir: str) -> NeighbourModel:
    """Fit the default quality classifier on the labels in `data_dir`, excluding the holdout set."""
    return fit_neighbour_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Pack documents with the default settings, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(documents, END_ID)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.concat_ws(",", "failed_rules").alias("failed_rules")
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", failed_rules
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of `SHARDS` byte-balanced shards, co-locating identical texts.

    `grown_shard` is always null because byte-balanced shards are fully reassigned when the shard count changes.
    """
    text = F.coalesce("text", F.lit(""))
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        document_bytes(text).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    sharded = assign_shards(
        materialise(entries, "manifest"), SHARDS, size=F.col("size"), group="group"
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    classified = classify_quality(documents, fit_quality_model(documents, data_dir))
    return classified.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with totals, quantiles and retention at each length limit."""
    return compute_length_histogram(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(item_ids, 256).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span["end"])
            ),
        )

    kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed. A model trained on pages matched by `URL_RULES` classifies the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, fit_url_model(apply_url_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", F.round("risk", 6).alias("risk")
    )
