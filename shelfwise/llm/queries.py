"""Ready-to-run corpus processing jobs over a directory of tables, each stored as ``<name>.parquet``."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality_rules,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from shelfwise.llm.batches import utf8
from shelfwise.llm.tokens import resolve_tokenizer_path
from shelfwise.plans.scratch import new_folder

URL_BLOCKLIST = ("net/", "example.com/de/")
URL_ALLOWLIST = ("example.net/en/", "org/fr/")

# A tokenizer that discards whitespace, and the end-of-document token id.
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_ID = 2

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rules matching its URL and aliases."""
    return url_filter.apply_url_rules(
        table(spark, data_dir, "pages"),
        url_filter.build_rule_table(spark, URL_BLOCKLIST, URL_ALLOWLIST),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents, holding out a fifth of the labels for evaluation."""
    return toxicity.fit_toxicity(
        docs, table(docs.sparkSession, data_dir, "labels").filter(~_in_fold(0, of=5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those whose labels were held out."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with its ``ids`` and their checksum."""
    examples = packing.build_document_examples(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), END_ID, by_word=True
    )
    return packing.pack(examples).select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_documents(table(spark, data_dir, "documents")).drop("ids")


def conversation_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations into sequences of at most 4,096 tokens, 16 segments and 3,072 assistant tokens."""
    turns = table(spark, data_dir, "conversations")
    examples = packing.build_conversation_examples(
        turns, resolve_tokenizer_path(TOKENIZER_FILENAME), END_ID, by_word=True
    )
    limits = packing.SequenceLimits(tokens=4096, segments=16, loss_tokens=3072)
    return packing.pack(examples, limits).select("example_id.*", "*").drop("example_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and any spans in other languages. A quarter is held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language_id.fit_languages(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near-duplicates of earlier lines in the corpus removed."""
    return line_dedup.dedup_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join.cluster_similar_documents(
        table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and where."""
    return decontamination.find_benchmark_overlaps(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards with equal row counts, co-locating duplicate texts where capacity allows."""
    docs = table(spark, data_dir, "documents")
    size = F.octet_length(utf8("text")).cast("bigint") + RECORD_OVERHEAD_BYTES
    doc_metadata = docs.select(
        "doc_id", size.alias("size"), F.crc32(utf8("text")).alias("text_crc32")
    )
    sharded = sharding.assign_shards(
        doc_metadata, sharding.build_duplicate_text_edges(docs), n_shards
    )
    # Shards are balanced by row count, not derived from a key, so the assignment after adding a shard is unknown.
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        *doc_metadata.columns, balance_strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using rules calibrated to reject at most 5% of good documents per language."""
    metrics = quality_rules.measure(table(spark, data_dir, "documents"))
    return quality_rules.apply_quality_rules(
        metrics, quality_rules.calibrate(metrics, table(spark, data_dir, "labels"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return metadata for each record."""
    output_dir = output or new_folder(spark, "warc").path
    records = warc.read_warc(
        warc.write_warc(table(spark, data_dir, "pages"), output_dir, datetime.now(UTC))
    )
    # Revisit records have no payload, so take the size and digest from their headers.
    is_revisit = F.col("record_type") == warc.REVISIT
    headers = F.col("headers")
    content_length = F.regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers["page-id"].cast("bigint").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(warc.payload_digest(F.col("payload")))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
