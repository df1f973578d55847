"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.llm import capture_index, mixing, warc
from arpent.llm.decontamination import flag_contamination
from arpent.llm.labels import is_held_out
from arpent.llm.line_dedup import drop_repeated_lines
from arpent.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from arpent.llm.quality import score_quality, train_quality_model
from arpent.llm.tables import read_table
from arpent.llm.token_counts import count_section_tokens
from arpent.llm.token_spans import load_tokenizer
from arpent.llm.top_k import quantize, top_k
from arpent.llm.toxicity import score_toxicity, train_toxicity_model
from arpent.llm.url_filter import apply_url_rules
from arpent.operators.scratch import create_scratch_folder

TOKENIZER = "byte_bpe_50k.tiktoken"
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then read each one back by URL and hash its payload."""
    pages = read_table(spark, data_dir, "pages")
    scratch_dir = create_scratch_folder(spark)
    archive_dir = f"{scratch_dir}/archives"
    index_dir = f"{scratch_dir}/index"
    capture_index.write_index(warc.write_archives(pages, archive_dir), index_dir)
    return warc.read_records(
        capture_index.lookup_urls(pages, index_dir), archive_dir
    ).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence."""
    docs = read_table(spark, data_dir, "documents")
    return count_section_tokens(docs, load_tokenizer(TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        "n_unassigned",
        F.col("sections.n_tokens").cast("array<int>").alias("sentence_tokens"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the closest match and its distance."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    closest_match = F.get("matches", 0)
    return flag_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["distance"].alias("distance"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, returning counts and a digest of the remaining text."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page. Pages that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, holding out a quarter of them from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(n_folds=4, fold=2)
    return score_quality(
        docs, train_quality_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a fifth of them from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(n_folds=5, fold=0)
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted"),
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, with round-robin source weights 5, 2, 1 and a two-copy cap.

    Longer documents are somewhat more likely than short ones to be sampled for an extra copy.
    """
    weights = mixing.assign_round_robin_weights(docs, (5, 2, 1))
    return mixing.plan_mix(
        docs, weights, volume=1.5, max_copies=2, priority=F.log1p("size")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes under `plan_standard_mix`."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches among all embeddings for each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))
