"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns, regardless of their names. Null, empty and duplicate rows are handled
as documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.llm.decontamination import drop_contaminated, expand_with_long_lines
from arpent.llm.line_dedup import drop_repeated_lines
from arpent.llm.mixing import explode_copies
from arpent.llm.near_dedup import drop_near_duplicates
from arpent.llm.quality import score_quality, train_quality_model
from arpent.llm.queries import MIN_QUALITY, plan_standard_mix
from arpent.llm.tables import read_table
from arpent.operators.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset.

    If no documents are labelled, there is nothing to train on, so all are kept.
    """
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    if not model.n_examples:
        return docs
    scored = score_quality(_pack_row(docs, "text"), model)
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines, update `n_chars` and drop documents left blank as a result."""
    is_changed = F.col("n_dropped") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col("row.n_chars"))
        )
    return (
        drop_repeated_lines(_pack_row(docs, "doc_id", "text"))
        .filter(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item or one of its long lines.

    Lines are matched too because line deduplication can remove the middle of an often-quoted item.
    """
    return drop_contaminated(
        docs, expand_with_long_lines(read_table(spark, data_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents with the standard mix, returning one row per `copy` of a document."""
    copies = explode_copies(
        plan_standard_mix(_pack_row(docs, "doc_id", "text", "source"))
    )
    return copies.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result to the shared checkpoint directory.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark)}/{name}"
        with scratch_scope():
            stage_output = stage(spark, docs, data_dir)
            stage_output.write.parquet(path)
        docs = spark.read.schema(stage_output.schema).parquet(path)
    return docs


def _pack_row(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select `input_columns` plus a `row` struct that protects all columns from name collisions."""
    return docs.select(*input_columns, F.struct("*").alias("row"))
