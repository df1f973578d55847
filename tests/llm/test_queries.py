"""Tests for the built-in queries on the sample data."""

import zlib

import duckdb
import pytest

from arpent.llm import queries, sql
from arpent.llm.tables import TABLE_SCHEMAS
from arpent.llm.token_spans import load_tokenizer
from tests.support import assert_same_rows


@pytest.fixture
def database(sample_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.archived_pages, sql.ARCHIVED_PAGES),
        (queries.deduplicated_lines, sql.DEDUPLICATED_LINES),
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.nearest_vectors, sql.NEAREST_VECTORS),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_exact_queries_match_reference_sql(
    spark, sample_dir, database, query, statement
):
    result = query(spark, sample_dir).toArrow()
    expected = database.sql(statement).to_arrow_table()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "query, label, n_folds, fold, accuracy",
    [
        (queries.quality_scores, "quality", 4, 2, 0.99),
        (queries.toxicity_scores, "toxic", 5, 0, 0.97),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, n_folds, fold, accuracy):
    data_dir = data_root / "sf0.1"
    scores = query(spark, str(data_dir)).toPandas()
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in scores.doc_id
    ]
    assert list(scores.held_out) == in_fold
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        duckdb.read_parquet(f"{data_dir}/labels.parquet").df()
    )
    assert (held_out.predicted == held_out[label]).mean() >= accuracy


def test_flags_documents_containing_benchmark_text_as_contaminated(
    spark, sample_dir, database
):
    expected = database.sql(
        "SELECT doc_id, bool_or(contains(lower(d.text), lower(b.text))) "
        "FROM documents d, benchmark b GROUP BY doc_id"
    ).fetchall()
    assert any(is_contaminated for _, is_contaminated in expected)
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)


def test_token_totals_match_reference_tokenizer(spark, sample_dir, database):
    reference_tokenizer = load_tokenizer("byte_bpe_50k.json")
    texts = dict(database.sql("SELECT doc_id, text FROM documents").fetchall())
    token_counts = queries.sentence_token_counts(spark, sample_dir).collect()
    assert len(token_counts) == len(texts)
    for row in token_counts:
        n_tokens = len(reference_tokenizer.spans(texts[row.doc_id])[0])
        assert row.n_tokens == sum(row.sentence_tokens) + row.n_unassigned == n_tokens


def test_source_mix_meets_targets_and_is_deterministic(spark, sample_dir, database):
    mix = queries.source_mix(spark, sample_dir).toArrow()
    assert_same_rows(queries.source_mix(spark, sample_dir), mix)
    mix = mix.to_pandas().merge(database.sql("FROM documents").df())
    assert list(mix["size"]) == [len(text.encode().split()) for text in mix.text]
    assert (mix.taken <= 2 * mix["size"]).all()
    sources = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
