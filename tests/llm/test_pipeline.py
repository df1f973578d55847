import random

import pytest

import corpus_pipeline
from arpent.llm.tables import TABLE_SCHEMAS, read_table
from arpent.operators.scratch import materialize
from arpent.sources.tables import create_local_table
from tests.llm.support import (
    assert_columns_preserved,
    random_prose,
    with_clashing_columns,
)

FOOTER = "Subscribe to our letter."
SPAM, WITH_FOOTER, EXACT_COPY, NEAR_COPY, LEAK, SECOND_LEAK, LONG = range(100, 107)


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        create_local_table(spark, TABLE_SCHEMAS[name], rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a dataset of 40 clean documents, 20 synthetic spam documents and a test case per stage."""
    rng = random.Random(11)
    texts = {
        n: random_prose(rng, 12) if n < 40 else "BUY NOW!!! " * n for n in range(60)
    }
    benchmark_text = "\n".join(random_prose(rng, 2) for _ in range(3))
    texts[0] += f"\n{FOOTER}"
    texts[SPAM] = "BUY NOW!!! " * 50
    texts[WITH_FOOTER] = f"{random_prose(rng, 12)}\n{FOOTER}"
    texts[EXACT_COPY] = texts[1]
    texts[NEAR_COPY] = f"{texts[2]} Loki."
    for leak_id in (LEAK, SECOND_LEAK):
        texts[leak_id] = (
            f"{random_prose(rng, 5)} {benchmark_text} {random_prose(rng, 5)}"
        )
    texts[LONG] = random_prose(rng, 20_000)
    return write_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[
            (n, text, "xx", f"src{n % 3}", len(text)) for n, text in texts.items()
        ],
        labels=[(n, int(n < 40), 0) for n in range(60)],
        benchmark=[(1, benchmark_text)],
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = with_clashing_columns(read_table(spark, planted_dir, "documents"))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [
        {SPAM, *range(40, 60)},
        {EXACT_COPY},
        {NEAR_COPY},
        {LEAK, SECOND_LEAK},
    ]
    for (_, stage), dropped_ids in zip(filter_stages, dropped_ids_by_stage):
        input_df, docs = docs, materialize(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_df.dtypes
        assert {
            row.doc_id for row in input_df.join(docs, "doc_id", "left_anti").collect()
        } == dropped_ids
    assert [
        row.doc_id for row in docs.filter(docs.text.contains(FOOTER)).collect()
    ] == [0]
    assert docs.filter("n_chars != length(text)").isEmpty()
    mixed = mix_stage(spark, docs, planted_dir)
    assert_columns_preserved(mixed)
    assert {row.copy for row in mixed.select("copy").collect()} == {1, 2}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    duplicate_row = (3, "A line that is here twice.", None, None, None)
    rows = [
        (None,) * 5,
        (1, None, "xx", "a", 0),
        (2, "", "xx", "a", 0),
        duplicate_row,
        duplicate_row,
    ]
    data_dir = write_tables(
        spark, tmp_path, labels=[(None,) * 3], benchmark=[(None, None)]
    )
    result = stage(
        spark, create_local_table(spark, TABLE_SCHEMAS["documents"], rows), data_dir
    ).collect()
    if name == "source_mixing":
        assert {row[:5] for row in result} == {duplicate_row}
    else:
        assert sorted(map(tuple, result), key=repr) == sorted(rows, key=repr)


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [*TABLE_SCHEMAS["documents"], "copy"]
    assert result.collect() == []
