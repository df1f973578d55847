import random
import re

import numpy as np
import pytest

from arpent.errors import InputError
from arpent.llm.token_counts import (
    ATTRIBUTION_RULES,
    SENTENCE_PATTERN,
    _attribute_tokens,
    count_field_tokens,
    count_section_tokens,
)
from arpent.llm.token_spans import load_tokenizer
from arpent.sources.tables import create_local_table
from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)

TEXTS = [
    "Hello world. Goodbye now!\n\nA second paragraph",
    "naïve café 😀😀 日本語。 <|endoftext|> it's   spaced.  ",
    "\n\n",
    "",
    *(random_prose(random.Random(seed), 5) for seed in range(4)),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("byte_bpe_50k.tiktoken")


def reference_token_allocation(tokens, sections, rule):
    counts = [0.0] * len(sections)
    n_crossing = 0
    n_unassigned = 0
    for start, stop in tokens:
        overlaps = [max(min(stop, high) - max(start, low), 0) for low, high in sections]
        matched_sections = [index for index, length in enumerate(overlaps) if length]
        n_crossing = n_crossing + (len(matched_sections) > 1)
        n_unassigned = n_unassigned + (not matched_sections)
        for index in matched_sections:
            counts[index] += {
                "first": index == matched_sections[0],
                "majority": index == overlaps.index(max(overlaps)),
                "proportional": overlaps[index] / sum(overlaps),
            }[rule]
    return len(tokens), n_crossing, n_unassigned, pytest.approx(counts)


def test_spans_from_byte_lengths_match_reference_tokenizer_offsets(tokenizer):
    reference_tokenizer = load_tokenizer("byte_bpe_50k.json")
    for text in TEXTS:
        np.testing.assert_array_equal(
            tokenizer.spans(text), reference_tokenizer.spans(text)
        )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
@pytest.mark.parametrize("pattern", [SENTENCE_PATTERN, r"\S{1,3}", "[^o]*"])
def test_interval_join_matches_per_token_allocation(tokenizer, rule, pattern):
    spans = [[match.span() for match in re.finditer(pattern, text)] for text in TEXTS]
    *totals, sections = _attribute_tokens(TEXTS, spans, tokenizer, rule)
    for text, doc_spans, *doc_totals, doc_sections in zip(
        TEXTS, spans, *totals, sections.to_pylist()
    ):
        expected = reference_token_allocation(
            list(zip(*tokenizer.spans(text))), doc_spans, rule
        )
        assert (
            *doc_totals,
            [section["n_tokens"] for section in doc_sections],
        ) == expected


@pytest.mark.parametrize(
    "rule, counts",
    [
        ("first", [2, 0, 0]),
        ("majority", [1, 0, 1]),
        ("proportional", [4 / 3, 0, 2 / 3]),
    ],
)
def test_token_spanning_two_fields_follows_attribution_rule(spark, rule, counts):
    fields = dict.fromkeys(["title", "note", "body"], "string")
    df = create_local_table(spark, fields, [("hello w", None, "orld")])
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    row = count_field_tokens(
        df, list(fields), tokenizer, separator="", rule=rule
    ).first()
    assert (row.n_tokens, row.n_crossing, row.n_unassigned) == (2, 1, 0)
    assert [section.n_tokens for section in row.sections] == pytest.approx(counts)
    assert [(section.start, section.stop) for section in row.sections] == [
        (0, 7),
        (7, 7),
        (7, 11),
    ]


def test_byte_fallback_tokens_are_attributed_to_source_field(spark):
    fields = dict.fromkeys(["title", "body"], "string")
    df = create_local_table(spark, fields, [("Hello", "🧿"), (None, None), (" a", "")])
    tokenizer = load_tokenizer("piece_bpe_32k.model")
    token_counts = count_field_tokens(df, list(fields), tokenizer, separator="")
    totals = token_counts.select(
        "n_tokens", "n_unassigned", "sections.n_tokens"
    ).collect()
    assert [tuple(row) for row in totals] == [
        (5, 0, [1, 4]),
        (0, 0, [0, 0]),
        (2, 0, [2, 0]),
    ]


def test_handles_edge_case_rows(spark, tokenizer):
    rows = [(1, None), (2, ""), (None, "One. Two"), (4, "One. Two"), (4, "One. Two")]
    rows += [(5, "word. " * 300_000), (6, " " * 1_100_000 + "x")]
    token_counts = count_section_tokens(
        with_clashing_columns(make_documents_df(spark, rows)), tokenizer
    )
    assert_columns_preserved(token_counts, "n_tokens")
    totals = token_counts.selectExpr(
        "n_tokens",
        "aggregate(sections, double(n_unassigned), (n, s) -> n + s.n_tokens)",
    ).collect()
    assert [tuple(row) for row in totals] == [
        (n, n) for n in (0, 0, 3, 3, 3, 600_001, 1_100_000)
    ]
    assert count_section_tokens(make_documents_df(spark, []), tokenizer).collect() == []


def test_rejects_unknown_rule_and_tokenizer_file(spark, tokenizer):
    with pytest.raises(InputError):
        count_section_tokens(make_documents_df(spark, []), tokenizer, rule="last")
    with pytest.raises(InputError):
        load_tokenizer("vocabulary.txt")
