import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.llm.decontamination import _Matcher, drop_contaminated, flag_contamination
from arpent.llm.edit_distance import substring_distance
from arpent.llm.tables import TABLE_SCHEMAS
from arpent.llm.text import normalize_texts
from arpent.sources.tables import create_local_table
from tests.llm.support import (
    assert_columns_preserved,
    parametrize_sizes,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows

# Both questions are synthetic. The first normalizes to 50 characters, so five edits are allowed.
QUESTION = "Which river flows past the old Straße, near Münden?"
OTHER_QUESTION = "Name the three moons that circle the purple planet."


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (text_char != pattern_char),
                )
            )
    return min(row)


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        replacement, n_removed = rng.choice(
            [("", 1), (rng.choice(alphabet), rng.randint(0, 1))]
        )
        text = text[:position] + replacement + text[position + n_removed :]
    return text


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.03, 0.1, 0.25])
@pytest.mark.parametrize("alphabet", ["ab", "abcdáš"])
def test_finds_all_matches_within_max_edit_distance(error_rate, alphabet):
    rng = random.Random(7)

    def random_text(length):
        return "".join(rng.choices(alphabet, k=length))

    items = list(enumerate(random_text(length) for length in (4, 21, 35, 64, 65, 110)))
    texts = [""]
    for _, item in items * 10:
        n_edits = int(len(item) * error_rate) + rng.randint(0, 2)
        edited = apply_random_edits(rng, item, n_edits, alphabet)
        texts.append(
            random_text(rng.choice([0, 9])) + edited + random_text(rng.choice([0, 9]))
        )
    row_ids, item_ids, distances = _Matcher(items, error_rate).match_rows(
        pa.array(texts), pa.array(range(len(texts)))
    )
    expected = {
        (row_id, item_id, distance)
        for row_id, text in enumerate(texts)
        for item_id, item in items
        if (distance := reference_edit_distance(item, text))
        <= int(len(item) * error_rate)
    }
    assert len(expected) > 15
    assert set(zip(row_ids.to_pylist(), item_ids, distances)) == expected


def test_text_normalization():
    texts = pa.array([" Straße,\n ÉTÉ!", None, "?!", "e\u0301te\u0301 ﬁn_2"])
    assert normalize_texts(texts) == ["strasse été", "", "", "été fin 2"]


@parametrize_sizes
def test_flags_documents_with_matching_benchmark_items(spark, size):
    filler = random_prose(random.Random(1), 40)
    rows = [
        (1, f"{filler * 600} {QUESTION.upper()}", [(0, 10)]),
        (2, "Which ryver flos past thee old\nstrasse near Mundon", [(5, 10)]),
        (3, "Whech ryver flos past thee old\nstrasse near Mundon", []),
        (
            4,
            f"{OTHER_QUESTION.replace('three', 'tree')} {filler} {QUESTION}",
            [(0, 10), (1, None)],
        ),
        (5, QUESTION[:28], []),
        (6, QUESTION[28:], []),
        (7, "yes", []),
        (7, QUESTION, [(0, 10)]),
        (None, QUESTION, [(0, 10)]),
        (None, QUESTION, [(0, 10)]),
        (8, None, []),
        (9, "", []),
    ]
    benchmark_rows = [
        (10, QUESTION),
        (10, QUESTION),
        (None, OTHER_QUESTION),
        (12, "yes"),
        (13, None),
        (14, ""),
    ]
    items = create_local_table(spark, TABLE_SCHEMAS["benchmark"], benchmark_rows)
    docs = with_clashing_columns(make_documents_df(spark, [row[:2] for row in rows]))
    with size(spark):
        flagged = flag_contamination(docs, items, block_chars=40)
        assert_columns_preserved(flagged, "matches")
        assert_same_rows(
            flagged.select("doc_id", "contaminated", "matches"),
            [(doc_id, bool(matches), matches) for doc_id, _, matches in rows],
        )


def test_drops_contaminated_documents_and_handles_empty_inputs(spark):
    docs = make_documents_df(spark, [(1, QUESTION), (1, OTHER_QUESTION), (2, None)])
    empty_docs = make_documents_df(spark, [])
    items = make_documents_df(spark, [(1, QUESTION)]).toDF("item_id", "text")
    assert_same_rows(drop_contaminated(docs, items), [(1, OTHER_QUESTION), (2, None)])
    assert_same_rows(drop_contaminated(docs, empty_docs.toDF("item_id", "text")), docs)
    assert flag_contamination(empty_docs, items).collect() == []
