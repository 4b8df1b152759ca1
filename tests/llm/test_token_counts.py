import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_dirty_docs,
)
from tests.llm.test_common import FRAGMENTS
from tests.support import create_df, rows
from tillbook.llm import token_counts
from tillbook.llm.common.tokens import resolve_vocabulary_path

EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"
PASSAGES = st.builds(
    lambda fragments, n_repeats: "".join(fragments) * n_repeats,
    st.lists(st.sampled_from([*FRAGMENTS, " word", "endoftext|>"]), max_size=25),
    st.integers(1, 25),
)
EDIT = st.tuples(st.integers(0, 500), st.sampled_from([0, 1, 3, 200]), PASSAGES)


def make_single_edit(start, end, replacement):
    return F.array(F.struct(F.lit(start), F.lit(end), F.lit(replacement))).cast(
        EDITS_TYPE
    )


@given(PASSAGES, st.lists(EDIT, min_size=1, max_size=6))
@example("", [(0, 0, "<|endoftext|>aaa漢 word\n\naa")])
@example("a" * 126 + "\n\n" + "word " * 40, [(0, 0, "b")])
@settings(max_examples=400, deadline=None)
def test_incremental_count_matches_full_reencoding(encode, text, edits):
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    (tree_batch,) = token_counts._build_trees([batch], resolve_vocabulary_path(None))
    edit_records = [
        {"start": start, "end": start + length, "replacement": new_text}
        for start, length, new_text in edits
    ]
    pending_batch = tree_batch.append_column("edits", pa.array([edit_records]))
    (edited_batch,) = token_counts._edit_trees(
        [pending_batch], resolve_vocabulary_path(None)
    )
    assert edited_batch["tokens_before"].to_pylist() == [len(encode(text))]
    for start, length, new_text in edits:
        text = text[:start] + new_text + text[start + length :]
    assert edited_batch["text"].to_pylist() == [text]
    assert edited_batch["n_tokens"].to_pylist() == [len(encode(text))]


def test_counts_tokens_per_row(spark, encode):
    docs = create_dirty_docs(spark, EDGE_CASE_TEXTS)
    expected = [(row.doc_id, len(encode(row.text))) for row in docs.collect()]
    actual = rows(token_counts.count_tokens(docs), "doc_id n_tokens")
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_successive_edits_reencode_only_nearby_text(spark, encode):
    text = generate_text(1, 50_000)
    counts_df = token_counts.count_tokens(documents(spark, [text]))
    for start, end, replacement in [(100_000, 100_005, "new words"), (7, 200_000, "")]:
        edits = make_single_edit(start, end, replacement)
        counts_df = token_counts.apply_edits(counts_df.withColumn("edits", edits))
        text = text[:start] + replacement + text[end:]
        row = counts_df.first()
        assert (row.text, row.n_tokens) == (text, len(encode(text)))
        assert row.reencoded_chars < 3 * token_counts.LEAF_BYTES


def test_apply_edits_handles_nulls_and_invalid_offsets(spark, encode):
    cases = {
        "abc def": [None, (None, 2, "x")],
        "axbc def": [(1, None, "x")],
        "abc xdef": [(4, 1, "x")],
        "c def": [(-5, 2, None)],
        "abc defx": [(50, 60, "x")],
        "yxabc def": [(0, 0, "x"), (0, 0, "y")],
    }
    values = [(None, "abc def", None, edits) for edits in cases.values()] + [
        (1, None, None, None)
    ]
    pending_df = create_df(
        spark, f"doc_id long, text string, tree binary, edits {EDITS_TYPE}", *values
    )
    expected = sorted((text, len(encode(text))) for text in [*cases, ""])
    assert (
        rows(token_counts.apply_edits(pending_df.coalesce(1)), "text n_tokens")
        == expected
    )


def test_empty_input_returns_no_counts(spark):
    counts_df = token_counts.count_tokens(documents(spark, []))
    assert (
        rows(
            token_counts.apply_edits(
                counts_df.withColumn("edits", make_single_edit(0, 0, ""))
            )
        )
        == []
    )
