import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnrisk.llm import queries
from returnrisk.llm.repeats import remove_duplicate_substrings
from returnrisk.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows, executed_plan

TEXTS = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


def reference_repeats(rows, length: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=3))
def test_matching_statistics_return_longest_match_length_and_position(collections):
    texts, query_texts = (
        [(t, n) for n, pair in enumerate(collections) for t in pair[side]]
        for side in (0, 1)
    )
    columns = [
        (pa.array([t for t, _ in side]), np.array([n for _, n in side]))
        for side in (texts, query_texts)
    ]
    matches = zip(*RunLengthIndex(*columns[0]).matching_statistics(*columns[1]))
    concatenated = b"".join(text + b"$" for text, _ in texts)
    for query, collection_id in query_texts:
        indexed_text = b"$".join(collections[collection_id][0])
        for start, (length, position) in zip(range(len(query)), matches):
            assert length == max(
                n
                for n in range(len(query) - start + 1)
                if query[start : start + n] in indexed_text
            )
            assert (
                concatenated[position : position + length]
                == query[start : start + length]
            )


def test_duplicate_texts_do_not_increase_run_count():
    text = random_text(1, 200)
    single_index, duplicated_index = (
        RunLengthIndex(pa.array([text] * n), np.zeros(n, int)) for n in (1, 50)
    )
    assert len(duplicated_index.heads) == len(single_index.heads)


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(50, 4 << 20), (50, 2000), (13, 4000), (2, 9000)]
)
def test_substring_deduplication_matches_reference(spark, length, block_bytes):
    rng = random.Random(length)
    source_text = random_text(1, 150, "abcdéß日🙂")
    excerpts = [
        source_text[start : start + rng.randint(20, 90)]
        for start in rng.choices(range(len(source_text)), k=120)
    ]
    texts = ["~".join(excerpts[start : start + 3]) for start in range(0, 120, 3)]
    texts += [
        f"{random_text(n, 4, 'xy')} a line that all of these have in it {random_text(-n, 4, 'xy')}"
        for n in range(90)
    ]
    texts += [random_text(2)] * 45 + [
        "z" * 49,
        "z" * 50,
        "z" * 51,
        "z" * 700,
        "ab" * 300,
        "ba" * 300,
    ]
    text_to_split = random_text(3, 30)[:60]
    texts += [text_to_split[:30], text_to_split[30:], text_to_split, random_text(4) * 3]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), length, block_bytes),
        reference_repeats(rows, length),
    )


def test_reuses_shuffle_for_long_texts_and_handles_empty_table(spark):
    long_text = random_text(5, 60_000)
    rows = [
        (7, long_text),
        (3, long_text[100_000:] + "end"),
        (-1, "start" + long_text[:70]),
    ]
    result_df = remove_duplicate_substrings(documents(spark, rows))
    assert_same_rows(result_df, reference_repeats(rows, 50))
    assert executed_plan(result_df).count("ReusedExchange") == 2
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_sample_digests_match_reference(spark, data_dir):
    tables_dir = data_dir / "sf0.001"
    rows = zip(
        *pq.read_table(tables_dir / "documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_repeats(rows, 50)
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, tables_dir), expected)
