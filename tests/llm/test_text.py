"""Words and their hashes inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aftercare.llm.batches import iter_chunk_slices, align_batches_by_key
from aftercare.llm.text import Words
from tests.llm.corpus import words

text_lists_strategy = st.lists(
    st.none() | st.text("ab \t\n\x00é😀\x1f", max_size=30), min_size=1, max_size=8
)


@settings(deadline=None, database=None, derandomize=True)
@given(text_lists_strategy)
def test_words_and_their_hashes_agree_with_a_regular_expression(some):
    found = Words(pa.array(["skipped", *some], pa.string())[1:])
    expected = [word for text in some for word in words(text)]
    assert [
        found.data[start:end].tobytes().decode()
        for start, end in zip(found.starts, found.ends)
    ] == expected
    assert found.counts.tolist() == [len(words(text)) for text in some]
    assert (
        len(set(found.hashes()))
        == len(set(expected))
        == len(set(zip(expected, found.hashes())))
    )


def test_portions_cover_every_text_once_and_isolate_long_ones():
    cut = list(
        iter_chunk_slices(pa.array(["a" * 500, None, "b", "c" * 2000, "d"]), 1000)
    )
    assert [(one.start, one.stop) for one in cut] == [(0, 4), (4, 5)]
    assert not list(iter_chunk_slices(pa.array([], pa.string())))


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"key": np.array(keys, np.int64)})
        for keys in ([1, 1], [], [1, 2], [2], [3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_by_key(batches, "key")
    ] == [[1, 1, 1], [2, 2, 3], [4]]
