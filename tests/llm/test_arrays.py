"""The array helpers that tasks work with."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.ragged import RaggedArray
from shelfcast.llm.texts import iter_text_slices


@given(st.lists(st.none() | st.text(max_size=8)), st.integers(1, 20))
def test_slices_cover_all_texts_and_can_be_viewed_as_bytes(texts, max_bytes):
    parts = [
        RaggedArray.of_binary(part)
        for part in iter_text_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert [each.tobytes().decode() for part in parts for each in part] == [
        t or "" for t in texts
    ]
    assert all(len(part) == 1 or len(part.values) <= max_bytes for part in parts)


def test_a_late_slice_keeps_its_own_bytes():
    texts = pa.array([str(number) for number in range(100)])
    assert [each.tobytes() for each in RaggedArray.of_binary(texts[77:79])] == [
        b"77",
        b"78",
    ]


@given(st.lists(st.lists(st.integers(0, 9), max_size=4), min_size=1))
def test_ragged_arrays_behave_like_lists(lists):
    ragged = RaggedArray.of_lists(lists)
    backwards = ragged.take(np.arange(len(lists))[::-1])
    assert backwards.to_list_array().to_pylist() == lists[::-1]
    assert ragged.sums(ragged.values).tolist() == [sum(each) for each in lists]
    odd = ragged.keep(ragged.values % 2 == 1).ending_with(0)
    assert [each.tolist() for each in odd] == [
        [v for v in each if v % 2] + [0] for each in lists
    ]
