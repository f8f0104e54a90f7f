import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from dealtrail.llm import arrays

relaxed_settings = settings(deadline=None, database=None)


@relaxed_settings
@given(st.lists(st.lists(st.integers(0, 2**62) | st.integers(0, 300))))
def test_varints_round_trip_with_reordered_chunks(chunks):
    counts = np.array([count for chunk in chunks for count in chunk], np.int64)
    encoded = arrays.encode_varints(
        counts, arrays.lengths_to_offsets([len(chunk) for chunk in chunks])
    )
    expected = [count for chunk in reversed(chunks) for count in chunk]
    assert arrays.decode_varints(encoded[::-1]).tolist() == expected


@relaxed_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aAÉé\x00")))
def test_hash_words_splits_only_on_ascii_whitespace(texts):
    vocabulary, tokens, lengths = arrays.hash_words(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().lower().split() for text in texts]
    assert lengths.tolist() == [len(words) for words in expected]
    hashes = [xxhash.xxh3_64_intdigest(word) for words in expected for word in words]
    assert vocabulary[tokens].tolist() == hashes


@relaxed_settings
@given(st.lists(st.text("x", max_size=30)), st.integers(1, 50))
def test_split_batch_preserves_rows_and_respects_target_size(texts, target_size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in arrays.split_batch(batch, "text", target_size)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(map(len, chunk[:-1])) <= target_size for chunk in chunks)
