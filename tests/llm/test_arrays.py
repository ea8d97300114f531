import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from laurel.llm.arrays import hash_words
from tests.llm.corpus import split_words

text_fragments = st.sampled_from(
    [" ", "\t", "\r", "\x08", "\x0e", "\x00", "\xa0", "a", "b", "😀", "a" * 7, "a" * 31]
)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.lists(text_fragments, max_size=20).map("".join), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(["sliced off", *texts])[1:])
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )
