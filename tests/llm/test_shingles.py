import numpy as np

from civiclean.llm.shingles import word_hashes, word_hashes_of


def test_texts_hashed_together_have_the_hashes_of_each():
    texts = ["One two", None, "", " \n", "two", "é Two\tthree ", "word " * 20_000, "end"]
    got = list(word_hashes_of(texts))
    assert len(got) == len(texts)
    for text, hashes in zip(texts, got, strict=True):
        np.testing.assert_array_equal(hashes, word_hashes(text))
    assert list(map(len, word_hashes_of([]))) == []
