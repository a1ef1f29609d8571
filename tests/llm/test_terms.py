import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.terms import hash_terms

FRAGMENTS = [*"aBéЖ7 _.\n\x00“\xa0你😀", "abcdefgh", "abcdefg"]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_hashes_are_equal_iff_terms_are_equal(texts):
    term_pattern = r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{N}])+"
    expected = [regex.findall(term_pattern, text.lower()) for text in texts]
    actual = hash_terms(pa.array(["skipped", *texts])[1:])
    assert actual.sizes.tolist() == list(map(len, expected))

    terms = [term for doc_terms in expected for term in doc_terms]
    hashes = actual.hashes.tolist()
    assert len(set(terms)) == len(set(hashes)) == len(set(zip(terms, hashes)))
