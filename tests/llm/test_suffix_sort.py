from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm.suffix_sort import common, deep_shallow_sort

LONG = b"a long beginning that all of these strings share, "


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.binary(max_size=6).map(lambda b: bytes(97 + x % 2 for x in b))), max_size=25))
def test_order_and_shared_prefixes(parts):
    strings = [(LONG if long else b"") + end for long, end in parts]
    found = deep_shallow_sort(strings)
    assert [strings[n] for n, _ in found] == sorted(strings) and len({n for n, _ in found}) == len(strings)
    for (a, _), (b, shared) in zip(found, found[1:]):
        assert shared == common(strings[a], strings[b])
