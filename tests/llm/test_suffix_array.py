"""Suffix order of texts: right, and small in memory."""

from __future__ import annotations

import random
import tracemalloc

from tableveil.llm.suffix_array import suffix_order


def test_sorting_holds_few_copies_of_the_text_at_once():
    # Made up for this test: random letters in place of words.
    rng = random.Random(5)
    data = "".join(rng.choices("abcdefghijklmnopqrst ", k=200_000)).encode() + b"\0"
    tracemalloc.start()
    order = suffix_order(data, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i : i + 400])
    # All suffixes sorted at once would hold some 100,000 copies of 400 bytes.
    assert peak < 100 * len(data)
