"""Array operations on texts, without Spark."""

import tracemalloc

from cnvloom.llm import text as T


def test_shingles_of_many_texts_need_little_memory():
    texts = [b"w%d x%d " % (i, i % 7) * 60 for i in range(6000)]
    T._powers.cache_clear()
    tracemalloc.start()
    found = sum(len(count) for _, _, count in T.shingle_sets(texts, 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(texts) and peak < 80 << 20, peak
