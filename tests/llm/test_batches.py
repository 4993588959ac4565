import pyarrow as pa
import pyarrow.compute as pc
import pytest

from draftroom.llm import batches
from tests.llm import corpus


@pytest.mark.parametrize("chunk_bytes", [0, 2000])
@pytest.mark.parametrize(("capacity", "forgets"), [(3000, True), (1 << 20, False)])
def test_word_cache_recomputes_only_after_eviction(
    monkeypatch, chunk_bytes, capacity, forgets
):
    monkeypatch.setattr(batches, "_SMALLEST_CHUNK_BYTES", chunk_bytes)
    computed, vocabulary = [], corpus.words(500, 1)

    def to_uppercase(words):
        computed.extend(words.to_pylist())
        return pc.ascii_upper(words)

    cache = batches.WordCache(to_uppercase, capacity)
    for words in [[], *(vocabulary[::-step] * 2 for step in (9, 7, 7, 5, 3, 2, 1)), []]:
        results, indices = cache(pa.array(words, pa.string()))
        assert results.take(indices).to_pylist() == [word.upper() for word in words]
    assert (len(computed) > len(set(vocabulary))) == forgets
