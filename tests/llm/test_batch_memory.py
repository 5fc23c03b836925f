"""Memory that a task takes for one batch of texts, which must not grow with the batch many times over."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from larch.llm import language, packing

MB = 1 << 20


def _texts(n, words):
    """Texts of made-up words, 6 bytes a word."""
    draw = random.Random(5)
    known = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(2000)]
    return [" ".join(draw.choices(known, k=words)) for _ in range(n)]


@pytest.mark.parametrize("texts, languages", [(_texts(2000, 700), 2), (_texts(1, 1_400_000), 1), (_texts(300, 20), 150)])
def test_counting_byte_pairs_takes_little_memory(texts, languages):
    batch = pa.record_batch({"language": pa.array([f"l{i % languages}" for i in range(len(texts))]), "text": pa.array(texts),
                             "half": pa.array(np.arange(len(texts)) // languages % 2, pa.int32())})
    tracemalloc.start()
    counted = sum(np.sum(found.column("n").to_numpy()) for found in language._count_pairs(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == sum(len(x) - 1 for x in texts)
    assert peak < 80 * MB


def test_packing_encodes_little_text_at_once(monkeypatch):
    monkeypatch.setattr(packing.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    encode, sizes = packing.encode, []

    def measured(texts, tokenizer):
        sizes.append(sum(len(x) for x in texts.to_pylist()))
        return encode(texts, tokenizer)

    monkeypatch.setattr(packing, "encode", measured)
    texts = _texts(3000, 1300)
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts)})
    packed = [found.column("length").to_numpy() for found in packing._packer(None)(iter([batch]))]
    assert len(packed) == 1 and packed[0].sum() >= sum(x.count(" ") + 2 for x in texts)
    assert sum(sizes) == sum(len(x) for x in texts)
    assert max(sizes) <= 4 * MB
