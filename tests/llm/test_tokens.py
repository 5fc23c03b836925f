import random

import numpy as np
import pyarrow as pa
import pytest

from larch.llm import tokens
from larch.llm.packing import first_fit_decreasing, pack
from larch.llm.token_files import _Mixture, compress, decompress, read_token_files, write_token_files
from larch.llm.tokens import END_ID, encode, load_tokenizer


def test_ids_equal_those_of_whole_texts():
    texts = ["", " \n", "Don't stop, it's 3.14 ~ fine~ish ~~", "ÉCOLE İstanbul Straße été", "a<|endoftext|>B c",
             "日本語 text with odd blanks\x0b\x1c!", "x" * 5000, "the The THE the"]
    tokenizer = load_tokenizer()
    for some in (texts, texts[:4], texts[5:]):
        ids, counts = encode(pa.array(some, pa.large_string()), tokenizer)
        wanted = [e.ids + [END_ID] for e in tokenizer[0].encode_batch(some, add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == wanted


@pytest.mark.parametrize("known_bytes", [0, 2000, tokens.KNOWN_BYTES])
def test_ids_of_random_texts_equal_those_of_whole_texts(monkeypatch, known_bytes):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", known_bytes)
    # Made-up words of letters with odd cases, marks, digits and signs, in any order.
    draw = random.Random(12)
    signs = list("abIZ09.,!'-~_()€ß") + ["\u0130", "i\u0307", "é", "e\u0301", "ſ", "ǅ", "Σ", "ς", "日", "ـ", "\u200d", "😀", "<|", "'s", "½", "K"]
    texts = ["BELEDİYESİ, Ankara"] + [" ".join("".join(draw.choices(signs, k=draw.randrange(1, 7))) for _ in range(9)) for _ in range(1500)]
    tokenizer = load_tokenizer()
    for begin in range(0, len(texts), 50):
        some = texts[begin:begin + 50]
        ids, counts = encode(pa.array(some, pa.large_string()), tokenizer)
        for text, got in zip(some, np.split(ids, np.cumsum(counts)[:-1])):
            assert got.tolist() == tokenizer[0].encode(text, add_special_tokens=False).ids + [END_ID], text


@pytest.mark.parametrize("ids", [[], [0], [7] * 1000, list(range(5000)), [3, 49407, 3, 49407] * 700])
def test_coded_ids_come_back(ids):
    assert decompress(compress(np.array(ids, np.uint32))).tolist() == ids


def test_each_id_has_one_probability():
    # The parts of all ids lie side by side in every lane and fill it, whatever was learned before.
    draw = np.random.default_rng(5)
    model, last, before = _Mixture(12), np.zeros(40, np.int64), np.zeros(40, np.int64)
    for _ in range(60):
        model.refresh(last)
        total, end = model.foretell(last, before), np.zeros(40, np.int64)
        for value in range(12):
            begin, size = model.part(np.full(40, value))
            assert (begin == end).all() and (size > 0).all()
            assert (model.holder(begin) == value).all() and (model.holder(begin + size - 1) == value).all()
            end = begin + size
        assert (end == total).all()
        value = np.where(draw.random(40) < 0.7, (last + 1) % 12, draw.integers(0, 12, 40))
        model.part(value)
        model.learn(value)
        before, last = last, value


def test_what_the_last_ids_foretell_takes_little_room():
    # Both have 1000 ids equally often, so frequencies alone would take 10 bits for each id in either.
    draw = np.random.default_rng(6).integers(0, 1000, 50_000).astype(np.uint32)
    cycle = np.resize(np.random.default_rng(7).permutation(1000), 50_000).astype(np.uint32)
    assert len(compress(cycle)) < len(compress(draw)) / 3


def test_files_hold_every_document_in_order(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i * 7, " ".join(draw.choices(["one", "two,", "Three", "4"], k=draw.randrange(30)))) for i in range(300)]
    rows += [(-5, None), (None, "no number"), (14, "same number"), (3, "word " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(5)
    write_token_files(docs, f"{tmp_path}/files")
    got = read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    tokenizer, start = load_tokenizer()[0], 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")), got, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, len(ids), ids)
        start += len(ids)
    write_token_files(docs.limit(0), f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packing_holds_every_token_once_without_padding():
    lengths = np.random.default_rng(3).integers(1, 90, 400)
    lengths[5] = 1000
    sequences = pack(lengths, room=64)
    seen = {(d, s + i) for pieces in sequences for d, s, n in pieces for i in range(n)}
    assert len(seen) == lengths.sum() == sum(n for pieces in sequences for _, _, n in pieces)
    sizes = [sum(n for _, _, n in pieces) for pieces in sequences]
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes)


def test_first_fit_takes_the_first_bin_with_room():
    assert first_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
