"""Operators against brute force, on small made-up rows with nulls, repeats and odd texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from larch.llm import near_duplicates
from larch.llm.decontamination import contained_items, without_items
from larch.llm.elias_fano import Sequence, write_sequence
from larch.llm.language import HOST_STRENGTH, host_counts, host_prior, identify, in_known_language, page_languages
from larch.llm.near_duplicates import keep_one_of_each, near_duplicate_classes
from larch.llm.personal_data import CERTAIN, mask_personal_data, with_personal_data
from larch.llm.sharding import communication_matrix, shuffle_into_shards
from larch.llm.url_reputation import judge_pages
from larch.llm.vector_search import nearest

DOCS = "doc_id BIGINT, text STRING, hash STRING"


def _text(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


def _word(draw, letters):
    return "".join(draw.choices(letters, k=draw.randrange(2, 8)))


def test_elias_fano_finds_what_it_holds(tmp_path):
    values = np.unique(np.concatenate([np.arange(5000, 9000), np.random.default_rng(0).integers(0, 10**7, 500)])).astype(np.uint64)
    write_sequence(f"{tmp_path}/s", values, 10**7)
    asked = np.arange(0, 10**7, 7).astype(np.uint64)
    place = {v: i for i, v in enumerate(values.tolist())}
    assert Sequence(f"{tmp_path}/s").find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_near_duplicates(spark):
    draw = random.Random(4)
    base = _text(draw, 120)
    rows = [(1, base, "x"), (2, base + " more", "x"), (3, base, "x"), (3, base, "x"), (4, _text(draw, 120), "x"),
            (5, None, "x"), (6, None, "x"), (None, "", "x"), (7, "", "x"), (8, "one two", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [1, 4, 5, 6, 7, 8]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_duplicate_classes_equal_those_of_all_pairs(spark, monkeypatch):
    # Families of edited copies, compared in blocks far smaller than their buckets.
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 6)
    draw = random.Random(11)
    texts = []
    for _ in range(6):
        base = _text(draw, 100).split()
        for _ in range(25):
            copy = list(base)
            for at in draw.sample(range(100), draw.randrange(5)):
                copy[at] = "new" + str(draw.randrange(10**6))
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    want = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if len(x & y) >= 0.8 * len(x | y) and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    keyed = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"))
    got = {r.doc_id: r.class_id for r in keyed.join(near_duplicate_classes(docs), "text_key").collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_repeated_lines_do_not_hide_near_duplicates():
    # 100 shingles in both texts, 20 of them 100 times in the second.
    shingles = np.random.default_rng(3).integers(0, 2**63, 100).astype(np.uint64)
    both = np.concatenate([shingles, shingles, np.repeat(shingles[:20], 99)])
    x, y = near_duplicates.signatures(both, np.repeat([0, 1], [100, 2080]), 2)
    assert (x == y).all()


def test_near_duplicate_is_found_behind_many_closer_looking_texts(spark):
    # Edited texts are near the original only (0.81), not near its copies with footers of their own (0.78).
    draw = random.Random(8)
    base = _text(draw, 200).split()
    texts = [" ".join(base)] + [" ".join(base) + " " + _text(draw, 10) for _ in range(400)]
    for i in range(10):
        copy = list(base)
        for at in range(10 + 2 * i, 200, 50):
            copy[at] = "new" + str(i)
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    assert [r.class_rows for r in near_duplicate_classes(docs).collect()] == [411] * 411


def test_pages_get_a_language_from_text_markup_and_address(spark, sf_dir, tmp_path):
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    # Made-up pages: one without text but with a telling suffix, one with nothing to go by.
    more = [(-1, "http://none.example.fr/", "<html></html>"), (-2, None, None)]
    pages.unionByName(spark.createDataFrame(more, "page_id BIGINT, url STRING, html STRING")).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in page_languages(spark, str(tmp_path)).collect()}
    assert len(got) == pages.count() + 2
    assert got[-1].language == "fr" and got[-2].language == "und"
    assert sum(r.declared == r.language for r in got.values()) > 0.9 * len(got)


def test_languages_are_those_declared_in_the_table(spark):
    # Made-up languages: each has its own words; the last is never declared.
    draw = random.Random(9)
    words = {x: [_word(draw, letters) for _ in range(80)] for x, letters in
             {"it": "aeiolnrtsc", "en": "ethonwsdry", "fi": "aiktnsuelv", None: "zqxjaepowm"}.items()}
    rows = [(i, " ".join(draw.choices(words[x], k=60)), x, "s") for i, x in enumerate(list(words) * 50)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    got = {r.doc_id: r.lang for r in in_known_language(docs).collect()}
    assert got == {i: x for i, _, x, _ in rows if x}


def test_host_prior_leaves_the_row_itself_out(spark):
    rows = [("a.de", "de"), ("a.de", "de"), ("a.de", "en"), ("b.de", "en"), ("c.fr", "fr"), ("c.fr", None), ("x", "de"), ("x", "xx")]
    languages = ["de", "en", "fr"]
    frame = spark.createDataFrame(rows, "host STRING, declared STRING")
    counts, total = host_counts(frame, languages)
    said = F.when(F.col("declared").isin(languages), F.col("declared"))
    got = frame.join(counts, "host").select("host", "declared", host_prior(
        F.col("of_host"), F.col("of_suffix"), total, languages, said).alias("p")).collect()
    assert len(got) == len(rows)
    for r in got:
        others = list(rows)
        others.remove((r.host, r.declared))
        suffix = r.host.partition(".")[2]
        levels = [[d for h, d in others if d in languages and keep(h)] for keep in
                  (lambda h: True, lambda h: h.partition(".")[2] == suffix, lambda h: h == r.host)]
        p = [(levels[0].count(x) + 1) / (len(levels[0]) + 3) for x in languages]
        for level in levels[1:]:
            p = [(level.count(x) + HOST_STRENGTH * y) / (len(level) + HOST_STRENGTH) for x, y in zip(languages, p)]
        assert np.allclose(r.p, p) and np.isclose(sum(r.p), 1)


def test_identified_language_replaces_a_column_of_that_name(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", F.col("lang").alias("language"), "source")
    got = identify(docs, "text", "language", "source")
    assert got.columns == ["text", "source", "language", "language_probability"] and got.count() == docs.count()
    assert identify(docs.limit(0), "text", "language", "source").count() == 0


def test_rules_and_reputation_decide_on_pages(spark):
    # Made-up addresses: a host of bad pages, usual ones, one with two bad pages only, and those that rules name.
    usual = {f"http://{i}.org/": [1] * 4 + [0] * 16 for i in range(60)}
    urls = {**usual, "http://Bad.farm.org/x?a": [1] * 60, "https://good.site.org/y#z": [0] * 100, "http://new.place.org": [1] * 2,
            "http://www.example.com/en/1": [1] * 10, "http://example.com/en/": [0], "http://m.example.com/en/a": [0],
            "http://shop.net/es/": [0], "http://shop.net/it/": [0], "http://xnet/es/": [0], "no address": [0], None: [None]}
    pages = [(i, url, i, bad) for i, (url, bad) in enumerate((u, b) for u, all_bad in urls.items() for b in all_bad)]
    frame = spark.createDataFrame(pages, "page_id BIGINT, url STRING, label_id BIGINT, bad INT")
    got = judge_pages(frame.drop("bad"), frame.where("bad IS NOT NULL").select("label_id", "bad")).collect()
    assert len(got) == len(pages)
    found = {pages[r.page_id][1]: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert {found.pop(url)[2:] for url in usual} == {(None, "allow")}
    assert found == {
        "http://Bad.farm.org/x?a": ("bad.farm.org", "/x", None, "block"),
        "https://good.site.org/y#z": ("good.site.org", "/y", None, "allow"),
        "http://new.place.org": ("new.place.org", "", None, "allow"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "http://m.example.com/en/a": ("m.example.com", "/en/a", "example.com/en/", "block"),
        "http://shop.net/es/": ("shop.net", "/es/", "net/es/", "block"),
        "http://shop.net/it/": ("shop.net", "/it/", None, "allow"),
        "http://xnet/es/": ("xnet", "/es/", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    assert judge_pages(frame.limit(0).drop("bad"), frame.select("label_id", "bad")).count() == 0


def test_items_inside_documents(spark):
    draw = random.Random(5)
    item = _text(draw, 20)
    docs = spark.createDataFrame([(1, f"{_text(draw, 300)} {item.upper()}, {_text(draw, 300)}", "x"), (2, _text(draw, 50), "x"),
                                  (3, None, "x"), (4, "", "x")], DOCS)
    items = spark.createDataFrame([(9, item), (9, item), (10, None), (11, "too short")], "item_id BIGINT, text STRING")
    assert [(r.doc_id, r.item_id, r.containment) for r in contained_items(docs, items).collect()] == [(1, 9, 1.0)]
    assert sorted(r.doc_id for r in without_items(docs, items).collect()) == [2, 3, 4]


# Plain statements of the four certain kinds.
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(x // 10 + x % 10 for x in twice) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _odd_texts():
    # Made-up addresses and numbers, cut up and joined at random.
    draw = random.Random(6)
    parts = ["a.b@c.de", "x@y", "@", ".", "_", " ", "-", "+1 (377) 555-0271", "4111 1111 1111 1111", "4111111111111112",
             "10.0.0.255", "1.2.3.256", "é😀", "+", "0", "77", "(", "a1"]
    return ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(400)] + [
        None, "", "10.0.0.1 " * 400, "é 10.0.0.1@x.de, +1 (377) 555-0271 " * 300]


def test_personal_data_equals_plain_patterns(spark):
    texts = _odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: [(x.start, x.kind, x.end) for x in r.personal_data if x.kind in CERTAIN]
           for r in with_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), CERTAIN.index(k), m.end()) for k, p in FORMS.items()
                      for m in re.finditer(p, text or "") if _holds(k, m[0]))
        assert got[i] == [(a, CERTAIN[k], b) for a, k, b in want], text


def test_masking_replaces_each_run_of_spans(spark):
    texts = _odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    spans = {r.doc_id: r.personal_data for r in with_personal_data(docs).collect()}
    got = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        out, at = "", 0
        for x in spans[i]:
            if x.start >= at:
                out += text[at:x.start] + f"[{x.kind.upper()}]"
            at = max(at, x.end)
        assert got[i] == (None if text is None else out + text[at:])


def test_account_number_is_masked(spark):
    # A sample account number that passes its check, and one that does not.
    docs = spark.createDataFrame([(1, "IBAN GB82 WEST 1234 5698 7654 32 ok", "x"), (2, "GB83 WEST 1234 5698 7654 32", "x")], DOCS)
    got = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert got[1] == "IBAN [IBAN] ok" and "[IBAN]" not in got[2]


def test_words_on_both_sides_decide_on_uncertain_numbers(spark):
    # Made-up numbers and keys.
    texts = {
        "phone 030 123 4567, 030 765 4321": ["030 123 4567", "030 765 4321"],
        "030 123 4567 is my phone": ["030 123 4567"],
        "030 123 4567 " + "x" * 60 + " phone": [],
        "we counted 030 123 4567 of them": [],
        "call about order 030 123 4567": [],
        "phone " + "030 123 4567, " * 9: ["030 123 4567"] * 3,
        "token a1b2c3d4e5f6a7b8c9d0e1f2": ["a1b2c3d4e5f6a7b8c9d0e1f2"],
        "commit a1b2c3d4e5f6a7b8c9d0e1f2": [],
        "GB82 WEST 1234 5698 7654 32": ["GB82 WEST 1234 5698 7654 32"],
        "a placeholder: GB82 WEST 1234 5698 7654 32": [],
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.text: [r.text[x.start:x.end] for x in r.personal_data if x.kind not in CERTAIN]
           for r in with_personal_data(docs).collect()}
    assert got == texts


def test_shards_are_exact(spark):
    assert communication_matrix([5, 0, 9], 4, 1).sum(axis=1).tolist() == [5, 0, 9]
    got = shuffle_into_shards(spark.range(101).withColumnRenamed("id", "count"), shards=4).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [25, 25, 25, 26] and all(v == list(range(len(v))) for v in slots.values())


def test_neighbours_with_repeats_and_unusable_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(size=6).tolist() for i in range(60)} | {i: [1.0] * 6 for i in range(60, 100)}
    rows = [*vectors.items(), (100, None), (101, [0.0] * 6), (102, [float("nan")] * 6), (103, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    got = {}
    for r in sorted(nearest(frame, F.col("vec_id") % 20 == 0, 5).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    held = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items()}
    for q in range(0, 100, 20):
        want = sorted((-float((held[q] * v).sum()), i) for i, v in held.items() if i != q)[:5]
        assert got[q] == [i for _, i in want]
