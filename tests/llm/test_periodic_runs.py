"""Runs of repeated words against a search over all periods, on made-up texts."""

import hashlib
import random
import re

import numpy as np

from larch.llm.periodic_runs import REPEATS, RUN_WORDS, collapse_runs, find_runs, run_report


def all_runs(words):
    """(start, length, period) of every run, by trying each period at each word."""
    found, n = [], len(words)
    for period in range(1, n // REPEATS + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            shorter = any(words[i:j + period - d] == words[i + d:j + period] for d in range(1, period))
            if j > i and length >= max(RUN_WORDS, REPEATS * period) and not shorter:
                found.append((i, length, period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(draw, most, letters=3):
    words = []
    while len(words) < most:
        words += [draw.randrange(letters) for _ in range(draw.randrange(1, 6))] * draw.choice([1, 1, 2, 4, 5, 7])
    return words


def test_runs_equal_those_of_every_period():
    draw = random.Random(1)
    for _ in range(400):
        texts = [repetitive(draw, draw.randrange(60)) for _ in range(draw.randrange(1, 5))]
        counts = np.array([len(t) for t in texts])
        begin = np.cumsum(counts) - counts
        got = list(zip(*(x.tolist() for x in find_runs(np.array(sum(texts, []), np.int64), counts))))
        assert got == [(s + b, n, p) for t, b in zip(texts, begin.tolist()) for s, n, p in all_runs(t)]


def test_texts_are_collapsed_and_reported(spark):
    draw = random.Random(2)
    texts = [None, "", " \t ", "one", "no no no no no", "no " * 6, "No no " * 3, "a b " * 7, "x y z " * 5000]
    texts += [draw.choice(["", " ", "\n"]) + draw.choice([" ", "\t\n", "  "]).join(f"w{x}" for x in repetitive(draw, 40))
              for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "a " * 9, "x", 0), (3, "one", "x", 0)],
                                 "doc_id BIGINT, text STRING, runs STRING, collapsed INT")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(got) == len(texts) + 1 and got[None].collapsed == "a"
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 3)]
        again = {j for s, n, p in runs for j in range(s + p, s + n)}
        left = " ".join(w for j, w in enumerate(words) if j not in again)
        assert [tuple(r) for r in got[i].runs] == runs and got[i].collapsed == left
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(report[i]) == (i, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None,
                                    *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, left)))


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id BIGINT, text STRING")).collect() == []
