"""Fast token ids for whole batches of texts.

The vocabulary splits at white space before anything else, so the ids of a
text are those of its words in order. Each distinct word of a batch is encoded
once and its ids are copied to every place where the word stands. A Python
worker keeps the words it met, up to a fixed size, for its next batches and tasks.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
_WORDS_AT_ONCE = 500
_MARK = "~"
# A worker forgets its words once they take more than this, about 500,000 usual ones.
KNOWN_BYTES = 8 << 20


def load_tokenizer(path: str | None = None) -> tuple:
    """The tokenizer in ``path`` (a file), which of its ids close a word, and the words met so far.

    By default it is ``VOCABULARY`` in the folder ``TOKENIZER_DIR``.
    """
    return _loaded(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@lru_cache(maxsize=1)
def _loaded(path: str) -> tuple:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    closes[[i for word, i in tokenizer.get_vocab().items() if word.endswith("</w>")]] = True
    return tokenizer, closes, _KnownWords()


class _KnownWords:
    """Words, and for each its run of ids; kept as plain arrays, which take little memory."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def find(self, tokenizer, closes: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All runs and lengths, and the run of each of the distinct ``words``; new ones are encoded."""
        if self.words.nbytes > KNOWN_BYTES:
            self.forget()
        run = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(run < 0)
        if len(new):
            missing = words.take(pa.array(new))
            ids, lengths, place = _word_ids(tokenizer, closes, missing)
            run[new] = len(self.lengths) + place
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
            self.words = pa.concat_arrays([self.words, missing.take(pa.array(np.argsort(place)))])
        return self.ids, self.lengths, run


def _marked_ids(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of any words, told apart by a mark between them."""
    mark = tokenizer.encode(_MARK, add_special_tokens=False).ids[0]
    plain = [w if _MARK not in w else "" for w in words]
    joined = [f" {_MARK} ".join(plain[i:i + _WORDS_AT_ONCE]) + f" {_MARK}" for i in range(0, len(plain), _WORDS_AT_ONCE)]
    ids = _joined_ids(tokenizer, joined)
    marks = np.flatnonzero(ids == mark)
    counts = np.diff(marks, prepend=-1) - 1
    ids = np.delete(ids, marks)
    odd = [i for i, w in enumerate(words) if _MARK in w]
    if odd:
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i, e in zip(odd, tokenizer.encode_batch_fast([words[i] for i in odd], add_special_tokens=False)):
            parts[i], counts[i] = np.array(e.ids, np.uint32), len(e.ids)
        ids = np.concatenate(parts)
    return ids, counts


def _joined_ids(tokenizer, joined: list[str]) -> np.ndarray:
    got = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
    return np.concatenate(got) if got else np.empty(0, np.uint32)


def _word_ids(tokenizer, closes: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ids one after another, their lengths, and which run is that of each word."""
    # A word of letters alone ends with the one id that closes it; no mark is needed.
    letters = pc.and_not(pc.utf8_is_alpha(words), pc.match_substring(words, "\u0130")).to_numpy(zero_copy_only=False)
    simple = words.filter(pa.array(letters)).to_pylist()
    ids = _joined_ids(tokenizer, [" ".join(simple[i:i + _WORDS_AT_ONCE]) for i in range(0, len(simple), _WORDS_AT_ONCE)])
    ends = np.flatnonzero(closes[ids]) + 1
    if len(ends) != len(simple):
        letters, ids, ends = np.zeros(len(words), bool), ids[:0], ends[:0]
    others, counts = _marked_ids(tokenizer, words.filter(pa.array(~letters)).to_pylist())
    place = np.empty(len(words), np.int64)
    place[letters], place[~letters] = np.arange(len(ends)), len(ends) + np.arange(len(counts))
    return np.concatenate([ids, others]), np.concatenate([np.diff(ends, prepend=0), counts]), place


def encode(texts: pa.Array, tokenizer: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, each closed by ``END_ID``, and their number for each text.

    ``texts`` is a large_string array without nulls, ``tokenizer`` what
    :func:`load_tokenizer` gives.
    """
    # Lower case makes fewer distinct words; the vocabulary ignores case but in special tokens.
    if not pc.any(pc.match_substring(texts, "<|")).as_py():
        texts = pc.ascii_lower(texts)
    split = pc.ascii_split_whitespace(texts)
    of_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    coded = split.flatten().dictionary_encode()
    word = coded.indices.to_numpy(zero_copy_only=False)
    # Letters and the punctuation after them are encoded apart, which leaves far fewer distinct parts. Not so after
    # a capital I with a dot: in lower case it ends with a combining dot, which belongs to the punctuation.
    apart = pc.extract_regex(coded.dictionary, r"^(?P<stem>[^\PL\x{130}]+)(?P<rest>[!-&(-/:-@\[-`{-}]+)$")
    two = pc.is_valid(apart).to_numpy(zero_copy_only=False)
    stems = pc.if_else(pa.array(two), pc.struct_field(apart, "stem"), coded.dictionary)
    parts = pa.concat_arrays([stems, pc.struct_field(apart, "rest").filter(pa.array(two))]).dictionary_encode()
    tokens, closes, known = tokenizer
    ids, lengths, run = known.find(tokens, closes, parts.dictionary)
    stem, rest = np.split(parts.indices.to_numpy(zero_copy_only=False), [len(two)])
    second = np.zeros(len(two), np.int64)
    second[two] = rest
    part = np.repeat(stem[word], 1 + two[word])
    part_ends = np.cumsum(1 + two[word])
    part[part_ends[two[word]] - 1] = second[word[two[word]]]
    closed = np.append(0, part_ends)[np.cumsum(of_text)]
    part = np.insert(run[part], closed, len(lengths))
    runs = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(np.append(lengths, 1))), pa.array(np.append(ids, END_ID).astype(np.uint32)))
    text_ends = np.cumsum(np.append(lengths, 1)[part])[closed + np.arange(len(closed))]
    return runs.take(pa.array(part)).flatten().to_numpy(), np.diff(text_ends, prepend=0)
