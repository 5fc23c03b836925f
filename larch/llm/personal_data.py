"""Personal data in texts: patterns propose, checksums confirm, context decides.

A regular expression proposes spans of each kind. Validators check what a
pattern cannot: Luhn for card numbers, mod 97 for account numbers, value and
length rules for addresses and phones. The kinds that are certain by form
(email, ip, card, phone) need no more. The others (account numbers, local
phone numbers, credentials) start from a score for their form, gain when words
on either side speak for them, lose when words speak against them, and count
from a fixed score on.

Everything is built from column functions. Patterns use possessive repeats and
start only where a match can begin, so matching takes time in proportion to
the text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.sources.tables import read_table

_LOCAL = "[A-Za-z0-9._%+-]"
# Kinds in the order in which spans with the same start are listed.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+().-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20/-][0-9]{3,4}[\x20-][0-9]{3,5}(?![0-9-])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*[0-9])(?=[0-9_/+-]*[A-Za-z])[A-Za-z0-9_/+-]{20,}+",
}
CERTAIN = ("email", "ip", "card", "phone")
# For the other kinds: score of the form alone, the words that add to it, and those that take from it.
CONTEXT = {
    "iban": (0.6, "iban|account|konto|compte|cuenta", r"\b(?:sample|dummy|fictitious|placeholder|muster|ejemplo|exemple)"),
    "local_phone": (0.3, r"phone|\b(?:tel|tél|call|cell|mobil|móvil|fax)",
                    r"\b(?:order|invoice|isbn|article|part no|serial|bestell|rechnung|pedido|commande)"),
    "secret": (0.3, "token|secret|passw|api.?key|credential|bearer|key ?=", r"\b(?:commit|checksum|digest|sha-?[0-9]|md5|uuid)"),
}
CONTEXT_WEIGHT = 0.4
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40
# No proposal of the kinds above is shorter than 8 characters, so these many pieces on a side hold its context.
_PIECES = 2 * (CONTEXT_CHARS // 8) + 1
# Running totals are taken over blocks of this many values, then over the blocks.
_BLOCK = 128


def _blocks(values: Column) -> Column:
    """``values``, which is not empty, in arrays of ``_BLOCK``."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
                       lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))


def _running(values: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``start``, then the running result of ``step`` after each value."""
    return F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(step(F.element_at(done, -1), x))))


def _running_before(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each value the result of ``step`` over 0 and those before it; ``values`` is not empty."""
    blocks = _blocks(values)
    zero = F.lit(0).cast("long")
    whole = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda done, x: step(done, x)))
    inner = F.zip_with(blocks, F.slice(_running(whole, zero, step), F.lit(1), F.size(whole)),
                       lambda block, start: F.slice(_running(block, start, step), F.lit(1), F.size(block)))
    return F.flatten(inner)


def _mod_97(value: Column) -> Column:
    """Remainder of an account number: the first four characters go last, letters count from 10."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c.between("A", "Z"), (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _pieces(found: Column, between: Column) -> Column:
    """The text as gap, proposal, gap and so on; of long pieces only what is near their ends."""
    def ends(piece: Column) -> Column:
        side = F.lit(CONTEXT_CHARS)
        return F.when(F.length(piece) > 2 * CONTEXT_CHARS, F.concat(F.left(piece, side), F.right(piece, side))).otherwise(piece)

    return F.flatten(F.zip_with(between, found, lambda gap, value: F.array(ends(gap), F.coalesce(ends(value), F.lit("")))))


def _score(kind: str, pieces: Column, number: Column) -> Column:
    """Score of proposal ``number`` (from 0) by its form and the words on both sides of it."""
    form, words_for, words_against = CONTEXT[kind]
    at = 2 * number + 2
    first = F.greatest(at - _PIECES, F.lit(1))
    left = F.right(F.array_join(F.slice(pieces, first, at - first), ""), F.lit(CONTEXT_CHARS))
    right = F.left(F.array_join(F.slice(pieces, at + 1, F.lit(_PIECES)), ""), F.lit(CONTEXT_CHARS))
    near = F.lower(F.concat(left, F.lit(" | "), right))
    # One array, so that the words nearby are put together once.
    return F.aggregate(F.array(near), F.lit(form), lambda score, text: score + CONTEXT_WEIGHT * (
        text.rlike(words_for).cast("int") - text.rlike(words_against).cast("int")))


def _confirmed(found: Column, kind: str, order: int, pieces: Column | None) -> Column:
    """Scored spans of the proposals that hold.

    Each has its ``value``, the ``gap`` before it, the number of characters
    ``before`` the gap, and its ``number``.
    """
    def span(x: Column) -> Column:
        start = x["before"] + F.length(x["gap"])
        score = F.lit(1.0) if pieces is None else _score(kind, pieces, x["number"])
        return F.struct(start.alias("start"), F.lit(order).alias("kind_order"),
                        (start + F.length(x["value"])).alias("end"), F.lit(kind).alias("kind"),
                        score.cast("double").alias("score"))

    good = F.filter(found, lambda x: x["value"].isNotNull() & _valid(kind, x["value"]))
    return F.filter(F.transform(good, span), lambda x: x["score"] >= LEAST_SCORE)


def with_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add the array ``out`` of (start, kind_order, end, kind, score), sorted.

    Positions count code points from 0; ``end`` is exclusive. Spans of one kind
    do not overlap; those of different kinds may. A null or empty text has an
    empty array. Texts of any length are searched whole. Other columns are kept;
    ``out``, ``_body`` and names that begin with ``_found_``, ``_between_``,
    ``_before_`` or ``_pieces_`` must not be among them.
    """
    names = [F.col(f"`{c}`") for c in docs.columns]
    work = docs.select(*names, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_body"))
    kept = [*names, F.col("_body")]
    work = work.select(*kept, *[F.regexp_extract_all("_body", F.lit(p), F.lit(0)).alias(f"_found_{k}")
                                for k, p in PATTERNS.items()])
    kept += [F.col(f"_found_{k}") for k in PATTERNS]
    work = work.select(*kept, *[F.when(F.size(f"_found_{k}") > 0, F.split("_body", p, -1)).alias(f"_between_{k}")
                                for k, p in PATTERNS.items()])
    kept += [F.col(f"_between_{k}") for k in PATTERNS]
    work = work.select(*kept, *[F.when(F.size(f"_found_{k}") > 0, _running_before(F.zip_with(
        F.slice(f"_between_{k}", F.lit(1), F.size(f"_found_{k}")), f"_found_{k}",
        lambda gap, value: (F.length(gap) + F.length(value)).cast("long")), operator.add)).alias(f"_before_{k}") for k in PATTERNS])
    work = work.select("*", *[F.when(F.size(f"_found_{k}") > 0, _pieces(F.col(f"_found_{k}"), F.col(f"_between_{k}")))
                              .alias(f"_pieces_{k}") for k in CONTEXT])
    spans = []
    for order, kind in enumerate(PATTERNS):
        numbers = F.sequence(F.lit(0), F.size(f"_found_{kind}") - 1)
        found = F.arrays_zip(F.col(f"_found_{kind}").alias("value"), F.col(f"_between_{kind}").alias("gap"),
                             F.col(f"_before_{kind}").alias("before"), numbers.alias("number"))
        pieces = F.col(f"_pieces_{kind}") if kind in CONTEXT else None
        spans.append(F.when(F.size(f"_found_{kind}") > 0, _confirmed(found, kind, order, pieces)).otherwise(
            F.array().cast("array<struct<start:bigint,kind_order:int,end:bigint,kind:string,score:double>>")))
    return work.select(*names, F.array_sort(F.concat(*spans)).alias(out))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets, and ``n_chars`` of the new text.

    Overlapping spans become one, named for the first. Null texts stay null.
    """
    names = [F.col(f"`{c}`") for c in docs.columns]
    found = with_personal_data(docs, out="_spans")
    ends = F.transform("_spans", lambda x: x["end"])
    found = found.select(*names, "_spans", F.when(F.size("_spans") > 0, _running_before(ends, F.greatest)).alias("_since"))
    # Each span with the end of all before it: what lies between is kept.
    found = found.select(*names, F.zip_with("_spans", "_since", lambda x, since: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"), since.alias("since"))).alias("_cuts"))

    def part(text: Column, begin: Column, end: Column) -> Column:
        return F.substr(text, (begin + 1).cast("int"), F.greatest(end - begin, F.lit(0)).cast("int"))

    # Finding a place in a text takes time in proportion to it, so pieces are cut from the part that a block spans.
    blocks = F.transform(_blocks(F.col("_cuts")), lambda block: F.struct(
        block.alias("cuts"), block[0]["since"].alias("first"),
        part(F.col("text"), block[0]["since"], F.element_at(block, -1)["start"]).alias("part")))
    pieces = F.transform(blocks, lambda b: F.array_join(F.transform(b["cuts"], lambda x: F.when(
        x["start"] >= x["since"], F.concat(part(b["part"], x["since"] - b["first"], x["start"] - b["first"]),
                                           F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise("")), ""))
    last = F.element_at("_cuts", -1)
    masked = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.concat(
        F.array_join(pieces, ""), F.substr("text", F.greatest(last["end"], last["since"]).cast("int") + 1)))
    out = found.select(*[masked.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document.

    ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``;
    ``base_sha256``, the digest of the spans of these four kinds, written as
    ``kind:start:end`` and joined by commas; ``spans``, all spans in this form.
    """
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("personal_data", lambda x: x["kind_order"] < len(CERTAIN))
    kinds = F.transform("personal_data", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))
