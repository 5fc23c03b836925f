"""Language of texts by fusing several kinds of evidence.

The posterior of each language multiplies the likelihood of the text (byte
pairs), of the language that the markup declares, and of the address's suffix
with a prior of the host. A host's prior is the mix of languages declared on
it, smoothed towards that of its suffix, which is smoothed towards the whole
table's; all counts come from grouped aggregation over every row. What a page
declares itself is left out of its own prior, so it is heard only once.

The languages are those that the table declares and that can be told apart by
their text. Each text is judged by models of the half of the texts that it is
not in. One more hypothesis, ``und``, is text in none of the languages: it wins
where a text fits its best language no better than texts usually fit a language
that is not theirs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.llm.storage import broadcast_if_small, stored
from larch.llm.text import slices, text_bytes
from larch.sources.tables import read_table

UNKNOWN = "und"
# Declared by texts without a language of their own.
NO_LANGUAGE = ("", "und", "mul", "zxx", "mis")
SUFFIX_LANGUAGE = {"de": "de", "at": "de", "uk": "en", "us": "en", "es": "es", "mx": "es", "fr": "fr", "it": "it",
                   "nl": "nl", "pt": "pt", "br": "pt", "fi": "fi", "id": "id", "pl": "pl", "se": "sv", "dk": "da"}
# Neighbouring byte pairs overlap and repeat, so each counts as this part of an independent one.
PAIR_WEIGHT = 0.3
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
UNKNOWN_PRIOR = 0.001
# Rows that the prior of the next level counts as.
HOST_STRENGTH = 20.0
# Nats for each byte pair of random letters: any of about 60 bytes may follow.
RANDOM_PAIR = -4.1
# Texts with fewer byte pairs do not count for the level below which a text is in no language.
LEVEL_PAIRS = 100
# Text whose byte pairs are held at once; they take about 40 times its size.
PIECE_BYTES = 1 << 20


def _pairs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte pairs that hold a letter, and the row of each, in pieces of bounded size.

    Case, digits and punctuation count as blank. A text longer than a piece is
    spread over several.
    """
    code = np.arange(256)
    table = np.where((code >= 65) & (code <= 90), code + 32, np.where((code >= 97) & (code <= 122) | (code > 127), code, 32))
    table = table.astype(np.int32)
    for first, texts in slices(column, PIECE_BYTES):
        raw, at = text_bytes(texts)
        for start in range(0, len(raw), PIECE_BYTES):
            # One byte more, so that the pair across two pieces counts too.
            plain = table[raw[start:start + PIECE_BYTES + 1]]
            row = np.repeat(np.arange(first, first + len(texts)), np.diff(np.clip(at, start, start + len(plain))))
            pair = plain[:-1] * 256 + plain[1:]
            inside = (row[:-1] == row[1:]) & (pair != 32 * 257)
            yield pair[inside], row[:-1][inside]


def _declared(tag: Column) -> Column:
    """Language of a tag such as ``en-GB``; null if it names none."""
    language = F.regexp_extract(F.lower(F.trim(tag)), "^([a-z]{2,3})($|[-_])", 1)
    return F.when(~language.isin(*NO_LANGUAGE), language)


def _half(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def _count_pairs(batches):
    for batch in batches:
        # One language at a time, so that memory does not grow with their number.
        for language in batch.column("language").unique():
            rows = batch.filter(pc.equal(batch.column("language"), language))
            half = rows.column("half").to_numpy(zero_copy_only=False)
            total = np.zeros(2 * 65536, np.int64)
            for pair, row in _pairs(rows.column("text")):
                total += np.bincount(half[row] * 65536 + pair, minlength=len(total))
            pair = np.flatnonzero(total)
            yield pa.record_batch({"language": pa.repeat(language, len(pair)), "pair": pa.array(pair, pa.int32()),
                                   "n": pa.array(total[pair], pa.int64())})


def pair_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (``text``, ``language``), and log probabilities of the second byte after the first.

    The array (language, half and byte pair) holds for texts of each half what
    the other half says. A language is left out if the texts that declare it
    fit another one better, as when there are too few to learn from.
    """
    rows = labelled.where("text IS NOT NULL AND language IS NOT NULL").select("language", "text", _half(F.col("text")).alias("half"))
    counts = (rows.mapInArrow(_count_pairs, "language string, pair int, n bigint")
              .groupBy("language", "pair").agg(F.sum("n").alias("n")).toPandas())
    languages, row = np.unique(counts["language"].to_numpy(str), return_inverse=True)
    seen = np.zeros((len(languages), 2 * 65536))
    seen[row, counts["pair"]] = counts["n"]
    other = seen.reshape(-1, 2, 256, 256)[:, ::-1] + 0.01
    model = np.log(other / other.sum(axis=3, keepdims=True)).reshape(-1, 2 * 65536)
    own = (seen @ model.T).argmax(axis=1) == np.arange(len(languages)) if len(languages) else np.zeros(0, bool)
    return languages[own].tolist(), model[own].astype(np.float32)


def _fits(model: np.ndarray, texts: pa.Array, half: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood (text, language) of each text, and its number of byte pairs."""
    fit, n = np.zeros((len(model), len(texts))), np.zeros(len(texts), np.int64)
    half = half.to_numpy(zero_copy_only=False)
    for pair, text in _pairs(texts):
        at = half[text] * 65536 + pair
        n += np.bincount(text, minlength=len(n))
        for own, one in zip(fit, model):
            own += np.bincount(text, one[at], minlength=len(n))
    return fit.T, n


def unknown_level(texts: DataFrame, model: np.ndarray) -> float:
    """Nats for each byte pair that best part texts in a known language from those in a language left out.

    Every row of ``texts`` (``text``) serves as both: judged by all languages,
    and by all but its best one.
    """
    if len(model) < 2:
        return RANDOM_PAIR

    def count(batches):
        for batch in batches:
            held = np.zeros((2, 1001), np.int64)
            fit, n = _fits(model, batch.column("text"), batch.column("half"))
            long = n >= LEVEL_PAIRS
            best = np.sort(fit[long], axis=1)[:, :-3:-1] / n[long, None]
            for one, x in zip(held, np.clip(np.round(-100 * best), 0, 1000).astype(np.int64).T):
                one += np.bincount(x, minlength=1001)
            left_out, level = np.nonzero(held)
            yield pa.record_batch({"left_out": pa.array(left_out, pa.int32()), "level": pa.array(level, pa.int32()),
                                   "n": pa.array(held[left_out, level], pa.int64())})

    rows = texts.where("text IS NOT NULL").select("text", _half(F.col("text")).alias("half"))
    counts = (rows.mapInArrow(count, "left_out int, level int, n bigint")
              .groupBy("left_out", "level").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return RANDOM_PAIR
    held = np.zeros((2, 1001))
    held[counts["left_out"], counts["level"]] = counts["n"]
    # Texts on the wrong side of each level: known ones that fit worse, left-out ones that fit as well or better.
    wrong = held[0].sum() - held[0].cumsum() + held[1].cumsum()
    least = np.flatnonzero(wrong == wrong.min())
    return max(RANDOM_PAIR, -(least[0] + least[-1]) / 200)


def _fit_udf(model: np.ndarray, level: float):
    """Column function of a text and its half: log likelihood in each language, then in none."""
    @F.arrow_udf("array<double>")
    def fit(texts: pa.Array, half: pa.Array) -> pa.Array:
        found, n = _fits(model, texts, half)
        return pa.array((np.column_stack([found, n * level]) * PAIR_WEIGHT).tolist(), pa.list_(pa.float64()))
    return fit


def host_counts(rows: DataFrame, languages: Sequence[str]) -> tuple[DataFrame, list[int]]:
    """How often each of the ``languages`` is declared in ``rows`` (``host``, ``declared``).

    Returns for every ``host`` the arrays ``of_host`` and ``of_suffix``, and the
    counts of the whole table.
    """
    counted = [F.count_if(F.col("declared") == x).alias(f"n_{x}") for x in languages]
    summed = [F.sum(f"n_{x}").alias(f"n_{x}") for x in languages]
    hosts = stored(rows.groupBy("host").agg(*counted), "host-languages").withColumn(
        "suffix", F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1)).otherwise(""))
    counts = F.array(*[F.col(f"n_{x}") for x in languages])
    suffixes = hosts.groupBy("suffix").agg(*summed).select("suffix", counts.alias("of_suffix"))
    total = [n or 0 for n in hosts.agg(*summed).first()]
    return hosts.select("host", "suffix", counts.alias("of_host")).join(suffixes, "suffix").drop("suffix"), total


def host_prior(of_host: Column, of_suffix: Column, of_all: Sequence[int], languages: Sequence[str], said: Column) -> Column:
    """Probability of each language on a host, without the row that declares ``said`` itself (null: nothing)."""
    own = [F.coalesce((said == x).cast("int"), F.lit(0)) for x in languages]
    any_own = said.isNotNull().cast("int")
    prior = [(n + 1 - mine) / (sum(of_all) + len(languages) - any_own) for n, mine in zip(of_all, own)]
    for counts in (of_suffix, of_host):
        n = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x) - any_own + HOST_STRENGTH
        prior = [(counts[i] - mine + HOST_STRENGTH * p) / n for i, (mine, p) in enumerate(zip(own, prior))]
    return F.array(*prior)


def identify(rows: DataFrame, text: str, declared: str, host: str) -> DataFrame:
    """Add ``language`` and ``language_probability`` to ``rows``.

    ``declared`` and ``host`` name columns; unknown or null values say nothing.
    A text without letters, or a null one, is judged by the other evidence and
    is ``und`` if that is missing too. The other columns are kept, but for
    earlier ones named like the two results; ``_said``, ``_host``, ``_fit``,
    ``_prior``, ``_ranked`` and ``_best`` must not be among them.
    """
    names = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("language", "language_probability")]
    said, at = _declared(F.col(f"`{declared}`")), F.lower(F.col(f"`{host}`"))
    texts = rows.select(F.col(f"`{text}`").alias("text"), said.alias("language"))
    languages, model = pair_model(texts)
    if not languages:
        return rows.select(*names, F.lit(UNKNOWN).alias("language"), F.lit(1.0).alias("language_probability"))
    said = F.when(said.isin(*languages), said)
    counts, total = host_counts(rows.select(at.alias("host"), said.alias("declared")).where("host IS NOT NULL"), languages)
    counts = stored(counts, "language-priors").withColumnRenamed("host", "_host")
    work = rows.select(*names, said.alias("_said"), at.alias("_host"),
                       _fit_udf(model, unknown_level(texts, model))(F.col(f"`{text}`"), _half(F.col(f"`{text}`"))).alias("_fit"))
    # A row's host was counted with the row in it, so only rows without a host have no prior.
    work = work.join(broadcast_if_small(counts, 100 + 16 * len(languages)), "_host", "left").select(
        *names, "_said", "_host", "_fit", F.when(F.col("of_host").isNotNull(), F.transform(
            host_prior(F.col("of_host"), F.col("of_suffix"), total, languages, F.col("_said")), lambda p: F.log(p))).alias("_prior"))
    end = F.substring_index("_host", ".", -1)
    suffix = F.coalesce(*[F.when(end == s, F.lit(x)) for s, x in SUFFIX_LANGUAGE.items() if x in languages],
                        F.lit(None).cast("string"))
    others = max(len(languages) - 1, 1)

    def heard(value: Column, language: str, right: float) -> Column:
        return F.when(value.isNull(), 0.0).when(value == language, np.log(right).item()).otherwise(
            np.log((1 - right) / others).item())

    even = np.log(1 / len(languages)).item()
    scores = [F.col("_fit")[i] + heard(F.col("_said"), x, DECLARED_RIGHT) + heard(suffix, x, SUFFIX_RIGHT)
              + F.coalesce(F.col("_prior")[i], F.lit(even)) for i, x in enumerate(languages)]
    silent = F.col("_said").isNull() & suffix.isNull() & F.col("_prior").isNull() & (F.col("_fit")[len(languages)] == 0)
    # What markup and suffix say of a text in no language is as good as any guess.
    scores.append(F.when(silent, 0.0).otherwise(
        F.col("_fit")[len(languages)] + F.when(F.col("_said").isNull(), 0.0).otherwise(even)
        + F.when(suffix.isNull(), 0.0).otherwise(even) + np.log(UNKNOWN_PRIOR).item()))
    ranked = F.array(*[F.struct(s.alias("score"), F.lit(x).alias("language")) for s, x in zip(scores, [*languages, UNKNOWN])])
    work = work.select(*names, ranked.alias("_ranked")).select(*names, "_ranked", F.array_max("_ranked").alias("_best"))
    mass = F.aggregate("_ranked", F.lit(0.0), lambda a, x: a + F.exp(x["score"] - F.col("_best")["score"]))
    return work.select(*names, F.col("_best")["language"].alias("language"), (1 / mass).alias("language_probability"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence in raw pages (``page_id``, ``url``, ``html``): ``text``, ``declared`` and ``host`` for :func:`identify`."""
    body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    return pages.select("page_id", body.alias("text"),
                        F.regexp_extract("html", r"(?i)<html[^>]*?\slang=[\"']?([A-Za-z]{2})", 1).alias("declared"),
                        F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1)).alias("host"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows in none of the languages; the identified language replaces ``lang``."""
    found = identify(docs, "text", "lang", "source").where(F.col("language") != UNKNOWN)
    return found.select(*[F.col("language").alias("lang") if c == "lang" else F.col(f"`{c}`") for c in docs.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``declared``, ``language``, ``probability`` and ``kept``."""
    found = identify(read_table(spark, data_dir, "documents"), "text", "lang", "source")
    return found.select("doc_id", F.col("lang").alias("declared"), "language",
                        F.col("language_probability").alias("probability"), (F.col("language") != UNKNOWN).alias("kept"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``pages``: ``page_id``, ``host``, ``declared``, ``language``, ``probability`` and ``kept``."""
    found = identify(page_evidence(read_table(spark, data_dir, "pages")), "text", "declared", "host")
    return found.select("page_id", "host", F.nullif("declared", F.lit("")).alias("declared"), "language",
                        F.col("language_probability").alias("probability"), (F.col("language") != UNKNOWN).alias("kept"))
