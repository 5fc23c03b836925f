"""App catalogue and review jobs: listings, ratings, sentiment and review text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from larch.functions import strings as S
from larch.functions.numbers import nan_to_null, rating_band
from larch.operators.quality import raw_csv_profile
from larch.session import cut_lineage, run_dir
from larch.sources.csv import APPS_DECLARED, REVIEWS_DECLARED, read_csv_raw
from larch.sources.sinks import publish_table, write_parquet
from larch.sources.tables import Tables

NAN_TEXT = "nan"   # the review placeholder the source writes for an empty review


def with_declared_types(df: DataFrame, ddl: str) -> DataFrame:
    """Cast to a declared schema; a value that does not fit becomes null."""
    schema = T.StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def listings(t: Tables) -> DataFrame:
    """App listings in declared types, with the derived listing columns."""
    apps = with_declared_types(t.apps, APPS_DECLARED)
    return apps.withColumns({
        "rating_x_reviews": F.col("Rating") * F.col("Reviews"),
        "app_name": F.col("App"),
        "owner": F.lit("catalog"),
    })


def app_catalog_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating and matched review rows per app over distinct listings ⋈ reviews.

    Each listing of an app joins the same k reviews, so the join is never
    materialised: the mean over joined rows equals the mean over the app's
    distinct listings, and the matched rows are listings × k. Popular apps
    with many reviews therefore cost one partial-aggregated count. The listings,
    with their derived columns, are published as ``app_listings`` and the
    result as ``app_ratings``.
    """
    t = Tables(spark, data_dir)
    apps = publish_table(listings(t).distinct(), "app_listings")
    reviews = with_declared_types(t.app_reviews, REVIEWS_DECLARED)
    per_app = apps.groupBy("App").agg(F.avg(nan_to_null(F.col("Rating"))).alias("AvgRating"),
                                      F.count(F.lit(1)).alias("_listings"))
    review_counts = reviews.groupBy("App").agg(F.count(F.lit(1)).alias("_k"))
    result = (per_app.join(review_counts, "App", "left")
                     .select("App", "AvgRating",
                             (F.col("_listings") * F.coalesce("_k", F.lit(0))).cast("bigint").alias("ReviewRows")))
    return publish_table(result, "app_ratings")


APP_CATALOG_ENRICHMENT_SQL = """
WITH a AS (SELECT DISTINCT * FROM apps)
SELECT a.App, AVG(CASE WHEN isnan(a.Rating) THEN NULL ELSE a.Rating END) AS AvgRating,
       COUNT(r.App) AS ReviewRows
FROM a LEFT JOIN app_reviews r ON a.App = r.App GROUP BY a.App
"""


def app_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating band of each distinct listing: Average, Good, Excellent or the rating as text."""
    apps = Tables(spark, data_dir).apps.distinct()
    return apps.select("App", "Rating", "Reviews", rating_band(F.col("Rating")).alias("band"))


def app_dedup_category_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing per (Category, Rating); which one is free, but all fields from one row."""
    apps = Tables(spark, data_dir).apps
    return apps.dropDuplicates(["Category", "Rating"]).select("Category", "Rating", "App", "Reviews")


def app_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: positive, negative, neutral review counts and mean polarity."""
    r = Tables(spark, data_dir).app_reviews
    s = F.col("Sentiment")
    return r.groupBy("App").agg(
        F.count_if(s == "Positive").alias("positive"),
        F.count_if(s == "Negative").alias("negative"),
        F.count_if(s == "Neutral").alias("neutral"),
        F.avg(nan_to_null(F.col("Sentiment_Polarity"))).alias("avg_polarity"))


APP_SENTIMENT_SUMMARY_SQL = """
SELECT App, COUNT(*) FILTER (WHERE Sentiment = 'Positive') AS positive,
       COUNT(*) FILTER (WHERE Sentiment = 'Negative') AS negative,
       COUNT(*) FILTER (WHERE Sentiment = 'Neutral') AS neutral,
       AVG(CASE WHEN isnan(Sentiment_Polarity) THEN NULL ELSE Sentiment_Polarity END) AS avg_polarity
FROM app_reviews GROUP BY App
"""


def category_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category over distinct listings: distinct apps, mean rating, rating × reviews."""
    apps = Tables(spark, data_dir).apps.distinct()
    rating = nan_to_null(F.col("Rating"))
    return apps.groupBy("Category").agg(
        F.count_distinct("App").alias("n_apps"),
        F.avg(rating).alias("avg_rating"),
        F.sum(rating * F.col("Reviews").cast("double")).alias("weighted"))


CATEGORY_RATING_STATS_SQL = """
WITH a AS (SELECT DISTINCT * FROM apps)
SELECT Category, COUNT(DISTINCT App) AS n_apps,
       AVG(CASE WHEN isnan(Rating) THEN NULL ELSE Rating END) AS avg_rating,
       SUM(CASE WHEN isnan(Rating) THEN NULL ELSE Rating END * CAST(Reviews AS DOUBLE)) AS weighted
FROM a GROUP BY Category
"""


def apps_sorted_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listings ordered by Current_Ver as text, highest first, nulls last."""
    apps = Tables(spark, data_dir).apps.select("App", "Current_Ver")
    # Ties are free; ordering them by App too lets the range partitioning of the
    # sort split a version string shared by many listings across tasks.
    return apps.orderBy(F.desc_nulls_last("Current_Ver"), F.asc_nulls_last("App"))


# --------------------------------------------------------------------------
# Review text
# --------------------------------------------------------------------------

def review_texts(t: Tables, *columns: str) -> DataFrame:
    """Review texts other than null and the 'nan' placeholder (repeats kept), after the given columns."""
    text = F.col("Translated_Review")
    return t.app_reviews.where(text.isNotNull() & (text != NAN_TEXT)).select(*columns, "Translated_Review")


def review_email_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every e-mail address in review texts with its number of occurrences."""
    r = Tables(spark, data_dir).app_reviews.where(F.col("Translated_Review").isNotNull())
    found = r.select(F.explode(S.emails(F.col("Translated_Review"))).alias("email"))
    return found.groupBy("email").agg(F.count(F.lit(1)).alias("occurrences"))


REVIEW_EMAIL_EXTRACTION_SQL = f"""
SELECT email, COUNT(*) AS occurrences FROM (
  SELECT unnest(regexp_extract_all(Translated_Review, '{S.EMAIL_PATTERN}')) AS email
  FROM app_reviews WHERE Translated_Review IS NOT NULL) GROUP BY email
"""


def review_words_with_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of two or more characters starting with a or A, with their counts."""
    r = review_texts(Tables(spark, data_dir))
    found = r.select(F.explode(S.words_with_prefix(F.col("Translated_Review"))).alias("word"))
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


REVIEW_WORDS_WITH_PREFIX_SQL = f"""
SELECT word, COUNT(*) AS occurrences FROM (
  SELECT unnest(regexp_extract_all(Translated_Review, '{S.WORD_PATTERN}')) AS word
  FROM app_reviews WHERE Translated_Review IS NOT NULL AND Translated_Review <> 'nan')
WHERE left(word, 1) IN ('a', 'A') AND length(word) >= 2 GROUP BY word
"""


def review_vowels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case ASCII vowels of each distinct review text, in order."""
    r = review_texts(Tables(spark, data_dir)).distinct()
    return r.select("Translated_Review", S.vowels(F.col("Translated_Review")).alias("vowels"))


REVIEW_VOWELS_SQL = """
SELECT Translated_Review, regexp_extract_all(Translated_Review, '[aeiou]') AS vowels
FROM (SELECT DISTINCT Translated_Review FROM app_reviews
      WHERE Translated_Review IS NOT NULL AND Translated_Review <> 'nan')
"""


def review_char_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each code point over all review texts."""
    r = review_texts(Tables(spark, data_dir))
    chars = r.select(F.explode(S.characters(F.col("Translated_Review"))).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("occurrences"))


REVIEW_CHAR_FREQUENCY_SQL = """
SELECT ch, COUNT(*) AS occurrences FROM (
  SELECT unnest(regexp_extract_all(Translated_Review, '(?s).')) AS ch
  FROM app_reviews WHERE Translated_Review IS NOT NULL AND Translated_Review <> 'nan') GROUP BY ch
"""


def review_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-folded word counts over all reviews, and the number of reviews holding each."""
    r = review_texts(Tables(spark, data_dir))
    words = S.folded_words(F.col("Translated_Review"))

    def with_first(held: Column) -> Column:
        """Each word, and whether it is the first of its kind in the review."""
        return F.transform(held, lambda word, at: F.struct(
            word.alias("word"), (F.array_position(held, word) == at + 1).alias("first")))

    # As a lambda's argument the words are extracted once, not again for each of them.
    return (r.select(F.inline(F.transform(F.array(words), with_first)[0])).groupBy("word")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("n_reviews")))


REVIEW_WORD_FREQUENCY_SQL = f"""
WITH r AS (SELECT list_transform(regexp_extract_all(Translated_Review, '{S.WORD_PATTERN}'), lambda x: lower(x)) AS w
           FROM app_reviews WHERE Translated_Review IS NOT NULL AND Translated_Review <> 'nan'),
o AS (SELECT unnest(w) AS word FROM r),
h AS (SELECT unnest(list_distinct(w)) AS word FROM r)
SELECT o.word, o.n AS occurrences, h.n AS n_reviews
FROM (SELECT word, COUNT(*) AS n FROM o GROUP BY word) o
JOIN (SELECT word, COUNT(*) AS n FROM h GROUP BY word) h ON o.word = h.word
"""


APP_RATING_BANDS_SQL = """
SELECT App, Rating, Reviews,
       CASE WHEN Rating IS NULL OR isnan(Rating) THEN NULL
            WHEN Rating > 4.3 AND Rating <= 4.5 THEN 'Average'
            WHEN Rating > 4.5 AND Rating <= 4.8 THEN 'Good'
            WHEN Rating > 4.8 THEN 'Excellent'
            ELSE CAST(Rating AS VARCHAR) END AS band
FROM (SELECT DISTINCT * FROM apps)
"""


def app_top_chart(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` apps with the most reviews, highest first; an app counts by its best listing."""
    best = (Tables(spark, data_dir).apps.where("App IS NOT NULL AND Reviews IS NOT NULL")
            .groupBy("App").agg(F.max("Reviews").alias("reviews")))
    order = [F.desc("reviews"), F.asc("App")]
    # Only the n rows of the chart are numbered.
    return (best.orderBy(*order).limit(n)
            .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "App", "reviews")
            .orderBy("position"))


APP_TOP_CHART_SQL = """
SELECT CAST(row_number() OVER (ORDER BY MAX(Reviews) DESC, App) AS INTEGER) AS position, App, MAX(Reviews) AS reviews
FROM apps WHERE App IS NOT NULL AND Reviews IS NOT NULL GROUP BY App ORDER BY position LIMIT 20
"""


def apps_csv_profile(spark: SparkSession, path: str) -> DataFrame:
    """Profile the listings' CSV files before a schema is declared; see :func:`raw_csv_profile`."""
    return raw_csv_profile(read_csv_raw(spark, path))


def build_word_index(reviews: DataFrame, path: str) -> DataFrame:
    """Write where each word stands: ``word``, ``review``, ``App`` and ``position``, sorted by word.

    ``reviews`` are numbered as they are read. A frequent word is spread over
    several files, and a search reads only those of its words.
    """
    places = (reviews.select(F.monotonically_increasing_id().alias("review"), "App", "Translated_Review")
              .select("review", "App", F.posexplode(S.folded_words(F.col("Translated_Review"))).alias("position", "word")))
    write_parquet(cut_lineage(places).repartitionByRange("word", "review").sortWithinPartitions("word", "review", "position"), path)
    return reviews.sparkSession.read.parquet(path)


def find_phrases(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """(``phrase``, ``App``, ``occurrences``, ``reviews``) of phrases found in a word index.

    A phrase stands where each of its words stands as far from the place as
    within the phrase, so every hit votes for the place where its phrase would
    begin. Case and what is between words do not matter; occurrences may overlap.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", S.folded_words(F.col("phrase")).alias("words")).where("size(words) > 0")
    asked = asked.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("at", "word"))
    # The phrases are the caller's own list; their words as values let the scan skip files.
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    hits = index.where(F.col("word").isin(wanted)).join(F.broadcast(asked), "word")
    found = (hits.groupBy("phrase", "length", "App", "review", (F.col("position") - F.col("at")).alias("begin"))
             .agg(F.count(F.lit(1)).alias("n")).where("n = length"))
    return (found.groupBy("phrase", "App", "review").agg(F.count(F.lit(1)).alias("n")).groupBy("phrase", "App")
            .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("reviews")))


def review_phrase_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = (
        "battery drain", "easy to use", "fix", "again again")) -> DataFrame:
    """How often each phrase occurs in the reviews of each app."""
    index = build_word_index(review_texts(Tables(spark, data_dir), "App"), f"{run_dir(spark, 'review_word_index')}/words")
    return find_phrases(index, phrases)
