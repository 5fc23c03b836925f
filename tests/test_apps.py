import os

import pytest

from larch.plans import apps as a
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same, duck

CASES = [
    (a.app_catalog_enrichment, a.APP_CATALOG_ENRICHMENT_SQL),
    (a.app_rating_bands, a.APP_RATING_BANDS_SQL),
    (a.app_sentiment_summary, a.APP_SENTIMENT_SUMMARY_SQL),
    (a.category_rating_stats, a.CATEGORY_RATING_STATS_SQL),
    (a.review_email_extraction, a.REVIEW_EMAIL_EXTRACTION_SQL),
    (a.review_words_with_prefix, a.REVIEW_WORDS_WITH_PREFIX_SQL),
    (a.review_vowels, a.REVIEW_VOWELS_SQL),
    (a.review_char_frequency, a.REVIEW_CHAR_FREQUENCY_SQL),
    (a.review_word_frequency, a.REVIEW_WORD_FREQUENCY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, fn, sql, which):
    d = os.path.join(DATA_ROOT, which)
    assert_same(fn(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dedup_category_rating_keeps_one_real_row_per_pair(spark, which):
    import math
    d = os.path.join(DATA_ROOT, which)
    con = duck(d)
    source = set()
    for cat, rating, app, reviews in con.execute("SELECT Category, Rating, App, Reviews FROM apps").fetchall():
        r = "nan" if rating is not None and math.isnan(rating) else rating
        source.add((cat, r, app, reviews))
    pairs = {(c, r) for c, r, _, _ in source}
    got = a.app_dedup_category_rating(spark, d).collect()
    keyed = [(g.Category, "nan" if g.Rating is not None and math.isnan(g.Rating) else g.Rating,
              g.App, g.Reviews) for g in got]
    assert len(keyed) == len(pairs)
    assert {(c, r) for c, r, _, _ in keyed} == pairs
    assert all(row in source for row in keyed)


def test_apps_sorted_by_version_order(spark, sf_dir):
    rows = a.apps_sorted_by_version(spark, sf_dir).collect()
    versions = [r.Current_Ver for r in rows]
    present = [v for v in versions if v is not None]
    assert versions[: len(present)] == present
    assert present == sorted(present, key=lambda s: s.encode("utf-8"), reverse=True)
    assert len(rows) == duck(sf_dir).execute("SELECT COUNT(*) FROM apps").fetchone()[0]
