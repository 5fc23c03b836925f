"""CSV readers: raw strings, header names, inferred types, declared schemas.

An empty field is null and a quoted empty field an empty text. Records end with
LF; for files whose records end with CR LF pass ``{"lineSep": None}``, which
turns line breaks inside a field into LF as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larch.sources.sinks import CSV_READ_BACK

APPS_DECLARED = ("App STRING, Category STRING, Rating DOUBLE, Reviews INT, Size STRING, "
                 "Installs STRING, Type STRING, Price STRING, Content_Rating STRING, "
                 "Genres STRING, Last_Updated STRING, Current_Ver STRING, Android_Ver STRING")
REVIEWS_DECLARED = ("App STRING, Translated_Review STRING, Sentiment STRING, "
                    "Sentiment_Polarity DOUBLE, Sentiment_Subjectivity DOUBLE")


def _reader(spark: SparkSession, options: dict | None):
    # A quoted field may hold line breaks, so records are not split at them.
    opts = {**CSV_READ_BACK, "multiLine": "true", **(options or {})}
    return spark.read.options(**{k: v for k, v in opts.items() if v is not None})


def read_csv_raw(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Every field as a string column ``_c0, _c1, ...``; a header line is data."""
    return _reader(spark, options).option("header", "false").csv(path)


def read_csv_header(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Column names from the first line; all values strings."""
    return _reader(spark, options).option("header", "true").csv(path)


def read_csv_inferred(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Header CSV with column types inferred from all records (one extra pass)."""
    return (_reader(spark, options).option("header", "true")
            .option("inferSchema", "true").option("samplingRatio", "1.0").csv(path))


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: str, header: bool = True,
                   options: dict | None = None) -> DataFrame:
    """Apply a declared schema by position; a field that does not parse becomes null.

    PERMISSIVE mode keeps the row. ``NaN`` in a floating column reads as NaN.
    """
    return (_reader(spark, options).schema(schema).option("header", str(header).lower())
            .option("mode", "PERMISSIVE").csv(path))
