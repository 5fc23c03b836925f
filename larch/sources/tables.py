"""Declared schemas of the warehouse tables and a Parquet loader.

Each table lives in ``<data_dir>/<name>.parquet``. Reading with the declared
schema skips footer inference and fails fast when a landed file drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Silver hospital layer, app catalogue, student roster, supply stock, and the
# order star schema used by the sales reports.
SCHEMAS = {
    "hospitals": "HospitalID BIGINT, HospitalName STRING, City STRING, Beds INT",
    "staffs": "staffID BIGINT, HospitalID BIGINT, Role STRING, status INT, "
              "StaffName STRING, HireDate DATE",
    "patients": "PatientID BIGINT, Name STRING, StartDate DATE, formatted_date DATE, "
                "DateOfBirth STRING, Gender STRING, City STRING",
    "treatments": "TreatmentID BIGINT, PatientID BIGINT, TreatmentType STRING, "
                  "Cost DECIMAL(12,2), TreatmentDate DATE",
    "visits": "visitID BIGINT, TreatmentID BIGINT, staffID BIGINT, Diagnosis STRING, "
              "VisitDate TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, Notes STRING",
    "patient_feed": "change_id BIGINT, PatientID BIGINT, op STRING, Name STRING, "
                    "City STRING, changed_at TIMESTAMP_NTZ, batch_id INT",
    "apps": "App STRING, Category STRING, Rating DOUBLE, Reviews INT, Size STRING, "
            "Installs STRING, Type STRING, Price STRING, Content_Rating STRING, "
            "Genres STRING, Last_Updated STRING, Current_Ver STRING, Android_Ver STRING",
    "app_reviews": "App STRING, Translated_Review STRING, Sentiment STRING, "
                   "Sentiment_Polarity DOUBLE, Sentiment_Subjectivity DOUBLE",
    "students": "id BIGINT, name STRING, nationality STRING, city STRING, "
                "latitude DOUBLE, longitude DOUBLE, gender STRING, ethnic_group STRING, "
                "age INT, english_grade DOUBLE, math_grade DOUBLE, sciences_grade DOUBLE, "
                "language_grade DOUBLE, portfolio_rating INT, coverletter_rating INT, "
                "refletter_rating INT",
    "supply_stock": "ProductID BIGINT, LocationID BIGINT, Shelf STRING, Bin STRING, "
                    "Quantity INT",
    "supply_transfers": "transfer_id BIGINT, ProductID BIGINT, FromLocationID BIGINT, "
                        "ToLocationID BIGINT, Quantity INT, requested_at TIMESTAMP_NTZ",
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
                "c_mktsegment STRING",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, "
            "p_size INT, p_retailprice DOUBLE",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, "
              "o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
                "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
                "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
              "value DOUBLE, props STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).visits`` reads ``d/visits.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
