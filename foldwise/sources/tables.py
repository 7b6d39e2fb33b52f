"""Plain table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The categorical columns of the subscriber export, in file order.
CATEGORICAL_COLUMNS = (
    "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


# Standard quoting, blanks kept, and an unquoted empty field for null beside "" for empty text.
CSV_TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_labeled_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write headed CSV text from which ``read_labeled_csv`` gets every value back."""
    df.write.mode(mode).options(**CSV_TEXT).csv(path)
    return path


def read_labeled_csv(spark: SparkSession, path: str, schema: T.StructType, target: str, key: str = "customerID") -> DataFrame:
    """Headed CSV with declared column types, with ``valid`` in front of the columns of ``schema``.

    Whole records come back as they were written.  A record with too few or too many fields, or with text where
    a number belongs, is not bent to fit: ``valid`` is false, only its ``key`` is kept, and its text goes unchanged to the
    table ``broken`` in the folder ``target``.  Quoted text may hold line breaks, so a file is read by one task; export many files.
    """
    text = "_broken_record"
    # An unquoted empty field is read as nullValue; as no text has that value, quoted empty text stays apart from it.
    rows = (spark.read.options(**CSV_TEXT, nullValue="\0", multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=text)
            .schema(T.StructType([*schema.fields, T.StructField(text, T.StringType())])).csv(path))
    # Stored with all columns: a record is checked only as far as it is read.
    rows.write.parquet(f"{target}/records")
    rows = spark.read.schema(rows.schema).parquet(f"{target}/records")
    whole = F.col(text).isNull()
    rows.where(~whole).select(key, F.col(text).alias("record")).write.parquet(f"{target}/broken")
    return rows.select(whole.alias("valid"), *[
        F.col(f"`{c}`") if c == key else F.when(whole, F.col(f"`{c}`")).alias(c) for c in schema.names])
