"""Read corpus tables and validate their required columns."""

from pyspark.sql import DataFrame, SparkSession

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the file or directory `<name>.parquet`, raising if any `REQUIRED_COLUMNS` are missing."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return df
