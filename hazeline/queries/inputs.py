"""Input loaders that also configure the session, since a query may receive any SparkSession."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.schemas import PAYLOADS
from hazeline.session import allow_duplicate_json_keys
from hazeline.sources.tables import load


def load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed API responses and, like ``build_session``, allow duplicate JSON keys."""
    allow_duplicate_json_keys(spark)
    return load(spark, data_dir, PAYLOADS)
