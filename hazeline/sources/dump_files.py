"""Read and write dump text files."""

from pyspark.sql import DataFrame, SparkSession

_LINE_END = "\n"


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` as UTF-8 text files to a directory that must not already exist."""
    lines.select("line_text").write.text(path, lineSep=_LINE_END)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files or directories as ``line_text``, with the source path in ``dump_file``."""
    lines = spark.read.text(list(paths), recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path AS dump_file", "value AS line_text")
