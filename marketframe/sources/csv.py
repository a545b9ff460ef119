"""CSV feed files with a header row.

Feed files are read with every column as text, so codes such as ``0050``
keep their leading zeros and dirty values reach the cleaning expressions
unchanged. Columns are picked by header name and renamed in one ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def read_feed_csv(spark: SparkSession, paths: list[str], header_map: dict[str, str],
                  file_col: str | None = "file_name") -> DataFrame:
    """Read CSV feed files into text columns named by ``header_map``.

    ``header_map`` maps each header of the file to an output column, in output
    order. A header missing from the files is an error. Paths that do not exist
    are skipped, and when none exists the result is an empty frame with the
    output columns. With ``file_col`` the name of each row's file is added.
    """
    out_cols = list(header_map.values()) + ([file_col] if file_col else [])
    present = [p for p in paths if _exists(spark, p)]
    if not present:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in out_cols])
        return spark.createDataFrame([], schema)
    df = spark.read.option("header", True).option("inferSchema", False).csv(present)
    missing = [h for h in header_map if h not in df.columns]
    if missing:
        raise ValueError(f"feed files lack the columns {missing}")
    cols = [F.col(f"`{h}`").cast("string").alias(o) for h, o in header_map.items()]
    if file_col:
        cols.append(F.col("_metadata.file_name").alias(file_col))
    return df.select(*cols)
