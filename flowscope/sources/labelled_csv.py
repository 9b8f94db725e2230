"""Reading the raw day files of labelled flows.

Each file is CSV with a header under the extractor's own column names. The header
is compared with the expected one, so a file with other or reordered columns fails
instead of putting values into the wrong columns. Text may hold line breaks, so a
file is read by one task; :mod:`flowscope.plans.load_days` therefore stores the
rows once as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.functions import base_name, file_stem
from flowscope.functions import taxonomy as tx
from flowscope.sources.tables import LABELLED_FLOWS_SCHEMA

# Columns of a day file in order; all but the last column of the flow table.
DAY_COLUMNS: list[str] = [
    "id", *[tx.TRAINING_FLOW_TIME if c == tx.LIVE_FLOW_TIME else c for c in tx.LIVE_COLUMNS], "Attempted Category",
]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# How the files are written: quotes inside quoted text are doubled, and white space counts.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_labelled_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Flows of all ``*.csv`` files in ``folder``, with their file's name and day.

    Columns and types are those of the flow table, plus ``day``. ``source_file`` is
    the name as it stands in the folder, with spaces and ``+`` and ``%`` signs.
    Empty fields and empty text are NULL. Reading a file whose header differs, or a
    value that doesn't have its column's type, raises an error.
    """
    fields = LABELLED_FLOWS_SCHEMA.fields[:-1]
    schema = T.StructType([T.StructField(raw, f.dataType) for raw, f in zip(DAY_COLUMNS, fields, strict=True)])
    rows = (spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", False).option("multiLine", True)
            .option("mode", "FAILFAST").option("pathGlobFilter", "*.csv").csv(folder))

    def value(raw: str, field: T.StructField):
        column = F.col(f"`{raw}`")
        return (F.nullif(column, F.lit("")) if field.dataType == T.StringType() else column).alias(field.name)

    name = base_name(F.col("_metadata.file_path"))
    return rows.select(*map(value, DAY_COLUMNS, fields), name.alias("source_file")).withColumn("day", file_stem("source_file"))
