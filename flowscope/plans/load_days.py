"""Loading a folder of raw day files into the stored flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import file_stem
from flowscope.sources.labelled_csv import read_labelled_csv
from flowscope.sources.tables import LABELLED_FLOWS_SCHEMA, read_dataset, table_path, write_dataset


def load_days(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Store the flows of all day files as the flow table in ``out_dir``; return it with the day.

    The table has the columns that the preparation job expects, so training can
    start from it. :func:`loaded_files` reports what was loaded.
    """
    table = table_path(out_dir, "labelled_flows")
    write_dataset(read_labelled_csv(spark, folder).select(LABELLED_FLOWS_SCHEMA.names), table)
    return read_dataset(spark, table).withColumn("day", file_stem("source_file"))


def loaded_files(flows: DataFrame) -> DataFrame:
    """Rows and columns of each loaded file, by name."""
    columns = F.lit(len(flows.columns)).alias("columns")
    return flows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select("source_file", "rows", columns).orderBy("source_file")
