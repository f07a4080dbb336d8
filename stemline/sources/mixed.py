"""Parquet folders whose files disagree on their columns and types."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from stemline.functions.text import number_from_text

# Footers read at the same time; each is a few kilobytes, so the wait counts, not the work.
FOOTERS_AT_ONCE = 32


def files_by_schema(spark: SparkSession, folder: str) -> list[list[str]]:
    """The files of a Parquet folder, grouped by the schema that each states in its footer."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.parquet.hadoop

    def described(uri: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        reader = hadoop.ParquetFileReader.open(hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            return reader.getFooter().getFileMetaData().getSchema().toString(), path.toString()
        finally:
            reader.close()

    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for schema, path in pool.map(described, spark.read.schema("none int").parquet(folder).inputFiles()):
            groups.setdefault(schema, []).append(path)
    return [groups[schema] for schema in sorted(groups)]


def _as_type(name: str, kind: DataType, wanted: DataType) -> Column:
    if isinstance(kind, StringType) and isinstance(wanted, DoubleType):
        return number_from_text(name).alias(name)
    return F.col(name).try_cast(wanted).alias(name)


def read_mixed_folder(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All rows of a folder of differing files, with the columns and types of ``schema`` (a type or a DDL string).

    Files with the same schema are read together, with their own types, and then turned into the wanted ones: text
    becomes a number if it reads as one, and values that do not fit become null. A column that a file lacks is null
    in its rows; columns that ``schema`` does not name are left out.
    """
    out = spark.createDataFrame([], schema)
    schema = out.schema
    for files in files_by_schema(spark, folder):
        rows = spark.read.option("basePath", folder).parquet(*files)
        kinds = {f.name: f.dataType for f in rows.schema}
        out = out.unionByName(rows.select(*[
            _as_type(f.name, kinds[f.name], f.dataType) if f.name in kinds else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema]))
    return out


def unify_folder(spark: SparkSession, folder: str, output: str, schema: StructType | str) -> DataFrame:
    """Write a folder of differing files anew, with the columns and types of ``schema`` in every file, and read it.

    The old folder stays as it is. ``output`` must not exist yet.
    """
    read_mixed_folder(spark, folder, schema).write.parquet(output)
    return spark.read.schema(schema).parquet(output)
