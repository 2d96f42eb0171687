"""CSV intake: columns bound by header name, broken records set aside.

Deliveries may order their columns differently from file to file, so the header
of each file decides which field belongs to which column. A record is broken if
its number of fields differs from its header's or a field does not have its
column's type. Good records and broken ones together are all records.

A record is one line. Fields may be quoted, with doubled quotes inside; an empty
field is null and a quoted empty field is an empty text; spaces stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

from carbonlens.functions.names import quote
from carbonlens.sources.store import TableStore

#: A character that no text file holds stands for null, so that quoted empty fields stay texts.
READ_OPTIONS = {"escape": '"', "nullValue": "\x01", "emptyValue": "", "mode": "PERMISSIVE", "maxCharsPerColumn": "-1",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "columnNameOfCorruptRecord": "_broken"}
QUARANTINE = ["file", "raw", "reason"]


def header_fields(line: Column, sep: str) -> Column:
    return F.split(F.regexp_replace(line, '^﻿|"', ""), F.concat(F.lit(r"\Q"), F.lit(sep), F.lit(r"\E")))


def read_records(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """All records under ``path`` with the columns of ``schema``, and ``file``, ``raw`` and ``reason``.

    ``reason`` is null for a good record; a broken one says what is wrong. Columns
    that only the files have are left out. A file without a header that names all
    columns gives broken records only.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("raw")).where("raw <> ''")
    fields = header_fields(F.col("raw"), sep)
    named = reduce(Column.__and__, (F.array_contains(fields, c) for c in schema.fieldNames()))
    headers = lines.where(F.contains("raw", F.lit(schema.fieldNames()[0])) & named).groupBy("file").agg(F.min("raw").alias("header"))
    # Files differ in number, headers hardly: one parse for each order of columns.
    known = [r["header"] for r in headers.select("header").distinct().collect()]
    records = lines.join(headers, "file", "left").where(F.col("header").isNull() | (F.col("raw") != F.col("header")))
    parts = [records.where(F.col("header") == header).select(*QUARANTINE[:2], *_typed(header, schema, sep)) for header in known]
    parts.append(records.where(F.col("header").isNull()).select(
        *QUARANTINE[:2], *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields), F.lit("no header").alias("reason")))
    return reduce(DataFrame.unionByName, parts)


def _typed(header: str, schema: StructType, sep: str) -> list[Column]:
    """The columns of ``schema`` from a record under ``header``, and why it is broken."""
    fields = header.removeprefix("﻿").replace('"', "").split(sep)
    texts = ", ".join(f"{quote(f)} STRING" for f in [*fields, "_broken"])
    record = F.from_csv("raw", texts, {**READ_OPTIONS, "sep": sep})
    columns, wrong = [], [F.when(record["_broken"].isNotNull(), F.lit("number of fields"))]
    for field in schema.fields:
        text = record[field.name]
        value = text if isinstance(field.dataType, StringType) else text.try_cast(field.dataType)
        columns.append(value.alias(field.name))
        if value is not text:
            wrong.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{field.name} is no {field.dataType.simpleString()}")))
    return [*columns, F.coalesce(*wrong).alias("reason")]


def take_in(store: TableStore, path: str, schema: StructType, name: str, sep: str = ",") -> DataFrame:
    """Store the good records under ``path`` as table ``name`` and the broken ones as ``name``_quarantine."""
    records = read_records(store.spark, path, schema, sep)
    store.write_parquet(records.where("reason IS NOT NULL").select(*QUARANTINE), f"{name}_quarantine")
    return store.write_parquet(records.where("reason IS NULL").select(*map(quote, schema.fieldNames())), name)
