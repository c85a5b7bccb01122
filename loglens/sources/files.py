"""File sources and sinks: partitioned tables, packed small files, codec rewrites,
folder inventories and mixed folders told apart by file name.

All reads go through Spark's file sources (``text``, ``csv``, ``binaryFile``,
``parquet``), which list, split and pack files in parallel; nothing is read on
the driver.  Paths are always arguments.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.operators.lookup import lookup
from loglens.session import scratch_path

CODEC_EXTENSIONS = {"gzip": ".gz", "bzip2": ".bz2", "none": ""}


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder, unique to this run."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


# ---------------------------------------------------------------------------
# partitioned tables


def write_partitioned(df: DataFrame, path: str, levels: Sequence[str]) -> None:
    """Write Parquet with one folder level per column, ``column=value``.

    Rows are first gathered by folder in pieces of about the advised size, so small folders
    get one file and a large one is written by many tasks.
    """
    gathered = df.hint("rebalance", *[F.col(c) for c in levels])
    gathered.write.mode("overwrite").partitionBy(*levels).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str]) -> DataFrame:
    """Read a partitioned folder back with the partition columns in their original types.

    Giving the schema stops partition values such as ``2026-03-01`` from being
    inferred as dates; ``__HIVE_DEFAULT_PARTITION__`` folders come back as null.
    """
    return spark.read.schema(schema).parquet(path).select(*columns)


def partition_folders(spark: SparkSession, path: str) -> DataFrame:
    """The distinct leaf folders of a partitioned table, relative to ``path``."""
    rel = relative_path(F.col("path"), path)
    return list_files(spark, path).select(F.regexp_replace(rel, "/[^/]*$", "").alias("folder")).distinct()


# ---------------------------------------------------------------------------
# delimited text and plain formats


def delimited_scan(spark: SparkSession, path: str, sep: str, schema: str | StructType) -> DataFrame:
    """Positional fields split on ``sep`` (one or more characters, such as ``::``),
    typed by ``schema``; quotes are ordinary characters and bad fields become null."""
    return spark.read.schema(schema).option("sep", sep).option("quote", "").option("mode", "PERMISSIVE").csv(path)


def write_format(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` as parquet, json, csv or text; text needs one string column, so
    wider rows are written as one JSON line each."""
    if fmt == "text" and (len(df.columns) != 1 or df.schema.fields[0].dataType.simpleString() != "string"):
        df = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
    df.write.mode(mode).format(fmt).save(path)


# ---------------------------------------------------------------------------
# relative paths


def relative_path(file_path: Column, root: str) -> Column:
    """The part of a file URI below ``root``; works for ``file:`` and cluster URIs alike."""
    marker = posixpath.normpath(root.rstrip("/")).split(":", 1)[-1]
    tail = F.substring_index(file_path, marker.rstrip("/") + "/", -1)
    return F.regexp_replace(tail, "^/+", "")


# ---------------------------------------------------------------------------
# small files


def _packing_session(spark: SparkSession, task_bytes: int = 4 << 20) -> SparkSession:
    """A session whose scans put ``task_bytes`` of files into a task.

    Spark packs files into tasks by session settings that count every file as 4 MiB at
    least.  In this session only bytes count, so the number of tasks follows the bytes.
    """
    packed = spark.newSession()
    packed.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    packed.conf.set("spark.sql.files.openCostInBytes", 0)
    packed.conf.set("spark.sql.files.minPartitionNum", 1)
    return packed


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as a binary-file scan, many files to a task."""
    return _packing_session(spark).read.format("binaryFile").option("recursiveFileLookup", "true").load(root)


def empty_files(files: DataFrame, root: str) -> DataFrame:
    """Paths below ``root`` of the files without content, which Spark lists but never reads.

    ``files`` is a binary-file scan of the folder.  Only names are compared; like Spark's own
    listing of a folder, they pass through the driver.
    """
    names = [(unquote(path),) for path in files.inputFiles()]
    listed = files.sparkSession.createDataFrame(names, "path string").select(relative_path(F.col("path"), root).alias("path"))
    return listed.join(files.select(relative_path(F.col("path"), root).alias("path")), "path", "left_anti")


def pack_files(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Pack every file under ``src`` into a few container files of (file_name, content) records.

    Each file is one record, never split.  The number of containers is the total
    size over ``target_bytes``; the total comes from the listing, not the bytes.  An empty
    file gives a record with empty content.
    """
    listing = list_files(spark, src)
    total = listing.agg(F.sum("length")).first()[0] or 0
    parts = max(1, -(-int(total) // target_bytes))
    empty = empty_files(listing, src).select("path", F.lit(b"").alias("content"))
    records = listing.select("path", "content").unionByName(empty)
    records = records.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
    records.repartition(parts).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def scan_small_files(spark: SparkSession, folder: str, task_bytes: int = 4 << 20) -> DataFrame:
    """(file_name, line) of all text files under ``folder``, many files to a task."""
    lines = _packing_session(spark, task_bytes).read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


# ---------------------------------------------------------------------------
# codecs


def strip_codec_extension(name: Column) -> Column:
    return F.regexp_replace(name, r"\.(gz|bz2|deflate|lz4|snappy|zst)$", "")


def recompress(spark: SparkSession, src: str, dst: str, codec: str = "gzip") -> DataFrame:
    """Rewrite a folder of text files with another codec, line for line.

    Each input's codec is found from its extension by the text source.  Lines are
    written under one folder per input file (its path without the old codec
    extension) with the new codec, whose extension the writer adds.  No shuffle:
    each task writes the lines it read, in order.  Returns (file_name, line) read
    back from ``dst``.
    """
    if codec not in CODEC_EXTENSIONS:
        raise ValueError(f"codec must be one of {sorted(CODEC_EXTENSIONS)}")
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(src)
    named = lines.select(strip_codec_extension(relative_path(F.col("_metadata.file_path"), src)).alias("file_name"), "value")
    named.write.mode("overwrite").option("compression", codec).partitionBy("file_name").text(dst)
    back = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(dst)
    return back.select("file_name", F.col("value").alias("line"))


# ---------------------------------------------------------------------------
# inventory


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every regular file under ``root`` with its relative path and length in bytes.

    Only the listing is read (the content column is pruned); files and folders
    starting with ``.`` or ``_`` are skipped, as Spark's listing does.
    """
    listing = list_files(spark, root)
    found = listing.select(relative_path(F.col("path"), root).alias("path"), F.col("length").cast("long").alias("length"))
    return found.unionByName(empty_files(listing, root).withColumn("length", F.lit(0).cast("long")))


# ---------------------------------------------------------------------------
# mixed folder joined by file name


def tagged_file_join(spark: SparkSession, folder: str, fact_prefix: str = "order") -> DataFrame:
    """Join order files and product files of one folder by product id.

    Files whose names start with ``fact_prefix`` hold ``order_id, product_id,
    amount``; the others ``product_id, name``; all tab-separated.  Order lines keep
    their place even without a product, and never multiply: products are reduced
    to one name per id first.
    """
    raw = spark.read.option("sep", "\t").option("quote", "").csv(folder, schema="c0 string, c1 string, c2 string")
    tagged = raw.withColumn("__is_fact", F.col("_metadata.file_name").startswith(fact_prefix))
    facts = tagged.where("__is_fact").select(
        F.col("c0").try_cast("bigint").alias("order_id"),
        F.col("c1").try_cast("bigint").alias("product_id"),
        F.col("c2").try_cast("bigint").alias("amount"),
    )
    products = tagged.where(~F.col("__is_fact")).select(
        F.col("c0").try_cast("bigint").alias("product_id"), F.col("c1").alias("product_name")
    )
    names = products.groupBy("product_id").agg(F.max("product_name").alias("product_name"))
    return lookup(facts, names, "product_id", "left").select("order_id", "product_name", "amount")
