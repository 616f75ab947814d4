"""Shared inputs of the click jobs: the replay log and the catalogue.

The normalized log feeds most click jobs, so it is written once per session
and input table as a Parquet table under the checkpoint directory and read
back from there.  The key includes the input's size and modification time,
so a changed input is normalized again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.learners import Catalogue, list_buffers
from quarry.operators.replay import load_catalogue
from quarry.session import scratch_path, ship_package
from quarry.sources.click_log import normalize_click_events, scan_articles
from quarry.sources.tables import SCHEMAS, read_table, table_path

_WRITTEN: dict[tuple, str] = {}


def _stamp(spark: SparkSession, path: str) -> tuple:
    """Number, size and last change of a table's files, on any file system that Spark reads."""
    files = spark.read.format("binaryFile").load(path)
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime")).first())


def written_table(spark: SparkSession, name: str, source: str, build) -> DataFrame:
    """Write ``build()`` once per session and source, then read it back."""
    key = (spark.sparkContext.applicationId, name, source, _stamp(spark, source))
    path = _WRITTEN.get(key)
    if path is None:
        path = scratch_path(spark, name)
        build().write.mode("errorifexists").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def replay_log(spark: SparkSession, data_dir: str, table: str = "click_events") -> DataFrame:
    """The log of a table of click events: deduplicated, validated, numbered in file order; with visitor_id if the table has it."""
    extra = tuple(c for c in SCHEMAS[table].names if c == "visitor_id")
    src = table_path(data_dir, table)
    return written_table(spark, "click-log", src, lambda: normalize_click_events(read_table(spark, data_dir, table), extra))


def catalogue_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_articles(read_table(spark, data_dir, "articles"))


def catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    return load_catalogue(catalogue_df(spark, data_dir))


def with_known(spark: SparkSession, log: DataFrame, cat: Catalogue,
               keep: tuple[str, ...] = ("seq", "action", "clicked", "candidates")) -> DataFrame:
    """The ``keep`` columns plus ``known``: the candidates listed in the catalogue, in list order."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(cat)
    keep = list(keep)
    schema = T.StructType([log.schema[c] for c in keep] + [T.StructField("known", T.ArrayType(T.IntegerType()))])

    def run(batches):
        c = bc.value
        for rb in batches:
            col = rb.column(rb.schema.get_field_index("candidates"))
            offsets, values, present = list_buffers(col)
            ok = (c.lookup(np.asarray(values, dtype=np.int64)) >= 0) & present
            bounds = np.concatenate([[0], np.cumsum(ok)])[offsets].astype(np.int32)
            known = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.asarray(values)[ok].astype(np.int32)))
            arrays = [rb.column(rb.schema.get_field_index(k)) for k in keep] + [known]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["known"])

    return log.select(*keep).mapInArrow(run, schema)
