"""Ingest of raw Parquet files whose time of day is a TIME column.

Spark cannot read Parquet TIME columns by inference, but reads them as the raw count if they are
declared as bigint.  What one count means differs between files, so the footer of every file is read,
in tasks spread over the cluster, and says which columns are TIME and in which unit.  Files that store
a column alike are then scanned together.
"""

from __future__ import annotations

import io
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histolog.functions.timefn import digits_to_long

#: Nanoseconds for each count of a TIME column, by Arrow's names of the types.
TIME_UNITS = {"time32[s]": 1_000_000_000, "time32[ms]": 1_000_000, "time64[us]": 1_000, "time64[ns]": 1}
TEXTS = ("string", "large_string")


def _open(path: str):
    """A Parquet file in any store that Arrow knows."""
    store, name = pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")
    return store.open_input_file(name)


def file_layouts(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """For each Parquet file below ``folder`` its ``path``, number of ``rows`` and the stored ``types`` of ``columns``.

    Only footers are read.  In a store that Spark can read but Arrow cannot, files are passed to
    the tasks whole, so each must then fit into memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, types = [], []
            for k, path in enumerate(batch["path"]):
                source = io.BytesIO(batch["content"][k].as_py()) if "content" in batch.schema.names else _open(path.as_py())
                with source, pq.ParquetFile(source) as file:
                    rows.append(file.metadata.num_rows)
                    schema = file.schema_arrow
                types.append([str(schema.field(c).type) if c in schema.names else None for c in columns])
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(rows, pa.int64()), pa.array(types, pa.list_(pa.string()))], names=["path", "rows", "types"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    one = files.select("path").first()
    if one is None:
        raise FileNotFoundError(f"no Parquet file under {folder}")
    try:
        _open(one["path"]).close()
        files = files.select("path").repartition("path")
    except (pa.ArrowException, OSError):
        files = files.select("path", "content")
    return files.mapInArrow(run, "path string, rows long, types array<string>")


def read_time_files(spark: SparkSession, folder: str, schema: T.StructType, times: tuple[str, ...] = ("eventtime",)) -> tuple[DataFrame, int]:
    """All rows of the Parquet files below ``folder``, and how many their footers say there are.

    The columns in ``times`` become nanoseconds since midnight, whether a file stores them as TIME in
    any unit, as text of ASCII digits (other text gives null) or as whole numbers, which are nanoseconds
    already.  The other columns have the types of ``schema``; a file without a column gives null.
    """
    alike, total = defaultdict(list), 0
    for file in file_layouts(spark, folder, list(times)).collect():
        alike[tuple(file["types"])].append(file["path"])
        total += file["rows"]
    parts = []
    for types, paths in sorted(alike.items(), key=str):
        stored = dict(zip(times, types))
        declared = [T.StructField(f.name, (T.StringType() if stored[f.name] in TEXTS else T.LongType()) if f.name in stored else f.dataType) for f in schema.fields]
        nanos = {c: digits_to_long(F.col(c)) if kind in TEXTS else F.col(c) * TIME_UNITS.get(kind, 1) for c, kind in stored.items()}
        rows = spark.read.schema(T.StructType(declared)).parquet(*sorted(paths))
        parts.append(rows.select(*[nanos.get(f.name, F.col(f.name)).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionAll, parts), total
