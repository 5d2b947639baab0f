"""Document lengths in flat token files.

A token file is a plain sequence of fixed-width token ids, in which one id ends each
document and nothing tells where documents begin. Files are searched in blocks, which spread
over all tasks however large a file is: every block reports its separators, found in one
vectorised comparison, and a running total over the blocks tells where the document that a
block begins with has started.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import materialize

BLOCKS_PER_TASK = 16


def _read(path: str, first: int, size: int) -> bytes:
    """``size`` bytes of a file from ``first`` on, or what there is of them."""
    scheme, _, rest = path.partition(":")
    files, name = FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{quote('/' + rest.lstrip('/') if scheme == 'file' else rest[2:], safe='/:@')}")
    with files.open_input_file(name) as file:
        return file.read_at(size, first)


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 2, block: int = 1 << 22) -> DataFrame:
    """``file, start, n_tokens`` of every document in the token files under ``path``.

    ``width`` is the number of bytes of a little-endian id, ``block`` the number of ids that are
    searched at once. ``start`` is the document's first token in its file and ``n_tokens``
    leaves out the separator. Tokens after the last separator are a document too; two
    separators in a row enclose one without tokens; an empty file has none. A file that ends
    inside an id is an error. Spark lists the files and tasks read their blocks with Arrow, so
    these must be on storage that both know.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, length, first in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(_read(name, first * width, block * width), f"<u{width}")
                found = np.flatnonzero(ids == end_id) + first
                end = first + len(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name]),
                        pa.array([first]),
                        pa.array([end]),
                        pa.array([end * width == length]),
                        pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found, pa.int64())),
                    ],
                    ["file", "first", "end", "final", "separators"],
                )

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    firsts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / width), F.lit(block).cast("long"))
    pieces = files.select("path", "length", F.explode(firsts).alias("first"))
    tasks = max(spark.sparkContext.defaultParallelism, pieces.count() // BLOCKS_PER_TASK)
    found = pieces.repartition(tasks, "path", "first").mapInArrow(
        search, "file string, first long, end long, final boolean, separators array<long>"
    )
    blocks = materialize(found, "token-blocks")

    # One narrow row per block tells where the document has started that the block begins with.
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last = blocks.select("file", "first", F.try_element_at("separators", F.lit(-1)).alias("last"))
    opened = last.select("file", "first", F.coalesce(F.max("last").over(before) + 1, F.lit(0).cast("long")).alias("open"))
    blocks = blocks.join(opened, ["file", "first"])
    # The last block also closes a document that no separator ends.
    open_end = F.col("final") & (F.coalesce(F.try_element_at("separators", F.lit(-1)) + 1, "open") < F.col("end"))
    ends = F.when(open_end, F.concat("separators", F.array("end"))).otherwise(F.col("separators"))
    blocks = blocks.select("file", "open", ends.alias("ends"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    spans = F.arrays_zip(F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))
    spans = blocks.select("file", F.explode(spans).alias("span"))
    return spans.select("file", "span.start", (F.col("span.end") - F.col("span.start")).alias("n_tokens"))
