"""Readers of landed registry dump files: plain `;` text files and zipped shards.

Text files are split into records by their quotes and parsed with the fixed 30-column all-text schema.
ZIP archives cannot be read by Spark's file sources, so each archive is opened in one
Python task (``mapInPandas``) that streams the records of its first data member out in
Arrow batches; everything after that is ordinary DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from regspan.sources.catalog import DATA_MEMBER_PATTERN, zip_member_select
from regspan.sources.tables import RAW_RECORD_SCHEMA, REGISTRY_COLUMNS

# `<root>/<month folder>/<file name>`: the shard is the last two path components.
_SHARD_FROM_PATH = r"([^/]+/[^/]+)$"
_MONTH_FROM_PATH = r"([^/]+)/[^/]+$"


def registry_csv_scan(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read headerless `;` dump files as 30 nullable text columns plus month and shard.

    Values with a quote, `;` or line break are quoted, with inner quotes doubled. No value is typed or trimmed,
    and bad UTF-8 bytes become U+FFFD. A large file is read by many tasks, see ``text_records``.
    """
    record = F.from_csv(F.regexp_replace("record", r"\r\z", ""), RAW_RECORD_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " "),
                        {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return text_records(spark, paths).select(
        F.regexp_extract("file", _MONTH_FROM_PATH, 1).alias("month"),
        F.regexp_extract("file", _SHARD_FROM_PATH, 1).alias("shard"),
        record.alias("r"),
    ).select("month", "shard", "r.*")


def text_records(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """The records of text files whose quoted values may hold line breaks, as (file, record); empty ones are left out.

    Spark splits large files into ranges of lines. A line break lies within a value if an odd number of quotes
    precedes it in the file. So one pass over the lines counts quotes in every range; their running sums tell which ranges start within
    a value. The next pass joins lines to records in all ranges at once. Records that cross ranges are put
    together from their pieces.
    """
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value", odd.alias("odd"))
    w = W.partitionBy("file").orderBy("start")
    quotes = F.sum("odds").over(w)
    # Only ranges cut within a value are listed and sent to all tasks: at most two for each record that crosses ranges.
    cut = (lines.groupBy("file", "start").agg(F.count_if("odd").alias("odds"))
           .select("file", "start", ((quotes - F.col("odds")) % 2 == 1).alias("inside"), (quotes % 2 == 1).alias("goes_on"))
           .where("inside or goes_on"))

    def join_lines(pieces: bool):
        """Lines to whole records, or only to the pieces at the ends of ranges (part 0 ends a record, part 1 starts one)."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[bytes] = []  # lines of the record that isn't complete yet
            place = None
            for batch in batches:
                files, starts = batch.column("file"), batch.column("start").to_numpy()
                values, odds = batch.column("value"), batch.column("odd").to_numpy(zero_copy_only=False)
                names = files.dictionary_encode().indices.to_numpy()
                edges = np.flatnonzero((np.diff(starts) != 0) | (np.diff(names) != 0)) + 1
                for a, b in zip([0, *edges], [*edges, len(starts)], strict=True):
                    now = (files[a].as_py(), int(starts[a]))
                    if now != place:
                        if pieces and held:
                            yield piece(*place, 0 if first else 1, held)
                        held, place, first = [], now, bool(batch.column("inside")[a].as_py())
                        inside = first
                    open_after = (np.cumsum(odds[a:b]) + inside) % 2 == 1
                    open_before = np.append(inside, open_after[:-1])
                    if not pieces:
                        alone = pa.array(~open_before & ~open_after)
                        yield pa.RecordBatch.from_arrays(
                            [c.slice(a, b - a).filter(alone) for c in (files, values)], ["file", "record"])
                    joined = []
                    for i in np.flatnonzero(open_before | open_after):
                        held.append(values[a + i].cast(pa.binary()).as_py())
                        if not open_after[i]:
                            if first and pieces:
                                yield piece(*place, 0, held)
                            elif not first:
                                joined.append(b"\n".join(held))
                            held, first = [], False
                    if joined and not pieces:
                        yield pa.RecordBatch.from_arrays([pa.array([now[0]] * len(joined)), pa.array(joined).view(pa.string())], ["file", "record"])
                    inside = bool(open_after[-1])
            if pieces and held:
                yield piece(*place, 0 if first else 1, held)

        def piece(file: str, start: int, part: int, held: list[bytes]) -> pa.RecordBatch:
            text = pa.array([b"\n".join(held)]).view(pa.string())
            return pa.RecordBatch.from_arrays([pa.array([file]), pa.array([start]), pa.array([part]), text],
                                              ["file", "start", "part", "text"])
        return run

    columns = ["file", "start", "value", "odd", "inside"]
    whole = (lines.join(F.broadcast(cut), ["file", "start"], "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
             .select(*columns).mapInArrow(join_lines(False), "file string, record string"))
    order = W.partitionBy("file").orderBy("start", "part")
    crossing = (lines.join(F.broadcast(cut), ["file", "start"]).select(*columns)
                .mapInArrow(join_lines(True), "file string, start long, part long, text string")
                .withColumn("record", F.sum("part").over(order)).groupBy("file", "record")
                .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "part", "text"))), lambda p: p["text"]), "\n").alias("text"))
                .select("file", F.col("text").alias("record")))
    return whole.unionByName(crossing).where(~F.col("record").isin("", "\r"))


ZIP_RECORD_SCHEMA = StructType(
    [StructField("shard", StringType(), False), StructField("record_no", LongType(), False)]
    + list(RAW_RECORD_SCHEMA.fields)
)


class ShardError(RuntimeError):
    pass


def check_archives(files: DataFrame, months: list[str]) -> None:
    """Fail naming every shard of these months that has no readable data member."""
    bad = (
        zip_member_select(files)
        .where(F.col("month_dir").isin(months) & (F.col("status") != "ok"))
        .select("path", "status").orderBy("path").collect()
    )
    if bad:
        raise ShardError("shards cannot be read: " + ", ".join(f"{r['path']} ({r['status']})" for r in bad))


def zip_csv_scan(spark: SparkSession, root: str, files: DataFrame, months: list[str],
                 batch_rows: int = 50_000) -> DataFrame:
    """Records of the first data member of every shard archive of ``months``.

    ``root`` is the landing folder holding ``<month>/<file>`` archives, ``files`` the
    listing (shard_files). One task per archive; parallelism is the number of shards.
    """
    check_archives(files, months)
    shards = (
        zip_member_select(files)
        .where(F.col("month_dir").isin(months) & (F.col("status") == "ok"))
        .select(F.col("path").alias("shard"), F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("uri"))
    )
    n = max(1, shards.count())
    pattern = DATA_MEMBER_PATTERN.replace("(?i)", "").replace("\\z", "$")
    columns = list(REGISTRY_COLUMNS)

    # Defined here so it ships to Python workers by value.
    def read_archives(batches):
        import csv
        import io
        import re
        import zipfile

        import pandas as pd
        import pyarrow.fs as pafs

        csv.field_size_limit(2**31 - 1)
        data_member = re.compile(pattern, re.IGNORECASE)
        for pdf in batches:
            for shard, uri in zip(pdf["shard"], pdf["uri"]):
                if uri.startswith("file:"):
                    uri = "/" + uri[len("file:"):].lstrip("/")
                fs, path = pafs.FileSystem.from_uri(uri)
                try:
                    with fs.open_input_file(path) as raw, zipfile.ZipFile(raw) as zf:
                        names = [i.filename for i in zf.infolist()]
                        member = next((m for m in names if data_member.search(m)), None)
                        if member is None:
                            raise ValueError(f"shard {shard} has no data member")
                        with zf.open(member) as fh:
                            text = io.TextIOWrapper(fh, encoding="utf-8", errors="replace", newline="")
                            reader = csv.reader(text, delimiter=";", quotechar='"', doublequote=True,
                                                strict=False)
                            buf, no = [], 0
                            for rec in reader:
                                no += 1
                                if any(rec[30:]):
                                    raise ValueError(f"record {no} has {len(rec)} fields, not 30")
                                vals = [(v if v != "" else None) for v in rec[:30]]
                                vals += [None] * (30 - len(vals))
                                buf.append([shard, no] + vals)
                                if len(buf) >= batch_rows:
                                    yield pd.DataFrame(buf, columns=["shard", "record_no"] + columns)
                                    buf = []
                            if buf:
                                yield pd.DataFrame(buf, columns=["shard", "record_no"] + columns)
                except Exception as e:
                    raise ValueError(f"shard {shard} cannot be read: {e}") from e

    return shards.coalesce(1).repartition(n).mapInPandas(read_archives, ZIP_RECORD_SCHEMA)


def archive_records(spark: SparkSession, root: str, files: DataFrame, months: list[str]) -> DataFrame:
    """Records of landed archives in the form that snapshots are built from: with month and line_no."""
    return zip_csv_scan(spark, root, files, months).select(
        F.substring_index("shard", "/", 1).alias("month"), "shard",
        F.col("record_no").alias("line_no"), *REGISTRY_COLUMNS)
