"""Quarterly ZIP archives of daily CSV snapshots as Spark sources.

Archives are read where they land; nothing is extracted to disk. Listing and
decoding run on executors in two passes:

1. ``list_archive_members`` opens each archive (one task per group of
   archives) and yields one row per entry with the first line of each data
   member, i.e. its CSV header.
2. ``expand_archives`` spreads the data members over tasks by
   (path, member) and streams each member through a CSV decoder in bounded
   Arrow batches, aligning its columns by header name.

Only the distinct header lines, a handful per decade of data, reach the
driver, to fix the output schema. Each (path, member) is listed once and
read once, so a task retry re-reads exactly its own members and no row is
doubled. Archives must live on storage every executor can open (a local
path in local mode, or any URI the Arrow file systems understand).
"""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstats.session import arrow_uri, ensure_checkpoint_dir, ship_package

# Landed archive names: data_Q<quarter>_<year>.zip, exactly.
ARCHIVE_NAME = r"^data_Q([1-4])_([0-9]{4})\.zip$"

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("member", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("compressed_bytes", T.LongType(), True),
    T.StructField("modified", T.TimestampNTZType(), True),
    T.StructField("header", T.StringType(), True),
])


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: path, name, size_bytes, modified.

    Uses the binary file source without its content column, so only the
    file listing is read.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true").load(root))
    return files.select(
        F.col("path"),
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"))


def scan_archives(landed: DataFrame, years=None, quarters=None) -> DataFrame:
    """The landed quarterly archives of the requested years and quarters.

    Keeps files whose whole name is ``data_Q<q>_<yyyy>.zip`` (case-sensitive)
    and parses the period from the name; partial downloads, numbered copies
    and other files are left out. ``None`` requests every year or quarter.
    """
    name = F.col("name")
    quarter = F.regexp_extract(name, ARCHIVE_NAME, 1)
    year = F.regexp_extract(name, ARCHIVE_NAME, 2)
    out = (landed.where(name.rlike(ARCHIVE_NAME))
           .select("path", name.alias("archive"),
                   year.cast("int").alias("year"), quarter.cast("int").alias("quarter")))
    if years is not None:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    if quarters is not None:
        out = out.where(F.col("quarter").isin([int(q) for q in quarters]))
    return out


def is_data_member(member="member"):
    """True for entries that are drive data files.

    The name must end in ``.csv`` (case-sensitive) and its folder part, the
    text before the last ``/``, must not contain ``__MACOSX``.
    """
    m = F.col(member) if isinstance(member, str) else member
    folder = F.regexp_extract(m, r"^(.*)/[^/]*$", 1)
    return m.endswith(".csv") & ~folder.contains("__MACOSX")


def filter_data_members(members: DataFrame, member: str = "member") -> DataFrame:
    """Keep the archive entries that are drive data files."""
    return members.where(is_data_member(member))


def _location(archives: DataFrame, root: str | None):
    if root is None:
        return F.col("path")
    return F.concat(F.lit(root.rstrip("/") + "/"), F.col("path"))


def open_binary(location: str):
    """Open a file for random access, locally or through an Arrow file system."""
    if "://" not in location and not location.startswith("file:"):
        return open(location, "rb")
    from pyarrow import fs as pafs

    if location.startswith("file:"):
        local = "/" + location[len("file:"):].lstrip("/")
        return open(local, "rb")
    filesystem, inner = pafs.FileSystem.from_uri(arrow_uri(location))
    return filesystem.open_input_file(inner)


def _list_entries(batches):
    """Task body of pass 1: one row per archive entry, with data headers."""
    import datetime as dt
    import zipfile

    for batch in batches:
        cols = batch.to_pydict()
        out = {k: [] for k in ("path", "member", "size_bytes", "compressed_bytes",
                               "modified", "header")}
        for path, location in zip(cols["path"], cols["location"]):
            try:
                with open_binary(location) as fh, zipfile.ZipFile(fh) as zf:
                    for info in zf.infolist():
                        name = info.filename
                        header = None
                        if not info.is_dir():
                            folder = name.rsplit("/", 1)[0] if "/" in name else ""
                            if name.endswith(".csv") and "__MACOSX" not in folder:
                                with zf.open(info) as entry:
                                    header = header_line(entry)
                        out["path"].append(path)
                        out["member"].append(name)
                        out["size_bytes"].append(info.file_size)
                        out["compressed_bytes"].append(info.compress_size)
                        # Month and day are 0 in an entry stored without a time.
                        out["modified"].append(
                            dt.datetime(*info.date_time) if all(info.date_time[1:3]) else None)
                        out["header"].append(header)
            except Exception as exc:
                raise RuntimeError(f"archive {path} is unreadable: {exc}") from exc
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("path", pa.string()), ("member", pa.string()), ("size_bytes", pa.int64()),
            ("compressed_bytes", pa.int64()), ("modified", pa.timestamp("us")),
            ("header", pa.string())]))


def list_archive_members(archives: DataFrame, root: str | None = None) -> DataFrame:
    """Pass 1: every entry of every archive, with the header of data members.

    ``archives`` needs a ``path`` column; files are opened at ``root/path``
    (or at ``path`` when ``root`` is None). An unreadable or truncated
    archive fails the job with its path in the message.
    """
    ship_package(archives.sparkSession)
    located = archives.select("path", _location(archives, root).alias("location"))
    # Opening an archive costs a few reads, so tasks follow their number, not the
    # cores that happen to be there.
    tasks = -(-archives.count() // ARCHIVES_PER_TASK) or 1
    located = located.repartition(tasks, "path")
    return located.mapInArrow(_list_entries, LISTING_SCHEMA)


def header_line(lines) -> str | None:
    """The first line that is not blank, or None when there is none."""
    for line in lines:
        text = line.decode("utf-8-sig", "replace").rstrip("\r\n")
        if text:
            return text
    return None


def header_names(header: str) -> list[str]:
    """Column names of a CSV header line; a repeated name raises ``ValueError``."""
    names = next(csv.reader(io.StringIO(header)))
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"the header repeats the column {', '.join(repeated)}")
    return names


#: Archives that one task lists.
ARCHIVES_PER_TASK = 4

#: Uncompressed bytes that one decoding task takes on.
TASK_BYTES = 128 << 20


def decoding_tasks(total_bytes: int, files: int, parallelism: int) -> int:
    """How many tasks decode ``files`` files: by their bytes, one file at least each.

    Small inputs still use the cores at hand.
    """
    return max(1, min(files, max(-(-total_bytes // TASK_BYTES), parallelism)))


def union_columns(headers_in_order) -> list[str]:
    """Column names in first-seen order across header lines."""
    seen: list[str] = []
    for h in headers_in_order:
        for name in header_names(h):
            if name not in seen:
                seen.append(name)
    return seen


def columns_of_files(headers_in_order) -> list[str]:
    """``union_columns`` of (header line, file) pairs; an error names the file."""
    for header, file in headers_in_order:
        try:
            header_names(header)
        except ValueError as exc:
            raise ValueError(f"{file}: {exc}") from exc
    return union_columns([header for header, _ in headers_in_order])


def with_offsets(members: DataFrame) -> DataFrame:
    """Members with ``offset``, the bytes of those before them by path and member.

    Sizes are summed within each archive, and only the archives' totals in a row.
    Members without a header hold no rows and count for nothing.
    """
    size = F.when(F.col("header").isNotNull(), F.coalesce("size_bytes", F.lit(0))).otherwise(0)
    order = Window.partitionBy("path").orderBy("member").rowsBetween(Window.unboundedPreceding, -1)
    archives = members.groupBy("path").agg(F.sum(size).alias("total"))
    before = archives.select("path", F.coalesce(F.sum("total").over(
        Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (members.withColumn("inside", F.coalesce(F.sum(size).over(order), F.lit(0)))
            .join(before, "path").withColumn("offset", F.col("before") + F.col("inside"))
            .drop("before", "inside"))


def _decode_members(columns):
    """Task body of pass 2: stream data members as Arrow batches of text."""
    import zipfile

    from pyarrow import csv as pacsv

    schema = pa.schema([("path", pa.string()), ("member", pa.string())]
                       + [(c, pa.string()) for c in columns])

    def run(batches):
        current = None
        handle = archive = None
        try:
            for batch in batches:
                cols = batch.to_pydict()
                for path, location, member, header in zip(
                        cols["path"], cols["location"], cols["member"], cols["header"]):
                    try:
                        if current != path:
                            if archive is not None:
                                archive.close()
                                handle.close()
                            handle = open_binary(location)
                            archive = zipfile.ZipFile(handle)
                            current = path
                        if not header:
                            continue
                        names = header_names(header)
                        with archive.open(member) as entry:
                            reader = pacsv.open_csv(
                                entry,
                                read_options=pacsv.ReadOptions(block_size=1 << 22,
                                                               use_threads=False),
                                parse_options=pacsv.ParseOptions(newlines_in_values=True),
                                convert_options=pacsv.ConvertOptions(
                                    column_types={n: pa.string() for n in names},
                                    strings_can_be_null=True,
                                    quoted_strings_can_be_null=True,
                                    null_values=[""]))
                            for part in reader:
                                n = part.num_rows
                                if n == 0:
                                    continue
                                arrays = [pa.repeat(pa.scalar(path, pa.string()), n),
                                          pa.repeat(pa.scalar(member, pa.string()), n)]
                                for c in columns:
                                    idx = part.schema.get_field_index(c)
                                    arrays.append(part.column(idx) if idx >= 0
                                                  else pa.nulls(n, pa.string()))
                                yield pa.RecordBatch.from_arrays(arrays, schema=schema)
                    except Exception as exc:
                        raise RuntimeError(
                            f"archive {path} is unreadable at {member}: {exc}") from exc
        finally:
            if archive is not None:
                archive.close()
                handle.close()

    return run


def expand_archives(archives: DataFrame, root: str | None = None,
                    listing: DataFrame | None = None) -> DataFrame:
    """The rows of the data members of ``archives``, aligned by header name.

    Returns ``path, member`` and the union of all header columns in
    first-seen order (archives ordered by year and quarter when those
    columns are present, else by path; members by name), all text. A field
    that is empty reads as null; all other text is kept verbatim. A member
    whose header lacks a column gives null there. Each (path, member) is
    read exactly once. ``listing`` may pass a precomputed pass-1 listing.
    """
    spark = archives.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    if listing is None:
        listing = list_archive_members(archives, root)
    order_cols = [c for c in ("year", "quarter") if c in archives.columns]
    members = (filter_data_members(listing)
               .dropDuplicates(["path", "member"])
               .join(archives.select("path", *order_cols,
                                     _location(archives, root).alias("location")), "path"))
    members = with_offsets(members).checkpoint()
    first_seen = F.struct(*[F.col(c) for c in order_cols], F.col("path"), F.col("member"))
    headers = (members.where(F.col("header").isNotNull())
               .groupBy("header").agg(F.min(first_seen).alias("first"),
                                      F.count("*").alias("n"),
                                      F.sum("size_bytes").alias("bytes"),
                                      F.min_by("path", first_seen).alias("path"),
                                      F.min_by("member", first_seen).alias("member"))
               .orderBy("first").collect())
    columns = columns_of_files(
        [(r["header"], f"{r['path']} at {r['member']}") for r in headers])
    slots = decoding_tasks(sum(r["bytes"] or 0 for r in headers), sum(r["n"] for r in headers),
                           spark.sparkContext.defaultParallelism)
    out_schema = T.StructType(
        [T.StructField("path", T.StringType(), True), T.StructField("member", T.StringType(), True)]
        + [T.StructField(c, T.StringType(), True) for c in columns])
    # Each task reads consecutive members of few archives, one open archive at a
    # time, up to its share of all bytes. A single member is one compressed
    # stream, the unit of parallelism; it is decoded in bounded batches.
    share = max(1, -(-sum(r["bytes"] or 0 for r in headers) // slots))
    task = F.least(F.lit(slots - 1), F.floor(F.col("offset") / share)).cast("int")
    spread = (members.where(F.col("header").isNotNull())
              .select("path", "location", "member", "header", task.alias("task"))
              .repartitionById(slots, "task").sortWithinPartitions("path", "member").drop("task"))
    return spread.mapInArrow(_decode_members(columns), out_schema)
