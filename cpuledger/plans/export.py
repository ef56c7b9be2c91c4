"""Titled report documents and their files.

A document is a DataFrame of ``(position, line)``: the title, an optional period
line, an optional blank line, the headings, then one line per report row in
report order. It is written as ``<stem>_<cluster>.csv``, replacing any earlier
file: tasks write the sorted lines side by side to a staging folder next to the
target, the parts are joined in order into one file, and that is renamed onto
the target in one step.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cpuledger.functions.periods import check_period, parse_bound
from cpuledger.functions.text import render_plain, render_quoted, relabel
from cpuledger.operators.ordering import with_positions

#: Listing files that are put in place at the same time.
LISTINGS_AT_ONCE = 16

LINES_SCHEMA = T.StructType(
    [T.StructField("position", T.LongType(), False), T.StructField("line", T.StringType())]
)


@dataclass(frozen=True)
class Layout:
    """How one report is titled and printed."""

    stem: str
    title: str
    headings: Sequence[str]
    period: bool = True
    blank: bool = True
    quoted: bool = False


# Titles, file stems and headings of the delivered reports.
LAYOUTS = {
    "account_directory": Layout(
        "accounts",
        "active accounts",
        ["NAME", "TYPE", "DESCRIPTION", "ACTIVE", "DELETED", "ASURITE", "OWNER", "EMAIL",
         "DEPARTMENT", "COLLEGE", "INSTITUTION"],
        period=False,
    ),
    "department_directory": Layout(
        "department_names",
        "department names",
        ["NAME", "URL", "DESCRIPTION", "REPORTNAME", "COLLEGE", "INSTITUTION"],
        period=False,
        blank=False,
    ),
    "account_usage": Layout(
        "account_usage",
        "account usage",
        ["ACCOUNT", "OWNER", "DEPARTMENT", "DEPARTMENT_REPORTNAME", "COLLEGE", "INSTITUTION",
         "CPU_HOURS"],
    ),
    "college_usage": Layout(
        "college_usage",
        "college usage",
        ["COLLEGE_NAME", "COLLEGE_DESCRIPTION", "COLLEGE_REPORTNAME", "CPU_HOURS"],
    ),
    "college_partition_usage": Layout(
        "college_partition_usage",
        "college usage",
        ["COLLEGE_NAME", "COLLEGE_DESCRIPTION", "COLLEGE_REPORTNAME", "PARTITION", "CPU_HOURS"],
    ),
    "department_partition_usage": Layout(
        "department_partition_usage",
        "department usage",
        ["DEPT_NAME", "DEPT_DESCRIPTION", "DEPT_REPORTNAME", "COLLEGE", "PARTITION", "HOURS"],
    ),
    "department_usage": Layout(
        "department_usage",
        "department usage",
        ["DEPT_NAME", "DEPT_DESCRIPTION", "DEPT_REPORTNAME", "COLLEGE", "CPU_HOURS"],
    ),
    "institution_partition_usage": Layout(
        "institution_partition_usage",
        "institution usage",
        ["INSTITUTION", "PARTITION", "CPU_HOURS"],
    ),
    "user_usage": Layout(
        "user_usage",
        "user usage",
        ["ASURITE", "FULLNAME", "EMAIL", "ACCOUNT", "ACCOUNT_OWNER", "DEPARTMENT", "COLLEGE",
         "CPU_HOURS"],
    ),
    "user_jobs": Layout(
        "jobs_run_by_single_user",
        "jobs run by user",
        ["ASURITE", "FULLNAME", "JOBID", "ACCOUNT", "JOBNAME", "PARTITION", "CPUS_REQ", "MEMORY",
         "NODELIST", "NODES_ALLOC", "NODE_INX", "EXIT_CODE", "STATE", "SUBMIT", "ELIGIBLE",
         "START", "END", "TIMELIMIT", "WAIT", "RUNTIME", "CPU_HOURS"],
        quoted=True,
    ),
}


def check_name_part(value: str, what: str) -> str:
    """Reject a file-name part that could leave the output folder."""
    if not value or "/" in value or "\\" in value or value in (".", ".."):
        raise ValueError(f"{what} must be a plain name without path separators: {value!r}")
    return value


def report_file_name(report: str, cluster: str, user: str | None = None) -> str:
    """``<stem>_<cluster>.csv`` (listings: ``jobs_run_by_single_user_<user>_<cluster>.csv``)."""
    stem = LAYOUTS[report].stem
    check_name_part(cluster, "cluster")
    if user is not None:
        stem = f"{stem}_{check_name_part(user, 'user')}"
    return f"{stem}_{cluster}.csv"


def preamble(
    layout: Layout, cluster: str, start: str | None = None, end: str | None = None,
    user: str | None = None,
) -> list[str]:
    """The lines printed before the data lines."""
    title = f"{cluster} {layout.title}" + (f" {user}" if user is not None else "")
    lines = [title]
    if layout.period:
        lines.append(f"from {start} to {end}")
    if layout.blank:
        lines.append("")
    lines.append(",".join(layout.headings))
    return lines


def data_lines(report: DataFrame, quoted: bool = False) -> DataFrame:
    """The report's rows rendered in a dialect, numbered in report order.

    ``report`` must end in its sort (as every report function's result does).
    """
    line = render_quoted(report) if quoted else render_plain(report)
    return with_positions(report.select(line.alias("line")), None).select("position", "line")


def document(
    spark: SparkSession,
    report: DataFrame,
    head: Sequence[str],
    quoted: bool = False,
) -> DataFrame:
    """Preamble lines followed by the data lines, as ``(position, line)``."""
    first = spark.createDataFrame([(i + 1, s) for i, s in enumerate(head)], LINES_SCHEMA)
    body = data_lines(report, quoted).select(
        (F.col("position") + len(head)).alias("position"), "line"
    )
    return first.unionByName(body)


def titled_report(
    spark: SparkSession,
    name: str,
    report: DataFrame,
    cluster: str,
    start: str | None = None,
    end: str | None = None,
    user: str | None = None,
    old: str | None = None,
    new: str | None = None,
) -> DataFrame:
    """The whole document of a report, relabelled when ``old`` is given."""
    layout = LAYOUTS[name]
    if layout.period:
        parse_bound(start)
        parse_bound(end)
    doc = document(spark, report, preamble(layout, cluster, start, end, user), layout.quoted)
    if old is not None:
        doc = doc.select("position", relabel(F.col("line"), old, new).alias("line"))
    return doc


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def write_document(spark: SparkSession, lines: DataFrame, path: str) -> str:
    """Write ``(position, line)`` rows as one text file at ``path``, replacing it."""
    return write_lines(spark, lines.orderBy("position").select("line"), path)


def write_lines(spark: SparkSession, lines: DataFrame, path: str, head: Sequence[str] = ()) -> str:
    """Write ``head`` and then the one text column of ``lines`` as one file at ``path``, replacing it.

    ``lines`` must end in its sort: its partitions are written in parallel and
    joined in their order.
    """
    target, fs = _hadoop(spark, path)
    parent = target.getParent()
    fs.mkdirs(parent)
    staging = f"{parent.toString()}/.{target.getName()}.{uuid.uuid4().hex}"
    lines.write.option("lineSep", "\n").text(staging)
    st_path, _ = _hadoop(spark, staging)
    join_parts(spark, st_path, target.toString(), head)
    fs.delete(st_path, True)
    return target.toString()


def join_parts(spark: SparkSession, folder, target: str, head: Sequence[str] = ()) -> None:
    """Make one file of ``head`` and the part files in ``folder`` and put it in place of ``target``.

    Bytes are streamed from file to file, so memory doesn't grow with them. The
    joined file is built in ``folder``, which the caller made and deletes. A
    folder that stands at ``target`` is kept under a name of its own.
    """
    dst, fs = _hadoop(spark, target)
    if fs.exists(dst) and fs.getFileStatus(dst).isDirectory():
        fs.rename(dst, _hadoop(spark, f"{target}.old-{uuid.uuid4().hex}")[0])
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    parts = sorted(found, key=lambda p: p.getName())
    if len(parts) == 1 and not head:
        replace_file(spark, parts[0].toString(), target)
        return
    jvm = spark.sparkContext._jvm
    joined = f"{folder.toString()}/joined"
    out = fs.create(_hadoop(spark, joined)[0], True)
    try:
        out.write(bytearray("".join(f"{line}\n" for line in head).encode("utf-8")))
        for part in parts:
            source = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    replace_file(spark, joined, target)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target`` in one rename, replacing an existing target."""
    src, fs = _hadoop(spark, source)
    dst, _ = _hadoop(spark, target)
    if dst.toUri().getScheme() in (None, "file"):
        os.replace(src.toUri().getPath(), dst.toUri().getPath())
        return
    jvm = spark.sparkContext._jvm
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        dst.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    ctx.rename(src, dst, opts)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file (a few lines of metadata) atomically through the
    cluster's file system: staged beside the target, then renamed onto it."""
    target, fs = _hadoop(spark, path)
    fs.mkdirs(target.getParent())
    tmp = f"{target.getParent().toString()}/.{target.getName()}.{uuid.uuid4().hex}"
    tmp_path, _ = _hadoop(spark, tmp)
    out = fs.create(tmp_path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace_file(spark, tmp, path)


def read_small_texts(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Names and contents of the small text files in ``folder`` (none if it is missing)."""
    base, fs = _hadoop(spark, folder)
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        p = status.getPath()
        if p.getName().startswith("."):
            continue
        stream = fs.open(p)
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        found.append((p.getName(), "\n".join(lines)))
    return found


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """A written document read back as ``(position, line)``, position from 1."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return with_positions(
        raw.select(F.col("value").alias("line"), F.input_file_name().alias("_f")), None
    ).select("position", "line")


def write_report(
    spark: SparkSession,
    name: str,
    report: DataFrame,
    out_dir: str,
    cluster: str,
    start: str | None = None,
    end: str | None = None,
    user: str | None = None,
    old: str | None = None,
    new: str | None = None,
    seen: Observation | None = None,
) -> str:
    """Write one titled report as ``<stem>_<cluster>.csv`` in ``out_dir``.

    ``report`` must end in its sort. ``seen`` gets ``data_lines``, the number of
    report rows written.
    """
    layout = LAYOUTS[name]
    file_name = report_file_name(name, cluster, user)
    if layout.period:
        parse_bound(start)
        parse_bound(end)
    head = preamble(layout, cluster, start, end, user)
    lines = report.select((render_quoted(report) if layout.quoted else render_plain(report)).alias("line"))
    if old is not None:
        first = spark.createDataFrame([(i, line) for i, line in enumerate(head)], LINES_SCHEMA)
        head = [r.line for r in first.select("position", relabel(F.col("line"), old, new).alias("line")).orderBy("position").collect()]
        lines = lines.select(relabel(F.col("line"), old, new).alias("line"))
    if seen is not None:
        lines = lines.observe(seen, F.count(F.lit(1)).alias("data_lines"))
    return write_lines(spark, lines, f"{out_dir.rstrip('/')}/{file_name}", head)


def write_user_listings(
    spark: SparkSession,
    listings: DataFrame,
    out_dir: str,
    cluster: str,
    start: str,
    end: str,
    old: str | None = None,
    new: str | None = None,
) -> list[str]:
    """Write one quoted listing file per login, each with its preamble.

    ``listings`` holds ``user_key`` and the listing's 21 columns. All files are
    written by one Spark job: the documents are range-partitioned by login and
    line order, so a login with very many jobs is spread over several tasks;
    its parts are then joined in order. Each login has one file, which replaces
    its earlier one. Logins holding a path separator are skipped and returned.
    """
    check_name_part(cluster, "cluster")
    check_period(start, end)
    good = listings
    layout = LAYOUTS["user_jobs"]
    head_lines = [
        F.concat(F.lit(f"{cluster} {layout.title} "), F.col("user_key")),
        F.lit(f"from {start} to {end}"),
        F.lit(""),
        F.lit(",".join(layout.headings)),
    ]
    heads = good.select("user_key").distinct().select(
        "user_key",
        F.posexplode(F.array(*head_lines)).alias("_k", "line"),
    ).select("user_key", F.lit(0).alias("_s"), F.col("_k").cast("bigint").alias("_a"),
             F.lit(None).cast("timestamp_ntz").alias("_b"), "line")
    cols = [c for c in good.columns if c != "user_key"]
    body = good.select(
        "user_key", F.lit(1).alias("_s"), F.col("job_id").alias("_a"), F.col("start_ts").alias("_b"),
        render_quoted(good.select(*cols)).alias("line"),
    )
    docs = heads.unionByName(body)
    if old is not None:
        docs = docs.withColumn("line", relabel(F.col("line"), old, new))
    # The writer sorts again by the folder's column unless it sees that the rows
    # are sorted by it, and that sort would not keep the order of the lines.
    docs = docs.withColumn("user_key", F.concat(F.lit("u"), "user_key"))
    order = ["user_key", "_s", F.col("_a").asc_nulls_first(), F.col("_b").asc_nulls_first()]
    staging = f"{out_dir.rstrip('/')}/.listings.{uuid.uuid4().hex}"
    (
        docs.repartitionByRange("user_key", "_s", "_a", "_b")
        .sortWithinPartitions(*order)
        .select("user_key", "line")
        .write.option("lineSep", "\n")
        .partitionBy("user_key")
        .text(staging)
    )
    st, fs = _hadoop(spark, staging)
    jvm = spark.sparkContext._jvm
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    skipped, written = [], []
    for status in fs.listStatus(st):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("user_key="):
            continue
        user = unescape(name[len("user_key="):])[1:]
        if "/" in user or "\\" in user or user in (".", ".."):
            skipped.append(user)
            continue
        target = f"{out_dir.rstrip('/')}/{LAYOUTS['user_jobs'].stem}_{user}_{cluster}.csv"
        written.append((status.getPath(), target))
    # Each file takes a few calls to the file system, which mostly wait.
    with ThreadPoolExecutor(LISTINGS_AT_ONCE) as pool:
        list(pool.map(lambda listing: join_parts(spark, *listing), written))
    fs.delete(st, True)
    return sorted(skipped)
