"""Shared-storage helpers: run folders and tables whose partitions are replaced in one step.

A write puts its rows in a folder of its own, ``<table>/build=B/<partition>``. Then it adds a version: one
small file that says, for every partition of the table, which build serves it. Readers follow the newest
version, so they see all partitions of a write either as before or as replaced, a write that was stopped is
never read, and running it again gives the same table. Opening a table costs one such file, however often
the table has been written. Read such tables with :func:`read_stored`, not by their path alone.

Replaced files stay for readers that still use them. :func:`remove_replaced` deletes those that this process
wrote itself; :func:`replaced_folders` lists all of them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
import json
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and run outputs (``spark.checkpoint.dir``).

    When no folder is configured and Spark runs in local mode, a private temporary folder is
    created and registered as the checkpoint folder; on a cluster a missing setting is an error,
    because a machine-local folder would not be visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="chatpulse-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark).rstrip('/')}/chatpulse-runs/{name}-{uuid.uuid4().hex[:12]}"


class FileStore:
    """Thin access to the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _p(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._p(path)
        return bool(fs.exists(p))

    def uri(self, path: str) -> str:
        """The path with its file system, for readers other than Spark's."""
        fs, p = self._p(path)
        return fs.makeQualified(p).toUri().toString().replace("s3a://", "s3://", 1)

    def create_whole(self, path: str, text: str) -> bool:
        """Create a file that readers see either with all its text or not at all; ``False`` if it exists."""
        fs, p = self._p(path)
        part = self._jvm.org.apache.hadoop.fs.Path(f"{p.getParent().getParent()}/_part-{uuid.uuid4().hex}")
        fs.mkdirs(p.getParent())
        out = fs.create(part)
        out.write(text.encode())
        out.close()
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self._conf)
        options = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(fs.makeQualified(part), fs.makeQualified(p), options)
        except Py4JJavaError:
            fs.delete(part, False)
            if fs.exists(p):
                return False
            raise
        return True

    def read(self, path: str) -> str:
        fs, p = self._p(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        fs, p = self._p(path)
        fs.delete(p, True)

    def size(self, path: str) -> int:
        fs, p = self._p(path)
        return int(fs.getContentSummary(p).getLength())

    def list_dirs(self, path: str, depth: int = 1) -> list[str]:
        """Folders ``depth`` levels below a path, as paths relative to it."""
        fs, p = self._p(path)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        if depth == 1:
            return names
        return [f"{n}/{below}" for n in names for below in self.list_dirs(f"{path}/{n}", depth - 1)]

    def names(self, path: str) -> list[str]:
        """Names of the files and folders in a folder."""
        fs, p = self._p(path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


# --- Tables with replaceable partitions -------------------------------------------------------

#: Stands for the build of a partition that was replaced by no rows.
NO_ROWS = "none"


def day_partition(day: dt.date) -> str:
    return f"event_date={day.isoformat()}"


#: Versions lie in folders of at most a hundred entries, so that the newest is found in a few steps.
_VERSION_LEVELS = 4

#: What this process wrote: folders of builds and files of versions. Only these are ever deleted.
_own_builds: set[str] = set()
_own_versions: set[str] = set()
_unfinished: set[str] = set()


def _version_file(base: str, version: int) -> str:
    digits = f"{version:0{2 * _VERSION_LEVELS}d}"
    return "/".join([f"{base}/_versions", *(digits[i : i + 2] for i in range(0, len(digits), 2))])


def _newest(store: FileStore, path: str, levels: int = _VERSION_LEVELS) -> str | None:
    """Digits of the newest version below a folder."""
    for name in sorted((n for n in store.names(path) if n.isdigit()), reverse=True):
        below = "" if levels == 1 else _newest(store, f"{path}/{name}", levels - 1)
        if below is not None:
            return name + below
    return None


def newest_version(spark: SparkSession, table_path: str) -> int:
    """The number of a table's newest version; 0 if it was never written."""
    return int(_newest(FileStore(spark), f"{table_path.rstrip('/')}/_versions") or 0)


def table_versions(spark: SparkSession, table_path: str) -> list[int]:
    """All versions of a table that can be read, oldest first."""
    store = FileStore(spark)
    found = [("", f"{table_path.rstrip('/')}/_versions")]
    for _ in range(_VERSION_LEVELS):
        found = [(digits + n, f"{path}/{n}") for digits, path in found for n in store.names(path) if n.isdigit()]
    return sorted(int(digits) for digits, _ in found)


def _read_version(store: FileStore, base: str, version: int) -> dict:
    return json.loads(store.read(_version_file(base, version))) if version else {"written": 0, "partitions": {}}


def _add_version(spark: SparkSession, base: str, changes: dict[str, str]) -> int:
    """Publish the builds that serve the changed partitions. If another write was faster, build on it."""
    store = FileStore(spark)
    while True:
        version = newest_version(spark, base)
        partitions = _read_version(store, base, version)["partitions"] | changes
        file = _version_file(base, version + 1)
        if store.create_whole(file, json.dumps({"written": time.time(), "partitions": partitions})):
            _own_versions.add(file)
            return version + 1


def stored_partitions(spark: SparkSession, table_path: str, version: int | None = None) -> dict[str, str]:
    """The build that serves each partition of a table, now or in an earlier version."""
    base = table_path.rstrip("/")
    return _read_version(FileStore(spark), base, newest_version(spark, base) if version is None else version)["partitions"]


def _builds(spark: SparkSession, base: str) -> list[str]:
    return [b for b in FileStore(spark).list_dirs(base) if b.startswith("build=")]


def replaced_folders(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of a table that its newest version doesn't use, those of stopped writes included.

    Once no job reads or writes the table, they can be deleted.
    """
    base, store = table_path.rstrip("/"), FileStore(spark)
    serving = stored_partitions(spark, base)
    return _unused(store, base, _builds(spark, base), [serving])


def _unused(store: FileStore, base: str, builds: list[str], versions: list[dict[str, str]]) -> list[str]:
    """Builds, or partitions of builds, that serve none of the versions."""
    used: dict[str, set[str]] = {}
    for partitions in versions:
        for partition, build in partitions.items():
            used.setdefault(build, set()).add(partition)
    unused = []
    for build in builds:
        if build not in used:
            unused.append(f"{base}/{build}")
            continue
        depth = next(iter(used[build])).count("/") + 1
        unused += [f"{base}/{build}/{p}" for p in store.list_dirs(f"{base}/{build}", depth) if p not in used[build]]
    return sorted(unused)


def remove_replaced(spark: SparkSession, table_path: str, keep: int = 2, seconds: float = 0) -> list[str]:
    """Delete the files that only old versions of a table use, and those of stopped writes; return their folders.

    The newest ``keep`` versions stay, and so does any that was the newest within the last ``seconds``, for
    jobs that still read it. Only what this process wrote is deleted. Running it again changes nothing.
    """
    base, store = table_path.rstrip("/"), FileStore(spark)
    versions = table_versions(spark, base)
    contents = {v: _read_version(store, base, v) for v in versions}
    since = time.time() - seconds
    # A version was the newest until the next one was written.
    old = [v for v, after in zip(versions, versions[1:]) if contents[after]["written"] <= since][: max(0, len(versions) - keep)]
    for version in old:
        file = _version_file(base, version)
        if file in _own_versions:
            store.delete(file)
            _own_versions.discard(file)
            del contents[version]
    own = [b for b in _builds(spark, base) if f"{base}/{b}" in _own_builds - _unfinished]
    unused = _unused(store, base, own, [c["partitions"] for c in contents.values()])
    for folder in unused:
        store.delete(folder)
    _own_builds.difference_update(unused)
    return unused


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    table_path: str,
    partition_by: Sequence[str],
    partitions: Iterable[str] | None = None,
    empty: DataFrame | None = None,
) -> None:
    """Replace exactly the given partitions (``column=value`` paths) of a table with the rows of ``df``.

    ``df`` must hold only rows of those partitions; without a list they are those that ``df`` has rows
    for. A partition without rows ends up absent, or, when ``empty`` is given, as one file of no rows
    with its columns.
    """
    store, base = FileStore(spark), table_path.rstrip("/")
    build = f"build=b{uuid.uuid4().hex[:12]}"
    folder = f"{base}/{build}"
    _own_builds.add(folder)
    _unfinished.add(folder)
    try:
        df.write.partitionBy(*partition_by).parquet(folder)
        partitions = None if partitions is None else sorted(set(partitions))
        depth = len(partition_by) if not partitions else partitions[0].count("/") + 1
        written = set(store.list_dirs(folder, depth))
        if partitions is None:
            partitions = sorted(written)
        if empty is not None:
            no_rows = spark.createDataFrame([], empty.drop(*partition_by).schema).coalesce(1)
            for partition in [p for p in partitions if p not in written]:
                no_rows.write.parquet(f"{folder}/{partition}")
                written.add(partition)
        _add_version(spark, base, {p: build if p in written else NO_ROWS for p in partitions})
    finally:
        _unfinished.discard(folder)


def replace_days(
    spark: SparkSession,
    df: DataFrame,
    table_path: str,
    days: Iterable[dt.date],
    partition_by: Sequence[str] = ("event_date",),
    empty: DataFrame | None = None,
    sort_within: Sequence[str] = (),
    num_partitions: int | None = None,
) -> None:
    """Replace whole days of a table, see :func:`replace_partitions`.

    With ``sort_within``, each file is in order. Rows are written by the tasks that have them, or, given
    ``num_partitions``, spread in order over so many tasks.
    """
    keys = [*partition_by, *sort_within]
    if sort_within:
        df = df.repartitionByRange(num_partitions, *keys) if num_partitions else df
        df = df.sortWithinPartitions(*keys)
    else:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    replace_partitions(spark, df, table_path, partition_by, [day_partition(d) for d in days], empty)


def read_stored(
    spark: SparkSession,
    table_path: str,
    schema: T.StructType | None = None,
    partitions: Iterable[str] | None = None,
    version: int | None = None,
) -> DataFrame | None:
    """A table as it is now or was in an earlier ``version``, or only the given partitions of it.

    Without any stored rows the result is empty if ``schema`` is given, else ``None``.
    """
    base, serving = table_path.rstrip("/"), stored_partitions(spark, table_path, version)
    chosen = serving if partitions is None else partitions
    paths = [f"{base}/{serving[p]}/{p}" for p in chosen if serving[p] != NO_ROWS]
    if not paths:
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", base).parquet(*paths).drop("build")


# --- Silver and gold kept for reports ---------------------------------------------------------


def source_version(spark: SparkSession, path: str) -> str:
    """A short digest of the names, sizes and times of a dataset's files; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    count, total = files.agg(F.count("path"), _sum_of_hashes("path", "length", "modificationTime")).first()
    return hashlib.sha1(f"{count}|{total}".encode()).hexdigest()[:16]


def _sum_of_hashes(*columns: str) -> Column:
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")


def _digest(*modules) -> str:
    return hashlib.sha1("".join(inspect.getsource(m) for m in modules).encode()).hexdigest()[:12]


def cleaning_version() -> str:
    """A digest of the cleaning rules, so that rows cleaned by older rules are not served."""
    from chatpulse import contract
    from chatpulse.functions import numeric, timecols
    from chatpulse.operators import cleaning

    return _digest(contract, numeric, timecols, cleaning)


def gold_version() -> str:
    """A digest of the rules of the daily tables."""
    from chatpulse.functions import numeric, quantiles
    from chatpulse.operators import gold

    return _digest(numeric, quantiles, gold)


def materialized_silver(spark: SparkSession, source_path: str, feed: Callable[[], DataFrame]) -> DataFrame:
    """Read the silver table of the feed at ``source_path``, first building the days that changed."""
    return _read_silver(spark, *_silver_days(spark, source_path, feed))


def newest_silver(
    spark: SparkSession, source_path: str, feed: Callable[[], DataFrame], n: int, wanted: Column
) -> DataFrame:
    """Silver of so many days that the ``n`` newest of the rows ``wanted`` are among them.

    Arrival days are taken in the order of the newest event that they hold, late and early ones included.
    Once ``n`` rows are newer than all that the next day holds, older days can't add any. Days are tried
    one, two, four and so on at a time, so a rare kind of event costs about twice one narrow scan at most.
    """
    base, days = _silver_days(spark, source_path, feed)
    held = [d for d in days if d["has_rows"]]
    # A day whose newest event isn't known could hold any.
    held.sort(key=lambda d: (d["newest"] is not None, -(d["newest"] or 0)))
    taken = 1
    while taken < len(held):
        rows, older = _read_silver(spark, base, held[:taken]).where(wanted), held[taken]["newest"]
        if older is not None and rows.where(F.unix_micros("event_timestamp") > older).limit(n).count() == n:
            break
        taken *= 2
    return _read_silver(spark, base, held[:taken]).where(wanted)


def materialized_gold(
    spark: SparkSession,
    source_path: str,
    feed: Callable[[], DataFrame],
    builds: dict[str, Callable[[DataFrame, DataFrame], DataFrame]],
) -> tuple[dict[str, DataFrame], list[dt.date]]:
    """Read daily tables of the feed, first building the days whose silver has changed.

    Each of ``builds`` makes a table from silver and a frame of the days to report. The stored partitions
    are named after the silver build they were made from. Also returns the feed's days in order.
    """
    base, days = _silver_days(spark, source_path, feed)
    days = [d for d in days if d["event_date"] is not None]
    tables = {name: _daily_table(spark, base, days, name, build) for name, build in builds.items()}
    return tables, sorted(d["event_date"] for d in days)


def _daily_table(
    spark: SparkSession, base: str, days: list[Row], table: str, build: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    path = f"{base}/gold/{table}-{gold_version()}"
    silver_build = lambda d: d["build"].replace("build=", "b")
    partition = lambda d: f"silver={silver_build(d)}/{day_partition(d['event_date'])}"
    stored = stored_partitions(spark, path)
    missing = [d for d in days if partition(d) not in stored]
    # A row per calendar day.
    wanted = spark.createDataFrame(
        [(d["event_date"], silver_build(d)) for d in missing], "event_date date, silver string"
    )
    rows = build(_read_silver(spark, base, missing), wanted.select("event_date"))
    if missing:
        named = rows.join(F.broadcast(wanted), "event_date").hint("rebalance", F.col("event_date"))
        replace_partitions(spark, named, path, ("silver", "event_date"), [partition(d) for d in missing])
    table_rows = read_stored(spark, path, rows.schema, [partition(d) for d in days])
    return table_rows.select(*rows.columns)


def _silver_days(
    spark: SparkSession, source_path: str, feed: Callable[[], DataFrame]
) -> tuple[str, list[Row]]:
    """The folder of a feed's silver and, for each day, the build that serves it.

    ``feed`` returns the delivered rows. ``rows/build=B/event_date=D`` holds a day's clean events and
    each folder of ``index`` says, for one version of the feed, which build serves which day. A day is
    cleaned again only if a file that holds rows of it came, went or changed. An index is written
    after its rows and builds have folders of their own, so a build that was interrupted is never
    read and builds that run at the same time don't meet.
    """
    store = FileStore(spark)
    source = hashlib.sha1(source_path.encode()).hexdigest()[:12]
    base = f"{shared_folder(spark).rstrip('/')}/chatpulse-silver/{source}-{cleaning_version()}"
    version = source_version(spark, source_path)
    whole_builds = {b for b in store.list_dirs(f"{base}/rows") if store.exists(f"{base}/rows/{b}/_SUCCESS")}
    indexes = [i for i in store.list_dirs(f"{base}/index") if store.exists(f"{base}/index/{i}/_SUCCESS")]
    served = None
    for index in (i for i in indexes if i.startswith(version)):
        days = spark.read.schema(_INDEX).parquet(f"{base}/index/{index}").collect()
        if whole_builds.issuperset(d["build"] for d in days):
            served = days
            break
    if served is None:
        known = spark.read.schema(_INDEX).parquet(*[f"{base}/index/{i}" for i in indexes]) if indexes else None
        served = _build_changed_days(spark, base, feed, known, whole_builds)
        index = spark.createDataFrame(served, _INDEX).coalesce(1)
        index.write.parquet(f"{base}/index/{version}-{uuid.uuid4().hex[:12]}")
    return base, served


def _read_silver(spark: SparkSession, base: str, days: list[Row]) -> DataFrame:
    from chatpulse import contract

    paths = [f"{base}/rows/{d['build']}/event_date={d['event_date']}" for d in days if d["has_rows"]]
    if not paths:
        return spark.createDataFrame([], contract.SILVER_SCHEMA)
    rows = spark.read.schema(contract.SILVER_SCHEMA).option("basePath", f"{base}/rows").parquet(*paths)
    return rows.select(*contract.COLUMNS)


#: ``newest`` is the day's latest event time, in microseconds since 1970.
_INDEX = "event_date date, files string, build string, has_rows boolean, newest long"


def _build_changed_days(
    spark: SparkSession, base: str, feed: Callable[[], DataFrame], known: DataFrame | None, whole_builds: set[str]
) -> list[Row]:
    """Clean the days whose files no whole build has seen; return the index, a row per day."""
    from chatpulse.operators.cleaning import clean_feed, repeated_ids

    file = ("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    held = feed().select("event_date", *[F.col(c).alias(c[10:]) for c in file]).distinct()
    days = held.groupBy("event_date").agg(_sum_of_hashes(*[c[10:] for c in file]).alias("files"))
    if known is None:
        known = spark.createDataFrame([], _INDEX)
    usable = known.where(F.col("build").isin(list(whole_builds))).groupBy("event_date", "files").agg(
        F.max(F.struct("build", "has_rows", "newest")).alias("_b")
    )
    # One row per calendar day.
    found = days.join(usable, ["event_date", "files"], "left").select("event_date", "files", "_b.*").collect()
    changed = [d["event_date"] for d in found if d["build"] is None]
    if not changed:
        return found
    build = f"build={uuid.uuid4().hex[:12]}"
    rows = feed().where(F.col("event_date").isin(changed))
    with repeated_ids(rows) as repeated:
        (
            clean_feed(rows, repeated)
            .sortWithinPartitions("event_date", "event_timestamp")
            .write.partitionBy("event_date")
            .parquet(f"{base}/rows/{build}")
        )
    written = set(FileStore(spark).list_dirs(f"{base}/rows/{build}"))
    new = [Row(**d.asDict() | {"build": build, "has_rows": f"event_date={d['event_date']}" in written}) for d in found if d["build"] is None]
    newest = F.max(F.unix_micros("event_timestamp"))
    times = dict(_read_silver(spark, base, new).groupBy("event_date").agg(newest).collect())
    return [d for d in found if d["build"] is not None] + [Row(**d.asDict() | {"newest": times.get(d["event_date"])}) for d in new]
