"""Staged table folders: replace, append and patch Parquet tables safely.

Parquet files cannot be changed in place, and overwriting a folder while a job
reads it destroys the data.  A staged table is a folder of *entries*; every
write goes to a brand-new entry and becomes visible only once Spark's commit
has written its ``_SUCCESS`` marker.  An entry is named
``<seq>-<kind>-<tag>-<nonce>``, followed by ``-by_<column>`` for a partitioned
table:

* ``kind`` is ``base`` (a full copy that replaces what came before),
  ``append`` (rows added to the latest base) or ``patch`` (complete new
  contents for some partitions of a partitioned table);
* ``tag`` names the step that wrote it, so a restarted job can see that the
  step already committed and skip it;
* ``nonce`` makes every name new, so no write ever touches an older entry.

The table's rows are the latest committed base plus every committed append
after it.  A table written with ``partition_by`` keeps one folder per
partition value; a patch replaces only the partitions it holds, so a merge
that touches one month rewrites that month, not the table, and each partition
is read from the newest entry that holds it.

An entry may carry *sidecars*, small tables in ``_<name>`` subfolders (which
Spark's readers skip), such as the landing batches already applied; they are
written before the entry's rows, so they commit with them.

Readers keep seeing the old rows until a replacement is complete, and a job
that dies part-way leaves an uncommitted entry that readers ignore.  Older
entries stay on storage until the owner's retention policy removes them.
One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ENTRY = re.compile(r"^(\d{10})-(base|append|patch)-([A-Za-z0-9_.=]+)-([0-9a-f]{8})(?:-by_(\w+))?$")


@dataclass(frozen=True)
class Entry:
    seq: int
    kind: str
    tag: str
    path: str
    partition_by: str | None = None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed(spark: SparkSession, path: str) -> list[Entry]:
    """Committed entries, oldest first: one glob for every commit marker, so a
    long history costs one listing call, not one call per entry."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/_SUCCESS")) or []
    entries = []
    for status in markers:
        name = status.getPath().getParent().getName()
        m = _ENTRY.match(name)
        if m:
            entries.append(Entry(int(m.group(1)), m.group(2), m.group(3), f"{path.rstrip('/')}/{name}", m.group(5)))
    entries.sort(key=lambda e: (e.seq, e.path))
    return entries


def _live(entries: list[Entry]) -> list[Entry]:
    bases = [i for i, e in enumerate(entries) if e.kind == "base"]
    if not bases:
        return [e for e in entries if e.kind == "append"]
    return entries[bases[-1]:]


def _partition_folders(spark: SparkSession, path: str) -> dict[str, dict[str, str]]:
    """Entry name -> {partition value -> folder}, from one glob over the table."""
    fs, _, jvm = _fs(spark, path)
    found: dict[str, dict[str, str]] = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/*=*")) or []:
        if not status.isDirectory():
            continue
        folder = status.getPath()
        name = folder.getName()
        entry = folder.getParent().getName()
        found.setdefault(entry, {})[name.split("=", 1)[1]] = f"{path.rstrip('/')}/{entry}/{name}"
    return found


def _live_paths(spark: SparkSession, path: str, partitions: set[str] | None) -> list[str]:
    live = _live(_committed(spark, path))
    if not live or live[0].kind != "base":
        return [e.path for e in live]
    folders = _partition_folders(spark, path)

    def name(e: Entry) -> str:
        return e.path.rsplit("/", 1)[-1]

    base_parts = folders.get(name(live[0]), {})
    if not base_parts and not any(e.kind == "patch" for e in live):
        return [e.path for e in live]
    newest = dict(base_parts)
    for e in live[1:]:
        if e.kind == "patch":
            newest.update(folders.get(name(e), {}))
        else:
            raise ValueError(f"{path}: appends to a partitioned table are not supported")
    keys = sorted(newest) if partitions is None else sorted(set(newest) & partitions)
    return [newest[k] for k in keys]


def live_patches(spark: SparkSession, path: str) -> int:
    """Patches committed since the latest base: what a reader must layer."""
    return sum(1 for e in _live(_committed(spark, path)) if e.kind == "patch")


def partition_column(spark: SparkSession, path: str) -> str | None:
    """The partition column of the table at ``path``; None if nothing was ever
    committed there.  Every entry names it, so any one that is left will do."""
    entries = _committed(spark, path)
    named = [e.partition_by for e in entries if e.partition_by]
    if entries and not named:
        raise ValueError(f"{path}: its entries do not tell how the table is partitioned")
    return named[-1] if named else None


def committed_tags(spark: SparkSession, path: str) -> set[str]:
    """Tags of every committed entry, live or superseded."""
    return {e.tag for e in _committed(spark, path)}


def read(
    spark: SparkSession, path: str, schema: T.StructType | None = None, partitions: set[str] | None = None
) -> DataFrame | None:
    """The table's current rows, or None when nothing was ever committed.

    With ``schema`` an empty table reads as an empty DataFrame of that schema.
    ``partitions`` limits a partitioned table to those partition values (as
    folder names spell them, e.g. ``'2024-01-31'``); partition columns are not
    part of the rows read.
    """
    paths = _live_paths(spark, path, partitions)
    if not paths:
        if schema is None and not _committed(spark, path):
            return None
        if schema is None:
            raise ValueError(f"{path}: no rows to infer a schema from")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def _write(
    df: DataFrame, path: str, kind: str, tag: str, sidecars: dict | None = None, partition_by: str | None = None,
    cluster_by: tuple[str, ...] = (),
) -> Entry:
    spark = df.sparkSession
    if not re.fullmatch(r"[A-Za-z0-9_.=]+", tag):
        raise ValueError(f"bad tag {tag!r}")
    seq = 0
    fs, root, _ = _fs(spark, path)
    if fs.exists(root):
        # Entries that never committed still hold their sequence number.
        for status in fs.listStatus(root):
            m = _ENTRY.match(status.getPath().getName())
            if m:
                seq = max(seq, int(m.group(1)) + 1)
    name = f"{seq:010d}-{kind}-{tag}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        name += f"-by_{partition_by}"
    target = f"{path.rstrip('/')}/{name}"
    for side, rows in (sidecars or {}).items():
        rows.write.mode("errorifexists").parquet(f"{target}/_{side}")
    # The folder is new (its name is unique); "append" only lets the rows
    # join the sidecars already written there.
    if partition_by:
        # Range-partition so each task writes a contiguous run of partitions:
        # a few files per partition rather than one per task and partition,
        # while a large partition still spreads over tasks by ``cluster_by``.
        df = df.repartitionByRange(partition_by, *cluster_by)
    writer = df.write.mode("append" if sidecars else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return Entry(seq, kind, tag, target, partition_by)


def replace(
    df: DataFrame, path: str, tag: str = "replace", sidecars: dict | None = None, partition_by: str | None = None,
    cluster_by: tuple[str, ...] = (),
) -> Entry:
    """Make ``df`` the table's whole content once it is fully written."""
    return _write(df, path, "base", tag, sidecars, partition_by, cluster_by)


def patch(
    df: DataFrame, path: str, partition_by: str, tag: str = "patch", sidecars: dict | None = None,
    cluster_by: tuple[str, ...] = (),
) -> Entry:
    """Replace the partitions ``df`` holds, whole, with ``df``'s rows; other
    partitions keep their rows.  The table must have been written with the
    same ``partition_by``."""
    return _write(df, path, "patch", tag, sidecars, partition_by, cluster_by)


def append(df: DataFrame, path: str, tag: str = "append", sidecars: dict | None = None) -> Entry:
    """Add ``df``'s rows to the table once they are fully written."""
    return _write(df, path, "append", tag, sidecars)


def read_sidecar(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """The named sidecar of the newest committed entry that has one."""
    fs, _, jvm = _fs(spark, path)
    for entry in reversed(_committed(spark, path)):
        side = f"{entry.path}/_{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(side + "/_SUCCESS")):
            return spark.read.parquet(side)
    return None


def run_once(
    spark: SparkSession, path: str, tag: str, build, kind: str = "base",
    partition_by: str | None = None, schema: T.StructType | None = None,
) -> DataFrame:
    """Write ``build()`` to the table unless a step tagged ``tag`` already
    committed there, then return the table's rows.  A restarted job calls this
    again and gets the same rows without redoing the step."""
    if tag not in committed_tags(spark, path):
        _write(build(), path, kind, tag, partition_by=partition_by)
    return read(spark, path, schema)
