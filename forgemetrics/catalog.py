"""Publishing: target databases, snapshot tables and per-repository views.

A snapshot is never overwritten in place. Each publish writes a new, uniquely named table
at a fresh location and only then repoints a view, named as the consumers know it, at the
new table. A failed or interrupted write therefore leaves the previous snapshot readable,
and an empty result still publishes a table with the right schema. Older versions stay
on storage for readers that still use them; their retention is an operator's decision.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, db: str) -> None:
    """Create the target namespace if it is missing, leaving its tables alone."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)}")


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Where snapshot versions are written: ``root`` or the session's warehouse."""
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def state_root(spark: SparkSession, root: str | None = None) -> str:
    """Where progress records and stream checkpoints live: ``root``, else the cluster's
    ``spark.checkpoint.dir``, else a folder under the warehouse (shared storage)."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return storage_root(spark) + "/_state"


def new_version() -> str:
    return f"v{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:10]}"


@dataclass(frozen=True)
class Snapshot:
    """A written version of ``db.table`` that readers of ``db.table`` don't see yet."""

    db: str
    table: str
    versioned: str
    columns: tuple[str, ...]


def write_snapshot(
    df: DataFrame,
    db: str,
    table: str,
    *,
    partition_by: tuple[str, ...] = (),
    only: list[tuple] | None = None,
    sort_within: tuple[str, ...] = (),
    root: str | None = None,
) -> str:
    """Replace the contents of ``db.table`` with ``df``; rows missing from ``df`` disappear.

    Stages a snapshot, then shows it. Returns the versioned table name.
    """
    snapshot = stage_snapshot(df, db, table, partition_by=partition_by, only=only, sort_within=sort_within, root=root)
    show_snapshots(df.sparkSession, [snapshot])
    return f"{db}.{snapshot.versioned}"


def stage_snapshot(
    df: DataFrame,
    db: str,
    table: str,
    *,
    partition_by: tuple[str, ...] = (),
    only: list[tuple] | None = None,
    sort_within: tuple[str, ...] = (),
    root: str | None = None,
) -> Snapshot:
    """Write ``df`` as ``db.table__<version>`` at a fresh path, leaving ``db.table`` as it is.

    ``partition_by`` names text columns. With ``only``, a list of their values, ``df`` replaces
    these partitions; the new version takes all others from the one shown now, files and all.
    """
    spark = df.sparkSession
    ensure_database(spark, db)
    version = new_version()
    snapshot = Snapshot(db, table, f"{table}__{version}", tuple(df.columns))
    path = f"{storage_root(spark, root)}/{db}.snapshots/{table}/{version}"
    if partition_by:
        _write_partitions(df, snapshot, partition_by, only, sort_within, path)
    else:
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.format("parquet").mode("errorifexists").option("path", path).saveAsTable(f"{_q(db)}.{_q(snapshot.versioned)}")
    return snapshot


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a setting of the session for the body only."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


LISTING_TASKS = 100  # that list the folders of a new version
TASKS_PER_CORE = 6  # that write partitions


def _folder(values: tuple) -> str:
    return "part=" + hashlib.md5("/".join(v for v in values if v is not None).encode()).hexdigest()


def _write_partitions(df, snapshot: Snapshot, keys: tuple[str, ...], only, sort_within, path: str) -> None:
    """Write one folder for each partition, and a table that finds every partition where it is."""
    spark = df.sparkSession
    # Cluster rows by partition before writing so each task writes few folders; adaptive
    # execution splits a hot partition over several tasks and merges small ones (a plain
    # repartition would put one hot repository in one task).
    out = df.withColumn("part", F.md5(F.concat_ws("/", *keys))).hint("rebalance", "part")
    if sort_within:
        out = out.sortWithinPartitions("part", *sort_within)
    # Small partitions cost time by their number, not their size, so they aren't merged into
    # one task for being small. Several tasks for each core, so that none waits long for the last.
    tasks = str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionNum", tasks),
    ):
        # The partitions are noted while they are written: to read them back, every folder would
        # have to be listed and every file opened.
        written = Observation()
        out.observe(written, F.collect_set(F.struct(*keys)).alias("partitions")).write.partitionBy("part").parquet(path)
    places = {tuple(values): f"{path}/{_folder(tuple(values))}" for values in written.get.get("partitions") or ()}
    if only is not None:
        replaced = {tuple(values) for values in only}
        others = partitions(spark, snapshot.db, snapshot.table)
        places |= {values: place for values, place in others.items() if values not in replaced}

    rows = [(*values, place) for values, place in places.items()]
    schema = ", ".join(f"{_q(k)} string" for k in keys) + ", location string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}.partitions")
    name = f"{_q(snapshot.db)}.{_q(snapshot.versioned)}"
    columns = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(map(_q, keys))}) "
        f"LOCATION {_lit(path)} TBLPROPERTIES ('partitions' = {_lit(path + '.partitions')})"
    )
    for at in range(0, len(rows), 500):
        added = []
        for *values, place in rows[at : at + 500]:
            spec = ", ".join(f"{_q(k)} = {'NULL' if v is None else _lit(v)}" for k, v in zip(keys, values))
            added.append(f"PARTITION ({spec}) LOCATION {_lit(place)}")
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
    # The session keeps a table's listing of files. A reader would make it with a task for almost
    # every folder, which takes longer than to read the files.
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS)):
        spark.table(name).inputFiles()


def partitions(spark: SparkSession, db: str, table: str) -> dict[tuple, str]:
    """The partitions that ``db.table`` shows now, by their values, and where each one is."""
    versioned = shown(spark, db, table)
    listed = versioned and _property(spark, f"{_q(db)}.{_q(versioned)}", "partitions")
    return {tuple(values): place for *values, place in spark.read.parquet(listed).collect()} if listed else {}


# ---------------------------------------------------------------- what readers see

#: A view in each database that says which side of two-sided views readers see.
SWITCH = "published_side"


def _property(spark: SparkSession, name: str, key: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return next((r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] == key), None)


def _set_switch(spark: SparkSession, db: str, side: str, open_tables: list[str]) -> None:
    names = _lit("/".join(open_tables))
    spark.sql(f"CREATE OR REPLACE VIEW {_q(db)}.{SWITCH} TBLPROPERTIES ('open' = {names}) AS SELECT '{side}' AS side")


def _side(spark: SparkSession, db: str) -> str:
    name = f"{_q(db)}.{SWITCH}"
    return spark.table(name).first()["side"] if spark.catalog.tableExists(name) else "a"


def shown(spark: SparkSession, db: str, table: str) -> str | None:
    """The versioned table that ``db.table`` shows now; None if there is none yet."""
    return _property(spark, f"{_q(db)}.{_q(table)}", f"side.{_side(spark, db)}") or None


def _show(spark: SparkSession, snapshot: Snapshot, sides: dict[str, str | None]) -> None:
    """Define the view ``db.table``, with the columns of the snapshot, by what each side shows."""
    db = _q(snapshot.db)
    properties = ", ".join(f"'side.{side}' = {_lit(versioned or '')}" for side, versioned in sides.items())

    def select(versioned: str | None) -> str:
        there = spark.table(f"{db}.{_q(versioned or snapshot.versioned)}").columns
        listed = ", ".join(_q(c) if c in there else f"NULL AS {_q(c)}" for c in snapshot.columns)
        return f"SELECT {listed} FROM {db}.{_q(versioned or snapshot.versioned)}" + ("" if versioned else " WHERE false")

    if len(set(sides.values())) == 1:
        query = select(snapshot.versioned)
    else:
        # The switch is a constant to the optimizer, which drops the side that isn't shown.
        query = " UNION ALL ".join(
            f"SELECT * FROM ({select(versioned)}) WHERE (SELECT side FROM {db}.{SWITCH}) = '{side}'"
            for side, versioned in sides.items()
        )
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{_q(snapshot.table)} TBLPROPERTIES ({properties}) AS {query}")


def settle(spark: SparkSession, db: str) -> None:
    """Finish what a publishing run left open: views with two sides keep the one that is shown."""
    names = _property(spark, f"{_q(db)}.{SWITCH}", "open")
    if not names:
        return
    for table in names.split("/"):
        versioned = shown(spark, db, table)
        if versioned:
            columns = tuple(spark.table(f"{_q(db)}.{_q(table)}").columns)
            _show(spark, Snapshot(db, table, versioned, columns), dict.fromkeys("ab", versioned))
        else:
            spark.sql(f"DROP VIEW IF EXISTS {_q(db)}.{_q(table)}")
    _set_switch(spark, db, _side(spark, db), [])


@contextmanager
def showing_together(spark: SparkSession, snapshots: list[Snapshot]) -> Iterator[None]:
    """Let readers of all ``db.table`` see these snapshots of one database, at one moment.

    The views first get a second side with the new version, which nobody sees. Then the body
    runs, which may define views over them, and at its end one switch turns all of them. A run
    that stops before that has changed nothing for readers, one that stops later has published
    everything, and in both cases the next run tidies up.
    """
    db, tables = snapshots[0].db, [s.table for s in snapshots]
    settle(spark, db)
    side = _side(spark, db)
    other = "b" if side == "a" else "a"
    _set_switch(spark, db, side, tables)
    try:
        for snapshot in snapshots:
            _show(spark, snapshot, {side: shown(spark, db, snapshot.table), other: snapshot.versioned})
        yield
        _set_switch(spark, db, other, tables)
    finally:
        settle(spark, db)


def show_snapshots(spark: SparkSession, snapshots: list[Snapshot]) -> None:
    """Let readers see the snapshots, all at one moment."""
    if len(snapshots) > 1:
        with showing_together(spark, snapshots):
            return
    settle(spark, snapshots[0].db)
    _show(spark, snapshots[0], dict.fromkeys("ab", snapshots[0].versioned))


# ---------------------------------------------------------------- kept versions


class KeptVersions:
    """Versions of one table that can be read side by side, the newest ``keep`` of them.

    Each is a table of its own. Publishing one first writes it and only then removes what is no
    longer kept, so a stop loses no kept version. Only versions that this object published are
    ever removed; those of earlier runs are left to whoever made them. A version in use
    (:meth:`reading`) stays until a later publish finds it free.
    """

    def __init__(self, spark: SparkSession, db: str, table: str, keep: int):
        self.spark, self.db, self.table, self.keep = spark, db, table, keep
        self.published: dict[str, str] = {}  # versioned tables by label, oldest first
        ensure_database(spark, db)

    def _name(self, versioned: str) -> str:
        return f"{_q(self.db)}.{_q(versioned)}"

    def publish(self, df: DataFrame, label: str) -> None:
        versioned = f"{self.table}__{new_version()}".lower()
        df.write.format("parquet").saveAsTable(self._name(versioned))
        self.published[label] = versioned
        for old in list(self.published)[: -self.keep]:
            if not self._readers(self.published[old]):
                self.spark.sql(f"DROP TABLE {self._name(self.published[old])}")
                del self.published[old]

    def _readers(self, versioned: str) -> list[str]:
        return [r["viewName"] for r in self.spark.sql(f"SHOW VIEWS IN {_q(self.db)} LIKE '{versioned}__read_*'").collect()]

    def read(self, label: str) -> DataFrame:
        return self.spark.table(self._name(self.published[label]))

    @contextmanager
    def reading(self, label: str) -> Iterator[DataFrame]:
        """Read a version and keep it in place meanwhile. The mark is a view, so it holds in all
        sessions that share the catalog."""
        mark = self._name(f"{self.published[label]}__read_{uuid.uuid4().hex[:10]}")
        self.spark.sql(f"CREATE VIEW {mark} AS SELECT * FROM {self._name(self.published[label])}")
        try:
            yield self.spark.table(mark)
        finally:
            self.spark.sql(f"DROP VIEW {mark}")


# ---------------------------------------------------------------- views of repositories

STATEMENTS = 8  # that define views at the same time
SCRIPT = 100  # views that one of them defines at most


def org_database(db: str, org: str) -> str:
    """The namespace holding one organisation's per-repository views."""
    return f"{db}__{_base_text(org)}"


def _base_text(name: str) -> str:
    """Driver-side twin of ``functions.text.relation_base`` for catalog names."""
    return "".join(ch if ("a" <= ch <= "z" or "0" <= ch <= "9" or ch == "_") else "_" for ch in name.lower())


def repo_view_names(
    db: str, suffix: str, pairs: list[tuple[str, str]]
) -> dict[tuple[str, str], tuple[str, str]]:
    """Namespace and name of the view of each ``(org, repo)``.

    They are ``<db>__<org base>`` and ``<repo base><suffix>``. Where several of ``pairs`` would
    share both, each name gets a hash of its exact organisation and repository appended.
    """
    sharing: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for org, repo in sorted(set(pairs)):
        sharing.setdefault((org_database(db, org), _base_text(repo) + suffix), []).append((org, repo))
    names = {}
    for (org_db, name), repos in sharing.items():
        for pair in repos:
            mark = "" if len(repos) == 1 else "_" + hashlib.sha256("/".join(pair).encode()).hexdigest()[:12]
            names[pair] = org_db, name + mark
    return names


def publish_repo_views(
    spark: SparkSession,
    db: str,
    table: str,
    suffix: str,
    scope: list[tuple[str, str]],
    published: list[tuple[str, str]] = (),
) -> dict[tuple[str, str], str]:
    """One view per in-scope repository over the ``(org, repo)``-partitioned relation
    ``db.table``, empty ones included.

    The views read through ``db.table``, so they follow each new snapshot without being
    repointed; only those that aren't there yet are created. ``published`` are further repositories whose names must stay apart from these
    (:func:`repo_view_names`). Returns the view of each repository in scope.
    """
    names = repo_view_names(db, suffix, [*scope, *published])
    views: dict[tuple[str, str], str] = {}

    def shown_in(org_db: str) -> dict[tuple[str, str], str | None]:
        ensure_database(spark, org_db)
        known = spark.sql(f"SHOW TABLE EXTENDED IN {_q(org_db)} LIKE '*'")
        comment = F.regexp_extract("information", r"(?m)^Comment: (.*)$", 1)
        return {(org_db, r["tableName"]): r["comment"] for r in known.select("tableName", comment.alias("comment")).collect()}

    there: dict[tuple[str, str], str | None] = {}
    with ThreadPoolExecutor(STATEMENTS) as pool:
        for known in pool.map(shown_in, sorted({names[pair][0] for pair in scope})):
            there |= known
    missing = []
    for org, repo in sorted(set(scope)):
        org_db, name = names[org, repo]
        shows = f"{db}.{table} of {org}/{repo}"
        if there.get((org_db, name)) != shows:
            missing.append(
                f"CREATE OR REPLACE VIEW {_q(org_db)}.{_q(name)} COMMENT {_lit(shows)} AS SELECT * FROM {_q(db)}.{_q(table)} "
                f"WHERE org = {_lit(org)} AND repo = {_lit(repo)}"
            )
        views[org, repo] = f"{org_db}.{name}"
    # Sending a statement takes longer than defining a view, and there can be very many repositories.
    size = min(SCRIPT, -(-len(missing) // STATEMENTS)) or 1
    scripts = [missing[at : at + size] for at in range(0, len(missing), size)]
    with ThreadPoolExecutor(STATEMENTS) as pool:
        list(pool.map(spark.sql, [some[0] if len(some) == 1 else f"BEGIN {'; '.join(some)}; END" for some in scripts]))
    return views


def scan(spark: SparkSession, db: str, table: str, org: str | None = None, repo: str | None = None) -> DataFrame:
    """Read a published relation; with ``org``/``repo`` only that repository's partition."""
    df = spark.table(f"{_q(db)}.{_q(table)}")
    if org is not None:
        df = df.where(F.col("org") == org)
    if repo is not None:
        df = df.where(F.col("repo") == repo)
    return df
