"""Working tables of one deployment, kept as Parquet folders under a root.

Parquet has no row-level delete or update, so the ledger is kept as versions:

* ``ledger/base/<version>``        a complete ledger written by a rewrite run
  (rotation, reconcile, purge); ``_SUCCESS`` marks it complete.  Versions are
  partitioned by ``is_current``, so the jobs that read only pending rows
  (request building, pending reports) skip the much larger current part.
* ``ledger/delta/<version>/<run>`` rows appended by collect runs after that base.

With ``ledger_buckets`` set, each version is also bucketed by ``src_data`` (a
catalog table over the version's folder, registered again in a new session),
so the per-run joins on the identifier value read the ledger already
partitioned and shuffle only the other side.

The current ledger is the newest complete base plus its deltas.  Before any
rewrite, an optional seed frame stands in for the base.  History and archives
are partitioned by ``run_id`` and written with dynamic partition overwrite, so
repeating a run replaces its own rows and never touches another run's.  This is
the only module that writes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idledger import schemas
from idledger.sources import fs

SEED = "00000000-seed"

# Working tables besides the ledger, with the schemas they are created with.
WORKING_TABLES = {
    "history": schemas.HISTORY,
    "rotated_buckets": schemas.ROTATED_BUCKETS,
    "requests": schemas.REQUESTS,
    "responses": schemas.RESPONSES,
    "requests_archive": schemas.REQUESTS_ARCHIVE,
    "responses_archive": schemas.RESPONSES_ARCHIVE,
    "run_log": schemas.RUN_EVENTS,
    "watermark": schemas.WATERMARK,
    "outcomes": schemas.OUTCOMES_RUN,
}
# Tables whose rows are replaced run by run; the log is only ever appended to.
BY_RUN = {name for name, schema in WORKING_TABLES.items() if "run_id" in schema.fieldNames()} - {"run_log"}


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _fingerprint(df: DataFrame) -> tuple:
    """Equal for frames with the same rows, repeats included, in any order; no row is shuffled for it."""
    digest = F.md5(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
    parts = [F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20,0)") for start in (1, 16)]
    return tuple(df.select(*(p.alias(f"p{i}") for i, p in enumerate(parts))).agg(
        F.count(F.lit(1)), F.sum("p0"), F.sum("p1")).first())


def files_of(df: DataFrame) -> str:
    """The files that ``df`` reads, one a line.  A written file never changes, so the same files hold the same rows."""
    return "\n".join(sorted(df.inputFiles()))


def version_suffix(run_ts: int, run_id: str) -> str:
    return f"{int(run_ts):012d}-{run_id}"


class Store:
    def __init__(self, spark: SparkSession, root: str, seed_ledger: DataFrame | None = None,
                 max_records_per_file: int = 500_000, ledger_buckets: int | None = None,
                 bucket_write_splits: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_ledger = seed_ledger
        self.max_records_per_file = max_records_per_file
        self.ledger_buckets = ledger_buckets
        self.bucket_write_splits = bucket_write_splits

    # -- plain tables ---------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Rows of a working table; an empty frame when it was never written."""
        p = self.path(name)
        if not fs.exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(p)

    def _writer(self, df: DataFrame, mode: str):
        # Ids are hexadecimal digests and envelopes base64: only a codec with entropy coding makes them smaller.
        return df.write.mode(mode).option("maxRecordsPerFile", self.max_records_per_file).option("compression", "zstd")

    def append(self, name: str, df: DataFrame, schema: StructType) -> None:
        """Appends by column name; no file holds more than ``max_records_per_file`` rows."""
        self._writer(df.select(*schema.fieldNames()), "append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame, schema: StructType) -> None:
        """Replaces a table with ``df``; call only once ``df`` is fully computed."""
        self._writer(df.select(*schema.fieldNames()), "overwrite").parquet(self.path(name))

    def overwrite_staged(self, name: str, df: DataFrame, schema: StructType, run_id: str) -> None:
        """Replaces a table only once ``df`` has been computed and saved in full.

        A plain overwrite deletes the old files before the new ones are written,
        so a failing input would leave the table empty.  Here ``df`` is first
        written to ``staging/<name>/<run_id>``; only then is the table replaced
        from that saved copy, which also makes a retry of the same run cheap.
        """
        staged = f"{self.path('staging')}/{name}/{run_id}"
        if not fs.exists(self.spark, f"{staged}/_SUCCESS"):
            self._writer(df.select(*schema.fieldNames()), "overwrite").parquet(staged)
        self.overwrite(name, self.spark.read.schema(schema).parquet(staged), schema)

    def take_out(self, name: str, taken: DataFrame, schema: StructType, run_id: str, files: str | None = None) -> None:
        """Removes the rows ``taken`` from a table; safe to repeat, whatever was appended in between.

        ``files`` are those of the table that ``taken`` was copied from (:func:`files_of`).  If the table still has just
        these, nothing stays and no row is read; else the rows are compared.
        What stays is saved in a folder of its own at each try.  A try that stopped while it replaced the table left it
        without its success mark; the next one then puts the saved rows back first.
        """
        folder = f"{self.path('staging')}/{name}/{run_id}"
        tries = [t for t in fs.list_dirs(self.spark, folder) if fs.exists(self.spark, f"{folder}/{t}/_SUCCESS")]
        if tries and not fs.exists(self.spark, f"{self.path(name)}/_SUCCESS"):
            self.overwrite(name, self.spark.read.schema(schema).parquet(f"{folder}/{tries[-1]}"), schema)
        staged = self.read(name, schema).select(*schema.fieldNames())
        all_taken = files_of(staged) == files or _fingerprint(staged) == _fingerprint(taken.select(*schema.fieldNames()))
        rest = self.spark.createDataFrame([], schema) if all_taken else staged.exceptAll(taken)
        self.overwrite_staged(name, rest, schema, f"{run_id}/{len(fs.list_dirs(self.spark, folder)):04d}")

    def clear(self, name: str, schema: StructType) -> None:
        """Empties a table (keeps the folder, so readers see zero rows)."""
        self.overwrite(name, self.spark.createDataFrame([], schema), schema)

    def put_run(self, name: str, df: DataFrame, schema: StructType, run_id: str) -> None:
        """Writes the rows of one ``run_id``, replacing only that run's partition."""
        out = df.withColumn("run_id", F.lit(run_id)).select(*schema.fieldNames())
        (self._writer(out, "overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(self.path(name)))

    def read_run(self, name: str, schema: StructType, run_id: str | None = None) -> DataFrame:
        df = self.read(name, schema)
        return df if run_id is None else df.where(F.col("run_id") == run_id)

    def has_run(self, name: str, run_id: str) -> bool:
        return fs.exists(self.spark, f"{self.path(name)}/run_id={run_id}")

    # -- setup ----------------------------------------------------------------
    def bootstrap(self) -> list[str]:
        """Creates every missing working table, empty, with its fixed schema.

        Safe to repeat: existing tables are left alone.  Returns the tables made.
        """
        made = []
        for name, schema in WORKING_TABLES.items():
            if not fs.exists(self.spark, self.path(name)):
                empty = self.spark.createDataFrame([], schema)
                if name in BY_RUN:
                    empty.write.partitionBy("run_id").parquet(self.path(name))
                else:
                    empty.write.parquet(self.path(name))
                made.append(name)
        return made

    def register(self, database: str) -> list[str]:
        """Creates ``database`` and catalog tables over the working tables, if absent.

        The tables point at the store's folders (nothing is copied), so SQL users
        see what the jobs write.  Safe to repeat; run-partitioned tables pick up
        new runs with ``ALTER TABLE ... RECOVER PARTITIONS``.  ``ledger`` is a view
        of the newest version and what was added since; every later write to the
        ledger renews it.  A seed frame is written as the first version.
        """
        self.bootstrap()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        if self.seed_ledger is not None and self.ledger_version() == SEED:
            self.write_ledger(self.ledger(), 0, "seed")
        fs.write_text(self.spark, self.path("_DATABASE"), database)
        self._renew_view()
        names = [f"{database}.ledger"]
        for name, schema in WORKING_TABLES.items():
            columns, partitioned = _ddl(schema), name in BY_RUN
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
                f"{'PARTITIONED BY (run_id) ' if partitioned else ''}LOCATION '{self.path(name)}'")
            if partitioned:
                self.spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")
            names.append(f"{database}.{name}")
        return names

    def _renew_view(self) -> None:
        """Points the registered ``ledger`` view, if there is one, at the current ledger."""
        database = fs.read_text(self.spark, self.path("_DATABASE"))
        if not database or not self.spark.catalog.databaseExists(database):
            return
        v = self.ledger_version()
        parts = [] if v == SEED else [self._base_table(v)]
        parts += [f"parquet.`{d}`" for d in self._deltas(v)]
        columns = ", ".join(f"CAST({{}} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schemas.LEDGER.fields)
        selects = [f"SELECT {columns.format(*(f'`{c}`' for c in schemas.LEDGER_COLUMNS))} FROM {part}" for part in parts]
        nothing = f"SELECT {columns.format(*['NULL'] * len(schemas.LEDGER_COLUMNS))} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`ledger` AS {' UNION ALL '.join(selects or [nothing])}")

    # -- the ledger -----------------------------------------------------------
    def _bases(self) -> list[str]:
        base = self.path("ledger/base")
        return [v for v in fs.list_dirs(self.spark, base) if fs.exists(self.spark, f"{base}/{v}/_SUCCESS")]

    def ledger_version(self) -> str:
        bases = self._bases()
        return bases[-1] if bases else SEED

    def _find_version(self, run_ts: int, run_id: str) -> str | None:
        suffix = "-" + version_suffix(run_ts, run_id)
        found = [v for v in self._bases() if v.endswith(suffix)]
        return found[-1] if found else None

    def has_ledger_version(self, run_ts: int, run_id: str) -> bool:
        return self._find_version(run_ts, run_id) is not None

    def _deltas(self, version: str) -> list[str]:
        """Complete delta folders appended after ``version``, in run order."""
        root = f"{self.path('ledger/delta')}/{version}"
        return [f"{root}/{r}" for r in fs.list_dirs(self.spark, root) if fs.exists(self.spark, f"{root}/{r}/_SUCCESS")]

    def ledger_parts(self, exclude_run: str | None = None) -> list[DataFrame]:
        """The current ledger as separate parts: the base, then its deltas if any.

        A union of the two loses the base's bucketing, so jobs that only ask
        "is this value anywhere in the ledger" test each part on its own and read
        a bucketed base without shuffling it.  ``exclude_run`` as for :meth:`ledger`.
        """
        v = self.ledger_version()
        if v == SEED:
            base = self.seed_ledger if self.seed_ledger is not None else self.spark.createDataFrame([], schemas.LEDGER)
        else:
            base = self._read_base(v)
        parts = [base.select(*schemas.LEDGER_COLUMNS)]
        deltas = [d for d in self._deltas(v) if exclude_run is None or not d.endswith(f"/{exclude_run}")]
        if deltas:
            parts.append(self.spark.read.schema(schemas.LEDGER).parquet(*deltas))
        return parts

    def ledger(self, exclude_run: str | None = None) -> DataFrame:
        """The current ledger: newest complete base (or the seed) plus its deltas.

        ``exclude_run`` leaves out one run's own delta, for a run that is being
        repeated and must not see its earlier output.
        """
        parts = self.ledger_parts(exclude_run)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def has_delta(self, run_id: str) -> bool:
        return fs.exists(self.spark, f"{self.path('ledger/delta')}/{self.ledger_version()}/{run_id}/_SUCCESS")

    def read_delta(self, run_id: str) -> DataFrame:
        return self.spark.read.schema(schemas.LEDGER).parquet(
            f"{self.path('ledger/delta')}/{self.ledger_version()}/{run_id}")

    def read_deltas(self, prefix: str) -> DataFrame:
        """Rows of every complete delta whose run id starts with ``prefix``."""
        v = self.ledger_version()
        root = f"{self.path('ledger/delta')}/{v}"
        paths = [d for d in self._deltas(v) if d[len(root) + 1:].startswith(prefix)]
        if not paths:
            return self.spark.createDataFrame([], schemas.LEDGER)
        return self.spark.read.schema(schemas.LEDGER).parquet(*paths)

    def has_ledger_run(self, run_id: str) -> bool:
        return any(v.endswith(f"-{run_id}") for v in self._bases())

    def append_ledger(self, rows: DataFrame, run_id: str) -> None:
        """Adds new rows after the current base (collect runs)."""
        target = f"{self.path('ledger/delta')}/{self.ledger_version()}/{run_id}"
        self._writer(rows.select(*schemas.LEDGER_COLUMNS), "overwrite").parquet(target)
        self._renew_view()

    def _table_name(self, version: str) -> str:
        digest = hashlib.sha1(f"{self.root}/{version}".encode("utf-8")).hexdigest()[:16]
        return f"idledger_ledger_{digest}"

    def _read_base(self, version: str) -> DataFrame:
        """A complete version: through its bucketed table when it has one."""
        path = f"{self.path('ledger/base')}/{version}"
        if not fs.exists(self.spark, f"{path}/_BUCKETS"):
            return self.spark.read.schema(schemas.LEDGER).parquet(path)
        return self.spark.table(self._base_table(version))

    def _base_table(self, version: str) -> str:
        """The catalog table over a complete version, made if this catalog lacks it."""
        path, name = f"{self.path('ledger/base')}/{version}", self._table_name(version)
        if not self.spark.catalog.tableExists(name):
            buckets = fs.read_text(self.spark, f"{path}/_BUCKETS")
            layout = f"CLUSTERED BY (src_data) SORTED BY (src_data) INTO {int(buckets)} BUCKETS " if buckets else ""
            self.spark.sql(f"CREATE TABLE {name} ({_ddl(schemas.LEDGER)}) USING parquet PARTITIONED BY (is_current) "
                           f"{layout}LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return name

    def write_ledger(self, ledger: DataFrame, run_ts: int, run_id: str) -> str:
        """Writes a complete new ledger version; it becomes current once committed.

        Versions are named ``<sequence>-<run_ts>-<run_id>`` so that name order is
        write order.  One writer per store is assumed.
        """
        v = f"{len(self._bases()) + 1:08d}-{version_suffix(run_ts, run_id)}"
        path = f"{self.path('ledger/base')}/{v}"
        out = ledger.select(*schemas.LEDGER_COLUMNS)
        if not self.ledger_buckets:
            self._writer(out, "overwrite").partitionBy("is_current").parquet(path)
            self._renew_view()
            return v
        n, k = int(self.ledger_buckets), int(self.bucket_write_splits)
        # Each task writes one slice of one bucket: the bucket id is Spark's own
        # (murmur3 of src_data, modulo n), and every bucket is cut into k slices by
        # a hash of the whole row, so a hot value (a placeholder address on a third
        # of all rows) is written by k tasks instead of one.
        bucket = F.pmod(F.hash("src_data"), F.lit(n))
        slice_ = F.pmod(F.hash(*schemas.LEDGER_COLUMNS), F.lit(k))
        laid_out = out.withColumn("_wp", (bucket * k + slice_).cast("int")).repartitionById(n * k, "_wp").drop("_wp")
        (self._writer(laid_out, "overwrite")
         .partitionBy("is_current").bucketBy(n, "src_data").sortBy("src_data")
         .option("path", path).saveAsTable(self._table_name(v)))
        fs.write_text(self.spark, f"{path}/_BUCKETS", str(n))
        self._renew_view()
        return v

    def read_ledger_version(self, run_ts: int, run_id: str) -> DataFrame:
        return self._read_base(self._find_version(run_ts, run_id))
