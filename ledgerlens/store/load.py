"""Loading exported billing objects into a Parquet store, and keeping it current.

A store is a folder. Each object table lives at ``<store>/<name>.parquet`` as Parquet
files partitioned by ``created_month`` (UTC 'yyyy-MM' of ``created``; NULL ``created``
lands in Spark's default partition), beside the run log ``<store>/sync_runs.parquet``.
Readers use :func:`ledgerlens.sources.tables.read_table`, so every report runs over a
store exactly as over the exports.

Jobs:

* :func:`backfill_all` / :func:`backfill_object` / :func:`restart_backfill` - full loads
  of tables, skipping objects that already have a completed run when asked;
* :func:`resync_all` / :func:`resync_table` / :func:`resync_charges` - upserts by id that
  rewrite only the month partitions holding changed rows and never delete;
* :func:`rebuild_store` - replace tables wholesale; new tables are written first and
  readers see them, all at once, only when every one is complete
  (:mod:`ledgerlens.store.versions`);
* :func:`sync_entry` - the start-up decision between these.

Layout and scale: a load shuffles each table once, by month and, where the busiest month
has more rows than one file should, by pieces of the months. Every task then writes a few
large files, and busy months are split across tasks instead of landing in one. Copies of an
id fall into the same piece, so the dedup that follows needs no second shuffle, and the order
in which it reads the rows is also the one in which they are written. Staged output goes below the store itself, a location every
executor can reach, and cuts the lineage before a swap or partition overwrite.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import utc_month
from ledgerlens.operators.dedup import (
    ConflictingVersions, fingerprint, newest_per_key, newest_with_conflicts, raise_on_conflict, row_digest)
from ledgerlens.operators.lookup import marks, perhaps_among, surely_not_among
from ledgerlens.sources.tables import CHARGES, OBJECT_TABLES, SCHEMAS, read_table, table_path
from ledgerlens.store import fs, versions
from ledgerlens.store.runlog import completed_objects, log_run, new_run_id, now

MONTH = "created_month"
# Tables loaded at the same time. Each load is its own Spark job; running several lets
# the small catalogue tables share the cluster with the large ones.
DEFAULT_PARALLELISM = 4
ROWS_PER_FILE = 250_000


class UnknownObject(ValueError):
    """The object name is not one of the store's object tables."""


class DuplicateIds(ValueError):
    """An export holds two different rows for one id."""


def check_object(name: str) -> None:
    if name not in OBJECT_TABLES:
        raise UnknownObject(f"unknown object table {name!r}; expected one of {OBJECT_TABLES}")


def exports_from(spark: SparkSession, root: str,
                 names: tuple[str, ...] = OBJECT_TABLES) -> dict[str, DataFrame]:
    """The object tables of an export folder, read with their declared schemas."""
    return {name: read_table(spark, root, name) for name in names}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the table's declared columns and order; absent columns become
    typed NULLs and unknown columns are dropped, so exports of different versions
    load alike."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, utc_month(F.col("created")))


def layout(df: DataFrame) -> DataFrame:
    """One row per month and id, dealt out by month, or by equal pieces of the months, for writing.

    Counting the months reads only ``created``; ranges of months and ids would need a sample,
    for which Spark reads every column of the table."""
    rows = with_month(df)
    busiest = rows.groupBy(MONTH).count().agg(F.max("count")).first()[0] or 0
    piece = F.pmod(F.xxhash64("id"), F.lit(busiest // ROWS_PER_FILE + 1))
    copies = Window.partitionBy(MONTH, "_piece", "id").orderBy(F.lit(1))
    return (rows.withColumn("_piece", piece).repartition(MONTH, "_piece")
            .withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy", "_piece"))


def read_stored(spark: SparkSession, store: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """A stored table with its ``created_month`` partition column (for pruning)."""
    base = schema or SCHEMAS[name]
    full = T.StructType(base.fields + [T.StructField(MONTH, T.StringType())])
    return spark.read.schema(full).parquet(versions.folder(spark, store, name))


def is_stored(spark: SparkSession, store: str, name: str) -> bool:
    return fs.exists(spark, versions.folder(spark, store, name))


def stored_rows(spark: SparkSession, store: str, name: str) -> int:
    return read_table(spark, store, name).count() if is_stored(spark, store, name) else 0


def _write(df: DataFrame, path: str, dynamic: bool = False) -> int:
    """Write ``df`` partitioned by month; returns the number of rows written, observed
    during the write itself (no second pass over the data)."""
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(
        "overwrite").partitionBy(MONTH)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(seen.get["rows"])


def _each_table(names: list[str], work, parallelism: int) -> dict:
    """Run ``work(name)`` for every name, up to ``parallelism`` at a time, in the given
    order of priority. The first failure cancels the loads not yet started and is raised
    once the running ones finish; their results are kept."""
    results = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(work, name) for name in names}
        failure = None
        for name in names:
            try:
                results[name] = futures[name].result()
            except Exception as exc:
                failure = failure or exc
                for future in futures.values():
                    future.cancel()
    if failure is not None:
        raise failure
    return results


def _report(spark: SparkSession, rows: list[tuple], columns: list[str],
            types: list[str]) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in zip(columns, types))
    return spark.createDataFrame(rows, schema)


def _load_one(spark: SparkSession, store: str, name: str, source: DataFrame, mode: str,
              run_id: str) -> int:
    """Load one table. Where one of its name exists, even half written, the new one is
    written beside it and takes its place once it is complete."""
    started = now()
    replaces = is_stored(spark, store, name)
    path = versions.new_folder(store, run_id, name) if replaces else table_path(store, name)
    try:
        written = _write(layout(conform(source, name)), path)
        if replaces:
            versions.switch(spark, store, run_id, [name])
    except Exception as exc:
        if replaces:
            fs.remove_own_folder(spark, path)
        log_run(spark, store, run_id, name, mode, "error", started,
                error_message=str(exc))
        raise
    log_run(spark, store, run_id, name, mode, "complete", started, rows_written=written)
    return written


def backfill_all(spark: SparkSession, store: str, sources: dict[str, DataFrame],
                 skip_loaded: bool = True, mode: str = "backfill",
                 parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Load every object table of ``sources`` into ``store``.

    With ``skip_loaded``, objects that already have a completed run in the store's log
    are skipped. Each load replaces the table's earlier content (a partial write of an
    interrupted run included). A failing table is logged as error and stops the job;
    tables loaded before it stay loaded. Returns (table_name, rows_written) per loaded
    table.
    """
    for name in sources:
        check_object(name)
    done = completed_objects(spark, store) if skip_loaded else set()
    run_id = new_run_id()
    todo = [n for n in OBJECT_TABLES if n in sources and n not in done]
    written = _each_table(
        todo, lambda n: _load_one(spark, store, n, sources[n], mode, run_id), parallelism)
    return _report(spark, [(n, written[n]) for n in todo], ["table_name", "rows_written"],
                   ["string", "bigint"])


def backfill_object(spark: SparkSession, store: str, name: str,
                    source: DataFrame) -> DataFrame:
    """Load one named object table, replacing only that table's content."""
    check_object(name)
    written = _load_one(spark, store, name, source, "object", new_run_id())
    return _report(spark, [(name, written)], ["table_name", "rows_written"],
                   ["string", "bigint"])


def restart_backfill(spark: SparkSession, store: str,
                     sources: dict[str, DataFrame]) -> DataFrame:
    """Resume an interrupted backfill: reload exactly the tables without a completed
    run (discarding any partial output) and keep completed ones. Returns
    (table_name, stored_rows) for every object table in the store afterwards."""
    backfill_all(spark, store, sources, skip_loaded=True)
    rows = [(name, stored_rows(spark, store, name)) for name in OBJECT_TABLES
            if is_stored(spark, store, name)]
    return _report(spark, rows, ["table_name", "stored_rows"], ["string", "bigint"])


def rebuild_store(spark: SparkSession, store: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Drop and rebuild the tables of ``sources`` so rows absent from them disappear.

    All new tables are first written to folders of their own; readers keep seeing the
    previous store meanwhile. When every table is complete, one pointer file makes readers
    see all of them (:mod:`ledgerlens.store.versions`), so a failure at any step leaves the
    previous store as it was. The run log gets one 'complete' row per table and one for the
    whole rebuild, or a single 'error' row.
    """
    for name in sources:
        check_object(name)
    run_id = new_run_id()
    started = now()
    scope = "all" if set(sources) == set(OBJECT_TABLES) else ",".join(sorted(sources))
    names = [n for n in OBJECT_TABLES if n in sources]
    try:
        counts = _each_table(
            names, lambda n: _write(layout(conform(sources[n], n)), versions.new_folder(store, run_id, n)),
            DEFAULT_PARALLELISM)
        versions.switch(spark, store, run_id, names)
    except Exception as exc:
        for name in names:
            fs.remove_own_folder(spark, versions.new_folder(store, run_id, name))
        log_run(spark, store, run_id, scope, "rebuild", "error", started,
                error_message=str(exc))
        raise
    for name, n in counts.items():
        log_run(spark, store, run_id, name, "rebuild", "complete", started, rows_written=n)
    log_run(spark, store, run_id, scope, "rebuild", "complete", started,
            rows_written=sum(counts.values()))
    return _report(spark, list(counts.items()), ["table_name", "rows_written"],
                   ["string", "bigint"])


def _in_months(months: list) -> "F.Column":
    cond = F.col(MONTH).isin([m for m in months if m is not None])
    if None in months:
        cond = cond | F.col(MONTH).isNull()
    return cond


def _merged(stored: DataFrame, incoming: DataFrame, cols: list[str], months: list) -> DataFrame:
    """The rows of ``months`` in ``stored``, with those of ``incoming`` in place of the rows with
    their ids. Rows that surely stay are written again by the tasks that read them. The others
    are shuffled by month and id, which serves the replacement and the layout of the files.
    An id also sends an empty row to the month that held it, which it may leave."""
    ids = marks(incoming)
    staying = surely_not_among(stored.where(_in_months(months)), ids).select(*cols, MONTH)
    row = F.struct(*cols).alias("_row")
    left = incoming.where("_known").select(
        F.col("_old_month").alias(MONTH), "id", F.lit(1).alias("_turn"), F.when(F.lit(False), row).alias("_row"))
    rows = (perhaps_among(stored, ids).select(MONTH, "id", F.lit(0).alias("_turn"), row).unionByName(left)
            .unionByName(incoming.select(MONTH, "id", F.lit(2).alias("_turn"), row)))
    # Rows without an id replace nothing.
    alone = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
    merged = (rows.where(_in_months(months)).repartitionByRange(MONTH, "id").withColumn("_alone", alone)
              .groupBy(MONTH, "id", "_alone").agg(F.max_by("_row", "_turn").alias("_row"))
              .where("_row IS NOT NULL").select("_row.*", MONTH))
    return staying.unionByName(merged)


def _months_of(stored: DataFrame, incoming: DataFrame) -> set:
    """The months that hold the stored rows of the incoming ids."""
    found = perhaps_among(stored.select("id", MONTH), marks(incoming)).join(incoming.select("id"), "id", "left_semi")
    return {r[0] for r in found.select(MONTH).distinct().collect()}


def upsert_by_id(spark: SparkSession, store: str, name: str, rows: DataFrame,
                 run_id: str | None = None,
                 schema: T.StructType | None = None,
                 carry: list[T.StructField] | None = None,
                 count_kept: bool = True,
                 ids_may_move: bool = False,
                 found_in: set | None = None) -> tuple[int, int, int | None]:
    """Upsert ``rows`` (one per id, with the table's columns) into a stored table by id.

    An id's ``created`` never changes, so its stored row lives in the month partition of
    the incoming row: the stored side is read only for the incoming months (partition
    pruning). One left join of the incoming rows to digests of those stored rows yields both
    the counts and the months holding a changed row; only those months are rewritten, once,
    by dynamic partition overwrite. Rows with a true ``_conflict`` column fail the job.
    Rows identical to the stored ones change nothing, so applying the same rows twice
    is a no-op. Returns (inserted, replaced, kept) id counts.

    ``schema`` names the columns the rows carry (default: the table's declared columns).
    ``carry`` names stored columns outside ``schema`` whose values known ids keep (NULL
    for new ids), such as the hidden applied-version columns of the stored charges.
    ``count_kept=False`` skips counting the whole stored table (``kept`` is then None):
    streams upserting every micro-batch do not pay a pass over all file footers.
    ``ids_may_move=True`` drops the stable-``created`` assumption: stored rows of the
    incoming ids are looked up in every month (reading only the id column and the
    partition values), and a month that loses a row to another month is rewritten too.
    A caller that has already looked them up gives their months as ``found_in``.
    """
    run_id = run_id or new_run_id()
    schema = schema or SCHEMAS[name]
    carry = [f for f in (carry or []) if f.name not in schema.fieldNames()]
    full = T.StructType(schema.fields + carry)
    cols = full.fieldNames()
    live = versions.folder(spark, store, name)
    staging_root = f"{store.rstrip('/')}/_staging/{run_id}-{uuid.uuid4().hex[:8]}"
    matched_path = f"{staging_root}/_matched_{name}.parquet"
    incoming_path = f"{staging_root}/_incoming_{name}.parquet"
    # Stage the incoming rows once: several steps below read them, and the lineage back
    # to the caller's sources is cut.
    conflicts = [c for c in rows.columns if c == "_conflict"]
    incoming = with_month(rows.select(*schema.fieldNames(), *conflicts))
    incoming.write.parquet(incoming_path)
    incoming = spark.read.schema(incoming.schema).parquet(incoming_path)
    try:
        if conflicts:
            raise_on_conflict(incoming, "id")
        per_month = incoming.groupBy(MONTH).count().collect()
        months = [r[0] for r in per_month]
        n_in = sum(r[1] for r in per_month)
        if not fs.exists(spark, live):
            if n_in:
                content = incoming.select(*schema.fieldNames(), *[F.lit(None).cast(f.dataType).alias(f.name) for f in carry],
                                          MONTH)
                _write(content.repartitionByRange(MONTH, "id"), live)
            return n_in, 0, 0
        stored_all = read_stored(spark, store, name, full)
        total_before = stored_all.count() if count_kept else None
        if found_in is not None:
            months = list(set(months) | found_in)
        elif ids_may_move:
            months = list(set(months) | _months_of(stored_all, incoming))
        stored = stored_all.where(_in_months(months))
        # Both sides are compared by digests; of the stored rows, carried columns come along.
        old = stored.select("id", *[f.name for f in carry], F.col(MONTH).alias("_old_month"),
                            row_digest(stored, schema.fieldNames()).alias("_old"))
        new = incoming.select("id", MONTH, row_digest(incoming, schema.fieldNames()).alias("_new"))
        new.join(perhaps_among(old, marks(incoming)), "id", "left").select(
            F.col("id").alias("_id"), *[f.name for f in carry], MONTH, "_old_month",
            F.col("_old").isNotNull().alias("_known"), (~F.col("_old").eqNullSafe(F.col("_new"))).alias("_changed")
        ).write.parquet(matched_path)
        matched = spark.read.parquet(matched_path)
        summary = matched.groupBy(MONTH, "_old_month", "_known", "_changed").count().collect()
        replaced = sum(r["count"] for r in summary if r["_known"])
        touched = {r[MONTH] for r in summary if r["_changed"]}
        left = {r["_old_month"] for r in summary if r["_changed"] and r["_known"]}
        emptied = {r["_old_month"] for r in summary if r["_changed"] and r["_known"] and r["_old_month"] != r[MONTH]}
        touched = list(touched | left)
        if touched:
            incoming = incoming.join(matched.where("_changed").drop(MONTH), F.col("id").eqNullSafe(F.col("_id")))
            content = _merged(stored, incoming, cols, touched)
            # Spark writes all new files before it replaces the months that it has read.
            _write(content, live, dynamic=True)
            if ids_may_move and emptied:
                # Dynamic overwrite replaces only months present in the new content; a
                # month whose last row moved away is moved aside instead.
                here = read_stored(spark, store, name, full).where(_in_months(list(emptied))).select("id", MONTH)
                ids = marks(incoming)
                stays = perhaps_among(here, ids).join(
                    incoming.where("_known").select("id", F.col(MONTH).alias("_now")), "id", "left").where(
                    F.col("_now").isNull() | F.col("_now").eqNullSafe(F.col(MONTH))).select(MONTH)
                rest = surely_not_among(here, ids).select(MONTH)
                present = {r[0] for r in rest.unionByName(stays).distinct().collect()}
                retired = f"{store.rstrip('/')}/_retired/{run_id}/{name}.parquet"
                for month in emptied - present:
                    folder = f"{MONTH}={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"
                    if fs.exists(spark, f"{live}/{folder}"):
                        fs.rename(spark, f"{live}/{folder}", f"{retired}/{folder}")
    finally:
        fs.remove_own_folder(spark, staging_root)
    kept = None if total_before is None else total_before - replaced
    return n_in - replaced, replaced, kept


def _unique_export(df: DataFrame, name: str) -> DataFrame:
    """Export rows without verbatim repeats, with ``_conflict`` where an id still has two rows.

    One aggregation by id keeps a row and the extreme row hashes of the id, which
    differ exactly when the id carries two different rows.
    """
    return newest_with_conflicts(conform(df, name), "id", [])


def resync_table(spark: SparkSession, store: str, name: str, export: DataFrame,
                 run_id: str | None = None) -> tuple[int, int, int, int]:
    """Upsert a fresh export of one object table by id; never deletes stored rows.

    Returns (inserted, replaced, kept, stored_rows).
    """
    check_object(name)
    run_id = run_id or new_run_id()
    started = now()
    try:
        rows = _unique_export(export, name)
        try:
            inserted, replaced, kept = upsert_by_id(spark, store, name, rows, run_id,
                                                    carry=CARRIED.get(name), ids_may_move=True)
        except ConflictingVersions as exc:
            raise DuplicateIds(f"{name}: export holds different rows for one id ({exc})") from exc
    except Exception as exc:
        log_run(spark, store, run_id, name, "resync", "error", started,
                error_message=str(exc))
        raise
    total = inserted + replaced + kept
    log_run(spark, store, run_id, name, "resync", "complete", started,
            rows_written=inserted + replaced)
    return inserted, replaced, kept, total


def resync_all(spark: SparkSession, store: str, sources: dict[str, DataFrame],
               parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Resync every object table of ``sources`` into ``store``.

    Returns (table_name, inserted, replaced, kept, stored_rows) per table.
    """
    for name in sources:
        check_object(name)
    run_id = new_run_id()
    names = [n for n in OBJECT_TABLES if n in sources]
    counts = _each_table(
        names, lambda n: resync_table(spark, store, n, sources[n], run_id), parallelism)
    rows = [(name, *counts[name]) for name in names]
    return _report(spark, rows, ["table_name", "inserted", "replaced", "kept", "stored_rows"],
                   ["string", "bigint", "bigint", "bigint", "bigint"])


CHARGE_ONLY_COLUMNS = ("payment_intent", "balance_transaction", "failure_code", "metadata")

# The stored charges keep, beside their declared columns, the ``updated`` time and row
# fingerprint of the change last applied to each id. Readers select the declared
# columns, so these stay hidden; files written before any change simply read as NULL.
APPLIED_VERSION = [T.StructField("_updated", T.LongType()),
                   T.StructField("_fingerprint", T.StringType())]
VERSIONED_CHARGES = T.StructType(CHARGES.fields + APPLIED_VERSION)
# Charges and ledger rows loaded from export lines also keep the line's whole body, with all
# keys that the columns do not model, and its export time.
DOCUMENT = [T.StructField("_raw", T.StringType()), T.StructField("_exported_at", T.TimestampType())]
# Hidden columns that upserts from other sources keep for known ids.
CARRIED = {"charges": APPLIED_VERSION + DOCUMENT, "balance_transactions": DOCUMENT}


def charge_versions(updates: DataFrame, check: bool = True) -> DataFrame:
    """Newest version of each charge id in a batch of changes (verbatim repeats count
    once; two different rows sharing the newest ``updated`` fail the job).

    With ``check=False`` the result keeps a ``_conflict`` column instead, for callers
    that stage the versions anyway and check the staged rows (one pass instead of two).
    """
    if check:
        return newest_per_key(updates, "id", "updated", fail_on_tie=True)
    return newest_with_conflicts(updates, "id", "updated")


def apply_charge_versions(spark: SparkSession, store: str, versions: DataFrame,
                          run_id: str | None = None,
                          count_kept: bool = True) -> tuple[int, int, int | None]:
    """Upsert newest charge versions (one row per id) into the stored charges.

    A version replaces the stored charge only when it is newer than the version applied
    before (or none was); an older or identical version changes nothing, and a different
    row with the same ``updated`` as the applied one fails the job. Columns the change
    feed lacks (payment intent, balance transaction, failure code, metadata) keep their
    stored values for known ids and are NULL for new ids. Only the month partitions of
    the incoming charges are read.
    """
    run_id = run_id or new_run_id()
    staging = f"{store.rstrip('/')}/_staging/{run_id}-{uuid.uuid4().hex[:8]}"
    fp_cols = [c for c in versions.columns if c != "_conflict"]
    staged_path = f"{staging}/versions.parquet"
    with_month(versions.withColumn("_fingerprint", fingerprint(*[F.col(c) for c in fp_cols]))
               ).write.parquet(staged_path)
    try:
        incoming = spark.read.parquet(staged_path)
        if "_conflict" in incoming.columns:
            raise_on_conflict(incoming, "id")
            incoming = incoming.drop("_conflict")
        months = [r[0] for r in incoming.select(MONTH).distinct().collect()]
        found_in: set = set()
        if is_stored(spark, store, "charges") and months:
            stored_all = read_stored(spark, store, "charges", VERSIONED_CHARGES)
            # A change may carry another created time than the version applied before,
            # so the applied version is looked up in every month: the ids and partition
            # values locate it, and only those months are read in full.
            found_in = _months_of(stored_all, incoming)
            months = list(set(months) | found_in)
            # Most stored charges have had no version applied; an id without one joins as NULL.
            stored = stored_all.where(_in_months(months)).where("_updated IS NOT NULL").select(
                "id", "_updated", F.col("_fingerprint").alias("_stored_fp"))
            joined = incoming.join(perhaps_among(stored, marks(incoming)), "id", "left")
        else:
            joined = incoming.withColumns({"_updated": F.lit(None).cast("bigint"),
                                           "_stored_fp": F.lit(None).cast("string")})
        clash = joined.where((F.col("updated") == F.col("_updated"))
                             & (F.col("_fingerprint") != F.col("_stored_fp"))
                             ).select("id").limit(1).collect()
        if clash:
            raise ConflictingVersions(
                f"a different version of charge {clash[0][0]!r} was already applied "
                "with the same updated time")
        newer = joined.where(F.col("_updated").isNull() | (F.col("updated") >= F.col("_updated")))
        rows = newer.withColumn("_updated", F.col("updated")).select(
            *[F.col(f.name).cast(f.dataType) for f in VERSIONED_CHARGES.fields if f.name not in CHARGE_ONLY_COLUMNS])
        return upsert_by_id(spark, store, "charges", rows, run_id,
                            schema=T.StructType([f for f in VERSIONED_CHARGES.fields if f.name in rows.columns]),
                            carry=[CHARGES[c] for c in CHARGE_ONLY_COLUMNS] + DOCUMENT,
                            count_kept=count_kept, ids_may_move=True, found_in=found_in)
    finally:
        fs.remove_own_folder(spark, staging)


def resync_charges(spark: SparkSession, store: str, updates: DataFrame) -> DataFrame:
    """Upsert a batch of changed and new charges into the stored charges by id; the newest
    version of each id wins and no id is removed. Returns one row of counts."""
    run_id = new_run_id()
    started = now()
    try:
        inserted, replaced, kept = apply_charge_versions(
            spark, store, charge_versions(updates, check=False), run_id)
    except Exception as exc:
        log_run(spark, store, run_id, "charges", "resync", "error", started,
                error_message=str(exc))
        raise
    log_run(spark, store, run_id, "charges", "resync", "complete", started,
            rows_written=inserted + replaced)
    return _report(spark, [("charges", inserted, replaced, kept, inserted + replaced + kept)],
                   ["table_name", "inserted", "replaced", "kept", "stored_rows"],
                   ["string", "bigint", "bigint", "bigint", "bigint"])


SYNC_MODES = ("auto", "resync", "rebuild")


def sync_entry(spark: SparkSession, store: str, sources: dict[str, DataFrame],
               mode: str = "auto", object_name: str = "all") -> DataFrame:
    """Start-up entry point: load, resync or rebuild the objects in scope.

    ``object_name`` is 'all' or one object table; ``mode`` is 'auto' (load objects
    lacking a completed run, skip the rest), 'resync' or 'rebuild'. Both are checked
    before anything is written. Returns (table_name, action, stored_rows) per object in
    scope; out-of-scope tables are left untouched.
    """
    if mode not in SYNC_MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {SYNC_MODES}")
    if object_name != "all":
        check_object(object_name)
    scope = list(OBJECT_TABLES) if object_name == "all" else [object_name]
    missing = [n for n in scope if n not in sources]
    if missing:
        raise ValueError(f"no source given for {missing}")
    chosen = {n: sources[n] for n in scope}
    if mode == "auto":
        done = completed_objects(spark, store)
        todo = {n: df for n, df in chosen.items() if n not in done}
        backfill_all(spark, store, todo, skip_loaded=False)
        actions = {n: ("skipped" if n in done else "loaded") for n in scope}
    elif mode == "resync":
        resync_all(spark, store, chosen)
        actions = {n: "resynced" for n in scope}
    else:
        rebuild_store(spark, store, chosen)
        actions = {n: "rebuilt" for n in scope}
    rows = [(n, actions[n], stored_rows(spark, store, n)) for n in scope]
    return _report(spark, rows, ["table_name", "action", "stored_rows"],
                   ["string", "string", "bigint"])
