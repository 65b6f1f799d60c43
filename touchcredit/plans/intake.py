"""Clean tables that are kept between runs, so that a run reads only raw files it has not read before.

The store keeps each distinct valid version of a raw row once, and the keys that have
several versions. A row is clean as long as its key has one version. New files add
versions, and only keys found in them are looked up among the stored ones: nothing
that is stored is cleaned or written again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators import cleaning
from touchcredit.operators.traffic import packed, repeated_keys, unpacked, with_partner, without
from touchcredit.sinks.store import CONFLICTS, FILES, VERSIONS, TableStore
from touchcredit.sources.tables import RawTables, read_files, table_path


@dataclass
class CleanTables:
    sessions: DataFrame
    conversions: DataFrame
    costs: DataFrame


# Per input: its raw table, its key, its date, and how rows get a timestamp and a reason to be rejected.
INPUTS = {
    "sessions": ("session_sources", "session_id", "event_date", cleaning.with_session_ts, cleaning.session_row_reason),
    "conversions": ("conversions", "conv_id", "conv_date", cleaning.with_conversion_ts, cleaning.conversion_row_reason),
    "costs": ("session_costs", "session_id", None, lambda rows: rows, cleaning.cost_row_reason),
}


def new_files(raw: RawTables, store: TableStore) -> DataFrame:
    """Files of the raw tables that are new or have changed since they were read: names and sizes, no content."""
    there = reduce(DataFrame.unionByName, (
        raw.spark.read.format("binaryFile").load(table_path(raw.folder, table, raw.fmt)).select(
            F.lit(table).alias("table_name"), "path", F.col("modificationTime").cast("string").alias("changed"), "length")
        for table, *_ in INPUTS.values()))
    return store.staged(there.join(store.read(FILES), there.columns, "left_anti"), "files")


def _take_in(raw: RawTables, store: TableStore, kind: str, paths: list[str]) -> DataFrame:
    table, key, date, with_ts, reason = INPUTS[kind]
    versions, conflicts = VERSIONS[kind], CONFLICTS[kind]
    for name in (versions, conflicts):
        store.create(name)
    if paths:
        rows = with_ts(read_files(raw.spark, paths, table, raw.fmt)).where(reason().isNull())
        ids = [c for c in ("session_id", "user_id", "conv_id") if c in rows.columns]
        columns = store.schema(versions).fieldNames()
        found = store.staged(unpacked(packed(rows.select(*columns), *ids).distinct(), *ids), kind)
        fresh = versions_of_keys = found
        if store.holds_rows(versions):
            known = with_partner(store.read(versions), found, key).join(found.select(key), key, "left_semi").select(*columns)
            fresh = store.staged(found.subtract(known), kind)
            versions_of_keys = known.unionByName(fresh)
        several = repeated_keys(versions_of_keys, key)
        store.append(conflicts, several.subtract(store.read(conflicts)) if store.holds_rows(conflicts) else several)
        # Files of neighbouring days: a filter on the date skips the others.
        store.append(versions, unpacked(packed(fresh, *ids).repartitionByRange(date, F.xxhash64(key)), *ids) if date else fresh)
    return without(store.read(versions), store.read(conflicts), key)


def take_in(raw: RawTables, store: TableStore) -> CleanTables:
    """Add new raw files to the store's clean tables and return these.

    A file that changed is read again as a whole; rows that it no longer has stay.
    """
    with store.together():
        store.create(FILES)
        files = new_files(raw, store)
        paths = [(r.table_name, r.path) for r in files.collect()]
        if paths:
            store.append(FILES, files)
        return CleanTables(*(_take_in(raw, store, kind, [p for t, p in paths if t == INPUTS[kind][0]]) for kind in INPUTS))
