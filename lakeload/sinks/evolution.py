"""Changing the columns of a target that already holds data.

Column metadata is edited after the first load: columns are added, renamed or need
a wider type. The files of earlier loads stay as they are. Parquet finds columns by
name, gives NULL where a file lacks one, and reads narrower numbers as wider ones,
so the table is registered again with its new columns. Renamed columns keep their
old name in the files; readers then find a view that shows them under the new one.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from lakeload.operators.transforms import LoadError
from lakeload.sinks.targets import (FILES_PROPERTY, LAKE_PATH_PROPERTY, MARK_COLUMN_PROPERTY, NAMES_PROPERTY, STATEMENT_END,
                                    TargetTable, files_behind, partition_column_of, partition_dirs, properties, quote_name,
                                    record_properties, registration, require_owned, switch, table_location)

WHOLE = (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType())


def widens(old: T.DataType, new: T.DataType) -> bool:
    """Whether every value of type ``old`` is kept, and read from its files, as ``new``."""
    if old == new:
        return True
    if old in WHOLE and new in WHOLE:
        return WHOLE.index(old) < WHOLE.index(new)
    if isinstance(old, T.DecimalType) and isinstance(new, T.DecimalType):
        return old.scale == new.scale and old.precision < new.precision
    return (old, new) in ((T.FloatType(), T.DoubleType()), (T.IntegerType(), T.DoubleType()))


def _planned(current: T.StructType, columns: list[T.StructField], renamed: dict[str, str]) -> dict[str, str]:
    """The current name of each new column that the target already has."""
    names = [c.name.lower() for c in columns]
    if repeated := {n for n in names if names.count(n) > 1}:
        raise LoadError(f"several columns would be named {', '.join(sorted(repeated))}")
    have, was = {f.name.lower(): f for f in current.fields}, {new.lower(): old.lower() for old, new in renamed.items()}
    found = {}
    for column in columns:
        name = column.name.lower()
        old = was.get(name, None if name in was.values() else name)  # a name given up is free for a new column
        if old in have:
            if not widens(have[old].dataType, column.dataType):
                raise LoadError(f"column {have[old].name} cannot change from {have[old].dataType.simpleString()} to "
                                f"{column.dataType.simpleString()} without losing values")
            found[column.name] = have[old].name
    if lost := set(have) - {old.lower() for old in found.values()}:
        raise LoadError(f"the new columns leave out {', '.join(sorted(lost))}")
    return found


def evolve_columns(spark: SparkSession, target: TargetTable, columns: list[T.StructField], renamed: dict[str, str]) -> bool:
    """Give a published target exactly ``columns``, in this order; ``renamed`` maps old
    names to new ones.

    No row is read or written. Fails, and changes nothing, if two columns would
    share a name, a column would be left out, or a type change could lose values.
    Returns whether anything had to change; the high-water mark stays known.
    """
    require_owned(spark, target)
    current = spark.table(quote_name(target.name)).schema
    table, in_files = files_behind(spark, target.name)
    # A rename that an earlier run made is not made again.
    here = {f.name.lower() for f in current.fields}
    renamed = {old: new for old, new in renamed.items() if old.lower() in here and in_files.get(new, "").lower() != old.lower()}
    found = _planned(current, columns, renamed)
    if not renamed and {(f.name, f.dataType) for f in current.fields} == {(c.name, c.dataType) for c in columns}:
        return False
    old_names = {new: in_files.get(old, old) for new, old in found.items()}
    taken = {n.lower() for n in old_names.values()}
    names = {c.name: old_names.get(c.name) or _free(c.name, taken) for c in columns}
    plain = all(new == old for new, old in names.items())
    part, recorded = partition_column_of(spark, table), properties(spark, target.name)
    files = TargetTable(target.name if plain else f"{target.name}__files", target.path, part, target.primary_key)
    schema = T.StructType([T.StructField(names[c.name], c.dataType) for c in columns])
    kept = partition_dirs(spark, TargetTable(table, target.path, part)) if part else {}
    statement = registration(files, table_location(spark, target.name), schema, kept)
    if not plain:
        shown = ", ".join(f"{quote_name(old)} AS {quote_name(new)}" for new, old in names.items())
        mapping = json.dumps(names).replace("\\", "\\\\").replace("'", "\\'")
        statement += (f"{STATEMENT_END}CREATE VIEW {quote_name(target.name)} TBLPROPERTIES ('{LAKE_PATH_PROPERTY}' = '{target.path}', "
                      f"'{FILES_PROPERTY}' = '{files.name}', '{NAMES_PROPERTY}' = '{mapping}') AS SELECT {shown} FROM {quote_name(files.name)}")
    switch(spark, target, statement)
    marks = {k: v for k, v in recorded.items() if k.startswith("lakeload.high")}
    if MARK_COLUMN_PROPERTY in marks:
        now = {old.lower(): new for new, old in found.items()}
        marks[MARK_COLUMN_PROPERTY] = now[marks[MARK_COLUMN_PROPERTY].lower()]
    record_properties(spark, target.name, marks)
    return True


def _free(name: str, taken: set[str]) -> str:
    """A name for a new column in the files that no other column has there."""
    while name.lower() in taken:
        name += "_"
    taken.add(name.lower())
    return name
