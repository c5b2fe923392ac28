"""Column expressions for names, lists and flags held in control rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw nullability tokens, after trim and upper-case, that mean "nullable".
NULLABLE_TOKENS = ("YES", "Y", "NULL", "1", "TRUE")

# Root of the default target path of a discovered table.
DEFAULT_LAKE_ROOT = "/mnt/datalake"

# Cron text used when a schedule request gives none: daily at 02:00.
DEFAULT_CRON = "0 2 * * *"


def col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only white space."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def is_nullable(token: Column | str) -> Column:
    """Nullability from a raw catalog token; unknown tokens and NULL are
    false. A boolean column passes through (NULL still false)."""
    text = F.upper(F.trim(col(token).cast("string")))
    return F.coalesce(text.isin(*NULLABLE_TOKENS), F.lit(False))


def final_name(target_column_name: Column | str, column_name: Column | str) -> Column:
    """Name a column takes in the target: the trimmed target name, or the
    source name when the target name is NULL or blank."""
    t = col(target_column_name)
    return F.when(is_blank(t), col(column_name)).otherwise(F.trim(t))


def declared_type(target_type: Column | str) -> Column:
    """Declared target type: trimmed, ``string`` when NULL or empty."""
    t = col(target_type)
    return F.when(is_blank(t), F.lit("string")).otherwise(F.trim(t))


def target_name(target_db: Column | str, target_table_name: Column | str) -> Column:
    """Qualified target name, or the bare name when the database is empty."""
    db, tbl = col(target_db), col(target_table_name)
    return F.when(db.isNull() | (db == ""), tbl).otherwise(F.concat(db, F.lit("."), tbl))


def table_id(connection_id: Column | str, table_name: Column | str) -> Column:
    """Table id given by discovery: ``<connection_id>_<table_name>``."""
    return F.concat(col(connection_id), F.lit("_"), col(table_name))


def split_list(c: Column | str) -> Column:
    """A comma-separated list as an array: items trimmed, blanks dropped."""
    items = F.transform(F.split(col(c), ","), lambda x: F.trim(x))
    return F.coalesce(F.filter(items, lambda x: x != ""), F.array().cast("array<string>"))


def is_active(active_flag: Column | str) -> Column:
    """Only a flag of exactly ``N`` switches a table off; NULL is active."""
    return ~col(active_flag).eqNullSafe(F.lit("N"))


def split_names(text: str | None) -> list[str]:
    """Python twin of :func:`split_list` for one spec value."""
    if text is None:
        return []
    return [t.strip() for t in text.split(",") if t.strip()]
