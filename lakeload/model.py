"""The load spec of one table, built from its resolved control rows."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import Row
from pyspark.sql import types as T

from lakeload.functions.naming import split_names


@dataclass(frozen=True)
class ColumnSpec:
    """One registered column: its source name, target name, declared type and
    nullability."""
    column_name: str
    final_name: str
    type: str
    nullable: bool
    ordinal_position: int | None = None
    data_type: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Everything one load of a table needs, from its control rows: names, load type and
    write mode, key, watermark and layout fields, connection and columns."""
    table_id: str
    connection_id: str | None
    table_name: str | None
    target_name: str
    target_table_name: str | None
    target_db: str | None = None
    source_schema: str | None = None
    table_type: str | None = None
    write_mode: str | None = None
    mode: str | None = None
    status: str = "planned"
    primary_key_columns: str | None = None
    watermark_column: str | None = None
    partition_column: str | None = None
    optimize_zorder_by: str | None = None
    repartition_columns: str | None = None
    num_output_files: int | None = None
    cache_intermediate: bool = False
    target_path: str | None = None
    dialect: str | None = None
    url: str | None = None
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    options: str | None = None
    columns: tuple[ColumnSpec, ...] = ()

    @classmethod
    def from_row(cls, row: Row) -> TableSpec:
        d = row.asDict(recursive=True)
        cols = tuple(
            ColumnSpec(c["column_name"], c["final_name"], c["type"], bool(c["nullable"]),
                       c.get("ordinal_position"), c.get("data_type"))
            for c in (d.get("columns") or []) if c.get("column_name") is not None)
        names = {f.name for f in cls.__dataclass_fields__.values()}
        values = {k: v for k, v in d.items() if k in names and k != "columns"}
        values["cache_intermediate"] = bool(values.get("cache_intermediate") or False)
        if d.get("resolved_schema") is not None:
            values["source_schema"] = d["resolved_schema"]
        return cls(columns=cols, **values)

    # Names -----------------------------------------------------------------

    def final(self, source_name: str) -> str:
        """Target name of a source column (case-insensitive); unlisted columns
        keep their name. Several differing renames of one column are an error."""
        hits = {c.final_name for c in self.columns
                if c.column_name.lower() == source_name.lower()}
        if len(hits) > 1:
            raise ValueError(f"column {source_name} of {self.table_id} has several target "
                             f"names: {sorted(hits)}")
        return hits.pop() if hits else source_name

    @property
    def renames(self) -> dict[str, str]:
        return {c.column_name: self.final(c.column_name) for c in self.columns}

    def declared_types(self) -> dict[str, T.DataType]:
        out: dict[str, T.DataType] = {}
        for c in self.columns:
            dtype = T.DataType.fromDDL(c.type)
            prev = out.get(c.final_name.lower())
            if prev is not None and prev != dtype:
                raise ValueError(f"column {c.final_name} of {self.table_id} is declared "
                                 f"with two types")
            out[c.final_name.lower()] = dtype
        return out

    @property
    def not_null(self) -> set[str]:
        return {c.final_name for c in self.columns if not c.nullable}

    @property
    def keys(self) -> list[str]:
        return [self.final(k) for k in split_names(self.primary_key_columns)]

    @property
    def watermark(self) -> str | None:
        w = (self.watermark_column or "").strip()
        return w or None

    @property
    def partition(self) -> str | None:
        p = (self.partition_column or "").strip()
        return self.final(p) if p else None

    @property
    def zorder_keys(self) -> list[str]:
        return [self.final(k) for k in split_names(self.optimize_zorder_by)]

    @property
    def repartition_keys(self) -> list[str]:
        return [self.final(k) for k in split_names(self.repartition_columns)]

    @property
    def source_table(self) -> str | None:
        if self.table_name is None:
            return None
        return f"{self.source_schema}.{self.table_name}" if self.source_schema else self.table_name

    def secret(self) -> str | None:
        """The password, resolving ``env:NAME`` references at use time."""
        if self.password and self.password.startswith("env:"):
            return os.environ.get(self.password[4:])
        return self.password

    def reader_options(self) -> dict[str, str]:
        """Reader options stored as a JSON object; anything else is ignored."""
        if not self.options:
            return {}
        try:
            parsed = json.loads(self.options)
        except ValueError:
            return {}
        return {str(k): str(v) for k, v in parsed.items()} if isinstance(parsed, dict) else {}
