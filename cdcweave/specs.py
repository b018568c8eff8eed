"""Declared target tables and the checks that run before any sync.

A table is declared once, as data: which upstream records feed it, which
columns form its key, which attributes it carries and which payload fields
each column is read from. Every operator derives its expressions and its
schema from these declarations, so adding a table is a matter of adding a
spec, not code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: Declared scalar type names and their Spark types.
SCALAR_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "long": LongType(), "int": IntegerType(), "integer": IntegerType(),
    "smallint": ShortType(), "tinyint": ByteType(), "boolean": BooleanType(), "double": DoubleType(),
    "float": FloatType(), "real": FloatType(), "date": DateType(), "timestamp": TimestampType(),
    "timestamptz": TimestampType(), "string": StringType(), "varchar": StringType(), "text": StringType(),
}
_DECIMAL = re.compile(r"^decimal\(([0-9]+),([0-9]+)\)$")

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_ENTITY_TYPE = re.compile(r"^[A-Z][A-Z0-9_]*$")
_OBJECT_TYPE = re.compile(r"^[a-z][a-z0-9]*$")
_CONTEXT_ID = re.compile(r"^[A-Za-z0-9._-]+$")
_TYPE_NAME = re.compile(r"^[A-Za-z]+(\([0-9]+(,[0-9]+)?\))?(\[\])?$")


class SpecError(ValueError):
    """A declaration is malformed; the message names the table."""


@dataclass(frozen=True)
class ColumnSpec:
    """One target column, read from the first present alias field of the payload."""

    name: str
    fields: tuple[str, ...]
    type: str = "bigint"

    def spark_type(self) -> DataType:
        t = self.type.strip().lower()
        if t.endswith("[]"):
            return ArrayType(ColumnSpec(self.name, self.fields, t[:-2]).spark_type())
        m = _DECIMAL.match(t)
        if m:
            return DecimalType(int(m.group(1)), int(m.group(2)))
        if t not in SCALAR_TYPES:
            raise ValueError(f"unknown type {self.type!r}")
        return SCALAR_TYPES[t]


@dataclass(frozen=True)
class TableSpec:
    """A dimension fed by the change feed (``entity_type``) or by the catalogue (``object_type``).

    ``scoped`` tables carry ``customer_id`` in their key and are stored
    partitioned by it. ``entry_filter`` is an optional Spark SQL predicate
    over the staged entry (``payload`` is the machine payload JSON text) that
    splits one entity type over several tables. ``per_tenant`` catalogue
    tables are pulled once per known (customer, tenant) pair. ``loose_flags``
    accepts more spellings of a true deletion flag than ``true``.
    """

    table: str
    keys: tuple[ColumnSpec, ...]
    data: tuple[ColumnSpec, ...] = ()
    entity_type: str | None = None
    object_type: str | None = None
    entry_filter: str | None = None
    scoped: bool = True
    per_tenant: bool = False
    tombstone_fields: tuple[str, ...] = field(default=("isDeleted",))
    loose_flags: bool = False

    @property
    def key_names(self) -> list[str]:
        return [c.name for c in self.keys]

    @property
    def data_names(self) -> list[str]:
        return [c.name for c in self.data]

    @property
    def merge_keys(self) -> list[str]:
        return (["customer_id"] if self.scoped else []) + self.key_names

    def schema(self) -> StructType:
        """Schema of the stored table: [customer_id], keys, attributes, is_deleted."""
        cols = []
        if self.scoped:
            cols.append(StructField("customer_id", LongType(), False))
        cols += [StructField(c.name, c.spark_type(), False) for c in self.keys]
        cols += [StructField(c.name, c.spark_type(), True) for c in self.data]
        cols.append(StructField("is_deleted", BooleanType(), False))
        return StructType(cols)


def _col(name: str, fields: list[str], type_: str = "bigint") -> ColumnSpec:
    return ColumnSpec(name, tuple(fields), type_)


#: Routes RULE entries by ``ruleType`` read as an integer (quoted digits count,
#: anything else is NULL and matches neither rule table).
RULE_TYPE_FILTER = (
    "try_cast(regexp_extract(get_json_object(payload, '$.ruleType'), '^-?[0-9]+\\\\z', 0) AS INT) IN ({})"
)

#: Tables fed by the change feed, in declared order.
STREAM_SPECS: tuple[TableSpec, ...] = (
    TableSpec("workspace", (_col("workspace_id", ["workspaceId", "id"]),),
              (_col("name", ["workspaceName", "name"], "string"),), entity_type="WORKSPACE"),
    TableSpec("user", (_col("user_id", ["userId", "id"]),),
              (_col("name", ["userName", "email"], "string"),), entity_type="USER"),
    TableSpec("group", (_col("group_id", ["userGroupId", "groupId", "id"]),),
              (_col("name", ["groupName", "name"], "string"),), entity_type="USERGROUP"),
    TableSpec("llm_access_rule", (_col("llm_access_rule_id", ["ruleId", "id"]),),
              (_col("name", ["name"], "string"),), entity_type="RULE",
              entry_filter=RULE_TYPE_FILTER.format("0, 1")),
    TableSpec("mcp_access_rule", (_col("mcp_access_rule_id", ["ruleId", "id"]),),
              (_col("name", ["name"], "string"),), entity_type="RULE",
              entry_filter=RULE_TYPE_FILTER.format("2, 3")),
)

#: Tables fed by catalogue pulls, parents before children.
CATALOGUE_SPECS: tuple[TableSpec, ...] = (
    TableSpec("provider", (_col("provider_id", ["providerCatalogueId"]),),
              (_col("name", ["name"], "string"),), object_type="providercatalogue", scoped=False, loose_flags=True),
    TableSpec("model", (_col("model_id", ["modelCatalogueId"]),),
              (_col("name", ["name"], "string"), _col("provider_id", ["providerCatalogueId"])),
              object_type="modelcatalogue", scoped=False),
    TableSpec("mcp_server", (_col("mcp_server_id", ["mcpServerCatalogueId"]),),
              (_col("name", ["name"], "string"),), object_type="mcpservercatalogue", scoped=False),
    TableSpec("mcp_tool", (_col("mcp_tool_id", ["mcpToolCatalogueId"]),),
              (_col("name", ["name"], "string"), _col("mcp_server_id", ["mcpServerCatalogueId"])),
              object_type="mcptoolcatalogue", scoped=False),
    TableSpec("tenant", (_col("tenant_id", ["tenantId"]),),
              (_col("name", ["name"], "string"),), object_type="tenant", scoped=True, per_tenant=True),
)

#: Context ids sent on global catalogue requests (inert for global types).
CATALOGUE_CONTEXT = {"customer_id": "1", "tenant_id": "1"}


def spec_by_table(specs: tuple[TableSpec, ...], table: str) -> TableSpec:
    for s in specs:
        if s.table == table:
            return s
    raise KeyError(table)


def _check_column(spec: TableSpec, col: ColumnSpec) -> None:
    if not _IDENT.match(col.name):
        raise SpecError(f"{spec.table}: bad column name {col.name!r}")
    if not col.fields:
        raise SpecError(f"{spec.table}.{col.name}: at least one JSON field is required")
    for f in col.fields:
        if not _IDENT.match(f):
            raise SpecError(f"{spec.table}.{col.name}: bad JSON field {f!r}")
    if not _TYPE_NAME.match(col.type.strip()):
        raise SpecError(f"{spec.table}.{col.name}: bad type {col.type!r}")
    try:
        col.spark_type()
    except Exception as exc:
        raise SpecError(f"{spec.table}.{col.name}: unknown type {col.type!r}") from exc


def validate_specs(specs: tuple[TableSpec, ...] | list[TableSpec]) -> None:
    """Reject a declaration list that cannot be synced; errors name the table."""
    if not specs:
        raise SpecError("at least one table must be declared")
    seen: set[str] = set()
    for spec in specs:
        if not spec.table or not all(_IDENT.match(p) for p in spec.table.split(".")):
            raise SpecError(f"bad table name {spec.table!r}")
        if spec.table in seen:
            raise SpecError(f"{spec.table}: declared twice")
        seen.add(spec.table)
        if (spec.entity_type is None) == (spec.object_type is None):
            raise SpecError(f"{spec.table}: declare exactly one of entity_type or object_type")
        if spec.entity_type is not None and not _ENTITY_TYPE.match(spec.entity_type):
            raise SpecError(f"{spec.table}: bad entity type {spec.entity_type!r}")
        if spec.object_type is not None and not _OBJECT_TYPE.match(spec.object_type):
            raise SpecError(f"{spec.table}: bad object type {spec.object_type!r}")
        if spec.per_tenant and spec.object_type is None:
            raise SpecError(f"{spec.table}: per_tenant applies to catalogue tables only")
        if not spec.keys:
            raise SpecError(f"{spec.table}: at least one key column is required")
        names = set()
        for col in spec.keys + spec.data:
            _check_column(spec, col)
            if col.name in names or col.name in ("customer_id", "is_deleted"):
                raise SpecError(f"{spec.table}: column {col.name!r} clashes")
            names.add(col.name)
        if spec.entry_filter is not None:
            if not spec.entry_filter.strip():
                raise SpecError(f"{spec.table}: entry filter is blank")
            if ";" in spec.entry_filter:
                raise SpecError(f"{spec.table}: entry filter may not contain ';'")


def validate_context(context: dict[str, str]) -> None:
    for k, v in context.items():
        if not _CONTEXT_ID.match(str(v)):
            raise SpecError(f"catalogue context {k}={v!r} is not a plain id")
