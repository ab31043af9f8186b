"""Declared schemas of the documents the lake holds.

Error documents are read with a declared schema instead of per-batch inference:
inference costs a full extra pass and changes shape from batch to batch.  Open
key sets (query strings, headers, request data, custom data) are declared as
text and turned into ``map<string,string>`` afterwards, so an unexpected ``[]``
in one document cannot spoil the whole record.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


STACK_FRAME = StructType(
    [StructField("LineNumber", LongType())] + _strings("ClassName", "FileName", "MethodName")
)

ERROR = StructType(
    _strings("Message", "ClassName", "FileName")
    + [StructField("StackTrace", ArrayType(STACK_FRAME))]
    + _strings("Data", "InnerError")
)

REQUEST = StructType(
    _strings("HostName", "Url", "HttpMethod", "IpAddress", "QueryString", "Headers", "Data", "Form", "RawData")
)

PERSON = StructType(
    _strings("Identifier", "FirstName", "FullName", "Email") + [StructField("IsAnonymous", BooleanType())]
)

ERROR_DOCUMENT = StructType(
    [
        StructField("Error", ERROR),
        StructField("MachineName", StringType()),
        StructField("Request", REQUEST),
        StructField("Environment", StructType(_strings("UtcOffset"))),
        StructField("Client", StructType(_strings("Name", "Version", "ClientUrl"))),
        StructField("Version", StringType()),
        StructField("Tags", StringType()),
        StructField("UserCustomData", StringType()),
        StructField("User", PERSON),
        StructField("Context", PERSON),
        StructField("GroupingKey", StringType()),
        StructField("OccurredOn", StringType()),
    ]
)

# Open key sets: declared as JSON text, exposed as text maps.
OPEN_KEY_SETS = ("Request.QueryString", "Request.Headers", "Request.Data", "UserCustomData")

TEXT_MAP = "map<string,string>"


def prune(schema: StructType, paths: list[str] | tuple[str, ...]) -> StructType:
    """Cut ``schema`` down to the dotted ``paths`` (a path may name a whole struct).

    A JSON scan cannot prune nested fields by itself, so every query hands the
    parser only the fields it reads.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        *parents, leaf = path.split(".")
        for part in parents:
            if part in node and node[part] is None:
                break  # an ancestor is already kept whole
            node = node.setdefault(part, {})
        else:
            node[leaf] = None  # keep the whole subtree
    return _prune(schema, tree)


def _prune(schema: StructType, tree: dict) -> StructType:
    fields = []
    for field in schema.fields:
        if field.name not in tree:
            continue
        sub = tree[field.name]
        if sub is None:
            fields.append(field)
        else:
            fields.append(StructField(field.name, _prune_type(field.dataType, sub), field.nullable))
    return StructType(fields)


def _prune_type(dtype: DataType, tree: dict) -> DataType:
    if isinstance(dtype, StructType):
        return _prune(dtype, tree)
    if isinstance(dtype, ArrayType):
        return ArrayType(_prune_type(dtype.elementType, tree), dtype.containsNull)
    raise ValueError(f"cannot descend into {dtype.simpleString()}")


def struct_of(**fields: DataType | StructType) -> StructType:
    """Small helper to declare an ad-hoc struct: ``struct_of(lac=StringType())``."""
    return StructType([StructField(k, v) for k, v in fields.items()])


# Fields the incident report needs, with the two open key sets narrowed to the
# single key it reads.  Declaring them as structs is exact: a non-object value
# (``[]``, text) or a missing key both come out null.
INCIDENT_FIELDS = StructType(
    [
        StructField("OccurredOn", StringType()),
        StructField("Request", struct_of(QueryString=struct_of(lac=StringType()))),
        StructField("UserCustomData", struct_of(tableName=StringType())),
    ]
)
