"""Profile the fields and types in JSON documents to detect schema drift.

Each payload is first normalized to a skeleton, with string values blanked and numbers replaced by a
placeholder for their format. Most array elements then become identical and are deduplicated before traversal.
Profiling runs entirely in the JVM, supports any nesting depth, and never shuffles raw payloads.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from cinetally.functions.json_values import is_complete_object
from cinetally.session import shuffle_partitions

# A feed with more paths than this uses dynamic keys and has no stable schema to infer.
MAX_INFERRED_PATHS = 2_000
ALWAYS_EMPTY = "always_empty"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}"'
_NUMBER = r"-?(?:\d{18}(?<wide>\d)\d*+|\d++)(?:(?<mark>[.eE])[-+.eE\d]*+)?"
_NEXT_NUMBER_PATTERN = rf'\G(?<before>(?:[^"\d-]++|"{_STRING_BODY}")*+){_NUMBER}'
# A skeleton encodes each number as 1, then its decimal point or exponent marker (if any), then another 1.
# Integers that may overflow 64 bits keep one extra digit.
_INTEGER, _WIDE_INTEGER = "11", "decimal(38,0)"
# Non-numeric types, keyed by the first character of the value. Strings are blanked, so their key is empty.
_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# A node is encoded as one string: value, separator, path. Raw NUL cannot appear in JSON text.
_VALUE_PATH_SEPARATOR = "\x00"


def profile_schema(documents: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """Count the documents containing each ``path`` and ``json_type``, at any nesting depth.

    Paths have the form ``credits.cast[].name``. A number is an ``integer`` if it has no fraction or exponent.
    A path's ``inferred_type`` is its non-null type if there is exactly one, ``double`` for mixed numeric types
    and ``string`` otherwise. Payloads that are not complete JSON objects are skipped, and duplicates with the
    same ``key_columns`` are counted once.
    """
    return _profile(documents, key_columns, lambda name: name, wide="integer")


def infer_schema(
    documents: DataFrame, max_paths: int = MAX_INFERRED_PATHS
) -> StructType:
    """Infer a schema covering every field of every document, so snapshots can preserve unknown fields.

    Parquet requires a concrete type for every field, so always-empty arrays and objects fall back to strings
    and are flagged with ``ALWAYS_EMPTY`` metadata. Raises ``ValueError`` if there are more than ``max_paths`` paths.
    """
    # Hex-encode the keys so paths can be split safely even when a key contains a delimiter.
    profile = _profile(documents, (), F.hex, wide=_WIDE_INTEGER)
    paths = profile.select("path", "inferred_type").distinct().take(max_paths + 1)
    if len(paths) > max_paths:
        raise ValueError(f"the documents have more than {max_paths} different paths")
    return _infer_struct("", dict(sorted(paths)))


def _profile(
    documents: DataFrame,
    key_columns: Sequence[str],
    encode_key: Callable[[Column], Column],
    wide: str,
) -> DataFrame:
    """Build the profile. ``encode_key`` encodes path keys; ``wide`` is the type for integers of 19+ digits."""
    payload = F.col("payload")
    skeletons = documents.select(
        *key_columns,
        F.when(is_complete_object(payload), _json_skeleton(payload)).alias("skeleton"),
    )
    if key_columns:
        # Repartition explicitly: skeletons compress so well that Spark would coalesce them into too few tasks.
        skeletons = skeletons.distinct().repartition(
            shuffle_partitions(documents.sparkSession), *key_columns
        )
    counts = (
        skeletons.select(
            F.explode_outer(_typed_paths(F.col("skeleton"), encode_key, wide)).alias(
                "field"
            )
        )
        .groupBy("field")
        .agg(F.count("field").alias("documents"))
        .where(F.col("documents") > 0)
        .select(
            F.substr(_node_path("field"), F.lit(2)).alias("path"),
            _node_value("field").alias("json_type"),
            "documents",
        )
    )
    types = F.array_remove(
        F.collect_set("json_type").over(Window.partitionBy("path")), "null"
    )
    inferred_type = (
        F.when(F.size(types) == 1, F.get(types, 0))
        .when(
            F.exists(types, lambda name: ~name.isin("double", "integer", wide)),
            "string",
        )
        .when(F.array_contains(types, "double"), "double")
        .when(F.size(types) > 1, wide)
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)


def _json_skeleton(text: Column) -> Column:
    without_strings = F.regexp_replace(text, _KEY_OR_STRING, "$1$2$2")
    return F.regexp_replace(
        without_strings, _NEXT_NUMBER_PATTERN, "${before}1${mark}1${wide}"
    )


def _node_value(node: Column | str) -> Column:
    return F.substring_index(node, _VALUE_PATH_SEPARATOR, 1)


def _node_path(node: Column | str) -> Column:
    return F.substr(node, F.instr(node, _VALUE_PATH_SEPARATOR) + 1)


def _typed_paths(
    skeleton: Column, encode_key: Callable[[Column], Column], wide: str
) -> Column:
    """Traverse breadth-first and return the distinct non-root nodes, with each value replaced by its type."""

    def encode_node(value: Column, *path_parts: Column) -> Column:
        return F.concat(
            F.coalesce(value, F.lit("null")), F.lit(_VALUE_PATH_SEPARATOR), *path_parts
        )

    def expand_object(value: Column, path: Column) -> Column:
        entries = F.map_entries(F.from_json(value, "map<string, string>"))
        return F.transform(
            entries,
            lambda entry: encode_node(
                entry["value"], path, F.lit("."), encode_key(entry["key"])
            ),
        )

    def get_children(parent: Column) -> Column:
        value, path = parent["value"], parent["path"]
        elements = F.transform(
            F.from_json(value, "array<string>"),
            lambda element: encode_node(element, path, F.lit("[]")),
        )
        return F.when(value.startswith("{"), expand_object(value, path)).otherwise(
            elements
        )

    def expand_level(level: Column) -> Column:
        containers = F.filter(
            level, lambda node: node.startswith("{") | node.startswith("[")
        )
        parents = F.transform(
            containers,
            lambda node: F.struct(
                _node_value(node).alias("value"), _node_path(node).alias("path")
            ),
        )
        return F.array_distinct(F.flatten(F.transform(parents, get_children)))

    def append_next_level(levels: Column, _: Column) -> Column:
        last_level = F.element_at(levels, -1)
        return F.when(
            F.size(last_level) > 0, F.array_append(levels, expand_level(last_level))
        ).otherwise(levels)

    def to_typed_node(node: Column) -> Column:
        json_type = F.when(
            node.startswith(_INTEGER + _VALUE_PATH_SEPARATOR), "integer"
        ).when(node.startswith(_INTEGER), wide)
        for first_char, type_name in _TYPES_BY_FIRST_CHAR.items():
            json_type = json_type.when(
                node.startswith(first_char or _VALUE_PATH_SEPARATOR), type_name
            )
        return encode_node(json_type.otherwise("double"), _node_path(node))

    max_depth = F.regexp_count(skeleton, F.lit(r"[{\[]"))
    first_level = F.array(expand_object(skeleton, F.lit(""))).cast(
        "array<array<string>>"
    )
    levels = F.aggregate(
        F.array_repeat(F.lit(0), max_depth), first_level, append_next_level
    )
    return F.array_distinct(F.transform(F.flatten(levels), to_typed_node))


def _infer_struct(prefix: str, types_by_path: dict[str, str]) -> StructType:
    relative_paths = (
        path.removeprefix(prefix) for path in types_by_path if path.startswith(prefix)
    )
    keys = [key for key in relative_paths if not set(key) & set(".[]")]
    return StructType(
        [
            _infer_field(prefix + key, bytes.fromhex(key).decode(), types_by_path)
            for key in keys
        ]
    )


def _infer_field(path: str, name: str, types_by_path: dict[str, str]) -> StructField:
    innermost_path = path
    while types_by_path.get(innermost_path) == "array":
        innermost_path += "[]"
    is_empty = (
        types_by_path.get(innermost_path, "object") == "object"
        and _infer_type(innermost_path, types_by_path) == StringType()
    )
    return StructField(
        name,
        _infer_type(path, types_by_path),
        metadata={ALWAYS_EMPTY: True} if is_empty else None,
    )


def _infer_type(path: str, types_by_path: dict[str, str]) -> DataType:
    json_type = types_by_path.get(path, "string")
    if json_type == "array":
        return ArrayType(_infer_type(f"{path}[]", types_by_path))
    if json_type == "object":
        return _infer_struct(f"{path}.", types_by_path) or StringType()
    return DataType.fromDDL("long" if json_type == "integer" else json_type)
