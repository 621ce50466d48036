"""Schema evolution for Parquet files whose columns have been added, dropped or widened over time.

Spark's schema merging handles differing columns but not differing column types. Spark can, however, read a stored
type as a wider one. Only lossless type widening is used here, so ``bigint`` is never promoted to ``double``.
"""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

from cardsift.sources.folders import list_data_files
from cardsift.sources.storage import Path

# Lossless type promotions that Spark supports on read, narrowest first.
_TYPE_PROMOTIONS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}
# Integer digits (precision minus scale) that Spark requires to read each integer type as a decimal.
_INTEGER_PRECISION = {"tinyint": 10, "smallint": 10, "int": 10, "bigint": 20}
_MAX_DECIMAL_PRECISION = 38


def _find_common_decimal_type(*types: DataType) -> DecimalType | None:
    decimal_types = [dtype for dtype in types if isinstance(dtype, DecimalType)]
    int_digits = [
        _INTEGER_PRECISION[dtype.simpleString()]
        for dtype in types
        if dtype.simpleString() in _INTEGER_PRECISION
    ]
    if not decimal_types or len(decimal_types) + len(int_digits) < len(types):
        return None
    scale = max(dtype.scale for dtype in decimal_types)
    precision = scale + max(
        int_digits + [dtype.precision - dtype.scale for dtype in decimal_types]
    )
    return (
        DecimalType(precision, scale) if precision <= _MAX_DECIMAL_PRECISION else None
    )


def find_common_type(
    old: DataType, new: DataType, location: str, field_path: str = ""
) -> DataType:
    """Recursively find the narrowest lossless common type. ``location`` names the source of ``new`` in errors."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        fields: dict[str, StructField] = {}
        for field in (*old, *new):
            existing = fields.get(field.name.lower(), field)
            data_type = find_common_type(
                existing.dataType,
                field.dataType,
                location,
                f"{field_path}.{field.name}",
            )
            fields[field.name.lower()] = StructField(existing.name, data_type)
        return StructType(list(fields.values()))
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(
            find_common_type(
                old.elementType, new.elementType, location, f"{field_path}.element"
            )
        )
    if isinstance(old, MapType) and isinstance(new, MapType):
        key_type = find_common_type(
            old.keyType, new.keyType, location, f"{field_path}.key"
        )
        return MapType(
            key_type,
            find_common_type(
                old.valueType, new.valueType, location, f"{field_path}.value"
            ),
        )
    if old == new:
        return old
    old_types, new_types = (
        (dtype.simpleString(), *_TYPE_PROMOTIONS.get(dtype.simpleString(), ()))
        for dtype in (old, new)
    )
    if common_types := [type_name for type_name in old_types if type_name in new_types]:
        return DataType.fromDDL(common_types[0])
    if decimal_type := _find_common_decimal_type(old, new):
        return decimal_type
    raise ValueError(
        f"{field_path[1:]} is {new_types[0]} in {location}, but {old_types[0]} in other files"
    )


def read_merged_schema(spark: SparkSession, paths: Sequence[Path]) -> StructType:
    """Return the merged schema of the given files and folders, widening each column to its common type.

    Footers are read on the executors. If Spark cannot merge them, the paths are bisected, and a single folder is
    expanded into its files. With folders in chronological order, each type change costs a few extra Spark jobs.
    """
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    try:
        return reader.parquet(*(path.location for path in paths)).schema
    except (AnalysisException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return StructType()
        if "CANNOT_MERGE" not in str(error):
            raise
    if len(paths) == 1:
        # Sort by modification time so that random file names do not determine column and field order.
        return read_merged_schema(
            spark,
            sorted(
                (paths[0] / name for name in list_data_files(paths[0])),
                key=Path.modified_at,
            ),
        )
    earlier_paths = paths[: len(paths) // 2]
    later_paths = paths[len(paths) // 2 :]
    location = " to ".join(
        dict.fromkeys((later_paths[0].location, later_paths[-1].location))
    )
    return find_common_type(
        read_merged_schema(spark, earlier_paths),
        read_merged_schema(spark, later_paths),
        location,
    )
