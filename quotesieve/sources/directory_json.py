"""JSON Lines import and export of the company directory. Unlike CSV, this format needs no list of all labels.

Each line is an object with string fields ``name`` and ``url``, and optional ``isin`` and ``attrs``. ``attrs`` is written
as an array of ``label``/``value`` pairs, which preserves order and duplicates. The reader also accepts an object for
``attrs``, treats extra top-level keys as additional labels, and converts non-string values to their JSON text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.functions.logic import any_of
from quotesieve.schemas import DIRECTORY_SCHEMA, LABELLED_VALUES_TYPE

_STRING_FIELDS = ("name", "url", "isin")
_JSON_OBJECT_TYPE = "map<string, variant>"


def write_directory_json(directory: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, one company per line."""
    directory.select(*DIRECTORY_SCHEMA.names).write.json(
        path, mode="overwrite", ignoreNullFields=False
    )


def read_directory_json(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-blank line, with its ``file`` and either the directory columns or a ``fault`` code.

    The codes are ``not_utf8``, ``malformed``, ``not_an_object``, ``missing_field`` and ``wrong_type``. Each line is
    parsed separately as a variant, so no schema is required and an invalid line doesn't affect the others.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file", "value AS line"
    )
    # Spark's parser stops after the first value. Wrapping the line in an array forces it to parse the whole line.
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "line", F.lit(",0]"))
    ).try_cast("array<variant>")
    parsed_df = lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "listed", wrapped_json
    )
    fields = F.col("fields")
    validated_df = parsed_df.withColumn(
        "fields", F.get("listed", 0).try_cast(_JSON_OBJECT_TYPE)
    ).withColumn("fault", _validation_error(fields))
    columns = {name: fields[name].try_cast("string") for name in _STRING_FIELDS} | {
        "attrs": _extract_labels(fields)
    }
    is_valid = F.col("fault").isNull()
    return validated_df.select(
        *(F.when(is_valid, value).alias(name) for name, value in columns.items()),
        "fault",
        "file",
        "line"
    )


def _kind(value: Column) -> Column:
    """Return the variant's top-level type (``OBJECT``, ``ARRAY``, ``STRING``, etc.), or ``VOID`` if null or missing."""
    return F.coalesce(
        F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
    )


def _validation_error(fields: Column) -> Column:
    def is_invalid_pair(item: Column) -> Column:
        unexpected_keys = F.array_except(
            F.map_keys(item.try_cast(_JSON_OBJECT_TYPE)), F.lit(["label", "value"])
        )
        return F.coalesce(F.array_size(unexpected_keys) > 0, _kind(item) != "VOID")

    attrs = fields["attrs"]
    has_invalid_attrs = ~_kind(attrs).isin("VOID", "OBJECT", "ARRAY") | F.exists(
        attrs.try_cast("array<variant>"), is_invalid_pair
    )
    return (
        F.when(~F.is_valid_utf8("line"), "not_utf8")
        .when(~F.array_size("listed").eqNullSafe(2), "malformed")
        .when(fields.isNull(), "not_an_object")
        .when(
            (_kind(fields["name"]) == "VOID") | (_kind(fields["url"]) == "VOID"),
            "missing_field",
        )
        .when(
            any_of(
                ~_kind(fields[name]).isin("STRING", "VOID") for name in _STRING_FIELDS
            )
            | has_invalid_attrs,
            "wrong_type",
        )
    )


def _extract_labels(fields: Column) -> Column:
    def to_pairs(map_col: Column) -> Column:
        return F.map_entries(map_col).try_cast(LABELLED_VALUES_TYPE)

    attrs = F.coalesce(
        fields["attrs"].try_cast(LABELLED_VALUES_TYPE),
        to_pairs(fields["attrs"].try_cast(_JSON_OBJECT_TYPE)),
    )
    extra_attrs = to_pairs(
        F.map_filter(fields, lambda key, _: ~key.isin(DIRECTORY_SCHEMA.names))
    )
    return F.when(
        F.array_size(extra_attrs) > 0,
        F.concat(F.coalesce(attrs, F.array()), extra_attrs),
    ).otherwise(attrs)
