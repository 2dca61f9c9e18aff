"""Parse a JSON object into typed key-value entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAMS_TYPE = "array<struct<param: string, value_type: string, number_value: double, text_value: string>>"

# Must be true during both planning and execution, or JSON with duplicate keys is invalid.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_typed_params(json_col: Column | str) -> Column:
    """Parse a strict JSON object into top-level entries ordered by key; null for other input.

    For duplicate keys, the last value is used. Arrays and objects get the type ``nested`` and
    their values are dropped.
    """
    # Spark's parser ignores trailing content. To detect it, wrap the input in an array followed by
    # a sentinel it cannot contain (its own hash) and require exactly those two parsed elements.
    sentinel = F.sha2(json_col, 256)
    wrapped = F.concat(F.lit("["), json_col, F.lit(',"'), sentinel, F.lit('"]'))
    parsed = F.array(F.try_parse_json(wrapped).try_cast("array<variant>"))

    def extract_params(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & (
            F.get(elements, 1).try_cast("string") == sentinel
        )
        entries = F.map_entries(F.get(elements, 0).try_cast("map<string, variant>"))
        return F.when(is_valid, F.transform(entries, _to_param_struct))

    return F.transform(parsed, extract_params)[0]


def _to_param_struct(entry: Column) -> Column:
    value = entry["value"]
    variant_type = F.schema_of_variant(entry["value"])
    is_number = variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    is_text = variant_type.isin("STRING", "BOOLEAN")
    value_type = (
        F.when(is_number, "number")
        .when(is_text, F.lower(variant_type))
        .when(variant_type.rlike("^(ARRAY|OBJECT)"), "nested")
        .otherwise("null")
    )
    return F.struct(
        entry["key"].alias("param"),
        value_type.alias("value_type"),
        F.when(is_number, value.try_cast("double")).alias("number_value"),
        F.when(is_text, value.try_cast("string")).alias("text_value"),
    )
