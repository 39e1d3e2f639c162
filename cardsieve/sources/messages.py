"""Parse and serialize transaction messages (flat UTF-8 JSON objects) with built-in Spark functions.

A message is a valid *event* unless it fails one of these checks. The first failure is its *fault*:

``empty``      the payload is missing or contains only whitespace
``malformed``  not exactly one JSON object; unquoted NaN, Infinity and -Infinity count as numbers
``bad_type``   a known field contains something other than a number or null

``from_json`` alone is too permissive: it ignores content after the object and accepts ``"NaN"``
and ``+INF`` as numbers. Each payload is therefore parsed once against the declared schema, and
strict validation runs only on the few that fail or may have been accepted incorrectly.
"""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    from_json,
    get,
    greatest,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cardsieve.functions.columns import ColumnOrName, let, drop_last_byte
from cardsieve.functions.numbers import clean_columns, finite, is_finite
from cardsieve.operators.frames import compute_once
from cardsieve.schema import FIELDS, FIELD_COLUMNS, ID_KEY, to_column_names

JSON_TYPES = ("number", "string", "null", "other")

# Maps Spark variant types to JSON types. The first two letters uniquely identify each variant type.
_VARIANT_TYPES = {
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "other",
    "ARRAY": "other",
    "OBJECT": "other",
}
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_unparsed"}
_BLANK_PATTERN = r"\A[ \t\r\n]*\z"
_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_NORMALISED_NUMBER_PATTERN = r'\A(-?\d+\.\d+(E-?\d+)?|0|"(NaN|-?Infinity)")\z'
_NUMERIC_ID_PATTERN = rf'("{ID_KEY}"\s*:\s*)([-\dNI][-+.\w]*)'


def parse_messages(
    messages: DataFrame, feature_names: Sequence[str] = (), clean: bool = True
) -> DataFrame:
    """Add ``fault``, ``bad_field``, ``transaction_id`` and the typed fields to every message.

    ``feature_names`` lists additional top-level keys to parse. Missing numbers become null;
    callers that impute them anyway can skip this step with ``clean=False``.
    """
    names = _merge_field_names(feature_names)
    numeric_columns = (
        clean_columns(to_column_names(names)) if clean else to_column_names(names)
    )
    return _parse_payloads(messages, names).select(
        *messages.columns, "_verdict.*", _extract_raw_id(), *numeric_columns
    )


def parse_valid_events(
    messages: DataFrame, feature_names: Sequence[str] = (), clean: bool = True
) -> DataFrame:
    """Return the valid messages with typed fields, dropping the raw payload."""
    parsed = parse_messages(messages, feature_names, clean)
    return parsed.filter("fault IS NULL").drop("payload", "fault", "bad_field")


def repair_messages(
    messages: DataFrame, feature_names: Sequence[str] = ()
) -> DataFrame:
    """Parse invalid messages leniently, adding ``is_repaired``, the ID and the typed fields.

    An array containing a single object is unwrapped. A field of the wrong type is converted if it
    is a string containing exactly one finite JSON number, and set to null otherwise;
    ``converted_count`` and ``nulled_count`` count the two cases. The payload is preserved.
    """

    def parse_numeric_string(variant: Column) -> Column:
        text = when(json_type(variant) == "string", variant.cast("string"))
        return finite(when(text.rlike(_JSON_NUMBER_PATTERN), text.try_cast("double")))

    def coerce_field(name: Column, index: Column) -> Column:
        variant = col("members")[name]
        numeric_value = when(json_type(variant) == "number", variant.try_cast("double"))
        return coalesce(
            numeric_value, when(index < len(FIELDS), parse_numeric_string(variant))
        )

    def count_fields(predicate: Callable[[Column], Column]) -> Column:
        return size(
            F.filter(lit(list(FIELDS)), lambda name: predicate(col("members")[name]))
        )

    inner_payload = regexp_replace(
        _payload_as_string(), _JSON_ARRAY_PATTERN, "$1"
    ).cast("binary")
    unwrapped = messages.withColumns(
        {
            "_sent": col("payload"),
            "payload": when(is_valid_utf8(_payload_as_string()), inner_payload),
        }
    )
    names = _merge_field_names(feature_names)
    parsed = compute_once(
        with_unvalidated_id(unwrapped), "members", _parse_json_fields()
    )
    values = {
        column: col("_values")[i] for i, column in enumerate(to_column_names(names))
    }
    typed = compute_once(
        parsed, "_values", transform(lit(names), coerce_field)
    ).withColumns(values)
    converted_count = count_fields(
        lambda variant: parse_numeric_string(variant).isNotNull()
    )
    bad_type_count = count_fields(
        lambda variant: json_type(variant).isin("string", "other")
    )
    return typed.withColumn("payload", col("_sent")).select(
        *messages.columns,
        isnotnull("members").alias("is_repaired"),
        ID_KEY,
        *clean_columns(to_column_names(names)),
        converted_count.alias("converted_count"),
        (bad_type_count - converted_count).alias("nulled_count"),
    )


def with_unvalidated_id(messages: DataFrame) -> DataFrame:
    """Add only ``transaction_id``, skipping the costly full parse. Invalid messages may get one too."""
    return compute_once(messages, "_id", _parse_id(_payload_as_string())).select(
        *messages.columns, _extract_raw_id()
    )


def extract_raw_features(
    messages: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return ``msg_id`` and ``sent``, an array of raw feature values, for each valid event.

    An element is null only if its key is absent, and NaN if the key has a non-numeric value.
    """
    values = array(*to_column_names(feature_names))
    names = lit(list(feature_names))

    def fill_non_numeric(json_fields: Column) -> Column:
        def fill_nan_if_present(value: Column, name: Column) -> Column:
            return coalesce(value, when(json_fields[name].isNotNull(), float("nan")))

        return zip_with(values, names, fill_nan_if_present)

    needs_key_check = isnotnull("_unparsed") | _payload_as_string().contains("null")
    raw_features = when(
        needs_key_check, let(_parse_json_fields(), fill_non_numeric)
    ).otherwise(values)
    events = _parse_payloads(messages, _merge_field_names(feature_names)).filter(
        "_verdict.fault IS NULL"
    )
    return events.select("msg_id", raw_features.alias("sent"))


def with_json_fields(messages: DataFrame) -> DataFrame:
    """Keep well-formed messages and add ``members``, a map of top-level keys to variants."""
    return compute_once(messages, "members", _parse_json_fields()).filter(
        "members IS NOT NULL"
    )


def json_type(variant: ColumnOrName) -> Column:
    """Classify a variant as one of ``JSON_TYPES``, or return null if the field is absent."""
    entries = ((spark_type[:2], name) for spark_type, name in _VARIANT_TYPES.items())
    type_by_prefix = create_map(*map(lit, chain.from_iterable(entries)))
    return type_by_prefix[substring(schema_of_variant(variant), 1, 2)]


def record_to_json() -> Column:
    """Serialize a record to JSON, omitting null fields and placing the ID last.

    Numbers bypass ``to_json``, which would serialize NaN and infinities as quoted strings.
    """
    entries = zip_with(
        lit([f'"{name}":' for name in FIELDS]),
        array(*FIELD_COLUMNS),
        lambda key, value: concat(key, value.cast("string")),
    )
    id_and_brace = substr(to_json(struct(ID_KEY)), lit(2))
    return concat(lit("{"), concat_ws(",", entries, id_and_brace))


def _merge_field_names(feature_names: Sequence[str]) -> list[str]:
    if ID_KEY in feature_names:
        raise ValueError(f"{ID_KEY} cannot be a model feature")
    return list(dict.fromkeys([*FIELDS, *feature_names]))


def _parse_payloads(messages: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the parsed fields and ``_verdict``, the strict validation result (null if skipped)."""
    schema = StructType(
        [
            StructField("_unparsed", StringType()),
            StructField(ID_KEY, StringType()),
            *(StructField(name, DoubleType()) for name in names),
        ]
    )
    # Use a generator so that each message is parsed only once; see ``compute_once``.
    parsed_fields = inline(
        array(from_json(_payload_as_string(), schema, _JSON_OPTIONS))
    )
    parsed = messages.select(
        "*", parsed_fields.alias("_unparsed", "_id", *to_column_names(names))
    )
    return parsed.withColumn(
        "_verdict", when(_passes_fast_validation(), None).otherwise(_verdict())
    )


def _passes_fast_validation() -> Column:
    """Return true if cheap substring checks prove that strict validation can be skipped."""
    text = _payload_as_string()
    is_parsed = isnull("_unparsed") & is_valid_utf8(text)
    no_trailing_content = text.endswith("}") & ~drop_last_byte("payload").contains("}")
    all_finite = is_finite(least(*FIELD_COLUMNS)) & is_finite(greatest(*FIELD_COLUMNS))
    may_be_quoted = (
        text.contains('NaN"') | text.contains('Infinity"') | text.contains("\\")
    )
    return (
        is_parsed
        & no_trailing_content
        & ~_has_nonstandard_infinity(text)
        & (all_finite | ~may_be_quoted)
    )


def _verdict() -> Column:
    """Validate strictly and return a struct of ``fault`` and ``bad_field``, both null if valid."""

    def find_bad_field(json_fields: Column) -> Column:
        names = lit(list(FIELDS))
        return get(
            F.filter(
                names, lambda name: json_type(json_fields[name]).isin("string", "other")
            ),
            0,
        )

    def validate(json_fields: Column, bad_field: Column) -> Column:
        fault = (
            when(
                isnull("payload") | _payload_as_string().rlike(_BLANK_PATTERN), "empty"
            )
            .when(json_fields.isNull(), "malformed")
            .when(bad_field.isNotNull(), "bad_type")
        )
        return struct(fault.alias("fault"), bad_field.alias("bad_field"))

    return let(
        _parse_json_fields(),
        lambda fields: let(find_bad_field(fields), lambda f: validate(fields, f)),
    )


def _parse_json_fields() -> Column:
    """Parse top-level fields into a map of variants; null unless the payload is exactly one object.

    The payload is wrapped in an array and followed by a sentinel object. The sentinel parses as
    the second element only if the payload has no trailing content. Its key is the payload's own
    digest, so a payload cannot spoof it.
    """
    text = _payload_as_string()

    def parse_with_sentinel(digest: Column) -> Column:
        def extract_single_object(elements: Column) -> Column:
            return when(
                (size(elements) == 2) & get(elements, 1)[digest].isNotNull(),
                elements[0],
            )

        wrapped = concat(lit("["), text, lit(',{"'), digest, lit('":0}]'))
        return let(
            from_json(wrapped, "array<map<string,variant>>", _JSON_OPTIONS),
            extract_single_object,
        )

    without_strings = regexp_replace(text, _JSON_STRING_PATTERN, "")
    has_invalid_infinity = _has_nonstandard_infinity(text) & _has_nonstandard_infinity(
        without_strings
    )
    return when(
        is_valid_utf8(text) & ~has_invalid_infinity,
        let(md5("payload"), parse_with_sentinel),
    )


def _extract_raw_id() -> Column:
    """Return the raw ID. Spark normalises IDs like ``1.50`` or ``NaN``, so quote and reparse those."""
    parsed_id = col("_id")
    # A formatted double is always shorter than a UUID, so most IDs skip the regex.
    is_normalised = (octet_length(parsed_id) < 32) & parsed_id.rlike(
        _NORMALISED_NUMBER_PATTERN
    )
    quoted = regexp_replace(_payload_as_string(), _NUMERIC_ID_PATTERN, '$1"$2"')
    return when(is_normalised, _parse_id(quoted)).otherwise(parsed_id).alias(ID_KEY)


def _parse_id(text: Column) -> Column:
    return from_json(text, f"{ID_KEY} string", _JSON_OPTIONS)[ID_KEY]


def _has_nonstandard_infinity(text: Column) -> Column:
    return text.contains("INF") | text.contains("+I")


def _payload_as_string() -> Column:
    return col("payload").cast("string")
