"""Decoding poll responses with Spark's JSON variant functions.

A response is accepted when it is a JSON object holding ``timestamp`` and
``position.latitude`` / ``position.longitude``. Each leaf may be a JSON
number or a string; the variant type of the leaf tells the two apart, which a
plain ``from_json`` with string fields cannot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outcomes, in the order they are tested.
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
BAD_EPOCH = "bad_epoch"
ACCEPTED = "accepted"
OUTCOMES = (ACCEPTED, NOT_JSON, MISSING_FIELD, BAD_NUMBER, BAD_EPOCH)

# Variant type names of JSON numbers.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# A decimal number in a string: optional sign, digits with an optional point
# before, among or after them, optional exponent, surrounding white space.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# An integer in a string: optional sign, digits, surrounding white space.
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
# Instants from 0001-01-01 00:00:00 to 9999-12-31 23:59:59 UTC, in epoch seconds.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799


def _leaf(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def _present(leaf: Column) -> Column:
    return leaf.isNotNull() & ~F.is_variant_null(leaf)


def _kind(leaf: Column) -> Column:
    return F.schema_of_variant(leaf)


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def coordinate(leaf: Column) -> Column:
    """A coordinate as a finite double, or NULL when it is not a usable number."""
    kind = _kind(leaf)
    text = F.try_variant_get(leaf, "$", "string")
    value = (
        F.when(kind.rlike(_NUMBER_TYPE), F.try_variant_get(leaf, "$", "double"))
        .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), _strip(text).try_cast("double"))
    )
    return _finite(value)


def epoch_seconds(leaf: Column) -> Column:
    """Epoch seconds as BIGINT: a JSON number truncated toward zero, or a string
    holding an integer. NULL when neither, or outside years 1 to 9999."""
    kind = _kind(leaf)
    text = F.try_variant_get(leaf, "$", "string")
    value = (
        F.when(kind == "BIGINT", F.try_variant_get(leaf, "$", "bigint"))
        .when(kind.rlike(_NUMBER_TYPE), F.try_variant_get(leaf, "$", "decimal(38,18)").try_cast("bigint"))
        .when((kind == "STRING") & text.rlike(_INTEGER_TEXT), _strip(text).try_cast("bigint"))
    )
    return F.when(value.between(MIN_EPOCH, MAX_EPOCH), value)


def parse_payload(df: DataFrame, payload: str = "payload", into: str = "decoded") -> DataFrame:
    """Add a struct column ``into`` = (outcome, longitude, latitude,
    timestamp_utc) decoding the response in column ``payload``.

    Coordinates and time are NULL unless the outcome is 'accepted'. There is
    no range check on coordinates.

    The steps are separate projections: the optimizer keeps a costly
    expression (the JSON parse, each path lookup) in its own projection when
    later ones use it more than once, so each response is parsed once and
    each leaf looked up once, all inside one code-generated stage.
    """
    # A repeated field counts once, with its last value.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(payload)
    # The parser stops after one value and would overlook text behind it. Inside
    # an array it must read on: anything behind the object is then an error or a
    # second element. Text that closes the array itself fails inside an object.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    closes = text.rlike(r"\}\s*\]") & F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNull()
    step = df.withColumn("__all", F.when(~closes, listed)).withColumn("__doc", _leaf(F.col("__all"), "$[0]"))
    step = step.withColumns(
        {
            "__ts": _leaf(F.col("__doc"), "$.timestamp"),
            "__pos": _leaf(F.col("__doc"), "$.position"),
            "__lat": _leaf(F.col("__doc"), "$.position.latitude"),
            "__lon": _leaf(F.col("__doc"), "$.position.longitude"),
            "__object": F.col("__doc").isNotNull() & _leaf(F.col("__all"), "$[1]").isNull() & text.rlike(r"^\s*\{"),
        }
    )
    step = step.withColumns(
        {
            "__fields": _present(F.col("__ts"))
            & _present(F.col("__pos"))
            & _kind(F.col("__pos")).startswith("OBJECT")
            & _present(F.col("__lat"))
            & _present(F.col("__lon")),
            "__latitude": coordinate(F.col("__lat")),
            "__longitude": coordinate(F.col("__lon")),
            "__epoch": epoch_seconds(F.col("__ts")),
        }
    )
    outcome = (
        F.when(text.isNull() | ~F.coalesce(F.col("__object"), F.lit(False)), F.lit(NOT_JSON))
        .when(~F.col("__fields"), F.lit(MISSING_FIELD))
        .when(F.col("__latitude").isNull() | F.col("__longitude").isNull(), F.lit(BAD_NUMBER))
        .when(F.col("__epoch").isNull(), F.lit(BAD_EPOCH))
        .otherwise(F.lit(ACCEPTED))
    )
    step = step.withColumn("__outcome", outcome)
    ok = F.col("__outcome") == ACCEPTED
    decoded = F.struct(
        F.col("__outcome").alias("outcome"),
        F.when(ok, F.col("__longitude")).alias("longitude"),
        F.when(ok, F.col("__latitude")).alias("latitude"),
        F.when(ok, F.timestamp_seconds(F.col("__epoch"))).alias("timestamp_utc"),
    )
    return step.select(*[F.col(c) for c in df.columns], decoded.alias(into))
