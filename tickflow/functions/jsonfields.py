"""Typed access to fields of a parsed JSON object held as a VARIANT column.

Messages are parsed once into a VARIANT (no schema inference, no per-field
re-parsing).  A field is then one of: absent (SQL NULL), JSON null (VOID), a
number, a string, a boolean, an object or an array, and the rules of the
consumer depend on which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Options for parsing message text.  NaN, Infinity and -Infinity are numbers
# (as Python's json module reads them); single-quoted strings are not JSON.
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# The text of one JSON number.
NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


# Spellings of infinity that Spark's parser takes beside Infinity and -Infinity.
OTHER_INFINITY = r"\+Infinity|[+-]?INF"
QUOTED = r'"(?:[^"\\]++|\\.)*+"'


def parse_json(text: Column) -> Column:
    return F.from_json(text, "variant", JSON_OPTIONS)


def parse_one_value(text: Column) -> Column:
    """The value of a text that is exactly one JSON value, else NULL.

    Spark's parser stops after the first complete value and ignores what follows.
    Inside brackets only a comma or a closing bracket may follow a value, inside
    braces only a comma or a closing brace, and what comes after a comma differs
    too; so text that parses in both holds nothing after its first value.  An
    object's repeated key keeps its last value where the session allows repeated
    keys (see ``tickflow.session``).  Values nested more than 1,000 deep and numbers
    of more than 1,000 digits are beyond the parser and give NULL too.
    """
    # The quoted parts are cut out only for the few texts that hold such a spelling anywhere.
    misspelt = F.when(text.rlike(OTHER_INFINITY), F.regexp_replace(text, QUOTED, "").rlike(OTHER_INFINITY)).otherwise(False)
    in_array = parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_object.isNotNull() & ~misspelt, F.variant_get(in_array, "$[0]", "variant"))


def value_type(v: Column) -> Column:
    """Type name of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return value_type(v).startswith("OBJECT")


class Field:
    """One top-level key of a parsed JSON object, read from materialised columns.

    Use :func:`with_fields` to add the columns; every test on a field then
    reads a plain column instead of re-extracting the value from the object.
    """

    def __init__(self, key: str):
        self.key = key
        self.value = F.col(f"_v_{key}")
        self.kind = F.col(f"_k_{key}")
        self._text = F.col(f"_t_{key}")

    @property
    def present(self) -> Column:
        return self.value.isNotNull()

    # Type tests are false (never NULL) for an absent key.
    @property
    def is_null(self) -> Column:
        return F.coalesce(self.kind == "VOID", F.lit(False))

    @property
    def is_number(self) -> Column:
        return F.coalesce(self.kind.isin(*NUMBER_TYPES) | self.kind.startswith("DECIMAL"), F.lit(False))

    @property
    def is_integer(self) -> Column:
        """Whether the value is a whole number written as one (not 5.0) that fits a long."""
        return F.coalesce(self.kind.isin(*INTEGER_TYPES), F.lit(False))

    @property
    def is_string(self) -> Column:
        return F.coalesce(self.kind == "STRING", F.lit(False))

    def text(self) -> Column:
        """The value as text (strings as they are, other values as JSON text)."""
        return self._text

    def double(self) -> Column:
        """The value as a double when it is a JSON number, else NULL."""
        return F.when(self.is_number, F.try_variant_get(self.value, "$", "double"))

    def decimal(self, dtype: str = "decimal(38,18)") -> Column:
        """The value as an exact decimal, from a JSON number or from a string
        holding one; NULL otherwise."""
        from_number = F.try_variant_get(self.value, "$", dtype)
        from_text = F.when(self._text.rlike(NUMBER_PATTERN), self._text.try_cast(dtype))
        return F.when(self.is_number, from_number).when(self.is_string, from_text)


def with_fields(df: DataFrame, obj: str, keys) -> tuple[DataFrame, dict[str, Field]]:
    """Extract top-level keys of the object column ``obj`` once: for each key its
    value (``_v_<key>``), type name (``_k_<key>``) and text (``_t_<key>``).

    Extraction and typing are separate projections, so the optimizer keeps each
    value computed once per row instead of inlining it into every rule that
    reads it.
    """
    values = df.select("*", *[F.variant_get(F.col(obj), f"$.{k}", "variant").alias(f"_v_{k}") for k in keys])
    typed = values.select("*", *[value_type(F.col(f"_v_{k}")).alias(f"_k_{k}") for k in keys],
                          *[F.try_variant_get(F.col(f"_v_{k}"), "$", "string").alias(f"_t_{k}") for k in keys])
    return typed, {k: Field(k) for k in keys}


def field_columns(keys) -> list[str]:
    return [f"_{p}_{k}" for k in keys for p in ("v", "k", "t")]
