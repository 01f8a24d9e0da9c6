"""JSON column expressions.

Payloads are parsed once per row with ``from_json`` into a struct whose
leaves are ``VARIANT``; the helpers below then read each leaf without
re-parsing the text.  A variant leaf keeps the JSON type, which is what the
scalar rule needs: strings and booleans give their text, numbers their
digits, and objects, arrays, JSON null or a missing key give NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")


def variant_struct(fields: dict) -> StructType:
    """Build a ``from_json`` schema from a nested dict; leaves become VARIANT.

    ``{"a": None, "b": {"c": None}}`` reads ``$.a`` and ``$.b.c`` as variants.
    A leaf may also be given as an explicit Spark ``DataType``.
    """
    out = []
    for name, sub in fields.items():
        if sub is None:
            dtype: DataType = VariantType()
        elif isinstance(sub, DataType):
            dtype = sub
        else:
            dtype = variant_struct(sub)
        out.append(StructField(name, dtype, True))
    return StructType(out)


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object column once.  Anything but exactly one object gives NULL.

    Spark's parser stops at the end of the first value.  The text is therefore parsed as
    the first of two members of an array; junk after the object, or a second object,
    breaks the array or changes its length.
    """
    members = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), ArrayType(schema), _STRICT)
    # The lambda names the parsed array, so that it is parsed once though it is used twice.
    return F.transform(F.array(members), lambda m: F.when(F.size(m) == 2, F.get(m, F.lit(0))))[0]


def variant_kind(v: Column) -> Column:
    """Type name of a variant leaf: STRING, BIGINT, DECIMAL(..), OBJECT<..>, VOID ..."""
    return F.schema_of_variant(v)


def is_json_scalar(v: Column) -> Column:
    kind = variant_kind(v)
    return (v.isNotNull() & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")
            & (kind != F.lit("VOID")))


def is_json_number(v: Column) -> Column:
    kind = variant_kind(v)
    cond = F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        cond = cond | kind.startswith(prefix)
    return v.isNotNull() & cond


def scalar_text(v: Column) -> Column:
    """Text of a JSON scalar (``'false'`` for false); NULL for missing, null,
    objects and arrays.  Numbers are rendered from their parsed value."""
    return F.when(is_json_scalar(v), v.cast("string"))


def raw_number_tokens(raw: Column, key: str) -> Column:
    """The digits of all numeric members ``key`` exactly as written in ``raw``.

    Members of nested objects are among them.  Inside a JSON string every quote is
    escaped, so ``"key":`` only matches members.  A ``/`` in the key may be written
    as ``\\/``.
    """
    key_pattern = re.escape(key).replace("/", r"\\?/")
    pattern = '"' + key_pattern + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)'
    return F.regexp_extract_all(raw, F.lit(pattern), F.lit(1))


def scalar_text_as_written(v: Column, raw: Column, key: str) -> Column:
    """Like :func:`scalar_text`, but numbers keep the text of the source line
    (``3.0`` stays ``3.0``, ``100.10`` stays ``100.10``)."""
    same_value = lambda token: token.try_cast("double") == v.try_cast("double")
    return (F.when(is_json_number(v), F.get(F.filter(raw_number_tokens(raw, key), same_value), F.lit(0)))
            .otherwise(scalar_text(v)))


def text_struct(fields: dict) -> StructType:
    """Like :func:`variant_struct`, with STRING leaves.

    A string leaf holds a JSON string's value, ``true``/``false``, a number
    as Java renders it, or the compact JSON text of an object or array.  It
    is cheaper to build than a variant and is the form the hot paths use.
    """
    out = []
    for name, sub in fields.items():
        dtype = StringType() if sub is None else sub if isinstance(sub, DataType) else text_struct(sub)
        out.append(StructField(name, dtype, True))
    return StructType(out)


def _looks_like_container(leaf: Column) -> Column:
    return leaf.startswith("{") | leaf.startswith("[")


def number_scalar(leaf: Column) -> Column:
    """Text of a string leaf that holds a number; objects and arrays give NULL."""
    return F.when(~_looks_like_container(leaf), leaf)


def text_scalar(leaf: Column, raw: Column, *path: str) -> Column:
    """Scalar text of the string leaf at ``path`` of ``raw``; objects and arrays give NULL.

    Only a leaf that starts like an object or array is looked up again with its type,
    since it may be a string as well.
    """
    schema = None
    for name in reversed(path):
        schema = {name: schema}
    typed = F.from_json(raw, variant_struct(schema))
    for name in path:
        typed = typed[name]
    return F.when(_looks_like_container(leaf), scalar_text(typed)).otherwise(leaf)


def member_is_container(raw: Column, key: str) -> Column:
    """True when top-level member ``key`` of the flat object ``raw`` is an
    object or an array (its value starts with ``{`` or ``[`` unquoted)."""
    key_pattern = re.escape(key).replace("/", r"\\?/")
    return raw.rlike('"' + key_pattern + r'"\s*:\s*[\[{]')


def text_scalar_as_written(leaf: Column, raw: Column, key: str) -> Column:
    """Exact scalar text of top-level member ``key`` of the flat object ``raw``.

    Strings keep their value (even one starting with ``[``), numbers keep
    the digits of the source line (``3.0`` stays ``3.0``), and objects and
    arrays give NULL.  The raw line is only searched when the leaf looks like a
    container or a number with a point or exponent: whole numbers are as written.
    """
    same_value = lambda token: token.try_cast("double") == leaf.try_cast("double")
    token = F.get(F.filter(raw_number_tokens(raw, key), same_value), F.lit(0))
    looks_numeric = leaf.rlike(r"^-?[0-9]+[.eE]")
    return (F.when(looks_numeric & token.isNotNull(), token)
            .when(_looks_like_container(leaf) & member_is_container(raw, key), F.lit(None))
            .otherwise(leaf))


def json_text(v: Column) -> Column:
    """Compact JSON text of a sub-document; NULL when the path is missing.

    Variant output sorts object keys and normalises numbers, so two values
    that are equal as parsed JSON get the same text and group together.
    """
    return F.when(v.isNotNull(), F.to_json(v))


def elements_of(body: Column) -> Column:
    """``elements`` of an API response as an array of JSON texts (NULL if the
    key is missing or the body is not an object)."""
    schema = StructType([StructField("elements", ArrayType(StringType()), True)])
    return parse_object(body, schema)["elements"]


def top_level_keys(text: Column) -> Column:
    """Unescaped top-level keys of a JSON object; NULL for anything else."""
    return F.when(parse_object(text, StructType()).isNotNull(), F.json_object_keys(text))
