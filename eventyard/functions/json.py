"""JSON handling as native Spark expressions.

Bodies are parsed into ``VariantType`` values. Spark's parser alone accepts a
valid prefix followed by junk (``{"a":1} x``), so :func:`parse_object` parses the
text twice, once wrapped as the single element of an array and once as the value
of an object. Any tail after the first value breaks at least one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON's own white space: space, tab, line feed and carriage return.
JSON_SPACE = "[ \\t\\n\\r]"
# Text whose first non-space character opens an object.
OBJECT_START = f"^{JSON_SPACE}*\\{{"

# Plain JSON of any length and depth: Spark's own limits would reject valid bodies.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}

# White space removed by JavaScript's String.prototype.trim: the ASCII spaces,
# no-break space, ogham mark, the U+2000 to U+200A spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space and the byte order mark.
JS_SPACE = "[\\s\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"


def js_trim(text: Column) -> Column:
    """Remove leading and trailing white space the way JavaScript's ``trim`` does."""
    return F.regexp_replace(text, f"^{JS_SPACE}+|{JS_SPACE}+$", "")


def is_blank(text: Column) -> Column:
    """True when text is null or only white space."""
    return text.isNull() | (js_trim(text) == "")


def json_prefix(text: Column) -> Column:
    """The variant of the JSON value that ``text`` starts with, null if there is none."""
    return F.from_json(text, "variant", JSON_OPTIONS)


def parse_value(text: Column) -> Column:
    """The variant of ``text`` when it holds exactly one JSON value, else SQL null.

    Surrounding JSON white space is allowed; trailing text and truncated values
    give null. A JSON ``null`` gives a variant null, which is not SQL null.
    """
    as_array = json_prefix(F.concat(F.lit("["), text, F.lit("]")))
    as_value = json_prefix(F.concat(F.lit('{"v":'), text, F.lit("}")))
    first = F.try_variant_get(as_array, "$[0]", "variant")
    ok = as_value.isNotNull() & first.isNotNull() & F.try_variant_get(as_array, "$[1]", "variant").isNull()
    return F.when(ok, first)


def parse_object(text: Column) -> Column:
    """The variant of ``text`` when it holds exactly one JSON object, else null.

    Arrays, scalars and ``null`` give null as well. A single JSON value that
    starts with a brace is an object, so a cheap pattern test suffices.
    """
    return F.when(text.rlike(OBJECT_START), parse_value(text))


def field(obj: Column, name: str) -> Column:
    """The member ``name`` of a variant object as a variant; SQL null when absent."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def json_kind(value: Column) -> Column:
    """Type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return F.coalesce(json_kind(value) == "STRING", F.lit(False))


def is_number(value: Column) -> Column:
    kind = json_kind(value)
    return F.coalesce(
        kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL"),
        F.lit(False),
    )


def as_string(value: Column) -> Column:
    """The text of a JSON string member, null for anything else."""
    return F.when(is_string(value), F.variant_get(value, "$", "string"))


def canonical_json(value: Column) -> Column:
    """Compact JSON with object keys sorted at every depth and array order kept."""
    return F.to_json(value)


def compact_json_bytes(text: Column) -> Column:
    """UTF-8 length of JSON text once the white space between tokens is removed.

    String contents, key order and number spelling stay as written. Every
    escape pair is first replaced by two plain characters of the same length,
    so a string is a quote, a run of non-quotes and a quote: the patterns have
    no repeated groups, and the regex engine never recurses however long or
    escape-heavy a body is.
    """
    plain = F.regexp_replace(text, "(?s)\\\\.", "__")
    stripped = F.regexp_replace(plain, f'("[^"]*+")|{JSON_SPACE}+', "$1")
    return F.octet_length(stripped).cast("bigint")


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    The optimizer inlines projected expressions into later filters and field
    accesses, so a parse referenced by twenty checks would run twenty times.
    Producing the value from a one-element ``explode`` (a Generate node) keeps it
    a real column that later operators read instead of recompute.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
