"""Strict JSON parsing of response bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'damage')"""


def parse_object_generator(body: str, schema: str) -> Column:
    """Wrap ``parse_object_sql`` in a single-row generator.

    The generator blocks predicate pushdown, which would otherwise duplicate the parse expression in the filter.
    """
    return F.expr(f"explode(array({parse_object_sql(body, schema)}))")


def parse_object_sql(body: str, schema: str) -> str:
    """Return SQL that parses ``body`` as ``schema``, or null unless the whole text is one matching JSON object.

    ``from_json`` alone ignores trailing content after the first value and returns partial results for
    malformed input. To detect both, the body is parsed as an array element between two sentinels. The
    sentinels contain the body's hash, so the body cannot forge them.
    """
    sentinel = """'{"seal":"', seal, '"}'"""
    envelope = (
        f"""concat('{{"parts":[', {sentinel}, ',', {body}, ',', {sentinel}, ']}}')"""
    )
    parsed = f"from_json({envelope}, 'struct<parts: array<{get_parsed_schema(schema)}>, damage: string>', {_STRICT_JSON_OPTIONS})"
    is_valid = "p.damage IS NULL AND size(p.parts) = 3 AND p.parts[0]['seal'] = seal AND p.parts[2]['seal'] = seal"
    payload = f"transform(array({parsed}), p -> if({is_valid}, p.parts[1], NULL))[0]"
    return f"transform(array(md5({body})), seal -> {payload})[0]"


def get_parsed_schema(schema: str) -> str:
    """Return the result type of ``parse_object_sql``. Structs get an extra ``seal`` field for the sentinels."""
    return (
        f"{schema.removesuffix('>')}, seal: string>"
        if schema.startswith("struct")
        else schema
    )


def validate_json_object(body: str) -> Column:
    """Return a column that is non-null if and only if ``body`` is a single well-formed JSON object of any schema."""
    return parse_object_generator(body, "struct<unused: string>")


def parse_store_page(pages_by_id: str, schema: str) -> Column:
    """Look up the row's ``game_id`` in a store page response and parse that entry as ``schema``."""
    return F.expr(
        f"explode(array(from_json(try_element_at({pages_by_id}, string(game_id)), '{schema}')))"
    )
