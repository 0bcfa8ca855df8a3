"""Convert store HTML to plain text, tokens and terms. Arguments are column names."""

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closed comments, closed script and style elements, and any other tag.
MARKUP_PATTERN = (
    r"(?is)<!--.*?-->|<(script|style)(?=[\s/>]).*?</\1\s*>|<[/!?]?[a-z][^>]*+>"
)

# Two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

_HTML4_ENTITIES = ",".join(f"{name}:{code}" for name, code in name2codepoint.items())


def strip_markup_exprs(html: str) -> list[Column]:
    """Return expressions that replace each markup match with a space when applied to the column in sequence.

    Null becomes ''. Entities must be decoded afterwards. Scanning for the end of every unclosed construct would
    take quadratic time, so opening delimiters after the last closing delimiter of their type are neutralized
    first: comment openers are escaped with an entity, and script and style openers become ordinary tags. Text
    after the last '>' cannot be markup.
    """

    def transform_around_last(
        delimiter: str, before: str = "{}", after: str = "{}"
    ) -> str:
        suffix = f"substring_index({html}, '{delimiter}', -1)"
        return f"concat({before.format(f'left({html}, length({html}) - length({suffix}))')}, {after.format(suffix)})"

    tag_template = "{}"
    for tag in ("script", "style"):
        tag_template = rf"regexp_replace({tag_template}, r'(?is)(\A.*</{tag}\s*>)|(<s){tag[1:]}(?=[\s/>])', '$1$2')"
    escaped_comments = transform_around_last(
        "-->", after="replace({}, '<!--', '<&#33;--')"
    )
    steps = (
        f"if(contains({html}, '<!--'), {escaped_comments}, coalesce({html}, ''))",
        f"if({html} RLIKE '(?i)<s(cript|tyle)', {transform_around_last('>', tag_template)}, {html})",
        transform_around_last(">", f"regexp_replace({{}}, r'{MARKUP_PATTERN}', ' ')"),
    )
    return [F.expr(step).alias(html) for step in steps]


def decode_entities(text: str) -> Column:
    """Decode HTML 4 entities and numeric character references in one pass, leaving unknown ones unchanged."""
    code_point = f"""coalesce(
        int(try_element_at(str_to_map('{_HTML4_ENTITIES}'), regexp_extract(piece, '^&([A-Za-z0-9]+);'))),
        int(nullif(regexp_extract(piece, '^&#0*([0-9]{{1,7}});'), '')),
        int(conv(nullif(regexp_extract(piece, '^&#[xX]0*([0-9A-Fa-f]{{1,6}});'), ''), 16, 10)))"""
    is_valid_code = (
        f"(p.code BETWEEN 1 AND {0xD7FF} OR p.code BETWEEN {0xE000} AND {0x10FFFF})"
    )
    character = "decode(unhex(concat('0000FEFF', lpad(hex(p.code), 8, '0'))), 'UTF-32')"
    return F.expr(f"""if(NOT contains({text}, '&'), {text}, array_join(transform(
            transform(split({text}, '(?=&)'), piece -> named_struct('piece', piece, 'code', {code_point})),
            p -> if({is_valid_code}, concat({character}, substr(p.piece, instr(p.piece, ';') + 1)), p.piece)
        ), ''))""")


def collapse_whitespace(text: str) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim the result."""
    return F.expr(rf"trim(regexp_replace({text}, r'\p{{IsWhite_Space}}+', ' '))")


def tokens_of(text: str) -> Column:
    """Split plain text into lowercase tokens, preserving order."""
    return F.expr(f"regexp_extract_all(lower({text}), r'{TOKEN_PATTERN}', 0)")


def build_unigrams_and_bigrams(tokens: str) -> Column:
    """Return the unigrams followed by the space-joined bigrams. Duplicates are kept."""
    bigrams = f"""transform(slice({tokens}, 2, size({tokens})),
                          (token, i) -> concat({tokens}[i], ' ', token))"""
    return F.expr(f"concat({tokens}, {bigrams})")


def singularize_sql(word: str) -> str:
    """Return SQL that strips a trailing plural 's'. Words ending in 'ss' are unchanged."""
    return f"if(endswith({word}, 's') AND NOT endswith({word}, 'ss'), left({word}, length({word}) - 1), {word})"


def parse_genres(genre: str, default: str | None = None) -> Column:
    """Split a catalog genre string into distinct lowercase names in order, or ``[default]`` if there are none."""
    parts = f"transform(split(lower(coalesce({genre}, '')), ','), piece -> trim(piece))"
    names = F.expr(f"array_distinct(array_remove({parts}, ''))")
    return (
        names
        if default is None
        else F.when(F.size(names) > 0, names).otherwise(F.lit([default]))
    )
