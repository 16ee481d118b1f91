"""HTML element lookups for stored pages.

``elements`` reads a fragment once and lists its elements with their classes and
offsets; the time grows with the length of the fragment.  Everything after that is a
column expression over this list: ``matching`` and ``first`` pick elements by tag and
class, ``inside`` is the slice of the list that lies within an element, and ``text_of``
turns markup into text.

An element is an opening tag plus the closing tag that ends it, matched per tag name, so a
damaged tag of another name (for example a truncated ``<br`` swallowing a ``</span>``)
cannot shift the matching of divs.  Comments and script elements are skipped whole, so
markup inside them is never an element.
"""

from __future__ import annotations

import json
import re
import sys
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import fence

# Tasks get the code of this module itself, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The attributes of a tag up to its end; a ">" in a quoted value does not end it.
TAG_REST = r"""(?:[^>"']++|"[^"]*"|'[^']*'|["'])*+>"""
INERT = r"<!--.*?(?:-->|$END)|<script\b[^>]*>.*?(?:</script\s*>|$END)"
INERT_RE = "(?is)" + INERT.replace("$END", r"\z")
CLASS_ATTRIBUTE = re.compile(r"""\sclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I | re.A)

# Character references decoded in element text: names with their semicolon, where they need one,
# and the numbers that mean a Windows-1252 character instead of a control character.
NAMED_ENTITIES = dict(html5) | {
    str(code): bytes([code]).decode("cp1252") for code in range(128, 160) if code not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)
}
# Old names that also count without a semicolon, even with letters after them.
BARE_ENTITY_RE = "^(?:" + "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)) + ")"
ENTITY_RE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)"

PARSED_AT_ONCE = 50
ROW = "tr"
ELEMENTS_TYPE = (
    "array<struct<index: int, tag: string, classes: array<string>, table_row: int, "
    "open_start: int, inner_start: int, inner_end: int, outer_end: int, n_inside: int>>"
)
_ARROW_TYPE = pa.list_(pa.struct([
    ("index", pa.int32()), ("tag", pa.string()), ("classes", pa.list_(pa.string())), ("table_row", pa.int32()),
    ("open_start", pa.int32()), ("inner_start", pa.int32()), ("inner_end", pa.int32()), ("outer_end", pa.int32()),
    ("n_inside", pa.int32()),
]))


def tag_pattern(tags: tuple[str, ...], alone: bool) -> re.Pattern:
    """Comments, scripts and tags; with ``alone`` only tags named in ``tags``."""
    names = "|".join(tags) if alone else "[a-z][a-z0-9]*"
    return re.compile(INERT.replace("$END", r"\Z") + rf"|<(?P<slash>/?)(?P<name>{names})\b" + TAG_REST, re.I | re.S | re.A)


def find_elements(fragment: str, tags: tuple[str, ...], tag_pattern: re.Pattern) -> list[dict]:
    """The elements of ``fragment`` whose name is in ``tags``, in document order."""
    found: list[dict] = []
    still_open: dict[str, list[dict]] = {tag: [] for tag in (*tags, ROW)}
    for token in tag_pattern.finditer(fragment):
        tag = (token["name"] or "").lower()
        if tag not in tags:
            continue
        if token["slash"]:
            if still_open[tag]:
                ended = still_open[tag].pop()
                ended |= {"inner_end": token.start(), "outer_end": token.end(), "n_inside": len(found) - ended["index"] - 1}
            continue
        value = CLASS_ATTRIBUTE.search(token[0])
        row = still_open[ROW][-1]["index"] if still_open[ROW] else -1
        found.append({
            "index": len(found), "tag": tag, "classes": "".join(filter(None, value.groups())).split() if value else [],
            "table_row": row, "open_start": token.start(), "inner_start": token.end(), "inner_end": token.end(),
            "outer_end": token.end(), "n_inside": 0,
        })
        if not token[0].endswith("/>"):
            still_open[tag].append(found[-1])
    for element in (e for waiting in still_open.values() for e in waiting):
        element |= {"inner_end": len(fragment), "outer_end": len(fragment), "n_inside": len(found) - element["index"] - 1}
    return found


def list_elements(fragments: pa.Array, tags: tuple[str, ...], pattern: re.Pattern) -> pa.Array:
    """``find_elements`` of every fragment, null for null.

    The elements as Python objects take many times the memory of their fragment, so only
    those of ``PARSED_AT_ONCE`` fragments exist at a time.
    """
    parts = [pa.array([], _ARROW_TYPE)]
    for start in range(0, len(fragments), PARSED_AT_ONCE):
        texts = (value.as_py() for value in fragments[start:start + PARSED_AT_ONCE])
        parts.append(pa.array([None if t is None else find_elements(t, tags, pattern) for t in texts], _ARROW_TYPE))
    return pa.concat_arrays(parts)


def elements(fragment: Column | str, tags: tuple[str, ...], alone: bool = False) -> Column:
    """Every element of the fragment with a name in ``tags``, as an array in document order.

    Offsets count characters from 0; an element that is never closed runs to the end.
    ``index`` is the place in the array, ``n_inside`` the number of listed elements within
    the element and ``table_row`` the index of the open table row around it, or -1.  With
    ``alone``, tags of other names are plain text, so a damaged one hides nothing.
    """
    pattern = tag_pattern(tags, alone)

    @F.arrow_udf(ELEMENTS_TYPE)
    def parse(fragments: pa.Array) -> pa.Array:
        return list_elements(fragments, tags, pattern)

    return parse(fragment)


def with_elements(df: DataFrame, fragment: str, tags: tuple[str, ...], alone: bool = False) -> DataFrame:
    """Add the elements of a column as ``_found``, fenced so that it is computed once."""
    return settle(df.withColumn("_found", elements(fragment, tags, alone)), "parsed")


def has_class(element: Column, name: str) -> Column:
    return F.array_contains(element["classes"], name)


def matching(found: Column, tag: str, classes: tuple[str, ...] = ()) -> Column:
    """The listed elements named ``tag`` that carry all ``classes``."""
    def fits(element: Column) -> Column:
        fit = element["tag"] == tag
        for name in classes:
            fit = fit & has_class(element, name)
        return fit

    return F.filter(found, fits)


def first(found: Column, tag: str, classes: tuple[str, ...] = ()) -> Column:
    """The first matching element or null."""
    return F.get(matching(found, tag, classes), 0)


def inside(found: Column, element: Column) -> Column:
    """The listed elements within ``element``; null when it is null."""
    return F.slice(found, element["index"] + 2, element["n_inside"])


def cut(fragment: Column, start: Column, end: Column) -> Column:
    """``fragment[start:end]`` with 0-based offsets."""
    return F.substring(fragment, start + 1, end - start)


def inner_of(fragment: Column, element: Column) -> Column:
    """Inner markup of an element, null when it is null."""
    return F.when(element.isNotNull(), cut(fragment, element["inner_start"], element["inner_end"]))


def outer_of(fragment: Column, element: Column) -> Column:
    """The element's markup from its opening tag to its closing tag."""
    return F.when(element.isNotNull(), cut(fragment, element["open_start"], element["outer_end"]))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric character references as browsers do; unknown names stay."""
    pieces = F.split(text, ENTITY_RE, -1)
    refs = F.regexp_extract_all(text, F.lit(ENTITY_RE), 0)
    table = F.from_json(F.lit(json.dumps(NAMED_ENTITIES)), "map<string,string>")  # one constant, not one per name

    def decode_one(ref):
        body = F.substring(ref, 2, F.length(ref))
        digits = F.rtrim(body, F.lit(";"))
        hex_code = F.when(body.rlike("^#[xX]"), F.conv(F.substring(digits, 3, 100), 16, 10))
        dec_code = F.when(body.rlike("^#[0-9]"), F.substring(digits, 2, 100))
        code = F.coalesce(hex_code, dec_code).try_cast("bigint")
        as_char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        valid = code.isNotNull() & (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        is_number = body.startswith("#")
        bare = F.regexp_extract(body, BARE_ENTITY_RE, 0)
        known = F.try_element_at(table, F.when(is_number, code.cast("string")).otherwise(body))
        begun = F.concat(F.try_element_at(table, bare), F.substring(body, F.length(bare) + 1, F.length(body)))
        return F.coalesce(known, F.when(~is_number, F.coalesce(begun, ref)).when(valid, as_char), F.lit("�"))

    decoded = F.transform(refs, decode_one)
    joined = F.zip_with(pieces, decoded, lambda p, d: F.concat(p, F.coalesce(d, F.lit(""))))
    return F.when(text.contains("&"), F.array_join(joined, "")).otherwise(text)


def settle(df, label: str):
    """Fence parsed page columns off from predicate pushdown (see ``plan.fence``)."""
    return fence(df, label)


def strip_inert(fragment: Column) -> Column:
    """Remove comments and script elements."""
    return F.regexp_replace(fragment, INERT_RE, "")


def text_of(markup: Column) -> Column:
    """Element text: tags removed, entities decoded, nothing trimmed."""
    return decode_entities(F.regexp_replace(strip_inert(markup), r"(?s)<[/!]?[A-Za-z]" + TAG_REST, ""))
