"""Field paths (JSONPath and XPath subsets) compiled into parse schemas.

A JSON or XML body is parsed once per row with ``from_json`` / ``from_xml``
and a schema that covers every path a rule set uses; each path is then a plain
field access on the parsed struct. Parsing never throws: a body that is not
well formed yields NULL, so a bad payload cannot fail a job.

Supported JSONPaths are ``$.a``, ``$.a.b`` and ``$.a[*].b`` (any depth);
supported XPaths are absolute element paths under the document root, such as
``/page/P/NAME``. Other forms are rejected when rules are compiled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_STEP = re.compile(r"^([A-Za-z_][A-Za-z0-9_\-]*)(\[\*\])?$")
_XML_STEP = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")


class UnsupportedPath(ValueError):
    pass


def _field(name: str):
    return lambda x: x[name]


def _field_or_empty(name: str):
    return lambda x: F.coalesce(x[name], F.array())


# --- JSON -------------------------------------------------------------------------------------


def json_steps(path: str) -> list[tuple[str, bool]]:
    if not path.startswith("$."):
        raise UnsupportedPath(f"JSONPath must start with '$.': {path!r}")
    steps = []
    for part in path[2:].split("."):
        m = _JSON_STEP.match(part)
        if not m:
            raise UnsupportedPath(f"unsupported JSONPath step {part!r} in {path!r}")
        steps.append((m.group(1), m.group(2) is not None))
    return steps


def json_schema(paths) -> T.StructType:
    """Struct schema reading every path; lists for ``[*]`` steps, text at the leaves."""
    tree: dict = {}
    for p in paths:
        node = tree
        steps = json_steps(p)
        for i, (name, is_list) in enumerate(steps):
            leaf = i == len(steps) - 1
            entry = node.setdefault(name, {"list": is_list, "children": {}, "leaf": False})
            if entry["list"] != is_list:
                raise UnsupportedPath(f"{name!r} used both as a list and a single value")
            if leaf:
                entry["leaf"] = True
            node = entry["children"]

    def build(node: dict) -> T.StructType:
        fields = []
        for name, e in sorted(node.items()):
            if e["children"] and e["leaf"]:
                raise UnsupportedPath(f"{name!r} used both as a value and an object")
            inner = build(e["children"]) if e["children"] else T.StringType()
            fields.append(T.StructField(name, T.ArrayType(inner) if e["list"] else inner))
        return T.StructType(fields)

    return build(tree)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_list(text: Column) -> Column:
    """A JSON object as the only element of a list, so that text after it is an error too."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)


def json_members(text: Column) -> Column:
    """Top-level members of a JSON object as texts; NULL when the text is not exactly one JSON object."""
    listed = _json_list(text)
    return F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))


def _is_json_object(text: Column) -> Column:
    """Whether ``json_members`` has a value. An array of one element names the list, so that the text is parsed once."""
    return F.exists(F.array(_json_list(text)), lambda x: (F.size(x) == 1) & F.get(x, F.lit(0)).isNotNull())


#: Stands before each number while JSON is parsed; no text in real use holds this private character.
NUMBER_MARK = "\ue000"
#: The rest of the text up to a number, strings skipped whole, and the number. Possessive, so long texts need no stack.
_NUMBER = (r'(?s)\G([^"\-0-9]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\-0-9]*+)*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?)(?=\s*+(?:[,\]}]|\z))')


def mark_numbers(text: Column) -> Column:
    """JSON text with its numbers as marked strings, which parsing leaves as they are spelled (1.50 stays 1.50)."""
    return F.when(text.contains(NUMBER_MARK), text).otherwise(F.regexp_replace(text, _NUMBER, f'$1"{NUMBER_MARK}$2"'))


def unmark_numbers(value: Column) -> Column:
    """A text parsed from marked JSON, with numbers as numbers again, also inside objects and lists."""
    return F.regexp_replace(value, f'"{NUMBER_MARK}([^"]*)"|{NUMBER_MARK}', "$1")


def parse_json_object(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object; NULL when the text is not one. Members of another type than asked for are NULL."""
    return F.when(_is_json_object(text), F.from_json(text, schema, STRICT_JSON))


def json_path_value(parsed: Column, path: str) -> Column:
    """Text at a path: a string, or array<string> when the path has ``[*]`` steps."""
    value = parsed
    listed = False
    for name, is_list in json_steps(path):
        if listed:
            value = F.transform(value, _field(name))
            if is_list:
                value = F.flatten(F.transform(value, lambda x: F.coalesce(x, F.array())))
        else:
            value = value[name]
            listed = is_list
    return value


def has_list_step(path: str) -> bool:
    return any(is_list for _, is_list in json_steps(path))


# --- XML --------------------------------------------------------------------------------------


def xml_steps(path: str, root: str = "page") -> list[str]:
    parts = path.split("/")
    if len(parts) < 3 or parts[0] != "" or parts[1] != root:
        raise UnsupportedPath(f"XPath must be an absolute path under /{root}: {path!r}")
    for p in parts[2:]:
        if not _XML_STEP.match(p):
            raise UnsupportedPath(f"unsupported XPath step {p!r} in {path!r}")
    return parts[2:]


def xml_schema(paths, root: str = "page") -> T.StructType:
    """Schema with every element as a list, so repeated elements keep document order."""
    tree: dict = {}
    for p in paths:
        node = tree
        steps = xml_steps(p, root)
        for i, name in enumerate(steps):
            entry = node.setdefault(name, {"children": {}, "leaf": False})
            if i == len(steps) - 1:
                entry["leaf"] = True
            node = entry["children"]

    def build(node: dict) -> T.StructType:
        fields = []
        for name, e in sorted(node.items()):
            if e["children"] and e["leaf"]:
                raise UnsupportedPath(f"element {name!r} read both as text and as a parent")
            inner = build(e["children"]) if e["children"] else T.StringType()
            fields.append(T.StructField(name, T.ArrayType(inner)))
        return T.StructType(fields or [T.StructField("_unused", T.StringType())])

    return build(tree)


def xml_document(body: Column, start: str = "<page>", cut_at: str = "first",
                 root: str = "page") -> Column:
    """The body from its first ``start`` through the closing root tag.

    ``cut_at='first'`` ends at the first closing tag, ignoring trailing text;
    ``'last'`` ends at the last one. NULL when the start tag is absent.
    """
    close = f"</{root}>"
    pos = F.instr(body, start)
    rest = F.substring(body, pos, F.length(body))
    first_close = F.instr(rest, close)
    if cut_at == "first":
        length = first_close + len(close) - 1
    else:
        length = F.length(rest) + 1 - F.instr(F.reverse(rest), close[::-1])
    doc = F.when(first_close > 0, F.substring(rest, 1, length)).otherwise(rest)
    opening = rest.rlike("^<" + root + "[\\s/>]")
    return F.when((pos > 0) & opening, doc)


def parse_xml_document(doc: Column, schema: T.StructType) -> Column:
    """Parse a document whose root element is the row; NULL when not well formed."""
    with_corrupt = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    parsed = F.from_xml(doc, with_corrupt, {"mode": "PERMISSIVE",
                                            "columnNameOfCorruptRecord": "_corrupt_record",
                                            "ignoreSurroundingSpaces": "false"})
    return F.when(parsed.isNotNull() & parsed["_corrupt_record"].isNull(), parsed)


def xml_texts(parsed: Column, path: str, root: str = "page") -> Column:
    """Texts of every node at the path, in document order; an empty node gives ''."""
    steps = xml_steps(path, root)
    value = F.coalesce(parsed[steps[0]], F.array())
    for name in steps[1:]:
        value = F.flatten(F.transform(value, _field_or_empty(name)))
    return F.transform(value.cast("array<string>"), lambda t: F.coalesce(t, F.lit("")))


def xml_first_text(parsed: Column, path: str, root: str = "page") -> Column:
    return F.get(xml_texts(parsed, path, root), 0)


# --- SQL text forms, for expressions compiled from rule sets ----------------------------------


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def json_path_sql(base: str, path: str) -> str:
    """SQL text of ``json_path_value`` over the parsed column ``base``."""
    value = base
    listed = False
    for name, is_list in json_steps(path):
        if listed:
            value = f"transform({value}, x -> x.{_q(name)})"
            if is_list:
                value = f"flatten(transform({value}, x -> coalesce(x, array())))"
        else:
            value = f"{value}.{_q(name)}"
            listed = is_list
    return value


def xml_texts_sql(base: str, path: str, root: str = "page") -> str:
    """SQL text of ``xml_texts`` over the parsed column ``base``."""
    steps = xml_steps(path, root)
    value = f"coalesce({base}.{_q(steps[0])}, array())"
    for name in steps[1:]:
        value = f"flatten(transform({value}, x -> coalesce(x.{_q(name)}, array())))"
    return f"transform(CAST({value} AS ARRAY<STRING>), t -> coalesce(t, ''))"
