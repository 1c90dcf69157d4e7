"""Lenient reading and writing of control-table settings.

Control rows are typed by hand in a warehouse UI, so numbers and flags arrive as free text
(' 3 ', '2.0', 'Y', 'on', '').  These expressions read them with defaults and write them back
in one canonical form, so that reading a written row gives the same settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedway.functions.casts import TRUE_WORDS, trimmed

# Integer settings: optional sign and digits, nothing else.
INTEGER_SETTING_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_setting(c: Column | str) -> Column:
    """Trimmed text, blank meaning NULL."""
    t = trimmed(c)
    return F.when(t != "", t)


def int_setting(c: Column | str, default: int) -> Column:
    """Integer from trimmed sign-and-digits text, else ``default``."""
    t = trimmed(c)
    value = F.when(t.rlike(INTEGER_SETTING_PATTERN), t.try_cast("int"))
    return F.coalesce(value, F.lit(default))


def bool_setting(c: Column | str, default: bool) -> Column:
    """True for the usual yes-words, false for any other text, ``default`` for NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(default)).otherwise(F.lower(trimmed(c)).isin(TRUE_WORDS))


def flag(c: Column | str) -> Column:
    """A boolean written back as 1 / 0."""
    return _col(c).cast("int")


def key_list(c: Column | str) -> Column:
    """Business keys split on ';' if present, else ','; parts trimmed; blanks dropped."""
    c = _col(c)
    return _trimmed_keys(F.when(F.instr(c, ";") > 0, F.split(c, ";")).otherwise(F.split(c, ",")))


def task_key_list(c: Column | str) -> Column:
    """Business keys of a JSON task: a JSON list, else as :func:`key_list` reads them."""
    c = _col(c)
    listed = F.from_json(F.when(trimmed(c).startswith("["), c), "array<string>")
    return F.when(listed.isNotNull(), _trimmed_keys(listed)).otherwise(key_list(c))


def _trimmed_keys(parts: Column) -> Column:
    keys = F.filter(F.transform(parts, lambda p: trimmed(p)), lambda p: p != "")
    return F.coalesce(keys, F.array().cast("array<string>"))


def joined_keys(keys: Column | str) -> Column:
    """Inverse of :func:`key_list`: keys joined by ',' without spaces; NULL for none."""
    keys = _col(keys)
    return F.when(F.size(keys) > 0, F.array_join(keys, ","))


def selection_parsed(c: Column | str) -> Column:
    """The selection JSON as a variant, NULL when it is not a JSON object."""
    return one_object(_col(c))


def one_object(text: Column) -> Column:
    """The text as a variant if it is exactly one JSON object, else NULL.

    The parser ignores what follows a complete value, so the text is parsed as a member that
    another one has to follow.
    """
    v = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')))
    value = F.try_variant_get(v, "$.value", "variant")
    whole = F.try_variant_get(v, "$.end", "int") == 1
    return F.when(whole & F.schema_of_variant(value).startswith("OBJECT"), value)


def selection_member(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.{name}", "string")


def selection_json(start_date: Column, filter_: Column) -> Column:
    """Canonical selection text: compact {start_date, filter}, NULL members omitted."""
    body = F.to_json(F.struct(start_date.alias("start_date"), filter_.alias("filter")))
    return F.when(start_date.isNotNull() | filter_.isNotNull(), body)


def render_name(template: Column, audit_id: Column, guid: Column) -> Column:
    """File name from a template with '{audit_id}' and '{guid}' placeholders."""
    name = F.replace(template, F.lit("{audit_id}"), audit_id.cast("string"))
    name = F.replace(name, F.lit("{guid}"), guid)
    return F.when(trimmed(template) != "", name)


def normalize_directory(c: Column | str) -> Column:
    """Directory trimmed of white space, then of leading and trailing '/'."""
    return F.regexp_replace(trimmed(c), r"^/+|/+$", "")


def join_path(directory: Column, name: Column) -> Column:
    """directory/name, or name alone when the directory is empty."""
    bare = F.regexp_replace(name, r"^/+", "")
    return F.when(name.isNull(), F.lit(None)).when(
        directory.isNull() | (directory == ""), name
    ).otherwise(F.concat(directory, F.lit("/"), bare))
