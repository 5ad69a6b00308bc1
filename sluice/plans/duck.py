"""DuckDB SQL fragments used to state expected results in plain SQL.

Each builder returns a SQL expression text. The fragments restate the feed
rules (blank values, number parsing, channels, document ids) so that a
query's expected output can be written as one SELECT over the raw tables.
"""

from __future__ import annotations

from ..functions.numbers import ASCII_DIGITS, UNICODE_DIGITS

# The same whitespace set as the Spark rules, in RE2 syntax.
WS = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def blank(x: str) -> str:
    return f"(({x}) IS NULL OR regexp_full_match({x}, '{WS}*') OR ({x}) IN ('NaN', 'nan'))"


def nullif_blank(x: str) -> str:
    return f"(CASE WHEN NOT {blank(x)} THEN {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def to_int(x: str) -> str:
    s = strip(f"translate({x}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}')")
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN regexp_full_match({s}, '{NUMBER}') THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END)")


def to_float(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def channel(path: str) -> str:
    return f"(CASE WHEN split_part({path}, '/', 3) LIKE '%dark%' THEN 'dark' ELSE 'live' END)"


def doc_id(prefix: str, path: str, row: str) -> str:
    return f"('{prefix}' || substr(sha256({path} || '#' || CAST({row} AS VARCHAR)), 1, 32))"


def all_blank(cells: str) -> str:
    return f"(len(list_filter({cells}, lambda x: NOT {blank('x')})) = 0)"


def sheet_rows(prefix: str, sheet: int | None) -> str:
    """Deduplicated, non-blank worksheet data rows under a prefix."""
    cond = f" AND sheet = {sheet}" if sheet is not None else ""
    return (f"(SELECT DISTINCT file_path, sheet, row_no, cells FROM sheet_rows "
            f"WHERE row_no >= 1 AND starts_with(file_path, '{prefix}'){cond} AND NOT {all_blank('cells')})")


_FIELD = r''',("(?:[^"]|"")*"?[^,]*|[^,]*)'''
_QUOTED = r'''(?s)^"((?:[^"]|"")*)"?(.*)$'''
NA_TOKENS_SQL = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', "
                 "'#N/A', '#NA'")


def record(line: str) -> str:
    """Record text without one trailing carriage return."""
    return f"(CASE WHEN suffix({line}, chr(13)) THEN {line}[1:-2] ELSE {line} END)"


def fields(line: str) -> str:
    """Decoded fields of a comma-separated record, NA tokens as null."""
    raw = f"regexp_extract_all(',' || {record(line)}, '{_FIELD}', 1)"
    dec = (f"(CASE WHEN starts_with(f, '\"') THEN replace(regexp_extract(f, '{_QUOTED}', 1), '\"\"', '\"') "
           f"|| regexp_extract(f, '{_QUOTED}', 2) ELSE f END)")
    return f"list_transform({raw}, lambda f: CASE WHEN {dec} IN ({NA_TOKENS_SQL}) THEN NULL ELSE {dec} END)"


def cell(i: int, cells: str = "cells") -> str:
    """0-based cell ``i``; null past the end."""
    return f"{cells}[{i + 1}]"


def raw_sheet_rows(prefix: str | None, sheet: int | None) -> str:
    """Deduplicated worksheet data rows (row_no >= 1), all-blank rows kept."""
    cond = f" AND starts_with(file_path, '{prefix}')" if prefix else ""
    cond += f" AND sheet = {sheet}" if sheet is not None else ""
    return f"(SELECT DISTINCT file_path, sheet, row_no, cells FROM sheet_rows WHERE row_no >= 1{cond})"


def iso_stamp(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
            f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%SZ') END)")


def delimited() -> str:
    """Every comment record split into fields (list ``f``) with its width."""
    return (f"(SELECT file_path, line_no, {fields('line')} AS f FROM comment_lines "
            f"WHERE line_no >= 1 AND length({record('line')}) > 0)")


def fixed() -> str:
    def cut(a, n):
        return f"CASE WHEN length(value) > {a} THEN substr(value, {a + 1}, {n}) END"
    return (f"(SELECT file_path, line_no, {cut(0, 6)} AS account, {cut(6, 12)} AS name, {cut(18, 8)} AS amount_text "
            f"FROM fixed_lines WHERE NOT (line_no = 0 AND starts_with(value, 'ID ')))")


def first_distinct(lst: str) -> str:
    """Distinct items of a list in first-seen order."""
    return f"list_filter({lst}, lambda x, i: list_position({lst}, x) = i)"


def xml_text(raw: str) -> str:
    """Leaf text: CDATA taken literally, otherwise the five standard entities decoded; empty is null."""
    dec = (f"replace(replace(replace(replace(replace({raw}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
           f"'&apos;', ''''), '&amp;', '&')")
    val = (f"CASE WHEN starts_with({raw}, '<![CDATA[') AND suffix({raw}, ']]>') "
           f"THEN {raw}[10:-4] ELSE {dec} END")
    return f"nullif({val}, '')"


def xml_child(xml: str, tag: str) -> str:
    """Text of the first ``tag`` child (null when missing or empty)."""
    raw = f"regexp_extract({xml}, '(?s)<{tag}>(.*?)</{tag}>', 1)"
    return f"(CASE WHEN regexp_matches({xml}, '<{tag}>') THEN {xml_text(raw)} END)"


def books() -> str:
    """Every book element with its attributes, authors and leaf texts."""
    def attr(name: str) -> str:
        return xml_text(f"regexp_extract(xml, '^[^>]*[[:space:]]{name}=\"([^\"]*)\"', 1)")

    authors = (f"list_transform(regexp_extract_all(xml, '(?s)<author>(.*?)</author>', 1), "
               f"lambda a: {xml_text('a')})")
    series = "regexp_extract(xml, '(?s)<series>(.*?)</series>', 1)"
    return (f"(SELECT file_path, element_no, {attr('id')} AS id, {attr('lang')} AS lang, {authors} AS authors, "
            + ", ".join(f"{xml_child('xml', t)} AS {t}" for t in ("title", "genre", "price", "publish_date",
                                                                      "description"))
            + f", regexp_matches(xml, '<series[ >/]') AS has_series, {xml_child(series, 'name')} AS series_name, "
            f"{xml_child(series, 'index')} AS series_index FROM book_elements)")
