"""Parse CSV text stored in a column.

``from_csv`` parses one record against a fixed schema, but each upload has its own header and may contain line
breaks inside quotes. In this dialect, commas separate fields and LF or CRLF ends a record. A field that starts
with a quote extends to its closing quote, with ``""`` as an escaped quote. Any other quote is literal text.

Every quantifier is possessive or inside an atomic group, so matching takes linear time and can't overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
_ANY_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_NEXT_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_ANY_FIELD}(?:,{_ANY_FIELD})*+)"
_NEXT_FIELD = rf"\G({_ANY_FIELD}),"
_QUOTED_PART = rf'\A"({_INSIDE_QUOTES})"'

# The same grammar for skipping over fields: a token is a complete quoted section or a literal quote.
_QUOTE_TOKEN = rf'(?<![^,\n])"{_INSIDE_QUOTES}"|(?<=[^,\n])"'
_BALANCED_TEXT = rf'(?:[^"\r\n]++|\r(?!\n)|{_QUOTE_TOKEN})*+'
_FIRST_RECORD = rf"\A(?:\r?\n)*+{_BALANCED_TEXT}(?:\r?\n|(?s:.*+))"
_NEXT_LINE = rf"\G(?!\z)({_BALANCED_TEXT}(?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n)?+"

# Fast paths for common fields, which need only part of the grammar. Java matches greedy character classes much faster.
_WELL_FORMED_FIELD = r'(?>(?:"[^"\r\n]*")++|[^",\r\n]*)'
_SIMPLE_FIELD = r'(?>"[^",]*"|[^",\r\n]*)'
_SIMPLE_RECORD = rf"\A{_SIMPLE_FIELD}(?:,{_SIMPLE_FIELD})*+\z"


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines and a byte order mark. An unclosed quote runs to the end."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)


def split_records_by_line(text: Column) -> Column:
    """Return one element per line: the record that starts on that line, or an empty string if none does.

    A record with an unclosed quote ends on the line containing that quote.
    """
    records = F.regexp_extract_all(text, F.lit(_NEXT_LINE), 1)

    def pad_continuation_lines(record: Column) -> Column:
        padded = F.array_prepend(
            F.array_repeat(F.lit(""), F.regexp_count(record, F.lit(r"\n"))), record
        )
        return F.when(record.contains("\n"), padded).otherwise(F.array(record))

    return F.flatten(F.transform(records, pad_continuation_lines))


def is_well_formed(text: Column, max_fields: int) -> Column:
    """Check that every line is a complete record of at most ``max_fields`` fields, with no stray quote or CR."""
    return text.rlike(
        rf"\A(?:{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD}){{0,{max_fields - 1}}}+\r?\n)*+\z"
    )


def split_well_formed_records(text: Column) -> Column:
    """Split text that passes ``is_well_formed``. Matches ``split_records_by_line``, plus a trailing empty string."""
    return F.split(F.replace(text, F.lit("\r")), "\n")


def truncate_after_first_record(text: Column) -> Column:
    """Return the text through the first record's line terminator, or all of it if that record is unterminated."""
    return F.regexp_extract(text, _FIRST_RECORD, 0)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text containing any number of records ends with an unclosed quote."""
    return ~text.rlike(rf'\A(?:[^"]++|{_QUOTE_TOKEN})*+\z')


def can_close_quote(text: Column) -> Column:
    """Check whether the text closes a quote that was opened before it."""
    return ~text.rlike(rf"\A{_INSIDE_QUOTES}\z")


def has_open_quote(record: Column) -> Column:
    """Check whether a record has an unclosed quote. Only the last record of a text can have one."""
    return ~record.rlike(_CLOSED_RECORD)


def is_valid_record(record: Column, max_fields: int) -> Column:
    """Check that a record has no unclosed quote and at most ``max_fields`` fields.

    Most records contain no quotes and skip the regex.
    """
    matches_grammar = record.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD}){{0,{max_fields - 1}}}+\z"
    )
    return F.when(record.contains('"'), matches_grammar).otherwise(
        F.substring_index(record, ",", max_fields) == record
    )


def count_complete_fields(record: Column) -> Column:
    """Count a record's fields, excluding a final field with an unclosed quote."""
    return F.regexp_count(F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Quotes that enclose no comma or quote can simply be stripped."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD), 1
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(record.rlike(_SIMPLE_RECORD), F.split(F.replace(record, F.lit('"')), ","))
        .otherwise(F.transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PART, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(~field.startswith('"'), field)
        .when(
            F.locate('"', field, 2) == F.length(field),
            F.substring(field, F.lit(2), F.length(field) - 2),
        )
        .otherwise(F.concat(unescaped, F.regexp_replace(field, _QUOTED_PART, "")))
    )
