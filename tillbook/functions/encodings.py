"""Decode text in single-byte encodings, such as the code pages used by spreadsheet exports.

Of these, Spark supports only Latin-1. It maps each byte to a distinct character, so any other single-byte encoding
can be decoded as Latin-1 followed by a character translation.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substituted for bytes that are invalid in the encoding used to decode them.
REPLACEMENT_CHAR = "\ufffd"


def build_decoding_table(encoding: str) -> str:
    """Return the character for each of the 256 bytes. Raises unless the encoding is a single-byte ASCII superset."""
    try:
        ascii_chars = bytes(range(128)).decode(encoding, "replace")
    except LookupError:
        raise ValueError(f"{encoding} is not a known text encoding.") from None
    chars = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    if ascii_chars != "".join(map(chr, range(128))) or any(
        len(char) != 1 for char in chars
    ):
        raise ValueError(f"{encoding} is not a one-byte encoding that extends ASCII.")
    return "".join(chars)


def decode_bytes(raw: Column, encoding: str) -> Column:
    """Decode ``raw`` using a single-byte encoding, substituting ``REPLACEMENT_CHAR`` for undefined bytes."""
    char_map = {
        chr(byte): char
        for byte, char in enumerate(build_decoding_table(encoding))
        if char != chr(byte)
    }
    latin1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
    return (
        F.translate(latin1_text, "".join(char_map), "".join(char_map.values()))
        if char_map
        else latin1_text
    )
