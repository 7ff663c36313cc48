"""Number text and IEEE 754 byte encodings as column expressions."""

from pyspark.sql import Column, functions as F

# A decimal number as producers write it: optional sign, digits with an
# optional fraction, optional exponent (Java prints 1.6777216E7).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_ok(text) -> Column:
    """True when the text is null or a decimal number, false otherwise."""
    t = _col(text)
    return t.isNull() | t.rlike(DECIMAL_PATTERN)


def number_from_text(text, dtype: str) -> Column:
    """Parse decimal text to ``float`` or ``double``; null when not a number.

    The text is checked against the decimal pattern first, because Spark's
    cast would also take Java suffixes such as ``1d`` or ``1f``.  The cast
    goes straight from text to the target type, so a float is rounded once.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))


def repaired_number(text) -> Column:
    """Number text without white space and currency signs at its ends and without commas between groups of three digits.

    Texts that are decimal numbers, and those that don't become one, stay as they are.
    """
    t = _col(text)
    bare = F.regexp_replace(t, r"(?U)^[\s\p{Sc}]+|[\s\p{Sc}]+\z", "")
    grouped = bare.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z")
    fixed = F.when(grouped, F.replace(bare, F.lit(","), F.lit(""))).otherwise(bare)
    return F.when(~t.rlike(DECIMAL_PATTERN) & fixed.rlike(DECIMAL_PATTERN), fixed).otherwise(t)


def java_text(number) -> Column:
    """Java's text for a float or double: ``18500.0``, ``53.3``, ``1.6777216E7``."""
    return _col(number).cast("string")


def _bits_hex(bits: Column, width: int) -> Column:
    return F.unhex(F.lpad(F.hex(bits), width, "0"))


def float_to_bytes(number) -> Column:
    """4-byte big-endian IEEE 754 encoding of a float column; null stays null."""
    x = _col(number)
    bits = F.call_function("reflect", F.lit("java.lang.Float"),
                           F.lit("floatToRawIntBits"), x).cast("bigint")
    return F.when(x.isNotNull(), _bits_hex(bits.bitwiseAND(F.lit(0xFFFFFFFF)), 8))


def double_to_bytes(number) -> Column:
    """8-byte big-endian IEEE 754 encoding of a double column; null stays null."""
    x = _col(number)
    bits = F.call_function("reflect", F.lit("java.lang.Double"),
                           F.lit("doubleToRawLongBits"), x).cast("bigint")
    return F.when(x.isNotNull(), _bits_hex(bits, 16))


def float_from_bytes(value) -> Column:
    """Decode a 4-byte big-endian float; null unless exactly 4 bytes."""
    v = _col(value)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)) \
        .otherwise(unsigned).cast("int")
    text = F.call_function("reflect", F.lit("java.lang.Float"),
                           F.lit("intBitsToFloat"), signed)
    return F.when(v.isNotNull() & (F.octet_length(v) == 4), text.cast("float"))


def double_from_bytes(value) -> Column:
    """Decode an 8-byte big-endian double; null unless exactly 8 bytes."""
    v = _col(value)
    signed = F.conv(F.hex(v), 16, -10).cast("bigint")
    text = F.call_function("reflect", F.lit("java.lang.Double"),
                           F.lit("longBitsToDouble"), signed)
    return F.when(v.isNotNull() & (F.octet_length(v) == 8), text.cast("double"))
