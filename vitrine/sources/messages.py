"""Decoding listing messages: JSON text in the shop's wire format -> raw listing fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RAW_LISTING_FIELDS, WIRE_KEYS, WIRE_SCHEMA


def strict_object(value: Column | str, schema: T.StructType) -> Column:
    """One-element array of (is_object, data): ``data`` is the struct of a text that is one
    well-formed JSON object and nothing else, and null for any other text.

    The parser ignores what follows a complete value, so the text is read as the only
    element of a list: a second object or junk then breaks the list.  The list is parsed
    once, however many fields are read.
    """
    v = F.col(value) if isinstance(value, str) else value
    whole = F.when(v.rlike(r"^\s*\{") & v.rlike(r"\}\s*$"), F.concat(F.lit("["), v, F.lit("]")))
    listed = F.from_json(whole, T.ArrayType(schema), {"allowSingleQuotes": "false"})

    def only(items: Column) -> Column:
        one = F.when(F.size(items) == 1, F.get(items, 0))
        return F.struct(one.isNotNull().alias("is_object"), one.alias("data"))

    return F.transform(F.array(listed), only)


def decode_listing_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_id", "published_at"),
                            with_flag: bool = False) -> DataFrame:
    """One row per message with the eight raw listing fields.

    Keys match exactly (case-sensitive, no normalization); absent keys give null,
    and a null, empty, malformed or non-object value gives eight nulls.  Copies of
    a redelivered message stay, one row per input row.

    The struct is produced by a one-element ``inline_outer`` generator: the
    optimizer would otherwise split a multi-field ``from_json`` into one pruned
    parse per field, and push filters on the fields below it as further parses.
    Behind the generator each value is parsed once.
    """
    wide = messages.select(*[F.col(c) for c in keep], F.inline_outer(strict_object("value", WIRE_SCHEMA)))
    cols = [F.col(c) for c in keep]
    cols += [F.col("data").getField(key).alias(short) for key, short in WIRE_KEYS.items()]
    if with_flag:
        cols.append(F.col("is_object"))
    return wide.select(*cols)


def encode_listing(df: DataFrame) -> Column:
    """The wire JSON text of a raw listing row ."""
    return F.to_json(F.struct(*[F.col(short).alias(key) for key, short in WIRE_KEYS.items()]))


__all__ = ["decode_listing_messages", "encode_listing", "strict_object",
           "RAW_LISTING_FIELDS"]
