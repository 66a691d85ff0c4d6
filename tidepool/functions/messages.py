"""JSON message payloads: strict decoding with a quarantine flag, and canonical encoding.

Payloads are parsed by Spark's JSON reader with strict options (no single quotes, no NaN, no raw
control characters inside strings). Members are read as VARIANT so a member that is present but
not a string (a number, an object) can be told apart from a string and mapped to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import utf8

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

STRICT_JSON_VALUES = {k: v for k, v in STRICT_JSON.items() if k != "columnNameOfCorruptRecord"}


def string_member(v: Column) -> Column:
    """A VARIANT member as text when it holds a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def parse_members(payload: Column, members: list[str], into: str = "_msg") -> Column:
    """Parse text into a struct of VARIANT members plus ``_corrupt`` (raw text of a bad payload)."""
    fields = ", ".join(f"`{m}` VARIANT" for m in members)
    return F.from_json(payload, f"{fields}, _corrupt STRING", STRICT_JSON).alias(into)


def decode_messages(df: DataFrame, value: str = "value", members: tuple[str, ...] = ("title", "body"),
                    ok: str = "ok") -> DataFrame:
    """Add ``raw`` (the payload text), one string column per member, and ``ok``.

    A payload is good when its bytes are valid UTF-8 and hold one JSON object under strict rules.
    Members that are absent, null or not strings are null. Rows are kept either way so a caller
    can write the bad ones to a quarantine in the same pass.
    """
    raw = utf8(value)
    valid = F.is_valid_utf8(F.col(value).cast("string"))
    parsed = df.withColumn("raw", raw).withColumn("_msg", parse_members(F.col("raw"), list(members)))
    # One object and nothing else: the JSON reader stops after the first value and would accept what
    # follows. As the first of two elements, only a single value leaves the second one in its place; that
    # is the payload's own checksum, which the payload can't hold.
    after = F.md5("raw")
    pair = F.from_json(F.concat(F.lit("["), F.col("raw"), F.lit(',"'), after, F.lit('"]')), "array<string>", STRICT_JSON_VALUES)
    one_object = F.col("raw").rlike(r"^[ \t\n\r]*\{") & (F.size(pair) == 2) & (F.get(pair, 1) == after)
    good = valid & one_object & F.col("_msg").isNotNull() & F.col("_msg._corrupt").isNull()
    out = parsed.withColumn(ok, F.coalesce(good, F.lit(False)))
    for m in members:
        out = out.withColumn(m, F.when(F.col(ok), string_member(F.col(f"_msg.{m}"))))
    return out.drop("_msg")


def encode_message(fields: list[str]) -> Column:
    """A JSON object of the given columns, null members written as ``null`` rather than omitted."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
