"""Strict reading of JSON text stored in string columns.

``try_parse_json`` rejects malformed text, single quotes, comments and
non-standard numbers, but it stops after the first complete value and so
accepts text that follows it; ``with_json`` closes that gap.  Repeated
object keys keep their last value when the session sets
``spark.sql.variant.allowDuplicateKeys`` (see ``caselens.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.text import strip_space



def with_json(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add ``out``: ``source`` parsed as a VARIANT when it is exactly one
    JSON document (surrounding white space allowed), else NULL.

    The text is parsed inside a one-element array, ``[`` + text + ``]``:
    trailing text, a comment or a second value then either breaks the parse
    or makes a second element.  Only a surplus ``]`` could close the array
    early and hide what follows, and it can't also close the object of the
    second parse.
    """
    wrapped = f"_{out}_wrapped"
    staged = df.withColumn(wrapped, F.try_parse_json(F.concat(F.lit("["), F.col(source),
                                                              F.lit("]"))))
    single = ((F.size(F.try_variant_get(F.col(wrapped), "$", "array<variant>")) == 1)
              & F.try_parse_json(F.concat(F.lit('{"v":'), F.col(source), F.lit("}"))).isNotNull())
    return staged.withColumn(
        out, F.when(single, F.try_variant_get(F.col(wrapped), "$[0]", "variant"))).drop(wrapped)


def with_variant_string(df: DataFrame, source: str, path: str, out: str) -> DataFrame:
    """Add ``out``: the string at ``path`` of VARIANT column ``source``; NULL
    when absent or not a string.  Staged so the lookup runs once per row."""
    tmp = f"_{out}_item"
    staged = df.withColumn(tmp, F.try_variant_get(F.col(source), path, "variant"))
    return staged.withColumn(
        out, F.when(F.schema_of_variant(tmp) == "STRING",
                    F.try_variant_get(F.col(tmp), "$", "string"))).drop(tmp)


def with_reply_content(df: DataFrame, body: str, out: str) -> DataFrame:
    """Add ``out``: ``choices[0].message.content`` of the response document in
    ``body``, stripped of surrounding white space; NULL for invalid documents,
    error documents without choices, or non-string content."""
    doc = f"_{out}_doc"
    staged = with_variant_string(with_json(df, body, doc), doc,
                                 "$.choices[0].message.content", out)
    return staged.withColumn(out, strip_space(out)).drop(doc)
