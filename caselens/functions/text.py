"""Text cleanup of prompts and stored model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab through carriage return, space,
# next line, no-break space, ogham space mark, en quad through hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# A two-capital word: not preceded or followed by a letter, digit or underscore.
STATE_CODE = r"(?<![\p{L}\p{N}_])[A-Z]{2}(?![\p{L}\p{N}_])"

FENCE = "```"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space; inner text unchanged."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def first_state_code(c) -> Column:
    """The first standalone run of exactly two capitals, else NULL."""
    return F.regexp_substr(_col(c), F.lit(STATE_CODE))


def strip_code_fence(c) -> Column:
    """Drop a markdown code fence around a reply.

    When the text opens with three backticks, everything through the first
    newline goes (only the backticks when there is no newline), a closing
    fence goes, and the rest is stripped of surrounding white space.  Other
    text is unchanged; NULL stays NULL.
    """
    text = _col(c)
    newline = F.instr(text, "\n")
    after_open = F.when(newline > 0, text.substr(newline + 1, F.length(text)))\
        .otherwise(text.substr(F.lit(len(FENCE) + 1), F.length(text)))
    closed = F.when(after_open.endswith(FENCE),
                    after_open.substr(F.lit(1), F.length(after_open) - len(FENCE)))\
        .otherwise(after_open)
    return F.when(text.startswith(FENCE), strip_space(closed)).otherwise(text)


def serial_list(names) -> Column:
    """Names joined by ', ' with ', and ' before the last: '' for none, the
    name itself for one, 'A, and B' for two."""
    arr = _col(names)
    n = F.size(arr)
    head = F.array_join(F.slice(arr, 1, F.greatest(n - 1, F.lit(1))), ", ")
    return (F.when(n == 0, F.lit(""))
            .when(n == 1, F.element_at(arr, 1))
            .otherwise(F.concat(head, F.lit(", and "), F.element_at(arr, -1))))
