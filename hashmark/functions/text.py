"""Column expressions for normalizing names and parsing free-text play descriptions."""

from __future__ import annotations

import unicodedata
from functools import cache
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each phrase that follows the acting player's name in the play text to its action.
ACTIONS = {
    " run for ": "run",
    " rush for ": "run",
    " pass complete to ": "complete",
    " pass incomplete": "incomplete",
    " pass intercepted by ": "intercepted",
    " sacked by ": "sacked",
}
ACTIONS_WITH_OTHER_PLAYER = ("complete", "intercepted", "sacked")

_GAIN_PATTERN = r" for (?:(?:a loss of )?[0-9]{1,3} yd|no gain)"
# No higher code point has an ASCII letter in its canonical decomposition.
_MAX_ACCENTED_CODE_POINT = 0x212B


def extract_action_phrase(text: Column) -> Column:
    """Extract the earliest ``ACTIONS`` phrase in the text; null if there is no match."""
    return F.regexp_substr(text, F.lit("|".join(ACTIONS)))


def phrase_to_action(phrase: Column) -> Column:
    """Map a phrase from ``ACTIONS`` to its action."""
    return F.map_from_arrays(F.lit(list(ACTIONS)), F.lit(list(ACTIONS.values())))[
        phrase
    ]


def text_before(text: Column, phrase: Column) -> Column:
    """Return the text before the first occurrence of a phrase."""
    return F.left(text, F.position(phrase, text) - 1)


def name_after(text: Column, phrase: Column) -> Column:
    """Return the text after the first occurrence of a phrase, up to a comma, ' for ' or the end."""
    suffix = F.substr(text, F.position(phrase, text) + F.length(phrase))
    return F.split(suffix, ",| for ", 2)[0]


def extract_yards(text: Column) -> Column:
    """Extract the first yardage in the text: negative for a loss, null if there is no match."""
    gain_text = F.regexp_substr(text, F.lit(_GAIN_PATTERN))
    yards = F.regexp_extract(gain_text, "[0-9]+", 0).try_cast("int")
    return (
        F.when(gain_text.endswith("no gain"), 0)
        .when(gain_text.contains("loss"), -yards)
        .otherwise(yards)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_letters, ascii_letters.lower())


def contains_word(text: Column, word: str) -> Column:
    """Check whether the text contains the word with no ASCII letter directly before or after it."""
    return text.rlike(rf"(?<![A-Za-z])\Q{word}\E(?![A-Za-z])")


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents and remove all characters outside a-z."""
    return F.regexp_replace(
        F.translate(name, *_build_accent_translation()), "[^a-z]+", ""
    )


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build ``translate`` arguments that map characters to their lowercase ASCII base letters."""
    base_letters = {
        character: base.lower()
        for character in map(chr, range(_MAX_ACCENTED_CODE_POINT + 1))
        if (base := unicodedata.normalize("NFD", character)[0]) in ascii_letters
    }
    return "".join(base_letters), "".join(base_letters.values())
