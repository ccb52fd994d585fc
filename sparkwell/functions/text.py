"""Text cleaning and tokenising as column expressions.

The same expressions serve the training corpus and the live feed, so a post is
tokenised identically in both places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the information separators U+001C..U+001F, which
# str.strip() also removes. U+200B and U+FEFF are deliberately not included.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_NOT_WS = r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+\z"

# The 32 ASCII punctuation characters: U+0021-U+002F, U+003A-U+0040,
# U+005B-U+0060 and U+007B-U+007E.
_PUNCT_PATTERN = r"[\x{21}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7E}]"

# Negation words: a token containing n't, or exactly one of these.
NEGATION_WORDS = (
    "never no nothing nowhere noone none not havent hasnt hadnt cant couldnt "
    "shouldnt wont wouldnt dont doesnt didnt isnt arent aint").split()
NEG_SUFFIX = "_NEG"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """True where nothing is left of the text once it is stripped."""
    return ~_col(c).rlike(_NOT_WS)


def remove_punctuation(c: Column | str) -> Column:
    """Delete ASCII punctuation without inserting anything in its place."""
    return F.regexp_replace(_col(c), _PUNCT_PATTERN, "")


def normalise_text(c: Column | str) -> Column:
    """Strip, drop punctuation and lower-case: the text that tokens are cut from."""
    return F.lower(remove_punctuation(strip_text(c)))


def tokenize(c: Column | str) -> Column:
    """Strip, drop punctuation, lower-case and cut at every single space.

    Empty pieces are kept: two adjacent spaces give an empty token and an
    empty text gives one empty token. Tabs and newlines do not split.
    """
    return F.split(normalise_text(c), " ", -1)


def _negator_regex() -> str:
    return "n't|^(?:" + "|".join(NEGATION_WORDS) + ")$"


def mark_negation(tokens: Column | str) -> Column:
    """Suffix ``_NEG`` to every token after the first negation word.

    Built from the first negator's position and two slices rather than a
    position test inside a per-token lambda: the per-token form lets the
    optimizer re-evaluate the upstream tokeniser for every element.
    """
    t = _col(tokens)
    pos = F.array_position(F.transform(t, lambda x: x.rlike(_negator_regex())), True)
    head = F.slice(t, 1, pos)
    tail = F.slice(t, pos + 1, F.greatest(F.size(t) - pos, F.lit(0)))
    marked = F.concat(head, F.transform(tail, lambda x: F.concat(x, F.lit(NEG_SUFFIX))))
    return F.when(pos == 0, t).otherwise(marked)


# In a space-separated text, the first negation token with the token after it, then
# (\G) each token that follows the match before. It repeats no group, so texts of any
# length are matched without recursion.
_NEGATED = r"(?:(?<![^ ])(?:" + "|".join(NEGATION_WORDS) + r"|[^ ]*n't[^ ]*)|\G(?!^)) [^ ]*"


def mark_negation_text(normalised: Column | str) -> Column:
    """Negation-marked tokens of a normalised text (see :func:`normalise_text`).

    Same result as ``mark_negation(split(normalised, " "))``, computed on the
    string with one regular expression, which suffixes every token after the
    first negator token. No per-token lambda runs, so the expression stays in
    generated code.
    """
    return F.split(F.regexp_replace(_col(normalised), _NEGATED, "$0" + NEG_SUFFIX), " ", -1)


def stop_list_with_negation(terms: list[str]) -> list[str]:
    """The stop list extended with each term's ``_NEG`` form."""
    return list(terms) + [t + NEG_SUFFIX for t in terms]


def contains_word(text: Column | str, term: str) -> Column:
    """True where the lower-cased text holds ``term`` as a whole word.

    A boundary is the start or end of the text or any character that is not a
    Unicode letter, a Unicode decimal digit or an underscore.
    """
    quoted = _java_quote(term.lower())
    pattern = rf"(?<![\p{{L}}\p{{Nd}}_]){quoted}(?![\p{{L}}\p{{Nd}}_])"
    lowered = F.lower(_col(text))
    # The plain search spares most texts the regular expression.
    return lowered.contains(term.lower()) & lowered.rlike(pattern)


def _java_quote(s: str) -> str:
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def remove_stop_words(tokens: Column | str, words: list[str]) -> Column:
    """Drop every token equal to a stop word or its ``_NEG`` form, keeping the
    order and repeats of the rest. Comparison is exact; empty tokens stay.

    The stop set is a literal list, which Spark turns into a hash-set lookup.
    """
    stops = stop_list_with_negation(words)
    return F.filter(_col(tokens), lambda t: ~t.isin(*stops))
