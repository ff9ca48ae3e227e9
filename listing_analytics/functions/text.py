"""Title tokenizers and word-pair builders as Spark column expressions.

Two tokenizer modes exist because listing titles are counted under two rules:

* split mode: ASCII punctuation becomes a space, every other character that
  is not an ASCII letter, digit or space is deleted (so ``près`` becomes
  ``prs`` and a non-breaking space glues two words), then the text is
  lower-cased and cut into runs of ``[a-z0-9]``.  Tokens are never empty.
* strip mode: the title is cut at white space first (the 29 code points
  Python's ``str.split()`` treats as white space), then each word loses every
  character that is not an ASCII letter or digit and is lower-cased.  A word
  that becomes empty keeps its place as an empty string.

Everything here is a built-in expression, so it runs inside the JVM and
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII punctuation characters: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"

# White space as Python's str.split() sees it: U+0009 to U+000D, U+001C to
# U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
SPLIT_WHITESPACE = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# White space with the Unicode White_Space property (U+001C to U+001F excluded).
UNICODE_WHITESPACE = (
    r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Split-mode tokens of a text column; NULL text gives NULL."""
    spaced = F.regexp_replace(_col(text), ASCII_PUNCTUATION, " ")
    kept = F.regexp_replace(spaced, "[^a-zA-Z0-9 ]", "")
    return F.regexp_extract_all(F.lower(kept), F.lit("[a-z0-9]+"), 0)


def strip_tokens(text: Column | str) -> Column:
    """Strip-mode tokens of a text column; emptied words stay as ''."""
    words = F.regexp_extract_all(_col(text), F.lit(f"[^{SPLIT_WHITESPACE}]+"), 0)
    return F.transform(words, lambda w: F.lower(F.regexp_replace(w, "[^a-zA-Z0-9]", "")))


def adjacent_pairs(tokens: Column | str) -> Column:
    """Array of neighbouring token pairs joined by one space.

    A pair with an empty side becomes NULL and is removed, which only happens
    for strip-mode tokens.  An array with fewer than two tokens gives [].
    """
    t = _col(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice(t, 1, n),
        F.slice(t, 2, n),
        lambda a, b: F.when((F.length(a) > 0) & (F.length(b) > 0), F.concat(a, F.lit(" "), b)),
    )
    return F.array_compact(pairs)
