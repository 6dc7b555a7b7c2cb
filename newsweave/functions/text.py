"""Column expressions for the two text chains and for term extraction.

Everything here is a built-in Spark expression, so it runs in the JVM next to the
parquet scan. The model normaliser N and the stream cleaner C are kept apart on
purpose: training and ad-hoc scoring see N alone, while the stream runs C first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for splitting: space, tab, line feed, vertical tab, form feed, carriage
# return and the four information separators U+001C to U+001F.
TOKEN_PATTERN = r"[^\t\n\x0B\f\r\x1C-\x1F ]+"
# After lower-casing, N keeps ASCII letters, ASCII control characters, space and DEL;
# it deletes non-ASCII characters, digits and the 32 ASCII punctuation marks. The pattern names
# what goes, as Java takes longer to match the negated class of what stays.
MODEL_DROP_PATTERN = r"[\x21-\x60\x7B-\x7E\P{ASCII}]"
# Vectoriser words: maximal runs of two or more of a-z, 0-9 and underscore.
WORD_PATTERN = r"[a-z0-9_]{2,}"
# Stream cleaner white space (Java's \s): space, tab, LF, VT, FF, CR.
STREAM_SPACE = r"[ \t\n\x0B\f\r]"


def model_chars(c: Column) -> Column:
    """N's character steps: lower-case, then delete non-ASCII, digits and punctuation.
    Null becomes ''."""
    return F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), MODEL_DROP_PATTERN, "")


def tokenize(c: Column) -> Column:
    """Split on runs of white space with no empty tokens; '' gives []."""
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def word_count(c: Column) -> Column:
    """Number of white-space separated words; null counts 0."""
    return F.size(tokenize(F.coalesce(c, F.lit("")))).cast("long")


def clean_stream_text(c: Column) -> Column:
    """The stream cleaner C. Null stays null. Lower-case; every run of characters that
    are not ASCII letters becomes one space (this fuses 'blank non-letters' with
    'collapse white space'); words of one or two letters are deleted with their spaces
    left behind; both ends are trimmed."""
    lowered = F.lower(c)
    spaced = F.regexp_replace(lowered, r"[^a-z]+", " ")
    no_short = F.regexp_replace(spaced, r"\b[a-z]{1,2}\b", "")
    return F.trim(no_short)


def vector_words(norm: Column) -> Column:
    """The words the vectoriser counts in a normalised text."""
    return F.regexp_extract_all(F.coalesce(norm, F.lit("")), F.lit(WORD_PATTERN), 0)


def unigrams_and_bigrams(words: Column) -> Column:
    """Every word, then every pair of consecutive words joined by one space.

    A lambda binds the words, so that they are found once per row and not for every use."""
    def both(found: Column) -> Column:
        pairs = F.greatest(F.size(found) - 1, F.lit(0))
        return F.concat(found, F.zip_with(F.slice(found, 1, pairs), F.slice(found, 2, pairs),
                                          lambda a, b: F.concat(a, F.lit(" "), b)))

    return F.transform(F.array(words), both)[0]


def document_terms_of(norm: Column) -> Column:
    """Unigram and bigram terms of a normalised text, in order, repeats kept."""
    return unigrams_and_bigrams(vector_words(norm))


def trim_unicode(c: Column) -> Column:
    """Strip white space at both ends, Unicode white space included."""
    return F.regexp_replace(c, r"^[\s\p{Z}\x1C-\x1F\x85]+|[\s\p{Z}\x1C-\x1F\x85]+$", "")


def canonical_subject(c: Column) -> Column:
    """Trim and lower-case a subject; null and '' become '(none)'."""
    s = F.lower(trim_unicode(c))
    return F.when(s.isNull() | (s == ""), F.lit("(none)")).otherwise(s)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def percent_2dp(num: Column, den: Column) -> Column:
    """100 x num / den rounded to 2 decimals with ties to even (as NumPy rounds)."""
    pct = ratio(num, den) * 100.0
    return F.rint(pct * 100.0) / 100.0
