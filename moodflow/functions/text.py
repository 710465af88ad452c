"""Text expressions: comma removal, cleaning, tokens and stop words.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodflow.functions.util import as_col

# The default English stop list of MLlib's StopWordsRemover (181 words, in its
# own order).  The model removes exactly these words; note that it includes
# "not", "no", "up" and "down".
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)

# A token: a maximal run of ASCII letters, digits and underscore in the
# lower-cased text.  Splitting at every other character (Java's \W) and
# dropping empty pieces, as RegexTokenizer(pattern="\\W") does, gives the same
# tokens; matching the runs directly produces no empty pieces to drop.
TOKEN_PATTERN = "[a-z0-9_]+"

# Cleaning patterns, applied in order to the lower-cased text, each match
# replaced by nothing.  (?U) makes \s and \S Unicode-aware and (?d) lets "."
# match everything but "\n".  The dot after "www" is deliberately unescaped:
# "awww so cute" becomes "a cute".
TRIM_PATTERN = r"(?U)^\s+|\s+\z"
STRIP_PATTERN = r"(?Ud)http\S+|www.\S+|[^a-z\n ]"


def strip_commas(text) -> Column:
    """Delete every comma (U+002C) and nothing else."""
    return F.translate(as_col(text), ",", "")


def clean_text(text) -> Column:
    """Lower-case, trim Unicode white space, drop links and all but a-z, space and newline."""
    trimmed = F.regexp_replace(F.lower(as_col(text)), TRIM_PATTERN, "")
    return F.regexp_replace(trimmed, STRIP_PATTERN, "")


def tokens(text) -> Column:
    """Lower-cased word tokens in order.  Null text gives null."""
    return F.regexp_extract_all(F.lower(as_col(text)), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(words, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, keeping order and repeats (unlike ``array_except``)."""
    stop = list(stop_words)
    return F.filter(as_col(words), lambda word: ~word.isin(*stop))


def filtered_words(text, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Tokens of ``text`` without stop words: the words the model sees."""
    return remove_stop_words(tokens(text), stop_words)


def has_any_word(text, terms) -> Column:
    """True when any token of ``text`` equals a lower-cased term (whole words, any case)."""
    wanted = sorted({term.lower() for term in terms})
    if not wanted:
        return F.lit(False)
    return F.coalesce(F.exists(tokens(text), lambda word: word.isin(*wanted)), F.lit(False))
