"""Text trimming, cleaning and tokenisation that handle the Unicode whitespace found in web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace control characters and all Unicode separators. Spark's \s and trim miss most, including the no-break space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_SPACE_CHAR_CLASS = r"\x09-\x0D\x1C-\x1F\x85\p{Z}"
# Ranges with no whitespace: ASCII, most alphabets, dashes and quotes, and symbols such as the rupee sign.
_VISIBLE_CHAR_CLASS = r"!-~\xA1-\u167F\u2010-\u2027\u2060-\u2FFF"
# Fast path: single-spaced text with no trailing colon. Most text matches, and matching is much cheaper than cleaning.
_CLEAN_TEXT_PATTERN = (
    rf"^(?>[{_VISIBLE_CHAR_CLASS}]+)(?> [{_VISIBLE_CHAR_CLASS}]+)*+(?<!:)\z"
)
_WORD_CHAR_CLASS = r"\p{L}\p{M}\p{Nd}"

# Phrases that suggest a bot challenge when they occur in a page's text.
CHALLENGE_INDICATORS = (
    "captcha",
    "verify",
    "robot",
    "recaptcha",
    "not a robot",
    "enter the code",
    "security check",
)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text. The result is never null."""
    return ~null_to_empty(text).rlike(f"[^{_SPACE_CHAR_CLASS}]")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, then trim."""
    # The pattern skips single spaces, so ordinary text needs no replacements.
    return F.trim(
        F.regexp_replace(
            text, f"[{_SPACE_CHAR_CLASS}](?:[{_SPACE_CHAR_CLASS}]+|(?<! ))", " "
        )
    )


def clean_text(text: Column) -> Column:
    """Collapse whitespace and strip the last run of trailing colons: ``a : :`` becomes ``a :``."""
    cleaned = F.regexp_replace(collapse_whitespace(text), r" ?(?<!:):++\z", "")
    return F.when(text.rlike(_CLEAN_TEXT_PATTERN), text).otherwise(cleaned)


def normalise_text(text: Column | str) -> Column:
    """Lowercase text and collapse whitespace, for comparisons that ignore case and spacing."""
    return F.lower(collapse_whitespace(text))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of letters, combining marks and digits, preserving order."""
    return F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(f"[{_WORD_CHAR_CLASS}]+"), 0),
        lambda word: F.lower(word),
    )


def name_key(name: Column | str) -> Column:
    """Build a match key by lowercasing a name and removing whitespace and punctuation."""
    return F.regexp_replace(F.lower(name), f"[^{_WORD_CHAR_CLASS}]+", "")


def find_challenge_indicators(body_text: Column) -> Column:
    """Return the comma-separated challenge indicators found in page text processed by ``normalise_text``.

    Matching is by substring, so words such as "robotics" also match.
    """
    return F.concat_ws(
        ",",
        *(
            F.when(body_text.contains(phrase), phrase)
            for phrase in CHALLENGE_INDICATORS
        ),
    )
