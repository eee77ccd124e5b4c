"""Column functions for normalizing titles and artist names and for parsing user agents."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    translate,
    trim,
    when,
)

_GUEST_CREDIT_PATTERN = r"[(\[]\s*(?:feat|ft|featuring)\b[^)\]]*[)\]]|\s(?:feat\.?|ft\.?|featuring)\s[^(\[]*"

# Maps each accented Latin letter to its base letter.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}

# Order matters: every browser identifies as Mozilla and also lists its predecessors, so the first match is used.
_BROWSER_PATTERNS = {
    "client": {
        "Edge": r"Edg(e|A|iOS)?/",
        "Opera": r"OPR/",
        "Firefox": r"Firefox/|FxiOS/",
        "Chrome": r"Chrome/|CriOS/",
        "Safari": r"Safari/",
        "Internet Explorer": r"MSIE |Trident/",
    },
    "system": {
        "Windows": r"Windows",
        "iOS": r"iPhone|iPad|iPod",
        "macOS": r"Macintosh",
        "Android": r"Android",
        "ChromeOS": r"CrOS",
        "Linux": r"Linux",
    },
    "device": {
        "tablet": r"iPad|Android(?!.*Mobile)",
        "phone": r"Mobile|iPhone",
        "desktop": r"Windows|Macintosh|X11",
    },
}


def cleaned(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def strip_guest_credits(text: Column | str) -> Column:
    """Lowercase the text and remove guest credits such as ``feat. Someone``."""
    return regexp_replace(lower(text), _GUEST_CREDIT_PATTERN, "")


def normalize_alphanumeric(lower_text: Column | str) -> Column:
    """Strip accents (precomposed or combining) and non-alphanumeric characters from lowercase text."""
    unaccented = translate(
        lower_text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")


def lead_artist(name: Column | str) -> Column:
    """Return the normalized name of a credit's lead artist, or null if it is empty after normalization."""
    return nullif(normalize_alphanumeric(strip_guest_credits(name)), lit(""))


def parse_user_agent(user_agent: Column | str) -> dict[str, Column]:
    """Parse a user agent into client, system and device columns.

    Supports browsers and apps that use the format ``Client/1.0 (System 12; device) ...``. The input may be quoted.
    Missing or unrecognized fields are null.
    """
    patterns = {
        "client": r'^[" ]*([^/" (]+)/',
        "system": r"^[^(]*\(([^;)\d]*)",
        "device": r"^[^(]*\([^;)]*;([^;)]*)",
    }
    app_fields = {
        field: nullif(trim(regexp_extract(user_agent, regex, 1)), lit(""))
        for field, regex in patterns.items()
    }

    def parse_browser_field(field: str) -> Column:
        return coalesce(
            *(
                when(rlike(user_agent, lit(regex)), name)
                for name, regex in _BROWSER_PATTERNS[field].items()
            )
        )

    return {
        field: when(
            app_fields["client"] == "Mozilla", parse_browser_field(field)
        ).otherwise(app_fields[field])
        for field in patterns
    }
