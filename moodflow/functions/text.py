"""Text expressions for titles, lookup keys, tags, lyrics and tokens."""

from __future__ import annotations

from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release title: "Artist - Song", then an optional " [kind]" and an optional " (year)".
# Groups: artist, song, kind, year.  \z anchors at the very end of the text.
TITLE_PATTERN = r"^(.+?) - (.+?)(?: \[([^\]]+)\])?(?: \((\d{4})\))?\z"

# Leading or trailing white space, Unicode aware (tabs, CR, no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

# Tokens: maximal runs of Unicode letters and ASCII apostrophes.
TOKEN_PATTERN = r"[\p{L}']+"

# Words that negate the sentiment of the word after them.
NEGATIONS = ("no", "not", "never")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def lookup_key(c) -> Column:
    """Lookup key of an artist or song name: lower-cased, edges trimmed, inside kept."""
    return trim_space(F.lower(col(c)))


def title_parts(title) -> Column:
    """Struct(artist, song, kind, year, valid) parsed from a release title."""
    t = col(title)
    valid = F.coalesce(t.rlike(TITLE_PATTERN), F.lit(False))

    def group(i):
        return F.when(valid, F.nullif(F.regexp_extract(t, TITLE_PATTERN, i), F.lit("")))

    return F.struct(
        group(1).alias("artist"), group(2).alias("song"), group(3).alias("kind"),
        group(4).cast("int").alias("year"), valid.alias("valid"))


def title_parts_compat(title) -> Column:
    """Struct(artist, song) derived the way the original lookup did it.

    The title is split at every hyphen; the song is the second piece cut at
    its first '[', lower-cased, and loses its last six characters when it
    holds a four-digit word (meant to drop " (2023)").  Nothing is trimmed.
    """
    pieces = F.split(col(title), "-", -1)
    ok = F.size(pieces) >= 2
    raw_song = F.lower(F.substring_index(F.get(pieces, 1), "[", 1))
    has_year = raw_song.rlike(r"(?U)(?<!\w)\d{4}(?!\w)")
    n = F.char_length(raw_song)
    song = F.when(has_year, F.when(n > 6, F.substring(raw_song, F.lit(1), n - 6)).otherwise(F.lit(""))) \
        .otherwise(raw_song)
    return F.struct(F.when(ok, F.get(pieces, 0)).alias("artist"),
                    F.when(ok, song).alias("song"))


def split_tags(c, sep: str = " / ") -> Column:
    """Distinct, trimmed, non-empty tags of a multi-value string such as 'A / B'."""
    parts = F.split(col(c), F.lit(sep), -1)
    trimmed = F.transform(parts, lambda p: trim_space(p))
    return F.array_distinct(F.filter(trimmed, lambda p: p != F.lit("")))


def clean_lyrics(c, compat: bool = False) -> Column:
    """Strip section tags, ad-libs, blank lines, the header and the footer.

    1. drop each '[...]' span on one line; 2. drop each '(...)' span on one
    line (nesting is not understood); 3. drop leftover brackets; 4. trim every
    line and drop empty ones; 5. drop the '<song> Lyrics' header; 6. drop a
    trailing 'Embed'.  In step 5 the default mode looks at the first line only
    and swallows one following white-space character; ``compat`` cuts at the
    first 'Lyrics' anywhere and swallows one character of any kind.
    """
    t = col(c)
    t = F.regexp_replace(t, r"\[[^\]\n]*\]", "")
    t = F.regexp_replace(t, r"\([^)\n]*\)", "")
    t = F.regexp_replace(t, r"[\[\]()]", "")
    lines = F.transform(F.split(t, "\n", -1), lambda line: trim_space(line))
    t = F.array_join(F.filter(lines, lambda line: line != F.lit("")), "\n")
    if compat:
        t = F.regexp_replace(t, r"(?s)^.*?Lyrics.?", "")
    else:
        t = F.regexp_replace(t, r"(?U)^[^\n]*?Lyrics\s?", "")
    return F.regexp_replace(t, r"Embed\z", "")


def tokens(c) -> Column:
    """Lower-cased word tokens of a text; null text gives null."""
    return F.regexp_extract_all(F.lower(col(c)), F.lit(TOKEN_PATTERN), 0)


def is_negation(c) -> Column:
    w = col(c)
    return w.isin(*NEGATIONS) | w.endswith("n't")


COMMON_REFERENCES = ("amp", "nbsp", "quot", "laquo", "raquo", "lt", "gt", "ndash", "hellip")


@cache
def _named_references() -> str:
    """SQL map from the name of every HTML character reference to its text."""
    names = sorted((n[:-1], t) for n, t in html5.items() if n.endswith(";"))
    return "map(" + ", ".join(f"'{n}', decode(unhex('{t.encode().hex()}'), 'UTF-8')" for n, t in names) + ")"


def decode_entities(c) -> Column:
    """Decode HTML character references, named and numeric, each once ("&amp;lt;" becomes "&lt;").

    References that do not exist stay as they are written.
    """
    t = col(c)
    pattern = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
    refs = F.regexp_extract_all(t, F.lit(pattern), 0)
    rest = F.split(t, pattern, -1)

    def to_text(ref):
        body = F.regexp_replace(ref, r"[&#;]", "")
        code = F.when(F.lower(F.substring(body, 1, 1)) == "x",
                      F.conv(F.substring(body, 2, 10), 16, 10).try_cast("long")).otherwise(body.try_cast("long"))
        number = F.when(code.between(1, 0x10FFFF), F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        # A map is searched from its start, so the names found on most pages come first.
        common = F.create_map(*[F.lit(x) for n in COMMON_REFERENCES for x in (n, html5[n + ";"])])
        name = F.coalesce(F.try_element_at(common, body), F.try_element_at(F.expr(_named_references()), body))
        return F.coalesce(F.when(ref.startswith("&#"), number).otherwise(name), ref)

    decoded = F.array_join(F.transform(rest, lambda piece, i: F.concat(
        piece, F.coalesce(to_text(F.get(refs, i)), F.lit("")))), "")
    return F.when(t.contains("&"), decoded).otherwise(t)
