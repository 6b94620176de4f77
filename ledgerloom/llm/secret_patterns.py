"""Regexes that locate candidate credentials. Judging value length is left to the random forest."""

import re

# Suffixes of setting names that indicate a credential.
_SECRET_NAME_PATTERN = r"(?i: pass(?:word|wd|phrase|code)? | pwd | secret | token | key | credentials? | auth )\d*"

# Each named group except `quote` is a candidate kind. A quoted value extends to its closing quote
# and is captured in a lookahead, since it may contain nested settings. Unquoted values end at the
# next setting.
_SETTING_PATTERN = re.compile(
    rf"""
      PRIVATE\ KEY-----\s* (?P<private_key> [A-Za-z0-9+/\\] [A-Za-z0-9+/=\s\\]* [A-Za-z0-9+/=] )
    | ://[^\s:/@]*: (?P<url_password> [^\s/]+ ) @
    | {_SECRET_NAME_PATTERN} > \s* (?P<element> [^<>\s] (?: [^<>]* [^<>\s] )? ) (?= \s* </ )
    | {_SECRET_NAME_PATTERN} ["'\]]* [ \t]* (?: => | [:=]=? ) [ \t]*
      (?: [bru]? (?P<quote> "{{3}} | '{{3}} | ["'`] )
          (?= (?P<quoted> (?: \\. | (?!(?P=quote)) [^\\\n] )+ ) (?P=quote) )
        | ["']? (?P<assigned> (?: (?![&;,]\w+[:=]) [^\s"'`] )+ (?<![,;]) ) )
    """,
    re.VERBOSE | re.ASCII,
)

# Token-like strings in any context: 16 or more characters, with digits or mixed case.
_TOKEN_PATTERN = re.compile(
    r"""
    (?<![\w+/-]) (?=[\w+/.-]{16})
    (?: (?P<web_token> eyJ[\w-]+ \. [\w-]+ \. [\w-]+ )
      | (?P<token> (?=[\w+/-]{16}) (?=AKIA | [\w+/-]*?(?:\d | [a-z][A-Z])) [\w+/-]+ ={0,2} ) )
    """,
    re.VERBOSE | re.ASCII,
)

# Matches every text that contains a candidate, and is much faster than the full patterns.
PREFILTER_PATTERN = r"[0-9:=>]|[a-z][A-Z]|AKIA|PRIVATE KEY"


def find_candidates(text: str) -> list[tuple[int, int, str]]:
    """Return `(start, end, kind)` for each candidate secret, in text order. Spans may be nested."""
    matches = (
        match
        for pattern in (_TOKEN_PATTERN, _SETTING_PATTERN)
        for match in pattern.finditer(text)
    )
    kind_by_span = {match.span(match.lastgroup): match.lastgroup for match in matches}
    return [
        (*span, kind_by_span[span])
        for span in sorted(kind_by_span, key=lambda span: (span[0], -span[1]))
    ]
