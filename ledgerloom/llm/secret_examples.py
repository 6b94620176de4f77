"""Labelled training data to bootstrap the secret scanner until reviewed findings are available.

All secrets here are randomly generated in credential formats. False positives are built from a real
dictionary, or collected from real code that is known to contain no secrets.
"""

import json
import random
import string
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from pathlib import Path
from typing import NamedTuple

from ledgerloom.llm.secret_patterns import find_candidates
from ledgerloom.llm.tokens import vocabulary_path

# This vocabulary has end-of-word markers, so a word list can be extracted from it.
DICTIONARY_VOCABULARY = "word_bpe_49k.json"

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

# Publicly documented access token formats, as (prefix, alphabet, length).
_TOKEN_FORMATS = [
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _BASE62 + "-_", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("sk_live_", _BASE62, 24),
    ("sk-", _BASE62, 48),
    ("xoxb-", _BASE62 + "-", 50),
    ("eyJ", _BASE62 + "-_", 120),
]

# Setting names for user-chosen passwords, machine-generated keys and non-secret lookalikes.
_PASSWORD_NAMES = """
    password Password PASSWORD passwd pwd pass db_pass DB_PASSWORD passphrase adminPassword secret
""".split()
_KEY_NAMES = """
    key key key token token client_secret SECRET_KEY api_key apiKey access_key access_token
    auth_token refresh_token private_key credentials auth Bearer
""".split()
_NON_SECRET_NAMES = """
    commit revision sha1 sha256 md5 checksum digest hash etag integrity id uuid request_id trace_id
    order serial version build image public_key cache_key
""".split()
_PLACEHOLDERS = """
    changeme password example placeholder redacted required undefined xxxxxxxx ******** 12345678
    abcdef0123456789 <your-token-here> YOUR_API_KEY_HERE ${SECRET_KEY} {{password}} %s %(name)s ...
""".split()

# In templates, `N` is the setting name, `V` is its value and `W` is a random identifier.
_QUOTED_TEMPLATES = [
    'N = "V"',
    "N = 'V'",
    '"N": "V",',
    "'N' => 'V',",
    'N="V"',
    "W['N'] = 'V'",
    "<N>V</N>",
]
_UNQUOTED_TEMPLATES = ["N=V", "N: V", "N = V", "N      = V"]
_PROSE_TEMPLATES = ["N V", "the N is V"]
_URL_TEMPLATE = "https://W:V@W"
_UNNAMED_TEMPLATES = ["V", "V", "W.V(", "W(V)", "'V',", "W = V", "W: V", '"W": "V"']
_EXPRESSION_TEMPLATES = """
    W W W W, W) W)) W: W): W.W W.W W.W.W W() W(W) W(W, W.W(W) W.W() W[W] W[0] W[1:] W[-1]; (W, [W]
    {W} {W!r} <W> $W *W &W W+1 W(4)) W.W(W[2]) None None, None): null true False 0 1, -1 255 0x1F
    [] {} () ( %r %s, %d) i k) x, W_W[W] W(W(W)) W.W(
""".split()
_MESSAGE_TEMPLATES = [
    'W("W N: ")',
    "W('W N: %s' % W)",
    'W("N=" + W + "W")',
    "W('N: ', W, 'W')",
]

_PRODUCTION_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/credentials.json",
    "src/settings.py",
]
_NON_SECRET_PATHS = [
    "docs/example.md",
    "tests/fixtures/sample.json",
    "yarn.lock",
    "src/app.py",
]


class Finding(NamedTuple):
    """A candidate `text[start:end]` in the file at `path`, labelled as a secret or not."""

    text: str
    start: int
    end: int
    path: str
    is_secret: bool


@cache
def dictionary_words(vocabulary: str | None = None) -> tuple[str, ...]:
    """Return the whole words of three or more letters in a tokenizer file, most frequent first."""
    path = Path(vocabulary or vocabulary_path(DICTIONARY_VOCABULARY))
    token_ids = json.loads(path.read_bytes())["model"]["vocab"]
    words = (
        token[:-4]
        for token in sorted(token_ids, key=token_ids.get)
        if token.endswith("</w>")
    )
    return tuple(
        word for word in words if len(word) > 2 and word.isascii() and word.isalpha()
    )


def collect_false_positives(files: Iterable[Path]) -> list[Finding]:
    """Collect candidates from files known to contain no secrets, deduplicated by value."""
    findings = {}
    for text in (file.read_text("utf-8", errors="replace") for file in files):
        for start, end, _ in find_candidates(text):
            findings.setdefault(text[start:end], Finding(text, start, end, "", False))
    return list(findings.values())


def generate_synthetic_findings(
    count: int = 8000, seed: int = 0, words: Sequence[str] = ()
) -> list[Finding]:
    """Generate labelled findings by running the candidate patterns on synthetic prose and code.

    False positives somewhat outnumber secrets.
    """
    generator = _ExampleGenerator(seed, words or dictionary_words())
    findings = []
    while len(findings) < count:
        for is_secret, examples in (
            (True, generator.secrets()),
            (False, generator.false_alarms()),
        ):
            for setting, value in examples:
                before, _, after = (
                    f"{generator.prose()} {setting} {generator.prose()}".partition("\0")
                )
                paths = (
                    _PRODUCTION_PATHS
                    if is_secret == (generator.random() < 0.7)
                    else _NON_SECRET_PATHS
                )
                text, path = before + value + after, generator.choice(
                    ["", generator.choice(paths)]
                )
                findings += [
                    Finding(text, start, end, path, is_secret)
                    for start, end, _ in find_candidates(text)
                    if text[start:end] == value or not is_secret
                ]
    return findings[:count]


class _ExampleGenerator(random.Random):
    """Generates random (setting, value) pairs. A NUL in the setting marks where the value goes."""

    def __init__(self, seed: int, words: Sequence[str]) -> None:
        super().__init__(seed)
        self._words = words

    def secrets(self) -> Iterator[tuple[str, str]]:
        """Yield one or more examples of each type of secret."""
        named_setting = partial(
            self.setting,
            _QUOTED_TEMPLATES + _UNQUOTED_TEMPLATES + _PROSE_TEMPLATES,
            _KEY_NAMES + _PASSWORD_NAMES,
        )
        quoted_setting = partial(self.setting, _QUOTED_TEMPLATES, _PASSWORD_NAMES)
        password_setting = partial(
            self.setting,
            _QUOTED_TEMPLATES + 2 * _UNQUOTED_TEMPLATES + 4 * [_URL_TEMPLATE],
            _PASSWORD_NAMES,
        )
        random_length = partial(self.choice, [16, 20, 24, 32, 40, 40, 64])
        for prefix, alphabet, length in self.sample(_TOKEN_FORMATS, 5):
            yield self.choice([named_setting(), "\0"]), prefix + self.drawn(
                alphabet, length
            )
        for alphabet in (_HEX, _HEX, _HEX, _HEX.upper(), _BASE62, _BASE62 + "+/"):
            yield named_setting(), self.drawn(alphabet, random_length())
        yield self.choice([named_setting(), "\0"]), self.drawn(
            _BASE62, random_length() + 16
        )
        yield named_setting(), str(uuid.UUID(int=self.getrandbits(128)))
        yield "BEGIN PRIVATE KEY-----\n\0\n-----END", self.drawn(
            _BASE62 + "+/\n", 8 * random_length()
        )
        for vowels in ("aeo", "aeo", "430"):
            word = self.choice([str.title, str.lower])(self.word())
            suffix = self.drawn(string.digits, self.randint(1, 4)) + self.choice(
                ["", "", "!", "#"]
            )
            yield password_setting(), word.translate(
                str.maketrans("aeo", vowels)
            ) + suffix
            chars = [
                *map(self.choice, [string.ascii_uppercase, string.digits, "!#$%&*@"])
            ]
            chars += self.drawn(_BASE62, self.randint(1, 14))
            yield password_setting(), "".join(self.sample(chars, len(chars)))
        yield password_setting(), self.drawn(_BASE62, self.choice([8, 12, 16, 300]))
        yield quoted_setting(), self.drawn(
            _BASE62 + ";;,, .:()[]!#$%&*", self.randint(8, 26)
        )
        yield quoted_setting(), " ".join(self.word() for _ in range(self.randint(3, 5)))

    def false_alarms(self) -> Iterator[tuple[str, str]]:
        """Yield examples of each type of false positive, weighted towards those common in code."""
        names = _KEY_NAMES + _PASSWORD_NAMES
        non_secret_setting = partial(
            self.setting,
            _QUOTED_TEMPLATES + _UNQUOTED_TEMPLATES + _PROSE_TEMPLATES,
            _NON_SECRET_NAMES,
        )
        unnamed_setting = partial(self.setting, _UNNAMED_TEMPLATES, names)
        for setting in (
            non_secret_setting(),
            non_secret_setting(),
            non_secret_setting(),
            unnamed_setting(),
            unnamed_setting(),
        ):
            yield setting, self.drawn(_HEX, self.choice([16, 32, 40, 64]))
        for setting in (non_secret_setting(), non_secret_setting()):
            yield setting, self.drawn(_BASE62 + "+/", self.choice([22, 43, 86])) + "="
        yield unnamed_setting(), "0x" + self.drawn(
            self.choice([_HEX, _HEX.upper(), "0F"]), 16
        )
        yield unnamed_setting(), self.drawn(string.digits, self.randint(16, 40))
        yield self.choice([non_secret_setting, unnamed_setting])(), str(
            uuid.UUID(int=self.getrandbits(128))
        )
        alphabet = "".join(
            self.sample([string.ascii_lowercase, string.ascii_uppercase, _HEX], 3)
        )
        yield unnamed_setting(), alphabet[self.randrange(45) :]
        for _ in range(12):
            yield self.setting(
                _UNNAMED_TEMPLATES + _PROSE_TEMPLATES, names
            ), self.identifier(3, 6)
            yield self.setting(_UNQUOTED_TEMPLATES, names), self.filled(
                self.choice(_EXPRESSION_TEMPLATES)
            )
        for separator in "-_//":
            segments = [self.identifier(1, 2) for _ in range(3)] + [
                str(self.randrange(3000))
            ] * 2
            yield unnamed_setting(), self.choice(["", "/"]) + separator.join(
                self.sample(segments, 4)
            )
        punctuation = self.drawn(string.punctuation, self.randint(1, 3))
        for value in (
            self.identifier(),
            self.identifier(),
            self.word(),
            self.prose(),
            punctuation,
        ):
            yield self.setting(_QUOTED_TEMPLATES, _KEY_NAMES), value
        yield self.setting(
            _QUOTED_TEMPLATES, names
        ), f"{self.word().title()} {self.prose()} {self.word()}."
        yield from ((self.setting(_MESSAGE_TEMPLATES, names), "") for _ in range(2))
        for placeholder in self.sample(_PLACEHOLDERS, 6):
            yield self.setting(
                [*_QUOTED_TEMPLATES, *_UNQUOTED_TEMPLATES, _URL_TEMPLATE], names
            ), placeholder

    def setting(self, templates: list[str], names: list[str]) -> str:
        return self.filled(self.choice(templates), N=self.choice(names), V="\0")

    def filled(self, template: str, **substitutions: str) -> str:
        parts = (
            self.identifier() if char == "W" else substitutions.get(char, char)
            for char in template
        )
        return "".join(parts)

    def identifier(self, min_parts: int = 1, max_parts: int = 3) -> str:
        """Generate an identifier from words, abbreviations and numbers in a random case style."""
        parts = []
        for _ in range(self.randint(min_parts, self.randint(min_parts, max_parts))):
            part = self.word()
            if self.random() < 0.22:
                letters = self.choice([string.ascii_lowercase, string.ascii_uppercase])
                part = self.drawn(letters, self.randint(1, 4))
            parts.append(
                part + str(2 ** self.randrange(11)) if self.random() < 0.08 else part
            )
        camel = "".join(part[0].upper() + part[1:] for part in parts)
        snake = "_".join(parts).lower()
        styles = [
            snake,
            snake,
            snake,
            snake.upper(),
            camel,
            camel,
            camel[0].lower() + camel[1:],
        ]
        return self.choice(["", "", "", "", "_"]) + self.choice(styles)

    def word(self) -> str:
        """Return a dictionary word, or a pronounceable pseudoword to simulate other languages."""
        if self.random() < 0.85:
            return self._words[int(len(self._words) * self.random() ** 3)]
        return "".join(
            self.choice("bdghlmnrst") + self.choice("aeiou") for _ in range(3)
        )

    def prose(self) -> str:
        return " ".join(self.word() for _ in range(self.randint(0, 4)))

    def drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
