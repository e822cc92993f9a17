"""Synthetic training data for the secret tagger: random credentials and hard negatives in context.

Real secrets cannot be stored as training data, so each one is randomly generated in a publicly
documented format and is not a valid credential.
"""

import base64
import random
import string
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_ALNUM = string.ascii_letters + string.digits
_URL_SAFE = _ALNUM + "-_"

# Service-specific API key prefixes, and config key names for secret and non-secret settings.
_KEY_PREFIXES = """
    ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ AIza hf_ npm_ pypi- SG. ya29.
""".split()
_SECRET_NAMES = """
    password passwd pwd pass passphrase db_password secret client_secret secret_key
    secret_access_key token access_token auth_token api_key apikey api-key private_key access_key
    credentials auth
""".split()
_PLAIN_NAMES = """
    name user username host port url path id request_id version timeout region email title mode
    level format date commit class file max_tokens key_length password_policy token_type
""".split()
_WORDS = """
    the a of to and in is for with that this your was not are be on by from use set new please key
    password token secret user server account value file data request config default update error
    reset required expired change example local service client manager handler summer dragon blue
""".split()

_SETTING_TEMPLATES = [
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{} = {}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "--{} {}",
]
_KEY_TEMPLATES = [
    "{}",
    "{}",
    "{}.",
    "{},",
    '"{}"',
    "({})",
    "Authorization: Bearer {}",
    "key {}",
]
_PASSWORD_TEMPLATES = [
    "the password is {}",
    "password {}",
    "postgres://admin:{}@db.example.com/app",
    "https://user:{}@example.org",
]
_CODE_TEMPLATES = [
    "{} = {}({}, {}=0)",
    "{} = {}.{}[{}]",
    "if {} == {}: return {}",
    "from {} import {}, {}",
    "class {}({}):",
    "{}.{}('{}', \"{}\")",
    "{} += {} * 2  # {} {}",
    "# " + "-" * 30,
    *(symbol * 20 for symbol in "=#*"),
    "## {} `{}`",
]


class Example(NamedTuple):
    """A text with its secret spans (end-exclusive code point offsets) and optional file name."""

    text: str
    spans: list[tuple[int, int]]
    file_name: str | None = None


def generate_synthetic_examples(
    backgrounds: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield config files, code, and prose from `backgrounds`, injecting secrets and hard negatives."""
    generator = _SnippetGenerator(seed)
    for i in range(count):
        if i % 3 == 0:
            yield generator.settings_file()
        elif i % 6 == 2:
            yield generator.prose(generator.code())
        elif i % 6 == 1 or not backgrounds:
            yield generator.prose(
                " ".join(generator.choices(_WORDS, k=generator.choice([0, 5, 30, 120])))
            )
        else:
            yield generator.prose(generator.choice(backgrounds))


class _SnippetGenerator(random.Random):
    """Generates (prefix, secret, suffix) snippets. The secret is empty in negative snippets."""

    def settings_file(self) -> Example:
        factories = self.choices(
            [self._leak, self._decoy], [3, 7], k=self.randint(1, 14)
        )
        lines = [factory() for factory in factories]
        extension = self.choice(["env", "yaml", "json", "ini", "py", "sh"])
        return _join_snippets(lines, "\n", self.choice([None, f"settings.{extension}"]))

    def prose(self, background: str) -> Example:
        snippets = [(word, "", "") for word in background.split(" ")]
        for factory in [self._leak] * self.randint(0, 4) + [self._decoy] * self.randint(
            0, 5
        ):
            snippets.insert(self.randint(0, len(snippets)), factory())
        return _join_snippets(
            snippets, " ", self.choice([None, None, "notes.md", "notes.txt"])
        )

    def code(self) -> str:
        templates = self.choices(_CODE_TEMPLATES, k=self.randint(1, 15))
        return "\n".join(
            template.format(*(self._identifier() for _ in range(4)))
            for template in templates
        )

    def _identifier(self) -> str:
        words = [self._word() for _ in range(self.choice([1, 1, 2, 2, 3]))]
        pascal_case = "".join(map(str.title, words))
        styles = ["_".join(words)] * 3 + [
            pascal_case,
            pascal_case,
            self._word() + pascal_case,
            pascal_case.upper(),
        ]
        return self.choice(styles) + self.choice([""] * 9 + [self._digits(1)])

    def _word(self) -> str:
        random_word = self._drawn(string.ascii_lowercase, self.randint(3, 9))
        return self.choice([self.choice(_WORDS), random_word])

    def _leak(self) -> tuple[str, str, str]:
        if self.random() < 0.03:
            body = "\n".join(self._base64(48) for _ in range(self.randint(1, 4)))
            pem_label = self.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
            return (
                f"-----BEGIN {pem_label}-----\n",
                body,
                f"\n-----END {pem_label}-----",
            )
        is_key = self.random() < 0.65
        secret = self._key() if is_key else self._password()
        templates = _KEY_TEMPLATES if is_key else _PASSWORD_TEMPLATES
        template = (
            self.choice(templates)
            if self.random() < 0.5
            else self._setting(_SECRET_NAMES, "{}")
        )
        prefix, suffix = template.split("{}")
        return prefix, secret, suffix

    def _decoy(self) -> tuple[str, str, str]:
        rand = self.random()
        if rand < 0.15:
            name = self.choice(_SECRET_NAMES).upper()
            placeholder = self.choice(
                ["", "None", "null", "true", "****", f"${{{name}}}", f"<{name}>"]
            )
            return self._setting(_SECRET_NAMES, placeholder), "", ""
        value = self._harmless()
        return self._setting(_PLAIN_NAMES, value) if rand < 0.5 else value, "", ""

    def _setting(self, names: Sequence[str], value: str) -> str:
        name = self.choice([str, str, str.upper, str.title])(self.choice(names))
        return self.choice(_SETTING_TEMPLATES).format(name, value)

    def _key(self) -> str:
        size = self.randint(20, 48)
        factories = [
            lambda: self.choice(_KEY_PREFIXES) + self._drawn(_ALNUM, size),
            lambda: self.choice(_KEY_PREFIXES) + self._drawn(_URL_SAFE, size),
            lambda: self._drawn(_ALNUM, size),
            lambda: self._base64(size),
            lambda: self.choice(["AKIA", "ASIA"])
            + base64.b32encode(self.randbytes(10)).decode(),
            lambda: f"xoxb-{self._digits(11)}-{self._digits(12)}-{self._drawn(_ALNUM, 24)}",
            lambda: "eyJ{}.eyJ{}.{}".format(
                *(self._drawn(_URL_SAFE, n) for n in (33, size, 43))
            ),
        ]
        return self.choice(factories)()

    def _password(self) -> str:
        word, symbol = self._word(), self.choice(["", "", *"!#$%&*_"])
        candidates = [
            self._drawn(_ALNUM + "!#$%&*", self.randint(8, 18)),
            word.title() + symbol + self._digits(self.randint(2, 4)),
            word + self._digits(self.randint(1, 4)) + symbol,
        ]
        return self.choice(candidates)

    def _harmless(self) -> str:
        a, b, c, d = self.choices(_WORDS, k=4)
        digits = self._digits
        factories = [
            lambda: a,
            lambda: digits(self.randint(1, 19)),
            lambda: ".".join(
                str(self.randrange(256)) for _ in range(self.randint(2, 4))
            ),
            lambda: f"{a}{b}.{digits(2)}@{self.choice([c, 'mail' + digits(1)])}.example.com",
            lambda: f"+1 ({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
            lambda: str(uuid.UUID(int=self.getrandbits(128))),
            lambda: self._drawn("0123456789abcdef", self.randint(6, 12)),
            lambda: f"https://{a}.example.org/{b}/{digits(4)}/{c}-{d}.html?page={digits(1)}",
            lambda: f"/usr/{a}/{b}{digits(1)}/{c.title()}_{d}.py",
            lambda: a
            + b.title()
            + c.title()
            + d.title()
            + self.choice(["", "()", digits(2)]),
            lambda: "_".join([a, b, c, d]).upper(),
            lambda: self._drawn(string.ascii_uppercase, 3)
            + self.choice(["", "-"])
            + digits(3),
            lambda: f"v{digits(1)}.{digits(2)}.{digits(1)}-rc{digits(1)}",
        ]
        return self.choice(factories)()

    def _drawn(self, alphabet: str, size: int) -> str:
        return "".join(self.choices(alphabet, k=size))

    def _digits(self, size: int) -> str:
        return self._drawn(string.digits, size)

    def _base64(self, size: int) -> str:
        return base64.b64encode(self.randbytes(size)).decode()


def _join_snippets(
    snippets: Sequence[tuple[str, str, str]], separator: str, file_name: str | None
) -> Example:
    spans, offset = [], 0
    for prefix, secret, suffix in snippets:
        start = offset + len(prefix)
        if secret:
            spans.append((start, start + len(secret)))
        offset = start + len(secret) + len(suffix) + len(separator)
    return Example(separator.join(map("".join, snippets)), spans, file_name)
