"""Synthetic secrets and hard negatives, inserted into real text as training data for the secret tagger.

Corpora have no secret annotations. All values here are randomly generated; none is a real credential.
"""

import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"

# Publicly documented access token formats: (prefix, alphabet, length).
_TOKEN_FORMATS = (
    ("AKIA", _UPPER_ALPHANUMERIC, 16),
    ("ASIA", _UPPER_ALPHANUMERIC, 16),
    ("AIza", _URL_SAFE, 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("gho_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _ALPHANUMERIC, 36),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk_test_", _ALPHANUMERIC, 24),
)

_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token apikey api_key apiKey access_key secret_key private_key "
    "signing_key encryption_key client_secret clientSecret auth auth_token access_token refresh_token credential "
    "credentials db_password db_pass secret_access_key session_key x-api-key"
).split()
_BENIGN_NAMES = (
    "name user username host port id request_id uuid version path file url title mode level timeout date color "
    "commit checksum sha256 md5 etag image class email phone token_count max_tokens sort_key author"
).split()
_CONFIG_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "--{} {}",
)

_SECRET_PHRASES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "Bearer {}",
    "the password is {}",
    "my password is {}",
    "with password {}",
    "the secret is {}",
    "api key {}",
    "use the key {}",
    "using token {}",
    "postgres://admin:{}@db.example.com/shop",
    "https://deploy:{}@example.org/app.git",
    'login("root", "{}")',
)
_BENIGN_PHRASES = (
    "commit {}",
    "checksum {}",
    "request {}",
    "order {}",
    "see {}",
    "version {}",
    "({})",
    "{}",
    "{}",
)
_BENIGN_MENTIONS = (
    "the password is required",
    "the password is too short",
    "forgot your password?",
    "the secret is out",
    "the secret of success",
    "a token of thanks",
    "using token counts",
    "use the key to open",
    "the api key expired",
    "with password protection",
    "the bearer of bad news",
    "pwd = ${DB_PASSWORD}",
    "auth: true",
    "credentials = None",
    "secret_key = <your key>",
    "pass = os.environ['PASS']",
)


class Example(NamedTuple):
    """A training text and the (start, end) spans of its secrets, in code points."""

    text: str
    spans: Sequence[tuple[int, int]]


def generate_examples(
    words: Sequence[str], count: int, random: Random
) -> Iterator[Example]:
    """Generate prose or config-style examples that mix benign ``words`` with secrets and hard negatives."""
    words = words or _BENIGN_NAMES
    for _ in range(count):
        is_prose = random.random() < 0.6
        text = ""
        spans = []
        for _ in range(random.randint(1, 8)):
            start = random.randrange(len(words))
            if is_prose:
                text += "".join(
                    f"{word} " for word in words[start : start + random.randint(0, 12)]
                )
            template, value, is_secret = _random_snippet(words, random)
            if is_secret:
                start = len(text) + template.index("{}")
                spans.append((start, start + len(value)))
            text += template.replace("{}", value) + (
                random.choice([" ", " ", ". ", ", ", "\n"]) if is_prose else "\n"
            )
        yield Example(text if random.random() < 0.5 else text.rstrip(), spans)


def _random_snippet(words: Sequence[str], random: Random) -> tuple[str, str, bool]:
    """Return a random template, the value for its placeholder, and whether that value is a secret."""

    def make_config_template(names: Sequence[str]) -> str:
        name = random.choice(names)
        return random.choice(_CONFIG_TEMPLATES).format(
            name.upper() if random.random() < 0.25 else name, "{}"
        )

    match random.choices(
        ["setting", "phrase", "bare", "plain setting", "plain phrase", "mention"],
        [4, 2, 2, 4, 4, 1],
    ):
        case ["setting"]:
            return (
                make_config_template(_SECRET_NAMES),
                random.choice([_random_token, _random_password])(random),
                True,
            )
        case ["phrase"]:
            return (
                random.choice(_SECRET_PHRASES),
                random.choice([_random_token, _random_password])(random),
                True,
            )
        case ["bare"]:
            return "{}", _random_token(random), True
        case ["plain setting"]:
            return (
                make_config_template(_BENIGN_NAMES),
                _random_hard_negative(words, random),
                False,
            )
        case ["plain phrase"]:
            return (
                random.choice(_BENIGN_PHRASES),
                _random_hard_negative(words, random),
                False,
            )
    return "{}", random.choice(_BENIGN_MENTIONS), False


def _random_string(alphabet: str, length: int, random: Random) -> str:
    return "".join(random.choices(alphabet, k=length))


def _random_token(random: Random) -> str:
    """Generate a secret that is identifiable from its format alone."""
    prefix, alphabet, length = random.choice(_TOKEN_FORMATS)
    candidates = [
        prefix + _random_string(alphabet, length, random),
        _random_string(_ALPHANUMERIC, random.randint(24, 64), random),
        _random_string(_BASE64, random.randint(32, 86), random)
        + random.choice(["", "=", "=="]),
        "eyJ"
        + ".".join(
            _random_string(_URL_SAFE, random.randint(17, 60), random) for _ in range(3)
        ),
        "-".join(
            [
                "xoxb",
                *(_random_string(string.digits, 12, random) for _ in range(2)),
                _random_string(_ALPHANUMERIC, 24, random),
            ]
        ),
    ]
    return random.choices(candidates, [8, 2, 2, 1, 1])[0]


def _random_password(random: Random) -> str:
    """Generate a secret that is identifiable only from its context."""
    word = _random_string(string.ascii_lowercase, random.randint(4, 9), random)
    candidates = [
        _random_string(_HEX, random.randint(16, 64), random),
        _random_string(_ALPHANUMERIC, random.randint(8, 24), random),
        _random_string(_ALPHANUMERIC + "!#$%*-_", random.randint(10, 20), random),
        random.choice([word, word.title()])
        + str(random.randint(1, 9999))
        + random.choice(["", "", "!"]),
        str(uuid.UUID(int=random.getrandbits(128))),
    ]
    return random.choices(candidates, [3, 3, 2, 3, 1])[0]


def _random_hard_negative(words: Sequence[str], random: Random) -> str:
    first, second, third = random.choices(words, k=3)
    candidates = [
        first,
        f"{first}_{second}",
        f"{first}-{second}-{third}",
        f"{first}{second.title()}{third.title()}",
        f"{first}{second}{third}".upper(),
        f"{first}{random.randint(1, 512)}",
        f"/{first}/{second}/{third}.txt",
        f"https://example.com/{first}/{second}?page={random.randint(1, 99)}",
        f"{first}.{random.randint(1, 99)}@mail{random.randint(0, 9)}.example.com",
        f"+1 ({random.randint(200, 999)}) 555-{random.randint(1000, 9999)}",
        f"{random.randint(1990, 2030)}-{random.randint(1, 12):02}-{random.randint(1, 28):02}",
        ".".join(str(random.randrange(256)) for _ in range(random.randint(2, 4))),
        _random_string(string.digits, random.randint(1, 19), random),
        _random_string(_HEX, random.choice([6, 7, 8, 12, 32, 40, 64]), random),
        str(uuid.UUID(int=random.getrandbits(128))),
    ]
    return random.choice(candidates)
