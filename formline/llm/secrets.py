"""Secrets in texts: fixed patterns, and a random field that finds what they miss.

The field tags tokens as begin of a secret, inside one, or outside, by their
shape, the words before them and what kind of file the text looks like. Long tokens
can be part of a secret, and so can tokens of any length that follow ':', '=' or a
word for credentials. All others are outside, so the best tags of a text are those
of its runs of such tokens, each decoded on its own.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.crf import Labelled, LinearChain

#: The fixed kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "tagged")
NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

OUTSIDE, BEGIN, INSIDE = range(3)
#: Signs that end a Base64 value; a '=' before anything else parts a name from its value.
PADDING = r"""(?:={1,2}(?=["']?(?:[\s,;)\]}]|$)))?"""
#: A token that can be part of a secret wherever it stands.
LONG = re.compile(r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.-]{16,}(?![@A-Za-z0-9])" + PADDING)
CREDENTIALS = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "key", "credential", "bearer", "auth")
CREDENTIAL = rf"(?:{'|'.join(CREDENTIALS)})[a-z]*"
#: A value up to white space, a quote or the next name; it may hold any other sign.
VALUE = r"""((?:(?!&\w+=)[^\s"'`<>,;:=])+(?<![.)\]}]))""" + PADDING
ASSIGNED = re.compile(r"""[:=][\x20\t]*["'`]?""" + VALUE)
NAMED = re.compile(CREDENTIAL + r"""["'`]?[\x20\t]+(?:is[\x20\t]+)?["'`]?""" + VALUE, re.IGNORECASE)
#: What stands before a value that a credential's name introduces.
INTRODUCED = re.compile(f"({CREDENTIAL})" + r"""["'`]?\s*(is\s|[:=])?\s*["'`]?$""", re.IGNORECASE)
WORD = re.compile(r"[A-Za-z]+|[:=@/]")
CODE = re.compile(r"[{};]\s*$|^\s*(?:import|def|export|set)\b|^\s*[A-Za-z_]+\s*=", re.MULTILINE)
#: Characters before a token in which its neighbouring words are read.
BEFORE = 48

Span = tuple[int, int, int]
#: Start and end of a token.
Place = tuple[int, int]


def fixed_spans(text: str) -> list[Span]:
    """Start, kind and end of all matches of the fixed patterns, in order."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _features(text: str, token: Place, code: bool) -> list[str]:
    start, end = token
    value, before = text[start:end], text[max(0, start - BEFORE) : start]
    kinds = (any(map(str.islower, value)), any(map(str.isupper, value)), any(not c.isalnum() for c in value))
    digits = sum(map(str.isdigit, value)) / len(value)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:], strict=False)) / len(value)
    near = [w.lower() for w in WORD.findall(before)][-3:]
    name = INTRODUCED.search(before)
    named = "no" if name is None else "assigned" if name[2] else "beside"
    size = sum(len(value) >= least for least in (4, 6, 8, 12, 16, 20))
    plain = value.isalpha() and value[1:] == value[1:].lower()
    return [
        "any",
        f"length {min(len(value) // 8, 8)}",
        f"kinds {kinds}",
        f"digits {round(digits * 5)}",
        f"turns {round(turns * 5)}",
        f"dots {min(value.count('.'), 3)} dashes {min(value.count('-'), 5)} slashes {min(value.count('/'), 3)}",
        f"start {re.sub('[0-9]', '0', value[:3])}",
        f"quoted {text[start - 1 : start] in ('"', "'")}",
        f"code {code}",
        f"name {text[end : end + 1] in ('=', ':')}",
        f"mail {'@' in value and '.' in value.rpartition('@')[2]}",
        f"named {named} size {size} plain {plain} digits {min(round(digits * 5 + 0.4), 5)}",
        f"named {named} plain {plain} kinds {kinds}",
        *([] if name is None else [f"named {name[1].lower()} plain {plain}"]),
        *(f"near {w}" for w in near),
    ]


def _tokens(text: str) -> list[Place]:
    """All tokens that can be secret, in order; of those that overlap, the first."""
    places = [m.span() for m in LONG.finditer(text)]
    places += [(m.start(1), m.end()) for m in ASSIGNED.finditer(text)]
    lowered = text.lower()
    if any(name in lowered for name in CREDENTIALS):
        places += [(m.start(1), m.end()) for m in NAMED.finditer(text)]
    tokens: list[Place] = []
    for start, end in sorted(places, key=lambda place: (place[0], -place[1])):
        if not tokens or start >= tokens[-1][1]:
            tokens.append((start, end))
    return tokens


def token_runs(text: str) -> Iterator[list[Place]]:
    """Runs of tokens that can be secret; only white space lies within a run."""
    run: list[Place] = []
    for token in _tokens(text):
        if run and not text[run[-1][1] : token[0]].isspace():
            yield run
            run = []
        run.append(token)
    if run:
        yield run


def looks_like_code(text: str) -> bool:
    """Whether several lines of a text are written like code."""
    return len(CODE.findall(text)) > 2


def training_texts(count: int = 1200) -> Iterator[tuple[str, list[str]]]:
    """Made-up lines with the secrets that they hold; half of them hold only look-alikes."""
    pick = random.Random(4)
    some = lambda letters, low, high: "".join(pick.choices(letters, k=pick.randint(low, high)))
    mixed, upper, hexed = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, "0123456789abcdef"
    words = ("the", "and", "please", "see", "for", "run", "with", "die", "und", "les", "para", "note", "item", "page")
    for _ in range(count):
        filler = " ".join(pick.choices(words, k=pick.randint(0, 6)))
        secret = pick.choice(
            [some(mixed, 20, 64), "sk-" + some(mixed, 24, 48), "ghp_" + some(mixed, 36, 36), some(mixed + "+/", 40, 64) + "=", some(upper, 20, 32), some(string.ascii_letters, 20, 40)]
        )
        kind = pick.random()
        if kind < 0.2:
            # A password that someone chose: a word with digits or signs, or at least eight letters.
            word = some(string.ascii_lowercase, 3, 8)
            chosen = pick.choice(
                [
                    word.capitalize() + some(string.digits, 1, 4), word + some(string.digits, 1, 4), some(mixed, 6, 15) + some(string.digits, 1, 1),
                    word[:2].capitalize() + some(string.digits, 1, 1) + word[2:] + some(string.digits, 1, 1) + some(string.ascii_lowercase, 2, 4),
                    word.capitalize() + pick.choice("!@#$%&*") + some(mixed, 3, 6), some(string.ascii_lowercase, 8, 16), some(string.ascii_letters, 9, 20),
                ]
            )
            named = ["pwd: ", "pwd=", "passwd = ", "password: ", "passphrase: ", "credentials: ", "auth=", "secret: ", "PASSWORD="]
            if not chosen.isalpha():
                named += ["password is ", "password ", "pwd ", "passcode "]
            quote = pick.choice(["", "", '"'])
            yield f"{filler} {pick.choice(named)}{quote}{chosen}{quote} {filler}", [chosen]
        elif kind < 0.4:
            # Plain words and numbers beside names of credentials, and values of other names.
            word, number = some(string.ascii_lowercase, 2, 12), some(string.digits, 1, 6)
            credential = pick.choice(["password", "secret", "token", "key", "credentials", "auth", "pwd", "bearer", "passphrase"])
            other = pick.choice(["note", "name", "see", "time", "id", "x", "page", "color", "version", "count", "mail", "https", "Re", "user", "def", "size", "key", "key"])
            value = pick.choice(
                [
                    word, word.capitalize(), number, f"{word}.{some(string.ascii_lowercase, 2, 6)}", f"{number}.{number}", f"{word}{number[:2]}", f"{word}_{word}()",
                    f"{word}.{word}{number[:1]}@mail{number[:1]}.example.com", f"//www.{word}.com/{word}/{number}", f"/{word}/{word}.txt", f"#{some(hexed, 6, 6)}",
                ]
            )
            beside = f"{credential} {word}"
            short = f"{credential}{pick.choice([': ', '=', ' = '])}{pick.choice([word[:7], number[:3]])}"
            yield f"{filler} {pick.choice([beside, short, *[other + pick.choice([': ', '=', ' = ', ':']) + value] * 3])} {filler}", []
        elif kind < 0.7:
            name = pick.choice(["password: ", "secret=", "Authorization: Bearer ", "key = ", "credential ", "private key ", "auth_token=", "pwd="])
            quote = pick.choice(["", '"'])
            values = [secret] if pick.random() < 0.8 else [secret, some(mixed, 24, 64) + "7"]
            yield f"{filler} {name}{quote}{' '.join(values)}{quote} {filler}", values
        else:
            other = pick.choice(
                [
                    "https://www.example.com/" + some(string.ascii_lowercase, 5, 12) + "/" + some(string.digits, 3, 6),
                    some(string.ascii_lowercase, 4, 9) + "." + some(string.digits, 2, 4) + ".mail." + some(string.ascii_lowercase, 5, 9),
                    "-".join(some(hexed, n, n) for n in (8, 4, 4, 4, 12)),
                    some(string.digits, 16, 24),
                    "2024-05-11T" + some(string.digits, 2, 2) + ".00.00.000",
                    some(string.ascii_lowercase, 12, 20) + "-" + some(string.digits, 1, 4),
                    "/usr/lib/" + some(string.ascii_lowercase, 6, 10) + "/v" + some(string.digits, 1, 2) + ".txt",
                    some(string.ascii_lowercase, 14, 24) + some(string.digits, 1, 2),
                    some(string.ascii_lowercase, 16, 40),
                    pick.choice("-_./").join(some(string.ascii_lowercase, 3, 9) for _ in range(pick.randint(3, 8))),
                    "".join(some(string.ascii_lowercase, 3, 9).capitalize() for _ in range(pick.randint(3, 6))),
                    pick.choice("-_=.") * pick.randint(16, 60),
                ]
            )
            yield f"{filler} {pick.choice(['', 'id ', 'see ', 'version ', 'commit ', 'call '])}{other} {filler}", []


@lru_cache(maxsize=1)
def secret_tagger() -> LinearChain:
    """The field, trained on the made-up lines."""
    labelled: list[Labelled] = []
    for text, secrets in training_texts():
        code = looks_like_code(text)
        for run in token_runs(text):
            values = [text[start:end] for start, end in run]
            inside = [v.strip(".") in secrets or v in secrets for v in values]
            labels = [(INSIDE if i and inside[i - 1] else BEGIN) if hit else OUTSIDE for i, hit in enumerate(inside)]
            labelled.append(([_features(text, token, code) for token in run], labels))
    return LinearChain.trained(labelled, 3)


def _outside(text: str, tagged: Place, fixed: list[Span]) -> Iterator[Span]:
    """The parts of a tagged secret that no fixed span covers, unless they hold only signs or white space."""
    start, end = tagged
    for s, _, e in [*fixed, (end, 0, end)]:
        part = text[start : min(s, end)]
        if any(map(str.isalnum, part)):
            yield start + len(part) - len(part.lstrip()), 3, start + len(part.rstrip())
        start = max(start, e)


def secret_spans(text: str, tagger: LinearChain) -> list[Span]:
    """All spans of a text in order; tagged ones leave out what a fixed one covers."""
    spans = fixed_spans(text)
    found: list[Place] = []
    code = None
    for run in token_runs(text):
        if all(any(s <= start and end <= e for s, _, e in spans) for start, end in run):
            continue
        code = looks_like_code(text) if code is None else code
        labels = tagger.decode(tagger.scores([_features(text, token, code) for token in run]))
        for (start, end), label in zip(run, labels, strict=True):
            if label == BEGIN or (label == INSIDE and not found):
                found.append((start, end))
            elif label == INSIDE:
                found[-1] = (found[-1][0], end)
    return sorted(spans + [part for tagged in found for part in _outside(text, tagged, spans)])


def with_secrets(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans of every text as an array of (kind, start, end).

    Starts and ends count code points, ends exclusive. Null and empty texts have none.
    """
    tagger = secret_tagger()

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t or "", tagger)] for t in batch])

    return texts.withColumn("secrets", find(F.col(text)))


def without_secrets(texts: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mark``; spans that overlap become one."""
    tagger = secret_tagger()

    @F.pandas_udf("string")
    def hide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if t is None else _hidden(t, secret_spans(t, tagger), mark) for t in batch], dtype=object)

    return texts.withColumn(text, hide(F.col(text)))


def _hidden(text: str, spans: list[Span], mark: str) -> str:
    parts, end = [], 0
    for start, _, stop in spans:
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the fixed kinds, and all spans."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    return with_secrets(documents).select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(written(fixed).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def _count(kind: str):
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
