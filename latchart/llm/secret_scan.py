"""Secret scan: fixed patterns, and literals assigned to names that sound secret.

Texts are read as source code or configuration.  A lexer finds strings, names,
elements and assignment signs, from which names are paired with their literals:
`name = literal`, `name: type = literal`, `"name": literal`, joined strings and
`<name>literal</name>`.  A name assigned from another name takes that name's
literal, wherever it is defined, so a secret is found where it is written.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(
    r"""<(?P<tag>[A-Za-z_][\w.-]*+)>(?P<element>[^<>\n]++)</(?P=tag)>
    |(?P<string>"(?:[^"\\\n]|\\.)*+"|(?<!\w)'(?:[^'\\\n]|\\.)*+')
    |(?P<name>[A-Za-z_][\w$]*+(?:[.-][A-Za-z_][\w$]*+)*+)
    |(?P<assign>=>|:=|(?<![=!<>])=(?![=~])|:)
    |(?P<join>\+)|(?P<type>[][|?])|(?P<line>\n)""",
    re.ASCII | re.VERBOSE,
)
#: A value without quotes; what a bracket follows is a call or a lookup.
_BARE = re.compile(r"""[ \t]*+([^\s"'`#;,()\[\]{}<>&|]++)(?![(\[{])""")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PROSE = re.compile(r"[A-Za-z]?[a-z]*(?:[ .,:!?'-]+[A-Za-z]?[a-z]*)*")
#: How much a part of a name, or two parts in a row, says that the value is secret; the best match counts.
NAME_SCORES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.8, "secret": 1.0, "token": 0.9, "credential": 0.9, "credentials": 0.9,
    "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0, "secretkey": 1.0, "auth": 0.6,
}
#: Parts of names may end with these, as in dbpassword.
ENDINGS = ("password", "passwd", "secret", "token")
_SENSITIVE = re.compile("pass|pwd|secret|token|credential|key|auth", re.IGNORECASE)
#: Literals from this score on are reported: name score times bits of information in the literal.
LEAST_SCORE = 20.0
KINDS = ("assign", "access", "hex", "literal")

Span = tuple[str, int, int]


@lru_cache(1 << 16)
def name_score(name: str) -> float:
    """How secret the value of `name` sounds, by its parts: db_pwd, apiKey, AUTH-TOKEN."""
    parts = [x.lower() for x in _PARTS.findall(name)]
    parts += [a + b for a, b in zip(parts, parts[1:], strict=False)] + [x for part in parts for x in ENDINGS if part.endswith(x)]
    return max((NAME_SCORES.get(part, 0.0) for part in parts), default=0.0)


def information(literal: str) -> float:
    """Bits in a literal by the frequencies of its own characters."""
    return sum(-n * math.log2(n / len(literal)) for n in Counter(literal).values())


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _value(text: str, tokens: list[re.Match], at: int) -> list[tuple[int, int] | str]:
    """The value after the assignment sign `tokens[at]`: literals, and names that stand for some."""
    parts, end = [], tokens[at].end()
    while True:
        at += 1
        while parts and at < len(tokens) and tokens[at].lastgroup == "line":
            at += 1
        token = tokens[at] if at < len(tokens) else None
        if token and token.lastgroup == "string" and (parts or not text[end : token.start()].strip(" \t(")):
            parts.append((token.start() + 1, token.end() - 1))
        elif bare := _BARE.match(text, end):
            parts.append(bare[1] if token and token.span() == bare.span(1) and token.lastgroup == "name" else bare.span(1))
        else:
            return parts
        # Strings continue after a plus sign, or directly one after the other.
        following = tokens[at + 1] if at + 1 < len(tokens) else None
        if following and following.lastgroup == "join" and text[token.end() : following.start()].strip() == "":
            at, end = at + 1, following.end()
        elif not (following and following.lastgroup == token.lastgroup == "string" and text[token.end() : following.start()].strip(" \t") == ""):
            return parts


def assigned_literals(text: str) -> Iterator[tuple[str, list[tuple[int, int] | str]]]:
    """Every name that gets a value, with the parts of that value."""
    tokens = list(_TOKEN.finditer(text))
    for i, token in enumerate(tokens):
        if token.lastgroup == "element":
            yield token["tag"], [token.span("element")]
        elif token.lastgroup == "assign" and i:
            value, before = _value(text, tokens, i), i - 1
            if tokens[before].lastgroup in ("name", "string"):
                yield tokens[before][0].strip("\"'"), value
            # In `name: type = value`, the name stands before the type.
            while before and tokens[before].lastgroup in ("name", "type"):
                before -= 1
            if token[0] == "=" and 0 < before < i - 1 and tokens[before][0] == ":" and tokens[before - 1].lastgroup == "name":
                yield tokens[before - 1][0], value


def literal_spans(text: str) -> list[Span]:
    """Literals whose own name, or a name they are assigned to, sounds secret."""
    pairs = list(assigned_literals(text))
    first, latest, found = {}, {}, set()
    for name, value in pairs:
        if value:
            first.setdefault(name, value)
    for name, value in pairs:
        if score := name_score(name):
            spans, open_, seen = [], value[::-1], {name}
            while open_:
                part = open_.pop()
                if not isinstance(part, str):
                    spans.append(part)
                elif part not in seen:
                    seen.add(part)
                    open_.extend((latest.get(part) or first.get(part) or [])[::-1])
            literal = "".join(text[a:b] for a, b in spans)
            if score * information(literal) >= LEAST_SCORE and not _PROSE.fullmatch(literal):
                found.update(("literal", *span) for span in spans)
        latest[name] = value
    return list(found)


def secret_spans(text: str) -> list[Span]:
    """All spans by start, then kind."""
    spans = pattern_spans(text)
    if _SENSITIVE.search(text):
        spans += literal_spans(text)
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [secret_spans(text.as_py() or "") for text in batch.column(1)]
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in spans]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))], ["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each text: doc_id and spans, an array of (kind, start, end) by start.

    Offsets count code points, the end excluded.  `docs` has doc_id and text;
    other columns are ignored.  A null text counts as empty, and empty texts
    have no spans.  Repeated rows give repeated rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, "doc_id long, spans array<struct<kind:string,start:bigint,end:bigint>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents table: counts by kind and the spans as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda x: x["kind"] != "literal")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    counts = {f"n_{kind}": number(kind) for kind in KINDS[:3]}
    return found.select("doc_id", *(n.alias(name) for name, n in counts.items()), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
