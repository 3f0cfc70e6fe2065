"""URL filtering by pattern rules, looked up by their rarest literal token.

A rule has a host part and a path part. The host part fits a host and all its
subdomains; the path part fits every path that starts with it; ``*`` in either
stands for any characters. Running every rule's regular expression on every
URL costs rules x URLs. Instead each rule is filed under the one of its literal
tokens that the fewest URLs hold, a URL's own tokens fetch the few rules filed
under them, and only those run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.text import with_columns

TOKEN = re.compile(r"[a-z0-9]+")
MAX_RULES = 200_000


@dataclass(frozen=True)
class Rule:
    verdict: str  # "allow" or "block"
    pattern: str  # host/path; the part before the first "/" is the host's

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "".join(self.pattern.partition("/")[1:])

    def expression(self) -> str:
        """Regular expression over host, line feed, path."""
        host, path = (".*".join(map(re.escape, x.split("*"))) for x in (self.host, self.path))
        return rf"(?s)(?:[^\n]*\.)?{host}\n{path}"

    def tokens(self) -> set[str]:
        """Tokens that stand whole in every URL the rule fits: none that
        touches a wildcard or the open end of the path."""
        marked = self.host.lower() + "/\0" + self.path.lower() + "*"
        found = TOKEN.finditer(marked)
        return {
            m[0] for m in found
            if marked[m.end()] != "*" and (m.start() == 0 or marked[m.start() - 1] != "*")
        }


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def _tokens(host: str, path: str) -> set[str]:
    return set(TOKEN.findall(f"{host}/{path}".lower()))


def token_counts(urls: DataFrame, tokens: set[str], url: str = "url") -> dict[str, int]:
    """How many URLs hold each of ``tokens``, over all rows. The result has one
    entry for each token of a rule at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys(tokens, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for token in _tokens(*split_url(text)) & tokens:
                    counts[token] += 1
        yield pa.RecordBatch.from_pydict({"token": list(counts), "n": list(counts.values())})

    counted = urls.select(F.col(url)).mapInArrow(count, "token string, n long")
    return {r["token"]: r["n"] for r in counted.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def index_rules(rules: list[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; under "" those without a literal token,
    which every URL tries."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; the index is sent to every task and holds {MAX_RULES}")
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        token = min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")
        index.setdefault(token, []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", url: str = "url", general: Sequence[Rule] = ()) -> DataFrame:
    """``pages`` with host, path, rule (the pattern that decided, or null) and
    verdict (the rule's, or ``default``). Of several fitting rules the longest
    pattern decides; of equally long ones, ``block`` and then the first by text.

    Where none of ``rules`` fits, the ``general`` ones set the verdict in the
    same way, and ``rule`` stays null.

    A null URL or one without ``://`` has an empty host and path. Rows are kept
    one for one, repeated ones too; input columns named like an added one are
    replaced.
    """
    added = {"host": "string", "path": "string", "rule": "string", "verdict": "string"}
    pages = pages.drop(*(c for c in added if c != url))
    own, every = set(rules), list(dict.fromkeys([*rules, *general]))
    index = index_rules(every, token_counts(pages, set().union(*(r.tokens() for r in every)), url))
    schema = with_columns(pages.schema, added)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {r: re.compile(r.expression()) for found in index.values() for r in found}
        for batch in batches:
            rows = []
            for text in batch.column(url).to_pylist():
                host, path = split_url(text)
                fits = [
                    rule
                    for token in _tokens(host, path) | {""}
                    for rule in index.get(token, ())
                    if compiled[rule].match(f"{host}\n{path}")
                ]
                best = min(fits, key=lambda r: (r not in own, -len(r.pattern), r.verdict != "block", r.pattern), default=None)
                rows.append((host, path, best.pattern if best in own else None, best.verdict if best else default))
            columns = zip(*rows, strict=True) if rows else ([] for _ in added)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(list(c), pa.string()) for c in columns)],
                names=[*batch.schema.names, *added],
            )

    return pages.mapInArrow(judge, schema)
