"""Finding secrets: known shapes, and random strings that look like no word.

Three patterns find secrets by their shape. Beyond those, two character Markov
models, one of random strings and one of ordinary identifiers, score every long
unbroken string; where the log-likelihood ratio favours the random model, the
string is reported too. Everything is built from Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kind -> (pattern, group whose length counts, least length), in the order in
#: which spans at one position are listed.
SHAPES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: Patterns that hold in a text wherever the shape above yields a span; cheap
#: enough to try on every text.
HINTS = {"assign": SHAPES["assign"][0], "access": r"AKIA[A-Z0-9]{12}", "hex": r"[0-9a-f]{32}"}
RANDOM = "random"
KINDS = [*SHAPES, RANDOM]
DRAWN = 20
STRING = r"[A-Za-z0-9+/_=-]{20,}"
#: Characters of such strings lie between "+" and "z".
FIRST, WIDTH = ord("+"), ord("z") - ord("+") + 1
SPANS = "array<struct<start:int,kind_no:int,end:int>>"


def _spans(text: Column, pattern: str, hint: str, kind: str, keep) -> Column:
    """Leftmost non-overlapping matches for which ``keep(match)`` holds, as
    spans in code points. The text between matches gives their positions."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.length(F.coalesce(piece["hit"], F.lit("")))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"))
        spans = F.when(F.coalesce(keep(piece["hit"]), F.lit(False)), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(pieces, start, step, lambda done: done["spans"])
    return F.when(text.rlike(hint), found).otherwise(F.array().cast(SPANS))


def base_spans(text: Column, kind: str) -> Column:
    pattern, group, least = SHAPES[kind]
    value = lambda hit: F.regexp_extract(hit, pattern, group) if group else hit
    # Runs of hex digits abound in prose; those too short never count, and
    # leaving them to the gaps changes no position.
    pattern_here = r"[0-9a-f]{32,}" if kind == "hex" else pattern
    return _spans(text, pattern_here, HINTS[kind], kind, lambda hit: F.length(value(hit)) >= least)


def _codes(string: Column) -> Column:
    return F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST)


def labelled_strings(documents: DataFrame, text: str = "text") -> DataFrame:
    """Samples to train on: ``string`` and ``is_random``.

    Ordinary identifiers are strings of 6 characters or more: all those around
    known secrets, where telling them apart matters most, and up to ``DRAWN``
    in a row from a place drawn in every other document. Random strings are the
    known secrets, and digests written in hex, upper-case hex and base64: of
    every string around known secrets, and of one from every other document.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    marked = reduce(lambda a, b: a | b, (F.col("_t").rlike(h) for h in HINTS.values()))
    texts = documents.select(body.alias("_t")).select(
        marked.alias("marked"), F.regexp_extract_all("_t", F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0)).alias("all")
    )
    place = F.pmod(F.xxhash64("all"), F.greatest(F.size("all") - DRAWN + 1, F.lit(1))).cast("int") + 1
    strings = texts.select("marked", F.posexplode(F.when(F.col("marked"), F.col("all")).otherwise(F.slice("all", place, DRAWN))).alias("at", "string"))
    known = F.col("string").rlike(r"^(AKIA[A-Z0-9]{12,}|[0-9a-fA-F]{32,})$")
    digest = lambda salt: F.sha2(F.concat("string", F.lit(salt)), 256)
    made = [digest(""), F.upper(digest("")), *(F.base64(F.unhex(digest(salt))) for salt in "abcdef")]
    ordinary = F.struct("string", F.lit(False).alias("is_random"))
    return strings.select(
        F.explode(
            F.when(known, F.array(F.struct("string", F.lit(True).alias("is_random")))).otherwise(
                F.when(F.col("marked") | (F.col("at") == 0), F.array(ordinary, *(F.struct(m.alias("string"), F.lit(True).alias("is_random")) for m in made)))
                .otherwise(F.array(ordinary))
            )
        ).alias("s")
    ).select("s.*")


def train(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of every pair of neighbouring
    characters: ``WIDTH`` x ``WIDTH`` values, all 0 if there are no samples."""
    codes = samples.where(F.col("string").rlike(r"^[+-z]{2,}$")).select("is_random", _codes(F.col("string")).alias("c"))
    pairs = codes.select(
        "is_random",
        F.explode(F.zip_with(F.slice("c", 1, F.size("c") - 1), F.slice("c", 2, F.size("c") - 1), lambda a, b: a * WIDTH + b)).alias("pair"),
    )
    counts = {(r["is_random"], r["pair"]): r["n"] for r in pairs.groupBy("is_random", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}
    if {True, False} - {label for label, _ in counts}:
        return [0.0] * (WIDTH * WIDTH)
    from math import log

    row = {(label, a): sum(counts.get((label, a * WIDTH + b), 0) for b in range(WIDTH)) for label in (True, False) for a in range(WIDTH)}
    chance = lambda label, a, b: (counts.get((label, a * WIDTH + b), 0) + smoothing) / (row[label, a] + smoothing * WIDTH)
    return [round(log(chance(True, a, b) / chance(False, a, b)), 2) for a in range(WIDTH) for b in range(WIDTH)]


def log_ratio(string: Column, ratios: list[float]) -> Column:
    """Sum of ``ratios`` over the neighbouring characters of a string."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    step = lambda done, code: F.struct(
        code.alias("last"),
        (done["sum"] + F.when(done["last"] >= 0, F.get(table, done["last"] * WIDTH + code)).otherwise(0.0)).alias("sum"),
    )
    return F.aggregate(_codes(string), start, step, lambda done: done["sum"])


def blank(text: Column, spans: Column) -> Column:
    """The text with blanks in the place of all sorted spans, at equal length."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        hidden = F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(done["at"], span["start"]), F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], F.array(gap, hidden)).alias("out"))

    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def find_secrets(documents: DataFrame, ratios: list[float], text: str = "text", margin: float = 5.0) -> DataFrame:
    """``documents`` with ``found``: all spans, an array of (start, kind_no,
    end) sorted in this order. Positions count code points from 0, ends are
    exclusive, ``kind_no`` is a position in ``KINDS``.

    Spans found by shape are cut out first. A long string that is left is
    reported as random if its log-likelihood ratio exceeds ``margin``. A null
    text has none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = documents.withColumn("_base", F.concat(*(base_spans(body, kind) for kind in SHAPES)))
    known = known.withColumn("_rest", blank(body, F.array_sort("_base")))
    random = _spans(F.col("_rest"), STRING, STRING, RANDOM, lambda hit: log_ratio(hit, ratios) > margin)
    return known.withColumn("found", F.array_sort(F.concat("_base", random))).drop("_base", "_rest")


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = (span["start"] >= done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], F.array(gap, F.lit(mark)))).otherwise(done["out"]).alias("out"),
        )

    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))
