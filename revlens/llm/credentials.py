"""Find credentials in texts, also those whose parts only mean something together.

Strong parts (an assigned secret, an access identifier, a long hexadecimal
string) are reported wherever they stand.  Weak parts (a login name, an opaque
token, an endpoint) are common in harmless text, so they are reported only when
a part that complements them lies within the same scope of characters.  Parts
are joined as intervals: by text and stretch of text first, by distance second.

Only DataFrame functions are used.  Texts are read once; what is shuffled are
the parts found in them.  Null and empty texts have no parts.  Rows that repeat
both id and text share one set of spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters between two parts that may still belong to one credential.
SCOPE = 200
MASK = "[SECRET]"


@dataclass(frozen=True)
class Kind:
    """A kind of part: its pattern, the group and length that count, and what complements it."""

    name: str
    pattern: str
    role: str
    group: int = 0
    least: int = 1
    #: Roles of which one must be near; none for strong parts.
    needs: tuple[str, ...] = ()


#: In the order in which spans that begin together are listed.
KINDS = (
    Kind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "secret", 2, 8,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", "identifier", 0, 16),
    # A run of 32 or more is the same span as a whole run that is kept if it has 32.
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", "secret", 0, 32),
    Kind(
        "login",
        r"""(?i:user_?name|user_?id|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]+""",
        "identifier", 0, 1, ("secret", "opaque"),
    ),
    Kind(
        "opaque",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,39}[0-9])(?=[a-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
        "opaque", 0, 40, ("identifier",),
    ),
    Kind("endpoint", r"""https?://[^\s"'<>]+""", "endpoint", 0, 1, ("secret", "identifier")),
)
BASE = tuple(kind for kind in KINDS if not kind.needs)


def _scan(place: int, kind: Kind):
    """(kind, gaps, found): lengths of the text between matches, and of the matches and their value."""
    found = F.transform(
        F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0)),
        lambda m: F.struct(
            F.char_length(m).alias("chars"),
            F.char_length(F.regexp_extract(m, kind.pattern, kind.group) if kind.group else m).alias("value"),
        ),
    )
    gaps = F.transform(F.split("text", kind.pattern, -1), F.char_length)
    return F.when(F.col("text").rlike(kind.pattern), F.struct(F.lit(place).alias("kind"), gaps.alias("gaps"), found.alias("found")))


def scan_parts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keys, parts): every row's (doc_id, content), and all parts as (doc_id, content, kind, start, stop).

    Positions count characters; ``stop`` is exclusive.
    """
    scanned = docs.select(
        "doc_id",
        F.xxhash64("text").alias("content"),
        F.array_compact(F.array(*[_scan(place, kind) for place, kind in enumerate(KINDS)])).alias("kinds"),
    ).checkpoint()
    each = scanned.select("doc_id", "content", F.explode("kinds").alias("k"))
    matches = each.select(
        "doc_id", "content", F.col("k.kind").alias("kind"), "k.gaps", F.posexplode("k.found").alias("place", "match")
    ).select("doc_id", "content", "kind", "place", F.get("gaps", F.col("place")).alias("gap"), "match.chars", "match.value")
    running = Window.partitionBy("doc_id", "content", "kind").orderBy("place")
    least = F.element_at(F.array(*[F.lit(kind.least) for kind in KINDS]), F.col("kind") + 1)
    parts = (
        matches.distinct()
        .withColumn("stop", F.sum(F.col("gap") + F.col("chars")).over(running))
        .filter(F.col("value") >= least)
        .select("doc_id", "content", "kind", (F.col("stop") - F.col("chars")).alias("start"), "stop")
    )
    return scanned.select("doc_id", "content"), parts


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Strong parts, and the weak ones that have a complement within ``scope`` characters.

    Both sides are laid over stretches of ``scope`` characters, so a part meets
    only parts of its own text and neighbourhood.
    """
    weak = [place for place, kind in enumerate(KINDS) if kind.needs]
    pairs = [
        (place, other)
        for place in weak
        for other, kind in enumerate(KINDS)
        if kind.role in KINDS[place].needs
    ]
    stretch = lambda first, last: F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope))).alias("stretch")
    near = parts.filter(F.col("kind").isin(weak)).select(
        "*", stretch(F.greatest(F.col("start") - scope, F.lit(0)), F.col("stop") + scope)
    ).alias("w")
    others = parts.select("*", stretch(F.col("start"), F.col("stop"))).alias("o")
    complement = F.array(*[F.lit(place * len(KINDS) + other) for place, other in pairs])
    linked = near.join(
        others,
        F.col("w.doc_id").eqNullSafe(F.col("o.doc_id"))
        & F.col("w.content").eqNullSafe(F.col("o.content"))
        & (F.col("w.stretch") == F.col("o.stretch"))
        & F.array_contains(complement, F.col("w.kind") * len(KINDS) + F.col("o.kind"))
        & (F.col("o.start") <= F.col("w.stop") + scope)
        & (F.col("w.start") <= F.col("o.stop") + scope),
        "left_semi",
    )
    return parts.filter(~F.col("kind").isin(weak)).unionByName(linked.drop("stretch").distinct())


def spans_by_text(keys: DataFrame, spans: DataFrame) -> DataFrame:
    """(doc_id, content, spans) for every row: its spans by start, then kind."""
    grouped = spans.groupBy("doc_id", "content").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "stop"))).alias("spans")
    ).alias("g")
    same = F.col("k.doc_id").eqNullSafe(F.col("g.doc_id")) & F.col("k.content").eqNullSafe(F.col("g.content"))
    none = F.array().cast("array<struct<start:bigint,kind:int,stop:bigint>>")
    return keys.alias("k").join(grouped, same, "left").select("k.*", F.coalesce("g.spans", none).alias("spans"))


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, content, spans) of every row of (doc_id, text)."""
    keys, parts = scan_parts(docs)
    return spans_by_text(keys, link_parts(parts, scope))


def span_list(spans) -> F.Column:
    """Spans as text: kind:start:stop, separated by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
    )


def mask_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """All columns of ``docs`` with every credential in ``text`` replaced by ``MASK``.

    Overlapping spans are masked as one.  Rows and all other columns stay.
    """
    _, parts = scan_parts(docs)
    spans = link_parts(parts, scope)
    by_start = Window.partitionBy("doc_id", "content").orderBy("start", "stop")
    reach = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    whole = (
        spans.withColumn("new", F.when(F.col("start") < reach, 0).otherwise(1))
        .withColumn("run", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "content", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc_id", "content")
        .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
        .alias("m")
    )
    rows = docs.alias("d").join(
        whole,
        F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.xxhash64("d.text") == F.col("m.content")),
        "left",
    )
    kept = F.expr(
        f"""concat(array_join(transform(m.spans, (s, i) -> concat(
              substring(d.text, cast(if(i = 0, 0, m.spans[i - 1].stop) + 1 as int),
                        cast(s.start - if(i = 0, 0, m.spans[i - 1].stop) as int)), '{MASK}')), ''),
            substring(d.text, cast(element_at(m.spans, -1).stop + 1 as int)))"""
    )
    masked = F.when(F.col("m.spans").isNull(), F.col("d.text")).otherwise(kept)
    return rows.select(*[masked.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
