"""Document fingerprints from closed syncmers.

A text is read as a row of tokens: words, and for longer runs without white
space, as in Chinese or Japanese, the piece that starts at each character. A run of
``k`` tokens is a closed syncmer if the smallest hash among its inner runs of
``s`` tokens belongs to the first or the last of them. The choice depends on
the run alone, never on what stands around it, so a passage picks the same
anchors wherever it occurs. Every anchor is kept with its position, and texts
are compared over all of them; a fingerprint is a short digest of the smallest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 16


@dataclass(frozen=True)
class Syncmers:
    """``k`` tokens per run, ``s`` per inner run, tokens of at most ``piece`` characters, ``size`` hashes in a digest."""

    k: int = 4
    s: int = 2
    piece: int = 8
    size: int = 64


def add_anchors(df: DataFrame, text: str, name: str, rule: Syncmers = Syncmers()) -> DataFrame:
    """Add ``name``: every anchor of column ``text`` in order, as ``at`` (the number of its first token, from 0) and
    ``hash`` (32 bits).

    A text with fewer than ``k`` tokens has one anchor, all its tokens. A null
    or blank text has none, and an empty array.
    """
    tokens, inner = f"{name}__tokens", f"{name}__inner"
    # Looks ahead only, so pieces overlap; never from inside a surrogate pair.
    piece = rf"(?!\p{{Cs}})(?=(\S{{{rule.piece}}}|(?<!\S)\S+))"
    pieces = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(piece), F.lit(1))
    df = df.withColumn(tokens, F.transform(pieces, lambda t: F.xxhash64(t)))

    def run(column: str, length: int, at: Column) -> list[Column]:
        return [F.get(F.col(column), at + i) for i in range(length)]

    whole = F.size(tokens) >= rule.k
    starts = F.greatest(F.size(tokens) - rule.s + 1, F.lit(0))
    df = df.withColumn(
        inner,
        F.when(whole, F.transform(F.slice(tokens, 1, starts), lambda _, i: F.xxhash64(*run(tokens, rule.s, i)))),
    )
    width = rule.k - rule.s + 1

    def anchor(first: Column, i: Column) -> Column:
        last = F.get(F.col(inner), i + width - 1)
        between = run(inner, width - 2, i + 1)
        edge = F.least(first, last)
        chosen = F.lit(True)
        for other in between:
            chosen = chosen & (edge <= other)
        return F.when(chosen, placed(i, F.xxhash64(first, *between, last)))

    anchors = F.transform(F.slice(inner, 1, F.size(tokens) - rule.k + 1), anchor)
    short = F.when(F.size(tokens) > 0, F.array(placed(F.lit(0), F.xxhash64(tokens))))
    found = F.array_compact(F.when(whole, anchors).otherwise(short))
    return df.withColumn(name, F.coalesce(found, F.array().cast("array<struct<at:int,hash:bigint>>"))).drop(tokens, inner)


def placed(at: Column, found: Column) -> Column:
    return F.struct(at.alias("at"), F.shiftrightunsigned(found, 32).alias("hash"))


def digest(hashes: Column | str, size: int = Syncmers.size) -> Column:
    """The ``size`` smallest of distinct hashes, in order."""
    return F.slice(F.sort_array(hashes), 1, size)


def add_fingerprint(df: DataFrame, text: str, name: str, rule: Syncmers = Syncmers()) -> DataFrame:
    """Add ``name``: the sorted array of the smallest anchor hashes of column ``text``."""
    anchors = f"{name}__anchors"
    df = add_anchors(df, text, anchors, rule)
    return df.withColumn(name, digest(F.array_distinct(f"{anchors}.hash"), rule.size)).drop(anchors)


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct anchor hashes that two texts have in common, 0 to 1; 1 for two texts without any."""
    shared, both = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return (shared + (both == 0).cast("int")) / F.greatest(both - shared, F.lit(1))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hex digits per hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def with_next_row(df: DataFrame, key: str, carried: list[str], rows_per_block: int = 1000) -> DataFrame:
    """Add ``next_<column>`` for each carried column: its value in the next row by descending ``key``.

    The row after the last is the first. Rows of equal keys follow each other
    in the order of the first carried column's hash; a null key comes last.

    The keys are cut into blocks at values that occur in them, so the highest
    row of each block is known before the shuffle. It is sent to the block
    above as well, where it stands behind the last row. Every row thus finds
    its neighbour inside its own block, in one shuffle, and no task sees more
    than its blocks.
    """
    rank = F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63)))
    count, top = df.agg(F.count(F.lit(1)), F.max(rank)).first()
    blocks = min(MAX_BLOCKS, max(1, count // rows_per_block))
    cuts = []
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        cuts = sorted({c for c in df.agg(F.percentile_approx(rank, shares, 100 * blocks)).first()[0] if c < top})
    ends = F.from_json(F.lit(json.dumps([*cuts, top or 0])), "array<bigint>")

    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length() + 1))])
    block = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(ends, at + step - 1) < F.col("__rank"), at + step).otherwise(at),
    )
    above = F.when(F.col("__block") == len(cuts), F.lit(0)).otherwise(F.col("__block") + 1)
    places = F.when(
        F.col("__rank") == F.get(ends, F.col("__block")),
        F.array(F.struct(F.col("__block").alias("b"), F.lit(0).alias("guest")), F.struct(above.alias("b"), F.lit(1).alias("guest"))),
    ).otherwise(F.array(F.struct(F.col("__block").alias("b"), F.lit(0).alias("guest"))))
    dealt = (
        df.withColumn("__rank", rank)
        .withColumn("__block", block)
        .withColumn("__place", F.explode(places))
        .withColumn("__b", F.col("__place.b"))
        .withColumn("__guest", F.col("__place.guest"))
        .withColumn("__tie", F.xxhash64(carried[0]))
        .drop("__place", "__block")
    )
    order = Window.partitionBy("__b").orderBy("__guest", F.desc("__rank"), "__tie")
    following = F.lead(F.struct(*carried)).over(order)
    found = dealt.withColumn("__next", following).where(F.col("__guest") == 0)
    return found.withColumns({f"next_{c}": F.col(f"__next.{c}") for c in carried}).drop(
        "__rank", "__b", "__guest", "__tie", "__next"
    )


def edit_sensitivity(documents: DataFrame, rule: Syncmers = Syncmers()) -> DataFrame:
    """Find the anchors of every document and of a half-replaced copy of it, and compare them.

    The copy's last ``floor(n_chars / 2)`` characters are replaced by the first
    as many of the next document by descending ``doc_id``. Fingerprints hold all
    distinct anchor hashes, so likeness can be told from them. A null text counts
    as empty; repeated ids and rows each keep their own row.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_row(texts, "doc_id", ["text"])
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.withColumn("edited", edited)
    for text in ("text", "edited", "next_text"):
        pairs = add_anchors(pairs, text, f"{text}_anchors", rule)
        pairs = pairs.withColumn(f"{text}_hashes", F.array_distinct(f"{text}_anchors.hash"))
    return pairs.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.sort_array("text_hashes")).alias("fingerprint"),
        as_text(F.sort_array("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("text_hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("text_hashes"), F.col("next_text_hashes")).alias("near_next"),
        F.col("text_anchors").alias("anchors"),
    )
