"""Requests of one building, whatever way its address is spelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.functions.zips import normalize_zip
from requestlens.operators.components import connected_components
from requestlens.session import ensure_checkpoint_dir

STREET_KINDS = {
    "AVE": "AVENUE", "BLVD": "BOULEVARD", "CT": "COURT", "DR": "DRIVE", "LN": "LANE",
    "PKWY": "PARKWAY", "PL": "PLACE", "RD": "ROAD", "ST": "STREET",
}


def normalize_address(text: Column | str) -> Column:
    """Upper case, single spaces, and a shortened kind of street at the end written out."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.regexp_replace(F.regexp_replace(F.upper(text), r"\s+", " "), "^ | $", "")
    last = F.substring_index(plain, " ", -1)
    full = F.create_map(*[F.lit(x) for pair in STREET_KINDS.items() for x in pair])[last]
    return F.when(full.isNotNull(), F.concat(F.substring(plain, F.lit(1), F.length(plain) - F.length(last)), full)).otherwise(plain)


def _numbers(address: Column) -> Column:
    return F.filter(F.split(address, " "), lambda word: word.rlike("[0-9]"))


def _address_parts(addresses: DataFrame, edits: int) -> tuple[DataFrame, DataFrame]:
    """Keys of the parts of each address, and of the places in each where parts of another may lie.

    An address is cut into one part more than there may be edits. Of two addresses
    that few edits apart, one part survives with at most as many edits before it as
    parts, and likewise after it. That limits its place from both ends.
    """
    parts, text = edits + 1, F.col("address")
    base = addresses.select("zip", "address", _numbers(text).alias("numbers"), F.length("address").alias("size")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(edits)))
    )
    start = F.floor(F.col("part") * F.col("size") / parts).cast("int")
    length = F.floor((F.col("part") + 1) * F.col("size") / parts).cast("int") - start

    def key(piece):
        return F.xxhash64("zip", "numbers", "part", "size", piece).alias("key")  # equal hashes are compared below

    listed = base.select(key(F.substring(text, start + 1, length)), "zip", "address")
    search = base.withColumn("longer", F.explode(F.sequence(F.lit(0), F.least(F.lit(edits), F.col("size")))))
    search = search.withColumn("size", F.col("size") - F.col("longer"))
    last, shift = F.lit(edits) - F.col("part"), F.col("longer")
    first = F.greatest(start - F.least(F.col("part"), last - shift), F.lit(0))
    search = search.withColumn("from", F.explode(F.sequence(first, start + F.least(F.col("part"), last + shift))))
    return listed, search.select(key(F.substring(text, F.col("from") + 1, length)), F.col("zip").alias("own"), text.alias("other"))


def _similar_addresses(addresses: DataFrame, edits: int) -> DataFrame:
    """Links between the ``node`` structs of two addresses of one ZIP code with equal numbers, at most ``edits`` apart.

    Only addresses that share a part are compared.
    """
    listed, pieces = _address_parts(addresses, edits)
    address, other = F.col("address"), F.col("other")
    near = (F.col("zip") == F.col("own")) & (address != other) & (F.levenshtein("address", "other", edits) >= 0) & (_numbers(address) == _numbers(other))
    found = listed.join(pieces.hint("merge"), "key").where(near)
    return found.select(F.struct("zip", "address").alias("a"), F.struct("zip", other.alias("address")).alias("b")).distinct()


def address_matches(raw: DataFrame, edits: int = 2) -> DataFrame:
    """Each ZIP code and address as exported, with the commonest spelling of its building.

    Addresses of one ZIP code belong to one building when their words with
    digits agree in order and at most ``edits`` characters differ, directly or
    through others. Only addresses with a digit and a usable ZIP code count.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    located = raw.select("unique_key", normalize_zip("incident_zip").alias("zip"), "incident_address").where(
        F.col("zip").isNotNull() & F.col("incident_address").rlike("[0-9]")
    )
    node = F.struct("zip", normalize_address("incident_address").alias("address")).alias("node")
    requests = located.select("unique_key", "incident_address", node).distinct().checkpoint()
    addresses = requests.groupBy("node").agg(F.count_distinct("unique_key").alias("known")).select(
        "node", "node.*", "known"
    ).checkpoint()
    groups = connected_components(_similar_addresses(addresses, edits))
    members = addresses.join(groups.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = members.groupBy("component").agg(F.min(F.struct(-F.col("known"), "address"))["address"].alias("building"))
    named = members.select("node", "component").join(names.hint("merge"), "component").select("node", "building")
    spelled = requests.groupBy("node", "incident_address").agg(F.count_distinct("unique_key").alias("requests"))
    return spelled.join(named.hint("merge"), "node").select(
        F.col("node.zip").alias("incident_zip"), "incident_address", "building", "requests"
    )
