"""Even shards that keep linked documents together, by balanced label propagation in DataFrame joins.

Linked documents start with a shard by hash.  In each round, a document asks for the shard that most of its
neighbours name, and a shard takes in whole groups while it has room.  Shards without room are left out of the
next votes, and rounds go on until they bring hardly anything.  Groups that fill a good part of a shard are few; they
get their places first.  Documents without links fill up the shards at the end, so row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed

_BINS = 512
# A group is large from this part of a shard on, so there are at most some hundred large groups.
_LARGE = 1 / 32
# Once no document is let in for the first time, rounds end when one raises the number of neighbours in the same
# shard by less than this part.
_LEAST_GAIN = 0.02


def _bin(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_BINS)).cast("int")


def _numbered(docs: DataFrame, key: str, order: str = "doc_id") -> DataFrame:
    """``docs`` with a gapless ``slot`` from 0 for each ``key``, counted bin by bin so that no task sees a whole key.

    Rows with an equal ``order`` get neighbouring slots.
    """
    bins = docs.groupBy(key, _bin(order).alias("_bin")).count()
    before = bins.select(key, "_bin", (F.sum("count").over(Window.partitionBy(key).orderBy("_bin")) - F.col("count")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(key, "_bin").orderBy(order, "doc_id")) - 1
    return (docs.withColumn("_bin", _bin(order)).withColumn("_n", inside).join(before, [key, "_bin"])
            .withColumn("slot", F.col("_before") + F.col("_n")).drop("_bin", "_n", "_before"))


def _per_shard(values: list[int]) -> Column:
    """The entry of ``values`` for the row's ``shard``."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("shard") + 1)


def place_large_groups(sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """(link, first, end, shard): the largest group first, whole where it fits most tightly, else over the emptiest shards.

    ``room`` is lowered by what is placed.
    """
    plan = []
    for link, rows in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        first = 0
        while first < rows:
            fits = [k for k, free in enumerate(room) if free >= rows - first]
            k = min(fits, key=room.__getitem__) if fits else room.index(max(room))
            end = min(rows, first + room[k])
            plan.append((link, first, end, k))
            room[k] -= end - first
            first = end
    return plan


def _wishes(members: DataFrame, placed: DataFrame, open_shards: list[int]) -> DataFrame:
    """(doc_id, shard, held, to, link): the shard that most neighbours name, and the link that counts most there.

    Only open shards and a held document's own one can be named.  A document has one vote for itself, whatever
    the number of its links.  Without any vote the link's hash picks a shard, the same for the whole group.
    """
    named = members.join(placed, "doc_id")
    votes = named.groupBy("link", F.col("shard").alias("to")).agg(F.count(F.lit(1)).alias("votes"))
    any_open = F.element_at(F.array(*map(F.lit, open_shards)), F.pmod(F.xxhash64("link"), F.lit(len(open_shards))).cast("int") + 1)
    possible = F.col("to").isin(open_shards) | (F.col("held") & (F.col("to") == F.col("shard")))
    own = F.when(F.col("to") == F.col("shard"), F.count(F.lit(1)) - 1).otherwise(0)
    return (named.where("not anchored").join(votes, "link")
            .select("doc_id", "shard", "held", "link", F.when(possible, F.col("to")).otherwise(any_open).alias("to"),
                    F.when(possible, F.col("votes")).otherwise(0).alias("votes"))
            .groupBy("doc_id", "shard", "held", "to").agg((F.sum("votes") - own).alias("votes"), F.max_by("link", F.struct("votes", "link")).alias("link"))
            .groupBy("doc_id", "shard", "held").agg(F.max_by(F.struct("to", "link"), F.struct("votes", F.xxhash64("link", "to"))).alias("wish"))
            .select("doc_id", "shard", "held", "wish.to", "wish.link"))


def _granted(moves: DataFrame, room: list[int]) -> DataFrame:
    """(to, link): the groups of ``moves`` that their shard has room for, counted in the order of their bins."""
    groups = moves.groupBy("to", "link").agg(F.count(F.lit(1)).alias("rows")).where(
        F.col("rows") <= F.element_at(F.array(*[F.lit(r).cast("long") for r in room]), F.col("to") + 1)).withColumn("bin", _bin("link"))
    before = groups.groupBy("to", "bin").agg(F.sum("rows").alias("all")).select(
        "to", "bin", (F.sum("all").over(Window.partitionBy("to").orderBy("bin")) - F.col("all")).alias("before"))
    until = F.sum("rows").over(Window.partitionBy("to", "bin").orderBy("link").rowsBetween(Window.unboundedPreceding, 0))
    return (groups.withColumn("until", until).join(before, ["to", "bin"]).withColumnRenamed("to", "shard")
            .where(F.col("before") + F.col("until") <= _per_shard(room)).select(F.col("shard").alias("to"), "link"))


def _propagate(members: DataFrame, placed: DataFrame, room: list[int]) -> DataFrame:
    """Rounds of wishes and grants over (doc_id, shard, held, anchored) until all that fit are in and moves bring hardly any more together."""
    closed: set[int] = set()
    together = -1.0
    while open_shards := [k for k, free in enumerate(room) if free > 0 and k not in closed]:
        wishes = checkpointed(_wishes(members, placed, open_shards))
        moves = wishes.where("not held or to <> shard")
        moved = checkpointed(moves.join(_granted(moves, room), ["to", "link"], "left_semi"))
        counts = moved.groupBy("shard", "held", "to").count().collect()
        asked = {r["to"] for r in moves.select("to").distinct().collect()}
        refusing = asked - {r["to"] for r in counts}
        if not counts and not refusing:
            break
        closed |= refusing
        if not counts:
            continue
        after = checkpointed(placed.join(moved.select("doc_id", "to"), "doc_id", "left").select(
            "doc_id", F.coalesce("to", "shard").alias("shard"), (F.col("held") | F.col("to").isNotNull()).alias("held"), "anchored"))
        near = (members.join(after.where("held"), "doc_id").groupBy("link", "shard").count()
                .agg(F.sum(F.col("count").cast("double") * F.col("count"))).first()[0])
        arrived = any(not r["held"] for r in counts)
        if near <= together and not arrived:
            break
        settled = not arrived and near < together * (1 + _LEAST_GAIN)
        placed, together = after, near
        for r in counts:
            room[r["to"]] -= r["count"]
            if r["held"]:
                room[r["shard"]] += r["count"]
        if settled:
            break
    return placed


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, shard, slot): shards whose row counts differ by one at most, with slots gapless from 0.

    ``links`` (doc_id, link) names what documents have in common; documents with an equal ``link`` are
    neighbours.  A group larger than a shard fills some and shares another; null links count as none.  Other
    groups stay whole, but where too few documents without links are left to even out the counts, up to
    ``shards`` - 1 of them are cut.
    ``doc_id`` must be unique in ``docs``; an empty table gives no rows.
    """
    ids = docs.select("doc_id")
    n = ids.count()
    most = [n // shards + (k < n % shards) for k in range(shards)]
    room = list(most)
    links = links.where("link is not null").select("doc_id", F.xxhash64("link").alias("link"))
    sizes = checkpointed(links.groupBy("link").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    large = sizes.where(F.col("size") > n / shards * _LARGE)
    # Large groups are few, so their rows are found by a broadcast and never meet in one task.
    in_large = links.join(F.broadcast(large), "link").groupBy("doc_id").agg(F.max_by("link", F.struct("size", "link")).alias("link"))
    in_large = checkpointed(_numbered(in_large, "link"))
    plan = place_large_groups({r["link"]: r["count"] for r in in_large.groupBy("link").count().collect()}, room)
    anchored = in_large.select("doc_id", F.lit(None).cast("int").alias("shard")).limit(0)
    if plan:
        places = docs.sparkSession.sql("select * from values " + ", ".join(f"({link}L, {a}L, {b}L, {k})" for link, a, b, k in plan) + " as t(link, first, end, shard)")
        anchored = in_large.join(F.broadcast(places), "link").where("slot >= first and slot < end").select("doc_id", "shard")
    small = links.join(F.broadcast(large), "link", "left_anti").join(sizes, "link").select("doc_id", "link").distinct()
    members = checkpointed(small)
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    placed = checkpointed(
        anchored.select("doc_id", "shard", F.lit(True).alias("held"), F.lit(True).alias("anchored")).unionByName(
            members.select("doc_id").distinct().join(anchored, "doc_id", "left_anti")
            .select("doc_id", start.alias("shard"), F.lit(False).alias("held"), F.lit(False).alias("anchored"))))
    if not members.isEmpty():
        placed = _propagate(members, placed, room)
    placed = checkpointed(_numbered(placed.where("held").select("doc_id", "shard"), "shard"))
    taken = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    waiting = members.groupBy("doc_id").agg(F.min("link").alias("link"))
    rest = (ids.join(placed, "doc_id", "left_anti").join(waiting, "doc_id", "left")
            .select("doc_id", F.coalesce("link", F.xxhash64("doc_id")).alias("link"), F.lit(0).alias("all")))
    rest = _numbered(rest, "all", "link")
    shard, slot, first = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for k in range(shards):
        free = most[k] - taken.get(k, 0)
        here = F.col("slot").between(first, first + free - 1)
        shard = F.when(here, F.lit(k)).otherwise(shard)
        slot = F.when(here, F.col("slot") - first + taken.get(k, 0)).otherwise(slot)
        first += free
    return placed.select("doc_id", "shard", "slot").unionByName(rest.select("doc_id", shard.alias("shard"), slot.alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard): all documents in even shards, equal texts together.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has none and counts as empty.  The law is ``rows``:
    counts are at most one apart.  It does not fix where rows go when a shard is added, so ``grown_shard`` is null.
    Every row has its own place, also where rows or ids repeat; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = checkpointed(docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text")))
    rows = sized.select(F.col("_row").alias("doc_id"), F.xxhash64("_text", "text_crc32", "size").alias("link"))
    placed = balanced_shards(rows, rows, shards).withColumnRenamed("doc_id", "_row")
    return sized.join(placed, "_row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
