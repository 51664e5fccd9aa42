"""Documents whose sets of word shingles overlap by a given Jaccard similarity, joined exactly.

Two sets can only reach the similarity if they share one of their first shingles
in a common order, about a quarter of each set for 0.75. The order puts shingles
that many documents share last, so standard passages rarely bring documents
together. What remains is a table of shingles and the documents they lead.

Near copies of one text share most of these shingles, all with all. Each shingle of
many documents therefore has a pivot, a typical document that holds it, and every
other one is described by its difference from the pivot. Two documents that are too
far from their pivot to be similar through it must share a shingle that the pivot
lacks, and few documents share those.

Each document is first compared with its pivots and its closest-looking partners. The
links found gather similar documents into groups, of which each keeps the union
of its members' shingles. A document is then held against the groups it might
still belong to: if its overlap with the union is too small, the group stays
closed; otherwise it is opened and each member compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.components import components
from gavel.llm.texts import MAX_VOCABULARY, HashReader, map_texts, store_by_key, text_slices
from gavel.session import cut_lineage

WORDS = 5
PERCENT = 75
COMMON_SHINGLES = 200_000  # shingles known to be shared by many documents; this bounds the ordering table
GROUP_MEMBERS = 32
PARTNERS = 2
MORE_PARTNERS = 12
FEW_SETS = 64  # sets that share a leading shingle are paired up one by one up to this number
FILTER_SLOTS = 1 << 20


def shingle_sets(reader: HashReader, texts: list[bytes]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text of fewer words is one shingle as a whole."""
    if len(reader.words) > MAX_VOCABULARY:
        reader.__init__()
    flat, ends = reader.read(texts)
    words = reader.hashes[flat].view(np.uint64)
    rolled = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for k in range(WORDS):
        rolled = (rolled ^ (rolled >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(rolled)]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    rolled = (rolled ^ (rolled >> np.uint64(29))).view(np.int64)
    out, start = [], 0
    for end in ends:
        n = int(end) - 1 - start  # the last position is the text's end mark
        if n >= WORDS:
            out.append(np.unique(rolled[start:end - WORDS]))
        else:
            whole = xxhash.xxh64_intdigest(words[start:end - 1].tobytes(), seed=n)
            out.append(np.array([whole] * (n > 0), np.uint64).view(np.int64))
        start = int(end)
    return out


def set_key(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).view(np.int64))


def describe_sets(documents: DataFrame) -> DataFrame:
    """Size and key of every row's shingle set, and the shingles that several rows near each other share."""

    def work(batches):
        reader = HashReader()
        for batch, texts in text_slices(batches):
            sets = shingle_sets(reader, texts)
            distinct = {set_key(s): s for s in sets}
            shingles, times = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
            often = times > 1
            pairs = pa.StructArray.from_arrays([pa.array(shingles[often]), pa.array(times[often])], ["shingle", "times"])
            stops = np.full(len(texts) + 1, len(pairs), np.int32)  # all of them go with the slice's first row
            stops[0] = 0
            yield pa.record_batch({
                "doc_id": batch.column(batch.schema.get_field_index("doc_id")),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "key": pa.array([set_key(s) for s in sets], pa.int64()),
                "common": pa.ListArray.from_arrays(pa.array(stops), pairs)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents.select("doc_id", "text"), work,
                     f"doc_id {kind}, n_shingles long, key long, common array<struct<shingle: long, times: long>>")


def leading_shingles(documents: DataFrame, common: np.ndarray, times: np.ndarray, percent: int) -> DataFrame:
    """The shingles of each distinct set that a similar set must share one of: ``shingle``, ``key``, ``n``.

    Shingles in ``common`` (sorted) come last, by how common they are; the others come by hash.
    """

    def work(batches):
        reader, seen = HashReader(), set()
        for _, texts in text_slices(batches):
            if len(seen) > MAX_VOCABULARY:
                seen = set()
            found, keys, sizes = [], [], []
            for own in shingle_sets(reader, texts):
                key = set_key(own)
                if not len(own) or key in seen:
                    continue
                seen.add(key)
                wanted = len(own) - -(-percent * len(own) // 100) + 1
                row = np.minimum(np.searchsorted(common, own), max(len(common) - 1, 0))
                known = common[row] == own if len(common) else np.zeros(len(own), bool)
                first = own[~known][:wanted]
                if len(first) < wanted:
                    last = own[known][np.lexsort((own[known], times[row[known]]))]
                    first = np.concatenate([first, last[:wanted - len(first)]])
                found.append(first)
                keys.append(key)
                sizes.append(len(own))
            counts = [len(f) for f in found]
            yield pa.record_batch({"shingle": pa.array(np.concatenate([*found, np.empty(0, np.int64)])),
                                   "key": pa.array(np.repeat(np.array(keys, np.int64), counts)),
                                   "n": pa.array(np.repeat(np.array(sizes, np.int64), counts))})

    return map_texts(documents.select("text"), work, "shingle long, key long, n long")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _similar(a: Column, b: Column, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared * 100 >= (F.size(a) + F.size(b) - shared) * percent


def _sets_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets (``key``, ``shingles``) of the documents in ``ids``.

    A table of at most ``FILTER_SLOTS`` hashed ids is broadcast first, so that of
    the other documents hardly a text is shuffled.
    """

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_SLOTS)).cast("int").alias("slot")

    def work(batches):
        reader = HashReader()
        for _, texts in text_slices(batches):
            sets = shingle_sets(reader, texts)
            yield pa.record_batch({"key": pa.array([set_key(s) for s in sets], pa.int64()),
                                   "shingles": pa.array(sets, pa.list_(pa.int64()))})

    near = documents.select("doc_id", "text", slot("doc_id")).join(
        F.broadcast(ids.select(slot("doc_id")).distinct()), "slot", "left_semi")
    chosen = near.join(ids, "doc_id", "left_semi").select("text")
    return map_texts(chosen, work, "key long, shingles array<long>").dropDuplicates(["key"])


def jaccard_components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group of similar documents of every row: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when their distinct five-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the smallest
    ``doc_id`` that links lead to, the row's own included. Words are compared
    without regard to the case of A to Z. A null text, or one without words, has no
    shingles and is linked with nothing.
    """
    sets = cut_lineage(describe_sets(documents), "shingle-sets")
    common = (sets.select(F.inline("common")).groupBy("shingle").agg(F.sum("times").alias("times"))
              .where(F.col("times") >= 4).orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES)
              .toPandas().sort_values("shingle"))
    sets = sets.drop("common")
    leads = leading_shingles(documents, common["shingle"].to_numpy(np.int64), common["times"].to_numpy(np.int64), percent)

    shared = _shared_leads(leads, percent)
    pairs = cut_lineage(_possible_pairs(shared, percent), "possible-pairs")
    often = shared.where(F.col("sets") > FEW_SETS)
    kept = pairs.select("a").union(pairs.select("b")).union(often.select("key")).distinct().toDF("key")
    ids = sets.join(kept, "key").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    # The sets are by far the largest table and are joined by key again and again, so only the other sides move.
    texts, forget = store_by_key(_sets_of(documents, ids.select("doc_id")), "key", "opened-sets")

    best = Window.partitionBy("a").orderBy(F.desc("together"), "b")
    near = (pairs.select("a", "b", "together")
            .union(often.select(F.col("key").alias("a"), F.explode("partners").alias("b"), F.lit(1)))
            .groupBy("a", "b").agg(F.sum("together").alias("together"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= MORE_PARTNERS))
    led, around = _around_pivots(often, texts, percent)
    central = around.where("linked").select(F.col("key").alias("a"), F.col("pivot").alias("b"))
    settled = central.select("a").distinct().withColumn("settled", F.lit(True))
    near = near.join(settled, "a", "left").withColumn("tried", F.isnull("settled") & (F.col("place") <= PARTNERS))
    near = cut_lineage(near.select("a", "b", "tried"), "partners")
    first = cut_lineage(central.union(_verified(near.where("tried").select("a", "b"), texts, percent)), "links")
    # Sets that these left apart try more partners, so that few remain to be held against whole groups.
    roots = components(first)
    for side in ("a", "b"):
        near = near.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    apart = near.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).where(~F.col("tried"))
    first = cut_lineage(first.union(_verified(apart.select("a", "b"), texts, percent)), "links")
    roots = components(first)
    beyond, more = _beyond_pivots(around, roots, percent)
    within = _within_pivots(led, around, percent)
    links = first.union(_group_links(within.union(beyond), pairs.select("a", "b").union(more), roots, texts, percent))

    roots = components(links)
    forget()
    placed = sets.join(roots, sets["key"] == roots["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "key").alias("group"))
    smallest = placed.where(F.col("n_shingles") > 0).groupBy("group").agg(F.min("doc_id").alias("component_id"))
    empty = placed.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (placed.where(F.col("n_shingles") > 0).join(smallest, "group")
            .select("doc_id", "n_shingles", "component_id").union(empty))


def _shared_leads(leads: DataFrame, percent: int) -> DataFrame:
    """Leading shingles that bring together sets of fitting size, with some ``partners`` and the number of ``sets``."""
    # Copies of one set from different tasks count once.
    leads = leads.repartition("shingle").groupBy("shingle", "key").agg(F.first("n").alias("n"))
    group = Window.partitionBy("shingle")
    order = group.orderBy("n", "key")
    around = {f"before{k}": F.lag(F.struct("key", "n"), k).over(order) for k in (1, 2, 3)}
    around["after"] = F.lead(F.struct("key", "n")).over(order)
    rows = leads.withColumns(around | {"sets": F.count(F.lit(1)).over(order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))})
    fits = {c: F.col(c).isNotNull() & _sizes_fit(F.col("n"), F.col(c)["n"], percent) for c in around}
    partners = F.filter(F.array(*[F.when(fits[f"before{k}"], F.col(f"before{k}")["key"]) for k in (1, 2, 3)]),
                        lambda x: x.isNotNull())
    # In order of size, a set has a partner of fitting size only if a neighbour is one.
    return cut_lineage(rows.where(fits["before1"] | fits["after"]).select(
        "shingle", "key", "n", "sets", partners.alias("partners")), "shared-shingles")


def _possible_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a leading shingle of few sets and may still be similar: ``a``, ``b``, shingles ``together``.

    Beyond the leading shingles of both, at most the rest of the larger set can be
    shared. Shingles of many sets are not paired up here, but may all be shared.
    """
    often = shared.groupBy("key").agg(F.count_if(F.col("sets") > FEW_SETS).alias("often"))
    few = shared.where(F.col("sets") <= FEW_SETS).select("shingle", "key", "n")
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.key") < F.col("b.key"))
                   & _sizes_fit(F.col("a.n"), F.col("b.n"), percent)).groupBy(
        F.col("a.key").alias("a"), F.col("b.key").alias("b")).agg(
        F.count(F.lit(1)).alias("together"), F.first("a.n").alias("n_a"), F.first("b.n").alias("n_b"))

    def rest(n: Column) -> Column:
        return F.ceil(n * percent / 100) - 1

    # A similarity of p hundredths needs p / (100 + p) of both sizes in common.
    for side in ("a", "b"):
        pairs = pairs.join(often.select(F.col("key").alias(side), F.col("often").alias(f"often_{side}")), side)
    most = F.col("together") + F.least("often_a", "often_b") + F.greatest(rest(F.col("n_a")), rest(F.col("n_b")))
    return pairs.where(most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b", "together")


def _around_pivots(often: DataFrame, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The pivot of every leading shingle of many sets, and how each of these sets differs from its pivots.

    The first table has ``shingle``, ``key``, ``n`` and ``pivot``. The second has, for
    each ``key`` and ``pivot``, the shingles ``within`` the pivot, whether both are
    ``linked``, and those ``beyond`` it of which a similar set that is not similar
    through the pivot must share one.
    """
    # The copy with the fewest changes has the fewest shingles of its own, so most of its leading ones are shared.
    leads = often.groupBy("key").agg(F.count(F.lit(1)).alias("leads"))
    pivots = often.select("shingle", "key").join(leads, "key").groupBy("shingle").agg(
        F.max(F.struct("leads", "key"))["key"].alias("pivot"))
    led = cut_lineage(often.select("shingle", "key", "n").join(pivots, "shingle"), "pivots")
    centers = cut_lineage(texts.join(led.select(F.col("pivot").alias("key")).distinct(), "key").select(
        F.col("key").alias("pivot"), F.col("shingles").alias("center")), "pivot-sets")
    both = led.where(F.col("key") != F.col("pivot")).select("key", "pivot").distinct()
    rows = texts.join(both, "key").join(centers, "pivot").select(
        "key", "pivot", F.size("shingles").cast("long").alias("n"), F.size("center").alias("of_pivot"),
        F.array_except("shingles", "center").alias("own"))
    within = F.col("n") - F.size("own")
    # Of the shingles beyond the pivot, at least this many must be shared, so one of the first is.
    least = F.greatest(F.ceil(F.col("n") * percent / 100) - within, F.lit(1))
    around = rows.select(
        "key", "pivot", "n", within.alias("within"),
        (within * (100 + percent) >= (F.col("n") + F.col("of_pivot")) * percent).alias("linked"),
        F.slice("own", F.lit(1), F.greatest(F.size("own") - least + 1, F.lit(0)).cast("int")).alias("beyond"))
    return led, cut_lineage(around, "around-pivots")


def _within_pivots(led: DataFrame, around: DataFrame, percent: int) -> DataFrame:
    """Leading shingles of the sets that may be similar to another by what both share with the pivot alone."""
    smallest = led.groupBy("shingle").agg(F.min("n").alias("smallest"))
    rows = led.select("shingle", "key", "pivot").join(around.drop("beyond"), ["key", "pivot"]).join(smallest, "shingle")
    return rows.where(F.col("within") * (100 + percent) >= (F.col("n") + F.col("smallest")) * percent).select(
        "shingle", "key", "n", "within")


def _beyond_pivots(around: DataFrame, roots: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What sets of different groups share beyond a common pivot: shingles of many sets, and pairs by those of few."""
    rows = around.join(roots, F.col("key") == F.col("node"), "left").select(
        "pivot", "key", "n", (F.col("n") - F.size("beyond")).alias("others"), F.coalesce("root", "key").alias("root"),
        F.explode("beyond").alias("shingle")).withColumn("shingle", F.xxhash64("pivot", "shingle"))
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min("root").alias("low"), F.max("root").alias("high"))
    # A set shares no shingle that it alone has beyond the pivot.
    within = F.col("others") + F.count(F.lit(1)).over(Window.partitionBy("pivot", "key"))
    rows = cut_lineage(rows.join(shared.where(F.col("low") != F.col("high")), "shingle").select(
        "shingle", "key", "n", within.alias("within"), "root", "sets"), "beyond-pivots")
    few = rows.where(F.col("sets") <= FEW_SETS)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.key") < F.col("b.key"))
                   & (F.col("a.root") != F.col("b.root")) & _sizes_fit(F.col("a.n"), F.col("b.n"), percent)
                   & (F.least("a.within", "b.within") * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent))
    many = rows.where(F.col("sets") > FEW_SETS).select("shingle", "key", "n", "within")
    return many, pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    left = texts.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
    right = texts.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").where(_similar(F.col("of_a"), F.col("of_b"), percent)).select("a", "b")


def _group_links(shared: DataFrame, pairs: DataFrame, roots: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between sets that are still in different groups, found by holding sets against whole groups.

    Similar sets in different groups are one of ``pairs`` or have a ``shingle`` of ``shared`` in
    common, and then at most ``within`` shingles of either.
    """
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    # A large group is held as several parts of bounded size, each with a union of its own.
    part = F.pmod(F.xxhash64("key"), F.ceil(F.col("members") / GROUP_MEMBERS))
    grouped = cut_lineage(
        texts.select("key").join(roots, F.col("key") == F.col("node"), "left").join(sizes, "root", "left")
        .select("key", F.coalesce("root", "key").alias("group"), F.coalesce("members", F.lit(1)).alias("members"))
        .select("*", part.alias("part")), "groups")

    # The set from the smaller group asks; the larger group answers.
    smaller = F.struct("q.members", "q.group") < F.struct("g.members", "g.group")
    rows = shared.join(grouped, "key")
    matrix = rows.groupBy("shingle", "group", "part").agg(
        F.first("members").alias("members"), F.min("n").alias("least"), F.max("n").alias("most"),
        F.max("within").alias("within"))
    fits = (F.col("g.most") * 100 >= F.col("q.n") * percent) & (F.col("q.n") * 100 >= F.col("g.least") * percent)
    fits &= F.least("q.within", "g.within") * (100 + percent) >= (F.col("q.n") + F.col("g.least")) * percent
    wanted = [F.col("q.key").alias("a"), F.col("g.group").alias("group"), F.col("g.part").alias("part")]
    by_shingle = rows.alias("q").join(
        matrix.alias("g"), (F.col("q.shingle") == F.col("g.shingle")) & smaller & fits).select(*wanted)
    both = pairs.select("a", "b").union(pairs.select("b", "a"))
    by_pair = (both.join(grouped.alias("q"), F.col("a") == F.col("q.key"))
               .join(grouped.alias("g"), (F.col("b") == F.col("g.key")) & smaller).select(*wanted))
    asked = cut_lineage(by_shingle.union(by_pair).distinct(), "asked-groups")

    members = grouped.join(asked.select("group", "part").distinct(), ["group", "part"], "left_semi").select(
        "key", "group", "part")
    unions = members.join(texts, "key").groupBy("group", "part").agg(
        F.min(F.size("shingles")).alias("least"),
        F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("union"))  # at most a few dozen sets
    own = texts.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
    smallest = F.greatest(F.col("least"), F.ceil(F.size("of_a") * percent / 100))
    enough = F.size(F.array_intersect("of_a", "union")) * (100 + percent) >= (F.size("of_a") + smallest) * percent
    opened = asked.join(own, "a").join(unions, ["group", "part"]).where(enough).select("a", "group", "part")
    opened = cut_lineage(opened, "opened-groups")
    return _verified(opened.join(members, ["group", "part"]).select("a", F.col("key").alias("b")), texts, percent)
