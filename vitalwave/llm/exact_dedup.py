"""Exact duplicates through an extendible-hash index kept on shared files.

The index has one entry for each distinct hash of a normalised text. Its
directory starts with one bucket and doubles until no bucket is overfull, so
each bucket is a range of hash values that one task can own. The directory sends
each possible copy to its bucket's owner, which chains the texts under one hash and
tells them apart by their bytes. Buckets with very many copies have several owners.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.membership import maybe_listed, without_listed
from vitalwave.llm.storage import stored

#: Entries that a bucket holds before it is split.
BUCKET_ENTRIES = 8192
#: Copies that one owner of a bucket takes.
OWNER_ROWS = 65536
#: The directory has at most 2**16 slots; a bucket of one slot isn't split.
MAX_DEPTH = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def slot_of(key: Column) -> Column:
    """The first bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """slot, bucket: the bucket that owns each used slot, named by its first slot.

    A bucket covers 2**(16 - depth) slots, for the smallest depth at which it
    isn't overfull.
    """
    slots = entries.groupBy(slot_of(F.col("key")).alias("slot")).count()
    width = F.explode(F.expr(f"transform(sequence(0, {MAX_DEPTH}), d -> shiftleft(1L, {MAX_DEPTH} - d))"))
    ranges = slots.select("slot", "count", width.alias("width")).withColumn("bucket", F.col("slot") - F.col("slot") % F.col("width"))
    fits = ranges.groupBy("width", "bucket").agg(F.sum("count").alias("total")).filter((F.col("total") <= bucket_entries) | (F.col("width") == 1))
    widest = ranges.join(fits, ["width", "bucket"]).groupBy("slot").agg(F.max("width").alias("width"))
    return widest.select("slot", (F.col("slot") - F.col("slot") % F.col("width")).alias("bucket"))


def build_index(members: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """The stored index, with one entry a distinct key, and its directory.

    Index: key, n (its rows), bucket. Directory: slot, bucket.
    """
    entries = stored(members.groupBy("key").agg(F.count("*").alias("n")), "entries")
    # At most 2**16 small rows, whatever the size of the table.
    slots = stored(directory(entries, bucket_entries), "directory")
    placed = entries.withColumn("slot", slot_of(F.col("key"))).join(F.broadcast(slots), "slot").drop("slot")
    return stored(placed, "index"), slots


def chain_copies(copies: DataFrame, index: DataFrame, slots: DataFrame, owner_rows: int = OWNER_ROWS) -> DataFrame:
    """key, text_sha256, keep_id, group_size of each distinct text among possible copies.

    copies: doc_id, key, text. Each goes to an owner of its bucket. A bucket with more
    than owner_rows copies is dealt to several owners, whose short chains are joined.
    """
    load = index.filter("n > 1").groupBy("bucket").agg(F.ceil(F.sum("n") / owner_rows).alias("owners"))
    # As many rows as the directory has.
    owned = F.broadcast(slots.join(load, "bucket"))
    owner = F.pmod(F.xxhash64("doc_id"), F.col("owners"))
    dealt = copies.withColumn("slot", slot_of(F.col("key"))).join(owned, "slot").select("bucket", owner.alias("owner"), "key", "text", "doc_id")
    chains = dealt.repartition("bucket", "owner").groupBy("bucket", "owner", "key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("size"))
    return (
        chains.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "size")
        .groupBy("key", "text_sha256")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))
    )


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", key: Column | None = None, bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """Find the rows whose normalised texts are byte for byte the same.

    key: a 64-bit hash of the column ``text``; xxhash64 unless given.
    Returns one row for each row of docs: doc_id, keep_id (the smallest id of
    its group), group_size, kept (true for one row of each group) and
    text_sha256. Null texts count as empty, and empty texts are a group like
    any other. Where rows repeat the smallest doc_id, one of them is kept.
    Missing ids come after all others. An empty table gives an empty result;
    other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), normalised(F.col(text)).alias("text"))
    key = F.xxhash64("text") if key is None else key
    members = stored(
        texts.select("doc_id", key.alias("key"), F.sha2("text", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")), "members"
    )
    index, slots = build_index(members, bucket_entries)
    repeated = index.filter("n > 1").select("key")
    copies = maybe_listed(texts.withColumn("key", key), F.col("key"), repeated).filter("maybe_listed")
    chains = stored(chain_copies(copies.select("doc_id", "key", "text"), index, slots), "chains")
    lengths = chains.groupBy("key").agg(F.count("*").alias("texts"))
    single = chains.join(lengths.filter("texts = 1"), "key").select("key", "keep_id", "group_size")
    # Texts that only share their hash: their digests tell the members apart.
    collided = chains.join(lengths.filter("texts > 1"), "key").select(
        "key", "text_sha256", F.col("keep_id").alias("own_keep_id"), F.col("group_size").alias("own_size")
    )
    grouped = members.join(single, "key", "left").join(collided, ["key", "text_sha256"], "left")
    size = F.coalesce("own_size", "group_size", F.lit(1).cast("long"))
    grouped = grouped.select("row", "doc_id", "text_sha256", "key", F.when(size == 1, F.col("doc_id")).otherwise(F.coalesce("own_keep_id", "keep_id")).alias("keep_id"), size.alias("group_size"))
    first = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    ties = grouped.filter(first & (F.col("group_size") > 1)).groupBy("key", "text_sha256").agg(F.min("row").alias("first_row"), F.count("*").alias("rows"))
    ties = ties.filter("rows > 1").select("key", "text_sha256", "first_row")
    return grouped.join(ties, ["key", "text_sha256"], "left").select(
        "doc_id", "keep_id", "group_size", (first & (F.coalesce("first_row", "row") == F.col("row"))).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs, with all their columns, without the rows whose text an earlier row has.

    Rows without an id stay.
    """
    found = exact_duplicates(docs, doc_id, text)
    rows = found.groupBy(F.col("doc_id").alias(doc_id)).agg(F.max("kept").alias("stays"), F.count("*").alias("n"), F.count_if(~F.col("kept")).alias("gone"))
    rows = stored(rows.filter("gone > 0"), "dropped")
    # Where rows repeat an id, only the repeated texts go.
    mixed = rows.filter("stays and n > 1").select(doc_id)
    # Whole rows as one column, whose own columns can have any names.
    once = docs.join(mixed, doc_id, "left_semi").select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    once = once.select("row", F.col("row")[doc_id].alias("id"), normalised(F.col("row")[text]).alias("words")).dropDuplicates(["id", "words"])
    return without_listed(docs, doc_id, rows).union(once.select("row.*"))
