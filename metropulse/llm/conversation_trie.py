"""The prefix tree of conversations that share their first turns.

A conversation may begin with the first turns of another one. Such texts are
never put together: a prefix is known by its fingerprint, the sum of its turns'
hashes, each times a power of a base that tells its place. Fingerprints combine,
so that of a borrowed head followed by own turns comes from the running
fingerprints of the two stored conversations alone.

Equal fingerprints make one node. That their texts are equal too is checked by
the turns that the members refer to: within a node all last turns must have
the same SHA-256 digest and all parents the same fingerprint, which by induction
holds for whole prefixes. Should the check ever fail, other bases are taken.

All steps are joins and groupings of small rows; nothing walks the tree level
by level, and a node with many members is combined before it is shuffled.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metropulse.llm.common import stored

# Four fingerprints modulo different primes make one of 124 bits.
PRIMES = [2147483647, 2147483629, 2147483587, 2147483579]
BASES = [48271, 69621, 39373, 16807]
LANES = range(len(PRIMES))

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "high", "low"]
IDS_PER_BLOCK = 65_536


def power(base: int, exponent: Column, prime: int) -> Column:
    """``base`` to a whole number, modulo ``prime``, by squaring along its binary digits."""
    step = lambda acc, bit: acc * acc % prime * F.when(bit == "1", F.lit(base)).otherwise(F.lit(1)) % prime
    return F.aggregate(F.split(F.bin(exponent), ""), F.lit(1).cast("long"), step)


def running_fingerprints(conversations: DataFrame, bases: list[int]) -> DataFrame:
    """Every turn with its place from 1, digest, words, and the fingerprints up to it and up to the turn before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn",
        F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    turns = turns.withColumn("n", F.row_number().over(order).cast("long"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for k in LANES:
        value = F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long") % PRIMES[k]
        turns = turns.withColumn(f"term{k}", value * power(bases[k], F.col("n"), PRIMES[k]) % PRIMES[k])
        turns = turns.withColumn(f"sum{k}", F.sum(f"term{k}").over(so_far) % PRIMES[k])
    return turns.withColumn("digest", F.unhex("digest")).drop("turn")


def rebuilt_prefixes(turns: DataFrame, heads: DataFrame, bases: list[int]) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included.

    ``conv_id``, ``depth``, the fingerprint of the prefix (``high``, ``low``) and of
    the one before it, the digest and words of its last turn, and where that turn is
    stored (``turn_conv_id``, ``turn_n``).
    """
    heads = heads.select(
        F.col("conv_id").cast("long"), F.col("base_id").cast("long"), F.coalesce("head_turns", F.lit(0)).cast("long").alias("h")
    )
    lanes = [f"{name}{k}" for name in ("term", "sum") for k in LANES]
    own = heads.join(turns, "conv_id")
    borrowed = heads.join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("n <= h")
    columns = ["conv_id", "h", "n", "digest", "words", *lanes]
    rows = (
        borrowed.select(*columns, F.col("base_id").alias("turn_conv_id"), F.lit("head").alias("part"))
        # The last own turn that the head replaces only gives the fingerprint to start from.
        .unionByName(own.where("n > h").select(*columns, F.col("conv_id").alias("turn_conv_id"), F.lit("own").alias("part")))
        .unionByName(own.where("n = h").select(*columns, F.col("conv_id").alias("turn_conv_id"), F.lit("replaced").alias("part")))
        .unionByName(heads.select("conv_id", "h", F.lit("root").alias("part")), allowMissingColumns=True)
    )
    whole = Window.partitionBy("conv_id")
    head_n = F.when(F.col("part") == "head", F.col("n"))
    rows = rows.withColumn("m", F.coalesce(F.max(head_n).over(whole), F.lit(0)))
    for k in LANES:
        head_sum = F.coalesce(F.max_by(f"sum{k}", head_n).over(whole), F.lit(0))
        replaced_sum = F.coalesce(F.max(F.when(F.col("part") == "replaced", F.col(f"sum{k}"))).over(whole), F.lit(0))
        rows = rows.withColumns({f"head{k}": head_sum, f"replaced{k}": replaced_sum})
    rows = rows.where("part != 'replaced'")
    is_own = F.col("part") == "own"
    for k in LANES:
        p = PRIMES[k]
        # Own turns move up by h - m places if the head has fewer turns than it replaces.
        shift = power(pow(bases[k], -1, p), F.col("h") - F.col("m"), p)
        moved = F.col(f"head{k}") + F.pmod(F.col(f"sum{k}") - F.col(f"replaced{k}"), F.lit(p)) * shift
        term = F.when(is_own, F.col(f"term{k}") * shift % p).otherwise(F.col(f"term{k}"))
        at = F.coalesce(F.when(is_own, moved % p).otherwise(F.col(f"sum{k}")), F.lit(0))
        rows = rows.withColumns({f"at{k}": at, f"before{k}": F.pmod(at - term, F.lit(p))})
    depth = F.coalesce(F.when(is_own, F.col("m") + F.col("n") - F.col("h")).otherwise(F.col("n")), F.lit(0))
    packed = lambda name, first: F.shiftleft(F.col(f"{name}{first}"), 31) + F.col(f"{name}{first + 1}")
    return rows.withColumn("depth", depth).select(
        "conv_id", "depth", F.max("depth").over(whole).alias("length"),
        packed("at", 0).alias("high"), packed("at", 2).alias("low"),
        packed("before", 0).alias("parent_high"), packed("before", 2).alias("parent_low"),
        "digest", "words", "turn_conv_id", F.col("n").alias("turn_n"),
    )


def joined_ids_digest(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    Ids are joined in blocks first; a node's blocks then pass through its hash
    one after another, so memory stays small however many there are.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch[name].to_pylist() for name in (*NODE, "ids")]):
                if key != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(*node, state.hexdigest())])

    dealt = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return dealt.mapInArrow(digest, "depth long, high long, low long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], [], []]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    names = [*NODE, "ends_sha256"]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)


def conversation_trie(conversations: DataFrame, heads: DataFrame, bases: list[int] = BASES) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. ``heads`` says how each conversation is rebuilt: the first
    ``head_turns`` turns of ``base_id``, or all if it has fewer, take the place of as
    many of its own; a missing base has none.

    Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``,
    the members; ``n_children``; ``n_leaves``, the nodes without children in its subtree,
    itself included; ``saved_tokens``, the words that its subtree stores once instead of
    once per member; ``ends_sha256``, the digest of the members that end there; and
    ``turn_conv_id`` and ``turn_n``, where its last turn is stored.

    Null turns come first, equal ones by the digest of their content; a null role
    or text is empty; rows without ``conv_id`` are left out. Repeated rows are turns of their
    own. Without conversations there is no node.
    """
    turns = stored(running_fingerprints(conversations, bases), "turn-fingerprints")
    members = stored(rebuilt_prefixes(turns, heads, bases), "prefixes")
    content = F.struct("parent_high", "parent_low", "digest")
    nodes = stored(
        members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            F.max("length").alias("longest"), F.max("words").alias("words"),
            F.min(content).alias("content"), F.max(content).alias("other"),
            F.min(F.struct("turn_conv_id", "turn_n")).alias("last"),
        ),
        "nodes",
    )
    if not nodes.where("depth > 0 AND content != other").isEmpty():  # two texts share a fingerprint
        return conversation_trie(conversations, heads, [base + 2 for base in bases])

    # Every node counts once, with its smallest member, and that conversation
    # hands it on to all nodes above.
    own = nodes.select(
        "conv_id", "depth",
        F.when(F.col("longest") == F.col("depth"), 1).otherwise(0).alias("leaf"),
        ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved"),
    )
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    handed_on = members.select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left").select(
        *NODE, F.sum("leaf").over(below).alias("n_leaves"), F.sum("saved").over(below).alias("saved_tokens")
    )
    children = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("content.parent_high").alias("high"),
        F.col("content.parent_low").alias("low"), F.lit(1).alias("n_children"),
    )
    totals = handed_on.unionByName(children, allowMissingColumns=True).groupBy(*NODE).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    )
    ends = joined_ids_digest(members.where("depth = length").select(*NODE, "conv_id"))
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    return (
        nodes.withColumns({"parent_high": F.col("content.parent_high"), "parent_low": F.col("content.parent_low")})
        .join(totals, NODE).join(ends, NODE, "left")
        .join(parents, ["depth", "parent_high", "parent_low"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
            "last.turn_conv_id", "last.turn_n",
        )
    )
