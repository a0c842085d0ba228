"""Exact deduplication in two passes with a Bloom filter.

The first pass marks, in a filter of bounded size, the cells that more than one text falls
into. The second pass lets every text with an unshared cell through: it is unique. Only the
others are shuffled and compared by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import fresh_name, stored

#: Cells of one filter block; a block is one row of the broadcast filter.
BLOCK_BITS = 32_768
#: Cells looked up per text.
PROBES = 3


def text_digest(text: Column | str) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _cells(digest: Column, blocks: int) -> tuple[Column, Column]:
    """Filter block of a digest and its distinct cells there."""
    cells = F.array(*[F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(1, PROBES + 1)])
    return F.pmod(F.xxhash64(digest), F.lit(blocks)), F.array_distinct(cells)


class RepeatFilter:
    """Bloom filter of the cells that at least two rows of ``digests`` share.

    Sized for 16 cells per row up to ``max_megabytes``. Beyond that the filter gets fuller and
    lets more unique rows into the shuffle, but the result stays the same.
    """

    def __init__(self, digests: DataFrame, column: str, max_megabytes: int = 64):
        wanted = -(-16 * digests.count() // BLOCK_BITS)
        self.blocks = max(1, min(wanted, max_megabytes * 1_000_000 * 8 // BLOCK_BITS))
        block, cells = _cells(F.col(column), self.blocks)
        shared = (digests.select(block.alias("block"), F.explode(cells).alias("cell"))
                  .groupBy("block", "cell").count().where("count > 1"))
        self.table = stored(shared.groupBy("block").agg(F.bitmap_construct_agg("cell").alias("bits")), "repeat-filter")

    def mark(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add ``name``: false if no other row has the digest in ``column``."""
        block, cells = _cells(F.col(column), self.blocks)
        at, bits = fresh_name(df.columns, "block"), fresh_name(df.columns, "bits")
        table = self.table.select(F.col("block").alias(at), F.col("bits").alias(bits))
        # At most max_megabytes, whatever the size of the data.
        joined = df.withColumn(at, block).join(F.broadcast(table), at, "left")

        def is_set(cell: Column) -> Column:
            byte = F.conv(F.hex(F.substring(F.col(bits), (cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.call_function("getbit", byte, (cell % 8).cast("int")) == 1

        return (joined.withColumn(name, F.col(bits).isNotNull() & F.forall(cells, is_set)).drop(at, bits))


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, digest and length of every text, stored: the texts themselves are read once for this."""
    return stored(docs.select(docs[id_col].alias("doc_id"), text_digest(docs[text_col]).alias("text_sha256"),
                              F.octet_length(F.coalesce(docs[text_col], F.lit(""))).alias("n_bytes")), "digests")


def _groups(digests: DataFrame) -> DataFrame:
    """Per text: its rows and the largest id. A hot text is one row per task before the shuffle.

    The length is no grouping key but joins with the digest: so a join with the groups deals
    both sides anew, and Spark can split the partition of a text with very many copies.
    """
    return digests.groupBy("text_sha256").agg(
        F.max("n_bytes").alias("n_bytes"), F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Columns: the id, ``keep_id`` (largest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256``. Null texts equal empty ones. A null id never stays beside another id; rows
    that repeat both id and text are marked alike.
    """
    digests = _digests(docs, id_col, text_col)
    marked = RepeatFilter(digests, "text_sha256").mark(digests, "text_sha256", "repeated")
    unique = marked.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    shuffled = marked.where("repeated").drop("repeated")
    copies = shuffled.join(_groups(shuffled), ["text_sha256", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return unique.unionByName(copies).withColumnRenamed("doc_id", id_col)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest id.

    Unique texts pass without a shuffle. Of rows that repeat both id and text, one stays.
    """
    digest, flag, keep = (fresh_name(docs.columns, n) for n in ("digest", "repeated", "keep"))
    digests = _digests(docs, id_col, text_col)
    repeats = RepeatFilter(digests, "text_sha256")
    marked = repeats.mark(docs.withColumn(digest, text_digest(docs[text_col])), digest, flag)
    stay = (_groups(repeats.mark(digests, "text_sha256", "repeated").where("repeated"))
            .select(F.col("text_sha256").alias(digest), F.col("keep_id").alias(keep)))
    # Only one row of a text has the id that stays, so no text is hot in this join's result.
    maybe = marked.where(flag).join(stay, digest).where(F.col(id_col).eqNullSafe(F.col(keep)))
    return (marked.where(~F.col(flag)).select(*docs.columns)
            .unionByName(maybe.dropDuplicates([digest]).select(*docs.columns)))
