"""Jobs that apply the operators to the documents and embeddings tables and report digests per row."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import (bpe, exact, fill_middle, language, licenses, packing, passages, quality, simhash, suffixes,
                           toxicity, vector_codes)
from lakeforge.llm.batches import stored
from lakeforge.session import table_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, picked by a checksum of the id, from which no model learns."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document: counts, first and last place, labels and score."""
    return licenses.scan_licenses(_documents(spark, root).select("doc_id", "text")).drop("text")


def find_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    return exact.mark_copies(_documents(spark, root))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_documents(spark, root))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document also holds, exactly or nearly."""
    return passages.repeated_passages(_documents(spark, root))


def cut_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    docs = _documents(spark, root).select("doc_id", "text")
    cut = suffixes.drop_repeated_strings(docs, length=50)
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from those that are not held out."""
    docs = _documents(spark, root)
    model = language.fit_language(docs.where(~held_out(F.col("doc_id"))))
    return (language.predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from labelled ones that are not held out."""
    docs = _documents(spark, root)
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out(F.col("doc_id")))
    voter = quality.fit_voter(docs, labels)
    return (quality.score_quality(docs.select("doc_id", "text"), voter)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 token ids."""
    return packing.pack(_documents(spark, root))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ids = _documents(spark, root).select("doc_id", bpe.encode_column("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode_column("ids"), 256).alias("decoded_sha256"))


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every usable embedding, the error of all with its label, and a digest of the codebooks."""
    vectors = vector_codes.usable_vectors(spark.read.parquet(table_path(root, "embeddings")))
    books = vector_codes.fit_codebooks(vectors)
    coded = stored(vector_codes.encode_vectors(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    # A hot label is one row per task before the shuffle. Spark broadcasts the stored totals only
    # if their files are small.
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def move_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every document becomes a fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = fill_middle.fill_in_middle(_documents(spark, root).select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(fill_middle.restore_text("output", "form").cast("binary"), 256).alias("restored_sha256"))


def score_toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled ones that are not held out (a quarter is)."""
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _documents(spark, root)
    known = docs.where(~apart)
    labels = spark.read.parquet(table_path(root, "labels")).where(~apart)
    model = toxicity.fit_toxicity(known, labels, language.fit_language(known))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")))
