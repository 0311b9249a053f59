"""Jobs over a folder of Parquet tables, each of the form (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (byte_bpe, fingerprints, near_duplicates, packing, page_text, pieces, quality,
                             secrets, token_files, top_matches, urls)
from marketframe.llm.batches import tokenizer_file
from marketframe.session import fresh_dir

BYTE_VOCABULARY, WORD_VOCABULARY, PIECE_MODEL = (
    "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = byte_bpe.count_tokens(_table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document, the rules it fails, and whether it is kept."""
    ledger = quality.with_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc.doc_id", *(f"ledger.{name}" for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STRICT).alias("kept"), "ledger.failures")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = page_text.extract_pages(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    found = pieces.encode_pieces(_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under a similarity of 0.8 on shingles of four words."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=4)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by the host rules and the list of unwanted hosts."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = urls.judge_urls(pages, urls.unwanted_hosts(pages))
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with a digest of those that fixed patterns find."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("spans", lambda s: s["kind"] != secrets.GUESSED)
    return secrets.scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS),
        F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = top_matches.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    found = top_matches.top_matches(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.withColumnRenamed("id", "vec_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(WORD_VOCABULARY))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to seekable files, and read every document back from them."""
    files = token_files.write_token_files(
        _table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY), fresh_dir(spark, "token_ids"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def fingerprint_groups_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group under at most two differing bits."""
    return fingerprints.fingerprint_groups(_table(spark, folder, "documents"))
