"""Predefined jobs that each apply one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.jobs.tables import read_table
from siltbed.llm.chat import rotate_perspectives, with_token_masks
from siltbed.llm.decontamination import find_contamination
from siltbed.llm.jaccard import find_near_duplicate_groups
from siltbed.llm.main_text import extract_main_text
from siltbed.llm.neighbours import VectorIndex
from siltbed.llm.packing import split_documents, pack_pieces
from siltbed.llm.quality import QualityModel
from siltbed.llm.repeats import extract_repeats
from siltbed.llm.token_shards import TokenShards
from siltbed.llm.tokens import Encoder, tokenizer_path
from siltbed.llm.warc import WarcArchive
from siltbed.storage import Workspace

EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024
SHARD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, verbatim or with different parameters."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, using every 20th embedding as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)


def build_chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked training sample per participant in each conversation."""
    samples = rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return with_token_masks(
        samples, Encoder(tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID)
    )


def build_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as wavelet shards, then read them back and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder(tokenizer_path(SHARD_TOKENIZER), EOS_TOKEN_ID)
    stored_docs = TokenShards.write(
        docs, Workspace(spark, "tokens").root, encoder
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def is_held_out() -> Column:
    """Return a predicate that holds out a deterministic third of the documents for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels outside the holdout set and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a WARC archive with deduplicated payloads and read back the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = WarcArchive.write(pages, Workspace(spark, "warc").root).read()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, threshold=0.9, shingle_words=3)


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the placement of each document piece."""
    encoder = Encoder(tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID)
    pieces = split_documents(
        read_table(spark, data_dir, "documents"), encoder, SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document and return per-document stats."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = "aggregate(repeats, 0L, (n, span) -> n + span.end - span.start)"
    return extract_repeats(docs, min_bytes=50).selectExpr(
        "doc_id",
        f"length(kept) + {n_removed} AS n_bytes",
        f"{n_removed} AS n_removed",
        "BIGINT(size(repeats)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
