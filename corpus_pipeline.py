"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. Every stage except packing preserves its input
columns, including extra ones, and empty input produces empty output. Rows with a null id are
filtered on their text in the first stage, pass through the next three and are packed. Duplicate
rows are all treated the same way.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.jobs.tables import read_table
from siltbed.llm.cluster import CheckpointStore
from siltbed.llm.decontamination import drop_contaminated
from siltbed.llm.jaccard import drop_near_duplicates
from siltbed.llm.jobs import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    is_held_out,
)
from siltbed.llm.packing import assemble_sequences, split_documents, pack_pieces
from siltbed.llm.quality import QualityModel
from siltbed.llm.repeats import remove_repeats
from siltbed.llm.tokens import Encoder, tokenizer_path

# Any passage of over 50 words is at least this long, while most stock phrases are shorter.
PASSAGE_BYTES = 100


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. All are kept if there are no labels."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return QualityModel.fit(docs, train_labels).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, and drop documents left empty."""
    deduplicated = remove_repeats(docs, PASSAGE_BYTES)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per training sequence."""
    encoder = Encoder(tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID)
    packed = pack_pieces(
        split_documents(docs, encoder, SEQUENCE_LENGTH), SEQUENCE_LENGTH
    )
    return assemble_sequences(packed, SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    checkpoints = CheckpointStore(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.save(stage(spark, docs, data_dir), name)
    return docs
