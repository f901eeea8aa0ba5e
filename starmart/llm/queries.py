"""Queries that run each operator on a full stored table, given a Spark session and a data directory.

Tables are read from ``<data_dir>/<name>.parquet``: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull, length, sha1, sha2

from starmart.llm import bpe
from starmart.llm.archives.reader import (
    read_index,
    read_records,
    list_committed_packages,
)
from starmart.llm.archives.writer import write_packages
from starmart.llm.host_quality import QualityResults
from starmart.llm.jaccard.join import JaccardSelfJoin
from starmart.llm.main_text import extract_main_text
from starmart.llm.mixing import Mixture, MixtureConfig, round_robin_weights
from starmart.llm.neighbours import BitCodeIndex
from starmart.llm.token_counts import LengthHistogram
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizer import TokenizerFile
from starmart.llm.toxicity import ToxicityModel, estimate_toxic_prior
from starmart.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and return each record's metadata."""
    output_dir = new_scratch_path(spark, "archives")
    write_packages(read_table(spark, data_dir, "pages"), output_dir)
    records = read_records(read_index(list_committed_packages(spark, output_dir)))
    size = length("payload").cast("long").alias("payload_bytes")
    digest = sha1("payload").alias("payload_digest")
    return records.select("page_id", size, digest, "record_type", "refers_to")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.load(spark, WORD_TOKENIZER),
        path,
        1,
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return BitCodeIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, and return digests of the token ids and the decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return JaccardSelfJoin.of(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).components()


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, flagging the 20% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document by the default mixture."""
    return Mixture.of(
        read_table(spark, data_dir, "documents"), default_mixture_config()
    ).documents()


def build_token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile, and total tokens after truncating to that length."""
    docs = read_table(spark, data_dir, "documents")
    return LengthHistogram.of(docs, TokenizerFile.load(spark, BYTE_TOKENIZER)).report()


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using its source as the host."""
    return QualityResults.of(read_table(spark, data_dir, "documents")).documents()


def is_held_out() -> Column:
    """Return whether a row's id hashes into the 20% holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the training split. Negative labels are used only to estimate the toxic prior over distinct texts."""
    docs = docs.filter(~is_held_out())
    train_labels = labels.filter(
        ~is_held_out() & isnotnull("doc_id") & col("toxic").isin(0, 1)
    )
    return ToxicityModel.fit(
        docs,
        train_labels.filter(col("toxic") == 1),
        estimate_toxic_prior(docs, train_labels),
    )


def default_mixture_config() -> MixtureConfig:
    """Return the config for a corpus-sized mixture with round-robin weights 5, 2 and 1 and at most three epochs."""
    return MixtureConfig(round_robin_weights(5, 2, 1), budget_share=1.0, max_epochs=3)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's packed token ``ids``, with SHA-256 digests of the ids and the decoded text."""
    tokenizer = TokenizerFile.load(docs.sparkSession, BYTE_TOKENIZER)
    encoded = bpe.encode(docs, tokenizer, packed=True, with_decoded=True)
    digests = (
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    return encoded.select("doc_id", "n_tokens", *digests, "ids")
