"""Five-stage pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last
return input rows with every column unchanged, regardless of column names. An empty input produces an
empty output at every stage.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.host_quality import QualityResults
from starmart.llm.jaccard.join import JaccardSelfJoin
from starmart.llm.mixing import Mixture
from starmart.llm.queries import (
    encode_with_digests,
    read_table,
    default_mixture_config,
    train_toxicity_model,
)
from starmart.llm.rows import store_step
from starmart.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, as well as all rows from rejected sources.

    Rows without a source are evaluated individually. Duplicate rows are all kept or all dropped.
    """
    return QualityResults.of(docs).kept()


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and the ``labels`` table, and drop documents predicted to be toxic.

    Only the full text is scored, so duplicates get the same result. Without toxic labels, nothing is dropped.
    """
    return train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of five-word shingles, with a threshold of 0.8.

    Each cluster keeps one row, the one with the smallest id (nulls last). Null and empty texts are always kept.
    """
    return JaccardSelfJoin.of(docs, width=5, threshold=0.8).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the source mixture, without truncating it.

    Null is treated as its own source, duplicates count separately, and null and empty texts are never sampled.
    """
    return Mixture.of(
        docs, default_mixture_config(), carry=tuple(docs.columns)
    ).whole_documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, round-trip digests and the packed token ``ids``.

    Duplicate rows are preserved, texts are never truncated, and null text is treated as empty.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
