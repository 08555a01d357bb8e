"""From raw documents to token ids, in five stages.

1. Documents that the quality classifier rejects go.
2. One document of each group of near copies stays.
3. Personal data is replaced by its kind.
4. Sources are mixed to their target weights; a document may be taken twice.
5. Texts become SentencePiece ids.

Every stage works on all that the one before it kept and returns the columns
of ``documents``, but for the last, which has ids in place of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import stored
from caselens.llm.mixing import mix_documents
from caselens.llm.near_copies import drop_near_copies
from caselens.llm.pieces import default_model, encode_documents
from caselens.llm.pii import redact_documents
from caselens.llm.quality import document_labels, keep_good_documents
from caselens.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good_documents(docs, document_labels(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_documents(docs, default_model())


STAGES = [
    ("quality classifier", keep_quality),
    ("near copies", drop_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_targets),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-pipeline")
    return docs
