"""From raw documents to training sequences in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All but the last
keep the columns of ``documents``. Every stage accepts empty tables, nulls in
any column and repeated rows, with the results its operator defines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import language, lines, mixing, near_copies, packing
from loglens.llm.queries import SPECIAL_TOKENS, vocabulary_path
from loglens.llm.tables import stored
from loglens.sources.tables import read_table

# Documents whose language is less certain than this are not running text in a known language.
LEAST_CERTAINTY = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the corpus labels; the labels only teach the model.

    Documents without a letter, or without a clear language, go. When no
    document has a label there is nothing to compare with, and those with a
    letter stay.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if docs.where(has_letter & F.col("lang").isNotNull()).isEmpty():
        return docs.where(has_letter)
    found = language.identify_language(docs.select(F.struct("*").alias("doc"), "text"), language.train(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)).select("doc.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of lines that stand earlier in the corpus; ``n_chars`` follows the new text.

    Documents of which nothing but white space is left go; those without text before stay.
    """
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    cleaned = lines.remove_repeated_lines(docs).where(F.coalesce(~emptied, F.lit(True))).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return near_copies.drop_near_copies(docs, words=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replicate documents so that small sources weigh more, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(mixing.source_sizes(docs)))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut documents into sequences of power-of-two length; ``length`` is the bucket to draw batches from."""
    return packing.pack(docs, vocabulary_path(), special=SPECIAL_TOKENS)


STAGES = [
    ("known language", known_language),
    ("unrepeated lines", unrepeated_lines),
    ("without near copies", without_near_copies),
    ("mixed sources", mixed_sources),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
