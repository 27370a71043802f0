"""The operators applied to stored tables: ``query(spark, folder) -> DataFrame``.

Each function reads ``documents`` or ``embeddings`` from the folder, runs one
operator over the whole table and reports the outcome per document, sequence
or neighbour, with digests instead of texts so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import run_folder
from loglens.llm import (collocations, digests, language, lines, mixing, near_copies, neighbours, packing, quality, repeats,
                         secrets, suffix_tree)
from loglens.llm.tables import stored
from loglens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def vocabulary_path() -> str:
    """The rank file used for packing, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fold(modulus: int):
    """A document's fold for held-out checks: a checksum of its id, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts per pattern, a digest of the pattern matches and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
                        of_kind("hex").alias("n_hex"),
                        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "markov")), 256).alias("base_sha256"),
                        joined("found").alias("spans"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents"), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources replicated towards tempered shares, in random order."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(mixing.source_sizes(docs)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their three-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    groups = near_copies.near_copy_groups(stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered"),
                                          words=3, percent=85)
    return groups.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of lines that stand earlier in the corpus."""
    return lines.remove_repeated_lines(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts of the corpus, found by adding it to a new digest index."""
    path = run_folder(spark, "digest-index")
    index = digests.open_index(spark, path.rsplit("/", 1)[1].replace("-", "_"), path,
                               int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = digests.deduplicate(read_table(spark, folder, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of every document, learned from nine tenths of them."""
    held_out = F.coalesce(fold(10) == 0, F.lit(False))
    found = suffix_tree.score_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences cut from each document, with a checksum of their token ids."""
    pieces = packing.pack(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary_path(),
                          special=SPECIAL_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))


def quality_scores(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """The quality of each document, learned from three quarters of the labelled ones; good from ``least`` on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = quality.train(docs, read_table(spark, folder, "labels").where(~held_out), "quality")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
