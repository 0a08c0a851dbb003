"""Jobs over the corpus tables, each taking (spark, folder of the tables)."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.bag_minhash import near_duplicates
from logsieve.llm.bit_sliced import top_inner_products
from logsieve.llm.chat import chat_texts
from logsieve.llm.corpus import table
from logsieve.llm.metric_join import linked_documents
from logsieve.llm.multi_index import nearest_neighbours
from logsieve.llm.packing import pack_documents
from logsieve.llm.personal_data import personal_data, span_digest
from logsieve.llm.segmentation import decoded, sample_segmentations
from logsieve.llm.sharding import place_on_shards
from logsieve.llm.tokens import tokenizer_file
from logsieve.llm.toxicity import learn_grammar, toxicity
from logsieve.llm.training_order import read_training_order, write_training_order
from logsieve.llm.vector_codes import compress_vectors
from logsieve.session import run_folder


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal logged conversation as chat text."""
    return chat_texts(table(spark, folder, "conversations"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds emails, IP addresses, card and phone numbers."""
    return span_digest(personal_data(table(spark, folder, "documents")))


def training_order_shards(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all documents as token shards in training order; list each sequence's slot, place and checksum."""
    path = output or run_folder(spark, "training_order")
    write_training_order(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), path)
    return read_training_order(spark, path).select("slot", "shard", "position", F.crc32("ids").alias("ids_crc32"))


def top_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest integer inner product for every twentieth one."""
    return top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of every document with its place in a packed sequence of 4096 ids."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), keep_ids=False)
    return packed.drop("ids")


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """The shard of every document."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return place_on_shards(table(spark, folder, "documents").select("doc_id"), F.col("doc_id"), names)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Score every document; a quarter of the labels is held out from learning to measure the scores."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    grammar = learn_grammar(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct random segmentations of every document: size, checksum of the ids, log probability, inclusion.

    restored tells whether the ids decode to the document's text.
    """
    model = tokenizer_file("piece_bpe_32k.model")
    sampled = sample_segmentations(table(spark, folder, "documents"), model)
    return sampled.select("doc_id", "sample", F.size("ids").alias("pieces"), F.crc32(F.array_join("ids", ",")).alias("ids_crc32"),
                          "log_probability", "inclusion", (F.crc32(decoded(F.col("ids"), model)) == F.col("text_crc32")).alias("restored"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four code bytes in hex, with its error, its label's total error and the codebooks' checksum."""
    rows, books = compress_vectors(table(spark, folder, "embeddings"))
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    checksum = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, rows["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def linked_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the group of documents that it is linked with."""
    return linked_documents(table(spark, folder, "documents"))
