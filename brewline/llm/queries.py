"""Queries that run each operator with production settings on a full table in a data directory.

When an operator's output is large, the query reads it back and returns digests instead.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
)

from brewline.llm.byte_network import ByteNetwork
from brewline.llm.chat_template import extract_loss_texts, parse_turns
from brewline.llm.corpus import null_to_empty, read_corpus, tokenizer_file
from brewline.llm.decontamination import find_contamination
from brewline.llm.exact_dedup import find_exact_duplicates
from brewline.llm.extraction import extract_main_text
from brewline.llm.packing import TokenizerConfig, explode_pieces, pack_documents
from brewline.llm.quality import fit_quality_model, score_quality
from brewline.llm.reply_trees import format_conversations
from brewline.llm.sharding import write_shards
from brewline.llm.simhash import find_near_duplicates
from brewline.llm.token_counts import UnigramVocabulary, count_tokens
from brewline.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from brewline.operators.keyed import join_lookup
from brewline.session import materialize, work_folder

SHARDS = 8


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and loss-span text parsed from the result."""
    formatted = format_conversations(turns)
    parsed = formatted.select(
        col("tree_id").alias("conv_id"),
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "loss"
        ),
        "formatted",
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "formatted",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group, whose largest id is the one to keep."""
    return find_exact_duplicates(
        read_corpus(spark, data_dir, "documents"), keep="largest"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = score_quality(documents, quality_model(documents, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(documents: DataFrame, data_dir: str) -> ByteNetwork:
    """Train the classifier on the labels in ``data_dir``, holding out a third for evaluation."""
    labels = read_corpus(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark passages it contains."""
    documents = read_corpus(spark, data_dir, "documents")
    return find_contamination(documents, read_corpus(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable and summarise the records read back.

    A revisit record reports the payload size and digest of the response it references.
    """
    work_dir = work_folder(spark, "archives")
    raw_dir = f"{work_dir}/written"
    seekable_dir = f"{work_dir}/seekable"
    write_archives(
        read_corpus(spark, data_dir, "pages"), raw_dir, datetime.now(timezone.utc)
    )
    if (
        failure := normalise_archives(spark, raw_dir, seekable_dir)
        .dropna(subset="error")
        .first()
    ):
        raise OSError(f"{failure.archive} is damaged: {failure.error}")

    fields = col("fields")
    records = materialize(
        read_records(read_index(spark, seekable_dir), seekable_dir).select(
            fields["page-id"].cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = records.filter(col("record_type") == "response")
    revisits = records.filter(col("record_type") == "revisit")
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = join_lookup(
        revisits.select("page_id", "record_type", "response"),
        response_lookup,
        ["response"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its hexadecimal SimHash fingerprint and near-duplicate group."""
    components = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards with balanced row counts and list the shard contents."""
    documents = read_corpus(spark, data_dir, "documents")
    text = null_to_empty("text").cast("binary")
    return write_shards(documents, work_folder(spark, "shards"), SHARDS).select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return each piece with a checksum of its packed token ids."""
    pieces = explode_pieces(
        pack_documents(
            read_corpus(spark, data_dir, "documents"), get_tokenizer_config()
        )
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def get_tokenizer_config() -> TokenizerConfig:
    """Return the tokenizer configuration used to build training sequences."""
    return TokenizerConfig(
        tokenizer_file("word_bpe_49k.json"), end_id=2, word_by_word=True
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    return count_tokens(read_corpus(spark, data_dir, "documents"), vocabulary)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
