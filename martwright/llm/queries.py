"""Queries that run each corpus operator on a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.chunk_dedup import find_exact_duplicates
from martwright.llm.embedding_dedup import find_near_duplicate_vectors
from martwright.llm.language_id import LanguageModel
from martwright.llm.license_scan import scan_licenses
from martwright.llm.minhash_dedup import find_near_duplicates
from martwright.llm.packing import tokenize_and_split, pack_pieces
from martwright.llm.sharding import document_size, shard_documents
from martwright.llm.tokenization import CorpusTokenizer, resolve_tokenizer_path
from martwright.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rules_df
from martwright.llm.warc import extract_header_field, sha1_base32
from martwright.llm.web_archive import WebArchive, extract_page_id
from martwright.sources.scratch import make_scratch_folder

NUM_SHARDS = 40
TOKENIZER_FILENAME = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# License phrases whose individual occurrences are counted.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Balance documents across shards by byte size and return each one's position and post-shuffle text checksum."""
    return shard_documents(read_table(spark, folder, "documents"), NUM_SHARDS).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    documents = read_table(spark, folder, "documents")
    tokenizer = CorpusTokenizer.for_corpus(
        documents, resolve_tokenizer_path(TOKENIZER_FILENAME)
    )
    return tokenizer.round_trip(documents).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding 20% of the documents out of training to measure accuracy."""
    documents = read_table(spark, folder, "documents")
    predictions = train_language_model(documents).predict(documents)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    return apply_url_rules(
        read_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, reconstruct their WARC records, and return each record's metadata."""
    archive = WebArchive(spark, make_scratch_folder(spark, "archive"))
    archive.store_pages(read_table(spark, folder, "pages"))
    record = F.col("record")
    metadata = archive.records().select(
        extract_page_id(extract_header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        extract_header_field(record, "WARC-Type").alias("record_type"),
        extract_page_id(extract_header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )
    return metadata.withColumn("payload_digest", sha1_base32(F.col("payload_digest")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, base phrase positions, and maximum template coverage as ``score``."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    base_spans = F.filter("spans", lambda span: span["phrase"].isin(*BASE_PHRASES))
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model on the labeled documents, excluding the holdout set."""
    return LanguageModel.fit(documents.filter(~_is_held_out()))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return one row per document piece with its sequence position and a checksum of its token IDs."""
    tokenizer = CorpusTokenizer.load(
        documents.sparkSession, resolve_tokenizer_path(TOKENIZER_FILENAME)
    )
    pieces = tokenize_and_split(
        documents, tokenizer, MAX_SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
