"""The operators on the tables of a folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.llm.decontamination import benchmark_overlaps
from estimark.llm.language_model import score_texts
from estimark.llm.licences import licence_notices
from estimark.llm.mixing import mixing_report
from estimark.llm.near_duplicates import near_duplicate_classes
from estimark.llm.nearest import top_k_products
from estimark.llm.passages import remove_repeated_passages
from estimark.llm.phrases import collocations
from estimark.llm.quality import fit_quality, score_quality
from estimark.llm.token_files import read_token_files, write_token_files
from estimark.llm.warc import read_archives, write_archives
from estimark.llm.words import SPACES
from estimark.session import new_output_dir
from estimark.sources.tables import read_table


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, and where."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the first document of its class of near duplicates."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def documents_with_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document."""
    return licence_notices(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, by inner product of
    components turned into whole 256ths. Vectors with a missing or non-finite
    component take no part."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = rows.filter("x IS NOT NULL AND NOT exists(x, v -> v IS NULL OR isnan(v) OR abs(v) = double('infinity'))")
    return top_k_products(finite.selectExpr("vec_id", "transform(x, v -> floor(256 * v)) AS vector"), "vec_id % 50 = 0")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is to a model of six in seven of the documents. The
    others, by a checksum of the id, are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the source mix takes."""
    return mixing_report(read_table(spark, tables_dir, "documents")).drop("copies")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk and abuse scores of each document, and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels"))).drop("text")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the same 50
    in a row, with a digest of the words that stay."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = new_output_dir(spark, "page-archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "bundle", "frame", "offset")


def token_files_of_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, each ended by id 2, read them back and
    give each document's place, length and checksum. The tokenizer's folder
    defaults to ``TOKENIZER_DIR``."""
    path = new_output_dir(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrases_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases that hold together best."""
    return collocations(read_table(spark, tables_dir, "documents"))
