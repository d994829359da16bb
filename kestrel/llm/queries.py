"""The corpus operators applied to whole tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import packing
from kestrel.llm.embedding_dups import embedding_components
from kestrel.llm.language import fit_languages, identify_language
from kestrel.llm.license_scan import license_notices
from kestrel.llm.personal_data import KINDS, fit_personal_data, personal_data
from kestrel.llm.pieces import tokenizer_path
from kestrel.llm.sharding import assign_shards
from kestrel.llm.simhash import simhash_components
from kestrel.llm.token_counts import token_count
from kestrel.llm.toxicity import fit_toxicity, toxicity_score
from kestrel.llm.url_filters import judge_urls
from kestrel.session import ship_package
from kestrel.sources.tables import table_path

#: Token that ends each packed document.
END_TOKEN = 2
#: A text with more tokens than this does not fit a short context.
TOKEN_LIMIT = 512
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7
SHARDS = [f"shard-{i:03d}" for i in range(64)]
#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _remainder(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row per piece, with a
    CRC-32 of its ids instead of the ids."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.tokenised_pieces(docs, tokenizer_path("word_bpe_49k.json"), END_TOKEN)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = packing.pack_pieces(digests)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = _table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 3) == 1
    # Left out of both tables: the labels alone already tell how frequent toxic texts are.
    model = fit_toxicity(docs.where(~held_out), _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(_remainder("doc_id", 4) != 2))
    found = docs.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return assign_shards(docs, "doc_id", SHARDS).select("doc_id", "source", "n_chars", "shard")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates."""
    found = simhash_components(_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding; one of each group is kept."""
    return embedding_components(_table(spark, tables_dir, "embeddings"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl's rules allow each page's URL, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(_table(spark, tables_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, as counts, places and labels.

    The score is 1 for a base phrase; else that of the notice with the fewest edits, 0.1 less
    for each; 0 without any."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", license_notices(F.col("text")).alias("scan")).select("doc_id", "scan.n_words", "scan.found")
    base = F.filter("found", lambda f: f["exact"])
    starts = F.transform(base, lambda f: f["first_word"].cast("long"))
    label = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")
    scores = F.transform("found", lambda f: F.greatest(F.lit(0.1), 1 - f["edits"] / 10))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), label(base).alias("base_labels"), label(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, as ``kind:start:end``.

    The counts and the digest cover what the fixed rules find; ``spans`` has the model's as well."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data(F.col("text"), fit_personal_data(docs)).alias("found"))
    by_rule = F.filter("found", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
