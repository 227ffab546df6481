"""The corpus operators applied to stored tables, one function of (spark, data folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlytics.llm import bpe, decontamination, exact_dedup, licenses, quality, secret_scan, sharding, simhash, url_filter, warc, whitening
from reachlytics.sources.workspace import run_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHARDS = 8
#: URL rules of the page filter.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def vocabulary_path() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and the text that they decode to, as counts and digests."""
    vocabulary = bpe.share(spark, bpe.Vocabulary.from_file(vocabulary_path()))
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = bpe.decode(encoded.select("doc_id", "token_ids"), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, with what its record holds."""
    path = run_dir(spark, "warc")
    pages = _table(spark, data_dir, "pages")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_records(spark, path).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "intact",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot in it for every document, and its shard if one more were added."""
    text = F.col("text")
    rows = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.number_in_shards(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["template"] < len(licenses.PHRASES))
    # Phrases are too short to count with a word missing; only whole ones are base places.
    whole = F.filter(phrases, lambda s: s["share"] == 1)
    starts = F.transform(whole, lambda s: s["first"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(whole).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(whole).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document; the largest id stays."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"), keep="largest")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials and of incompressible strings near sensitive words, for every document."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        _sha256(listed(base)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items that these come from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(docs, _table(spark, data_dir, "benchmark")).select("doc_id", "overlap")
    hit, items = decontamination.leaked_words(F.col("overlap")), F.col("overlap.items")
    return found.select(
        "doc_id", "overlap.n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        _sha256(F.array_join(items, ",")).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def held_out(doc_id: Column) -> Column:
    """The third of ids that is kept from fitting, to measure a model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """A model fitted on labelled documents outside the held-out third."""
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit_on_labels(_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, data_dir)).select("doc_id", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL and by the decisions for its other addresses."""
    return url_filter.judge_pages(_table(spark, data_dir, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every complete embedding on the four strongest components, whitened."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whitening.quantised(F.col("embedding")).alias("x")).where("x is not null")
    model = whitening.fit(vectors)
    explained = F.array(*[F.lit(float(v / model.total_variance) if model.total_variance else None) for v in model.variances])
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").cast("bigint").alias("deviation"), "whitened",
        F.get(explained.cast("array<double>"), F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
