"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables named
``documents``, ``pages``, ``benchmark`` and ``labels`` there and returns one
row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import credentials, decontamination, external_shuffle, html_text, log_bilinear, packing, quality_rules, similar, spelling, token_store, toxicity, warc, whitening
from feedlens.llm.workspace import Workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its words within ten-word spans of benchmark items, and a digest of those items."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its counts and whether to keep it, by fixed limits and by rules learned from ``labels``."""
    space = Workspace(spark, "quality")
    counts = space.save(quality_rules.text_counts(_table(spark, data_dir, "documents")), "counts")
    measured = counts.selectExpr("*", *[f"{sql} AS {name}" for name, sql in quality_rules.MEASURES.items()])
    labels = _table(spark, data_dir, "labels").where("quality IN (0, 1)").selectExpr("doc_id", "1 - quality AS junk")
    rules = quality_rules.learn_rules(space.save(
        measured.select("doc_id", *quality_rules.MEASURES).join(labels, "doc_id"), "labelled"))
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"),
                           (~failed & F.expr(quality_rules.case_expression(rules))).alias("kept"))


def toxicity_network(spark: SparkSession, data_dir: str) -> toxicity.Network:
    """The network trained on labelled documents without those held out for measuring (a quarter, by a checksum of their ids)."""
    learned = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    return toxicity.fit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(learned))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, from 0 to 1, and whether it counts as toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_network(spark, data_dir))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to web archives with equal payloads stored once, then read every record back."""
    records = warc.read_archives(warc.write_archives(_table(spark, data_dir, "pages")), payloads=False)

    def page(name: str):
        return F.regexp_extract(name, r"(-?\d+)>$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids, then read every document back by its key."""
    docs = _table(spark, data_dir, "documents")
    return token_store.look_up(token_store.write_token_store(docs), docs)


def similar_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its class of near-duplicates and the number of documents it is similar to."""
    return similar.similar_documents(_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, counts of plain secrets, a digest of their places, and all spans with the linked ones."""
    found = credentials.find_secrets(_table(spark, data_dir, "documents"))
    kinds = credentials.BASE_KINDS
    base = F.filter("spans", lambda s: s["kind"] < len(kinds))

    def number_of(kind: int):  # the lambda takes one argument: a second one would be the place in the array
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(i).alias(f"n_{kind}") for i, kind in enumerate(kinds)]
    return found.select("doc_id", *counts, F.sha2(credentials.named(base), 256).alias("base_sha256"),
                        credentials.named(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability by word counts and by a language model; a seventh is held out of learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = log_bilinear.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 16 shards that differ by one row at most; each document's place."""
    shards = external_shuffle.shuffle_into_shards(_table(spark, data_dir, "documents"))
    text = F.coalesce("record.text", F.lit(""))
    return shards.select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of 1024 tokens; each piece's place."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the corpus with the more frequent spelling that each is a variant of.

    Every 97th word of a document, by a checksum, loses a letter before it is
    counted, so that the texts hold misspellings whatever their origin.
    """
    return spelling.spelling_variants(spelling.count_words(_table(spark, data_dir, "documents"), misspell_every=97))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of each embedding, one per row, with their share of the variance."""
    vectors = whitening.whole_numbers(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    fitted = whitening.fit(vectors).first(32)
    share = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances]).cast("array<double>")
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(share, F.col("at")).alias("explained"), F.lit(whitening.identity_error(vectors, fitted)).alias("identity_error"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page, without what surrounds the article."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
