"""Queries that run the corpus operators with typical parameters on the full tables in a data directory.

Queries that train a model hold out one fold of the documents, so that results can be evaluated on unseen data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.llm.decontamination import find_benchmark_overlaps
from linebook.llm.embeddings import group_similar_embeddings
from linebook.llm.katz import fit_katz_model
from linebook.llm.katz_scoring import score_texts
from linebook.llm.language_id import fit_language_network, identify_languages
from linebook.llm.license_templates import MENTIONS
from linebook.llm.licenses import scan_licenses
from linebook.llm.packing import pack_documents, resolve_tokenizer_path
from linebook.llm.quality import AdditiveModel, fit_quality_model, score_quality
from linebook.llm.simhash import simhash_groups
from linebook.llm.substrings import remove_repeated_passages
from linebook.llm.toxicity import fit_toxicity_model, score_toxicity
from linebook.sources.datasets import dataset_path

# Each fold is specified as (number of folds, index of the held-out fold).
TOXICITY_FOLD = (5, 0)
LANGUAGE_MODEL_FOLD = (5, 1)
QUALITY_FOLD = (4, 2)
LANGUAGE_ID_FOLD = (4, 2)

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def is_held_out(fold: tuple[int, int]) -> Column:
    """Flag rows in the held-out fold, based on the CRC-32 of `doc_id` as a string. Null ids are never held out."""
    num_folds, fold_index = fold
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold_index)
        .alias("held_out")
    )


def training_labels(
    spark: SparkSession, data_dir: str, label_column: str, fold: tuple[int, int]
) -> DataFrame:
    """Read `doc_id` and `label_column` (aliased to `label`) from the `labels` table, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(fold))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labelled documents in `data_dir`."""
    labels = training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, after normalising obfuscated words."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(
        docs, training_labels(spark, sf_dir, "toxic", TOXICITY_FOLD)
    )
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_FOLD, TOXICITY_THRESHOLD
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains, verbatim or with altered numbers, units or names."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.size("overlaps").cast("long").alias("n_items"),
        F.array_join(F.col("overlaps.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("overlaps.matched_tokens"), F.lit(0))
        .cast("long")
        .alias("matched_tokens"),
        F.coalesce(F.array_max("overlaps.changed_slots"), F.lit(0))
        .cast("long")
        .alias("changed_slots"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model of the corpus and a smoothed unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_katz_model(docs.filter(~is_held_out(LANGUAGE_MODEL_FOLD)))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(LANGUAGE_MODEL_FOLD),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    scored = score_quality(
        read_table(spark, sf_dir, "documents"), train_quality_model(spark, sf_dir)
    )
    return _select_predictions(scored, QUALITY_FOLD, QUALITY_THRESHOLD)


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licences and, separately, the count and positions of licence family mentions."""
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    mentions = F.filter("matches", lambda match: match["template"] < len(MENTIONS))
    return scanned.withColumn("mentions", mentions).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the smallest id in its group."""
    return group_similar_embeddings(read_table(spark, sf_dir, "embeddings"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document from its text."""
    docs = read_table(spark, sf_dir, "documents")
    network = fit_language_network(docs.filter(~is_held_out(LANGUAGE_ID_FOLD)))
    return identify_languages(docs, network).select(
        "doc_id", is_held_out(LANGUAGE_ID_FOLD), "lang_pred", "score"
    )


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per document, the number of words removed as repeated passages and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _select_predictions(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(fold), "score", predicted)
