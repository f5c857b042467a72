"""Turn raw documents into packed training sequences: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema,
including extra columns, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.files import Location
from linebook.llm.decontamination import drop_contaminated
from linebook.llm.frames import step_settings, store, pack_row
from linebook.llm.packing import pack_documents, resolve_tokenizer_path
from linebook.llm.quality import score_quality
from linebook.llm.queries import (
    END_OF_DOCUMENT,
    QUALITY_THRESHOLD,
    TOKENIZER,
    train_quality_model,
    read_table,
)
from linebook.llm.simhash import drop_near_duplicates
from linebook.llm.substrings import remove_repeated_passages
from linebook.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter `docs` with a quality classifier trained on the labelled documents in `sf_dir`.

    `docs` need not be part of the training set. Null text is scored as empty text, and duplicate rows get the same
    score. If there is no training data, all documents are kept.
    """
    model = train_quality_model(spark, sf_dir)
    if not model.training_rows:
        return docs
    scored = score_quality(docs.select("text", pack_row()), model)
    return scored.filter(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each cluster.

    Null and empty texts fall into one cluster, as do exact duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages from each text and update `n_chars`.

    Documents with all words removed are dropped. Those with none removed, including null and empty ones, are unchanged.
    """
    # Pack the passthrough columns into a struct to avoid name collisions with the operator's output columns.
    passthrough = pack_row().withField("text", F.lit(""))
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough.alias("others"))
    )
    has_removals = F.col("n_removed") > 0
    updated = F.col("others").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated = updated.withField(
            "n_chars", F.when(has_removals, length).otherwise(F.col("others.n_chars"))
        )
    return (
        cleaned.filter(~has_removals | (F.col("n_removed") < F.col("n_words")))
        .select(updated.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids and positions in the packed sequences; see `pack_documents`."""
    chunks = pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def run_and_save_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like `run`, but save each stage's result to `output/<stage name>` and return the results by stage name.

    A stage directory appears only once fully written, and stages whose directory exists are skipped. Pass the same
    `output` to resume an interrupted run, and a new one for different input.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        stage_dir = Location(spark, output) / name
        if not stage_dir.exists():
            stage_df = stage(spark, docs, sf_dir)
            with step_settings(spark):
                stage_dir.write_whole(stage_df.write.format("parquet"))
        docs = results[name] = spark.read.parquet(stage_dir.path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a text corpus."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the results of the stages; give it again to resume a run",
    )
    args = parser.parse_args(argv)
    for name, stage_df in run_and_save_stages(
        build_session("corpus pipeline"), args.data_dir, args.output
    ).items():
        print(f"{name}: {stage_df.count()} rows")


if __name__ == "__main__":
    main()
