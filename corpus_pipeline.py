"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. All stages except the last preserve the input columns. Null text is treated as empty,
long text is never truncated, extra columns pass through unchanged, and an empty input
produces an empty output.

Run it as ``python corpus_pipeline.py --input FOLDER --output FOLDER``.
"""

import argparse
import hashlib
import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from storepulse.llm import (
    credentials,
    decontamination,
    minhash,
    packing,
    queries,
    toxicity,
)
from storepulse.llm.tables import read
from storepulse.session import ScratchStore, build_session
from storepulse.sources import files


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labels in ``sf_dir``. Rows with no words are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster.

    Rows with a null id are deduplicated by text.
    """
    return minhash.drop_duplicates(docs, minhash.find_duplicate_clusters(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``, regardless of their id."""
    matches = decontamination.find_matches(docs, read(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, matches)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact potentially live credentials and recompute ``n_chars``. No rows are dropped."""
    return credentials.redact(
        docs, queries.find_credential_candidates(docs)
    ).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign each a position in a sequence of at most 2,048 tokens."""
    return packing.pack(docs, queries.load_encoder())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``. Each result is kept as Parquet until the next one is written."""
    scratch = ScratchStore()
    docs = queries.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.release(previous_docs)
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each stage's result and the final ``sequences`` under ``output``, and return their row counts.

    Results are written atomically and existing ones are not recomputed, so an interrupted run
    resumes after its last completed stage. Each output directory is tied to one input directory,
    whose tables must not change between runs.
    """
    input_path_hash = hashlib.sha256(sf_dir.rstrip("/").encode()).hexdigest()
    if files.label(spark, f"{output}/_input", input_path_hash) != input_path_hash:
        raise ValueError(
            f"{output} holds the results of another input. Choose a new folder."
        )

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if not files.exists(spark, f"{output}/{name}"):
            with files.draft_of(spark, f"{output}/{name}") as staging_path:
                compute().write.parquet(staging_path)
        return spark.read.parquet(f"{output}/{name}")

    docs = queries.read_corpus(spark, sf_dir)
    results = {}
    for name, stage in STAGES:
        docs = results[name] = load_or_compute(
            name, partial(stage, spark, docs, sf_dir)
        )
    results["sequences"] = load_or_compute(
        "sequences", partial(packing.sequences, docs)
    )
    return {name: df.count() for name, df in results.items()}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to resume"
    )
    args = parser.parse_args(arguments)
    print(
        json.dumps(
            run_pipeline(
                spark or build_session("corpus pipeline"), args.input, args.output
            )
        )
    )


if __name__ == "__main__":
    main()
