"""Build training batches from raw documents: filter, deduplicate, decontaminate, redact and pack.

Run it with ``spark-submit corpus_pipeline.py <corpus folder> <output folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from weirwatch.llm import stages
from weirwatch.session import build_session

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("pii", stages.hide_personal_data),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing to Parquet between stages."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main() -> None:
    """Parse command-line arguments, run the pipeline and write the batches as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
