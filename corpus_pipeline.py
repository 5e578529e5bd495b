"""From raw documents to packed training tokens, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the
`labels` and `benchmark` tables. All but the last return unmodified rows of `docs` with the same
schema.

The quality stage drops null or blank text; later stages retain it if present, and it is packed as
a single EOS token. Null ids, sources and languages are treated as ordinary values. The second
stage deduplicates rows, and the fourth reintroduces duplicates by upsampling. Text is never
truncated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from tallyworth import build_session
from tallyworth.llm.decontamination import drop_contaminated
from tallyworth.llm.mixing import resample
from tallyworth.llm.near_duplicates import drop_near_duplicates
from tallyworth.llm.quality import drop_low_quality, fit_quality_classifier
from tallyworth.llm.queries import MIXTURE, SITE_LEVELS, pack_and_verify, read_table
from tallyworth.workspace import new_folder

log = logging.getLogger(__name__)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier and keep documents that are more likely high than low quality."""
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, classifier, **SITE_LEVELS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target data mixture, emitting each document zero to three times."""
    return resample(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and return each document's position in them."""
    output_dir = new_folder(spark, "tokens")
    log.info("Writing token files to %s", output_dir)
    return pack_and_verify(docs, output_dir)


STAGES = [
    ("quality", keep_good),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_output", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        log.info("Stage %s wrote %s/%s", name, output_dir, name)
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and log the output paths."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    corpus_dir = parser.parse_args().corpus
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    run(build_session("corpus-pipeline"), corpus_dir)


if __name__ == "__main__":
    main()
