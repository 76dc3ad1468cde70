"""From raw documents to packed training sequences: filter, strip boilerplate, deduplicate, decontaminate, pack.

Each stage consumes the output of the previous one. Results are written to Parquet and read back, so losing an
executor only forces recomputation of the current stage. The first four stages preserve their input columns,
regardless of name, and all five accept an empty table. Every stage processes very long texts in full; only the
last one splits them into chunks, and it keeps every chunk.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py --input DATA --output OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.llm.boilerplate import drop_boilerplate
from tabinsight.llm.corpus import read_corpus_table
from tabinsight.llm.decontamination import decontaminate
from tabinsight.llm.packing import pack, tokenise_into_pieces
from tabinsight.llm.quality import drop_low_quality
from tabinsight.llm.simhash import drop_near_duplicates
from tabinsight.runtime import scratch_space
from tabinsight.session import build_session
from tabinsight.sources.sinks import OutputFolder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Duplicates get the same result."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source. All rows are kept, even if their text is null or becomes empty."""
    return drop_boilerplate(docs, "source")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with at least 5% benchmark overlap and remove the matching passages from the rest.

    Rows with no overlap are unchanged.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token ids and sequence positions. Null or empty text yields one EOS token."""
    checksum = F.crc32("ids").alias("ids_crc32")
    packed_df = pack(tokenise_into_pieces(docs))
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final table.

    Each stage writes one table and then releases its scratch space.
    """
    output = (
        OutputFolder(spark, output_dir)
        if output_dir
        else OutputFolder.fresh(spark, "corpus")
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets one table per stage"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input, args.output)


if __name__ == "__main__":
    main()
