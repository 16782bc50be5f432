"""Build a tokenised training mixture from raw documents; see `bistrolake.llm.stages` for details."""

import sys

from pyspark.sql import DataFrame, SparkSession

from bistrolake.llm import stages
from bistrolake.session import build_session

STAGES = [
    ("language_id", stages.keep_identified),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_copies),
    ("source_mixing", stages.mix_sources),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all `STAGES` on `documents.parquet` in `data_dir`."""
    return stages.run_stages(spark, data_dir, [stage for _, stage in STAGES])


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER")
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
