"""CLI entry point: `python -m bistrolake.llm JOB --source FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bistrolake.llm import jobs
from bistrolake.llm.token_counts import count_document_tokens
from bistrolake.llm.warc_derivatives import publish_derivatives
from bistrolake.session import build_session

JOBS = (
    jobs.language_predictions,
    jobs.exact_duplicates,
    jobs.line_deduplication,
    jobs.near_duplicates,
    jobs.source_mixture,
    jobs.piece_encoding,
    jobs.token_export,
    jobs.nearest_neighbours,
    count_document_tokens,
    publish_derivatives,
)

# Parameters exposed as CLI options when they appear in a job's signature.
_OPTIONS = {
    "target": (str, "shared folder for the files or index that the job writes"),
    "model_file": (str, "SentencePiece model"),
    "tokenizer_file": (str, "vocabulary of the tokenizers library"),
    "end_id": (int, "id to put after each document"),
    "separator": (int, "id that ends a document"),
    "id_type": (str, "NumPy type code of an id"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and write its result."""
    parser = argparse.ArgumentParser(prog="bistrolake.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__, help=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="folder that the job reads"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _OPTIONS:
                arg_type, help_text = _OPTIONS[name]
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=arg_type,
                    help=help_text,
                    default=parameter.default,
                    required=parameter.default is parameter.empty,
                )

    options = vars(parser.parse_args(argv))
    job, source, output = map(options.pop, ("job", "source", "output"))
    job(spark or build_session(), source, **options).write.parquet(output)


if __name__ == "__main__":
    main()
