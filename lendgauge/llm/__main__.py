"""Run a corpus job from the command line and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from lendgauge.llm import queries
from lendgauge.session import get_session
from lendgauge.sources.files import join_path

JOBS = (
    queries.chat_transcripts,
    queries.outlier_quality_rules,
    queries.kneser_ney_perplexity,
    queries.unigram_language_id,
    queries.bloom_line_dedup,
    queries.simhash_near_duplicates,
    queries.benchmark_overlap,
    queries.genetic_packing,
)
# These jobs also write their own output files.
WRITING_JOBS = (queries.huffman_token_files, queries.hash_tree_shards)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``."""
    parser = argparse.ArgumentParser(prog="lendgauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS, *WRITING_JOBS):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", default="data", help="the data folder (default: data)"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for result/ and files/"
        )
    args = parser.parse_args(argv)
    job_kwargs = (
        {"out": join_path(args.out, "files")} if args.job in WRITING_JOBS else {}
    )
    result_df = args.job(get_session(), args.data, **job_kwargs)
    result_df.write.parquet(join_path(args.out, "result"))


if __name__ == "__main__":
    main()
