"""Apply one corpus operator to a folder of Parquet tables and write its result as Parquet.

python -m stowage.llm JOB DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stowage.llm import jobs
from stowage.session import build_session

_JOBS = {
    job.__name__: job
    for job in (
        jobs.document_fingerprints,
        jobs.url_verdicts,
        jobs.pseudonymized_texts,
        jobs.near_duplicate_components,
        jobs.packed_pieces,
        jobs.secret_findings,
        jobs.sentence_token_counts,
        jobs.quality_scores,
        jobs.page_articles,
        jobs.benchmark_leaks,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m stowage.llm",
        description=__doc__.splitlines()[0],
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in _JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=_JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    result = _JOBS[args.job](build_session(args.job), args.data_dir)
    result.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
