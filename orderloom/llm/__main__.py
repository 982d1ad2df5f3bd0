"""Command-line entry point: `python -m orderloom.llm JOB DATA_DIR OUTPUT_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from orderloom.llm import queries
from orderloom.session import session_builder


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one of the named jobs on a data folder and write its result as Parquet."""
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
        and name[0] != "_"
    }
    parser = argparse.ArgumentParser(
        "orderloom.llm",
        description=main.__doc__,
        epilog="\n".join(
            f"{name:27} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    options = parser.parse_args(arguments)
    result_df = jobs[options.job](session_builder().getOrCreate(), options.data_dir)
    result_df.write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
