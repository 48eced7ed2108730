"""Command-line entry point for the corpus jobs."""

from collections.abc import Sequence

from subtide import catalog, cli
from subtide.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(
        argv,
        catalog.discover_jobs([jobs]),
        "Prepare a text corpus for language-model training, on Spark.",
    )


if __name__ == "__main__":
    main()
