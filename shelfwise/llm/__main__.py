"""Run a text query from the command line: ``python -m shelfwise.llm --help``."""

from shelfwise.cli import main
from shelfwise.llm import queries

COMMANDS = (
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.license_scan,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.token_export,
)

if __name__ == "__main__":
    main(queries={query.__name__: query for query in COMMANDS})
