"""Run a corpus query from the command line: `python -m shelfspark.llm --help`."""

from shelfspark import cli
from shelfspark.llm import queries

COMMANDS = (
    queries.page_texts,
    queries.license_report,
    queries.quality_scores,
    queries.language_predictions,
    queries.near_copy_groups,
    queries.embedding_duplicates,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.packed_pieces,
    queries.stored_tokens,
)
PARSER = cli.build_command_parser(
    "shelfspark.llm",
    "Training data for language models on Spark.",
    {command.__name__: command for command in COMMANDS},
    cli.OPTION_HELP
    | {"tokenizer_dir": "folder of vocabulary files (default: $TOKENIZER_DIR)"},
)

if __name__ == "__main__":
    cli.launch(PARSER.parse_args())
