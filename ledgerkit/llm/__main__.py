"""CLI entry point for `python -m ledgerkit.llm`, with one subcommand per corpus query."""

from ledgerkit.cli import main
from ledgerkit.llm import queries

QUERIES = (
    queries.quality_verdicts,
    queries.language_scores,
    queries.personal_data,
    queries.packed_pieces,
    queries.main_texts,
    queries.archived_pages,
    queries.token_digests,
    queries.token_budgets,
    queries.duplicate_documents,
    queries.duplicate_embeddings,
    queries.url_verdicts,
    queries.repeated_runs,
    queries.word_variants,
)

if __name__ == "__main__":
    main(functions=QUERIES)
