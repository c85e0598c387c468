"""Run a corpus query: ``python -m retailspark.llm QUERY --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from retailspark.llm import queries
from retailspark.session import build_session

QUERIES = {
    "languages": queries.document_languages,
    "quality": queries.document_quality,
    "near-duplicates": queries.near_duplicate_documents,
    "language-model": queries.language_model_scores,
    "licenses": queries.file_licenses,
    "secrets": queries.document_secrets,
    "encode": queries.dropout_encodings,
    "pack": queries.packed_documents,
    "neighbours": queries.embedding_neighbours,
    "embedding-duplicates": queries.near_duplicate_embeddings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and write its result as Parquet."""
    summaries = [
        f"  {name:<22}{query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    ]
    parser = argparse.ArgumentParser(
        prog="retailspark.llm",
        description="Prepare text and embeddings for language-model training.",
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of the queries below"
    )
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="holds the Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the result"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    options = parser.parse_args(argv)
    QUERIES[options.query](build_session(options.master), options.input).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
