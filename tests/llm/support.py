"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from retailspark.operators.frames import create_metadata_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id label key count row score component group tile version digest findings vector file length".split()

SYLLABLES = {
    "en": "the and ing ed th er of to with ly tion wh sh".split(),
    "de": "der und ung sch ein keit ü ä ß zu ge lich pf".split(),
    "fr": "le les eau é è ment que oi aux des ç ier elle".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "x",
    "12 34 !!",
    "  padded  twice  ",
    "nul\x00inside",
    "no break   and　 wide   spaces\u0085 too",
    "Crème BRÛLÉE 🍮 İß",
    "漢字かな交じり文",
    "it's they'll 'quoted' 3.14 a\n\n b\r\n",
    "a literal ▁ mark and <|endoftext|> or <s>",
    "an" * 1500,
    " " * 300 + "indented",
]


def generate_text(n_words, seed=0, lang="en"):
    """Generate sentences of random words built from the language's syllables."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def make_documents_df(spark, texts, langs=None, sources=None, ids=None):
    """Create a documents DataFrame coalesced to three partitions; ids default to a sequence from 0."""
    n_rows = len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        ids or range(n_rows),
        texts,
        langs or ["en"] * n_rows,
        sources or ["site"] * n_rows,
        lengths,
    )
    return create_metadata_table(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def make_embeddings_df(spark, vectors, labels=None, ids=None):
    """Create an embeddings DataFrame coalesced to three partitions; ids default to a sequence from 0."""
    rows = zip(ids or range(len(vectors)), vectors, labels or [0] * len(vectors))
    return create_metadata_table(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    ).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def write_tables(data_dir, **tables):
    """Write query input tables to ``data_dir``, adding columns that conflict with the operators' internal names."""
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def reference_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}
