"""Licence detection by sparse TF-IDF cosine similarity to templates, with directory-based inheritance."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from retailspark.llm.batches import sanitize_utf8
from retailspark.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from retailspark.operators.frames import aggregate_for_skew_join
from retailspark.session import materialize

# SPDX value for a licence that is present but not recognised.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^(un)?(licen[cs]e|copying)([-_.](?!(py|js|ts|go|rs|rb|c|h|cc|cpp|java|json)$)[^.]*+)*$"
_WORD_PATTERN = r"[a-z]+|[0-9]+(?:\.[0-9]+){0,3}"
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?])\s(?=[A-Z])"
# A line with no letters or digits, such as a bare comment marker, ends a paragraph; an empty line ends a block.
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_BLOCK_END_PATTERN = r"\n\r?\n"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = tuple(TEMPLATES),
    min_similarity: float = 0.6,
    key: str = "doc_id",
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Detect the licence of each file.

    Returns ``doc_id``, ``repository``, ``path``, ``license``, ``similarity``, ``origin`` and ``license_path``.

    Every sentence, paragraph and comment block is compared with the ``templates`` (licence, text),
    regardless of its position in the file; a licence file is also compared as a whole.
    The best match scoring at least ``min_similarity`` determines the licence, with origin ``notice`` or
    ``license_file``. An unmatched file takes the licence of the nearest enclosing directory in its repository
    that has a licence file, with origin ``inherited``; if there is none, the last four columns are null. An
    unmatched licence file is reported as ``NOASSERTION`` and shadows licence files in ancestor directories.

    Ties are broken by licence, then path, in ascending order. Null or empty text has no notice. A file without
    a repository or a path neither inherits nor propagates a licence. Each input row produces one output row,
    including duplicates and rows with a null id. Empty input produces empty output.
    """
    input_df = files_df.select(key, repository, path, text).toDF(
        "doc_id", "repository", "path", "text"
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    input_df = input_df.withColumns(
        {
            "folders": F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))),
            "is_license_file": try_element_at(path_parts, lit(-1))
            .rlike(_LICENSE_FILE_PATTERN)
            .eqNullSafe(True),
        }
    )
    # Materialise the non-deterministic file ids before using them as a join key.
    scan_columns = {
        "passages": _extract_candidate_passages(templates, min_similarity),
        "file": monotonically_increasing_id(),
    }
    scanned_df = materialize(input_df.withColumns(scan_columns).drop("text"))

    passages_df = scanned_df.select(
        "file", explode("passages").alias("text")
    ).withColumn("passage", xxhash64("text"))
    matches_df = match_templates(
        passages_df.select("passage", "text").distinct(), templates
    )
    sort_key = struct(col("license") == RIGHTS_RESERVED, -col("similarity"), "license")
    best_matches_df = (
        passages_df.join(
            matches_df.filter(col("similarity") >= min_similarity), "passage"
        )
        .groupBy("file")
        .agg(min_by(struct("license", "similarity"), sort_key).alias("match"))
    )
    detected_license = struct(
        coalesce("match.license", lit(UNKNOWN_LICENSE)).alias("license"),
        "match.similarity",
        when(col("is_license_file"), "license_file")
        .otherwise("notice")
        .alias("origin"),
        col("path").alias("license_path"),
    )
    classified_df = scanned_df.drop("passages").join(best_matches_df, "file", "left")
    classified_df = materialize(
        classified_df.withColumn(
            "own",
            when(col("match").isNotNull() | col("is_license_file"), detected_license),
        )
    )
    return (
        classified_df.join(
            _resolve_inherited_licenses(classified_df),
            ["repository", "folders"],
            "left",
        )
        .withColumn("found", coalesce("own", "inherited"))
        .select("doc_id", "repository", "path", "found.*")
    )


def match_templates(
    passages_df: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the best-matching ``license`` and its cosine ``similarity`` for each ``passage``.

    Passages whose ``text`` shares no term with any template are omitted.
    Terms are lower-cased word unigrams and bigrams, weighted by ``(1 + ln tf) * (1 + ln((1 + n) / (1 + df)))``
    over the ``n`` templates. Out-of-vocabulary terms get the highest IDF, so unrelated text lowers the similarity.
    Dot products are computed with a broadcast join to the template postings, keyed by term.
    """
    spark = passages_df.sparkSession
    vocabulary, postings = _build_template_index(templates)
    terms_df = (
        passages_df.select(
            "passage",
            regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
        )
        .select(
            "passage",
            explode(concat("words", _word_bigrams(col("words")))).alias("term"),
        )
        .groupBy("passage", "term")
        .count()
        .join(broadcast(spark.createDataFrame(vocabulary)), "term", "left")
        .withColumn(
            "weight", (1 + ln("count")) * coalesce("idf", lit(_idf(0, len(templates))))
        )
    )
    known_terms = collect_list(when(col("idf").isNotNull(), struct("term", "weight")))
    vectors_df = terms_df.groupBy("passage").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm"), known_terms.alias("known")
    )
    similarities_df = (
        vectors_df.select("passage", "norm", inline("known"))
        .join(broadcast(spark.createDataFrame(postings)), "term")
        .groupBy("passage", "template", "license")
        .agg(
            F.round(
                F.sum(col("weight") * col("template_weight") / col("norm")), 9
            ).alias("similarity")
        )
    )
    nearest = min_by(
        struct("license", "similarity"), struct(-col("similarity"), "license")
    )
    return aggregate_for_skew_join(
        similarities_df, ["passage"], nearest.alias("nearest")
    ).select("passage", "nearest.*")


def build_similarity_prefilter(
    templates: Sequence[tuple[str, str]], min_similarity: float
) -> Callable[[str], bool]:
    """Build a predicate that accepts every passage scoring at least ``min_similarity`` against some template.

    By the Cauchy-Schwarz inequality, the squared cosine is at most the product of the fractions that shared terms
    contribute to each vector's squared norm. Upper bounds are used for both, so there are no false negatives.
    """
    vocabulary, postings = _build_template_index(templates)
    term_keys = {
        term: tuple(term.split()) if " " in term else term
        for term in vocabulary["term"].to_pylist()
    }
    idf = dict(zip(term_keys.values(), vocabulary["idf"].to_pylist()))
    # A bigram occurs only if both of its words do, so attribute half of its squared weight to each word.
    word_contributions = Counter()
    for posting in postings.to_pylist():
        for word in (term_words := posting["term"].split()):
            word_contributions[word, posting["template"]] += posting[
                "template_weight"
            ] ** 2 / len(term_words)
    max_contributions = {
        word: contribution
        for (word, _), contribution in reversed(word_contributions.most_common())
    }
    tokenize = re.compile(_WORD_PATTERN).findall
    unknown_idf_sq = _idf(0, len(templates)) ** 2
    # The tolerance accounts for rounding of the similarity scores.
    threshold_sq = max(min_similarity - 1e-6, 0) ** 2

    def could_match(passage: str) -> bool:
        words = tokenize(passage.lower())
        known_words = max_contributions.keys() & words
        template_fraction = min(sum(map(max_contributions.get, known_words)), 1)
        if not known_words or template_fraction < threshold_sq:
            return False
        term_counts = Counter(filter(idf.__contains__, chain(words, pairwise(words))))
        known_norm_sq = sum(
            ((1 + math.log(tf)) * idf[term]) ** 2 for term, tf in term_counts.items()
        )
        # Each out-of-vocabulary word adds an unknown unigram and, unless it comes last, starts an unknown bigram.
        unknown_norm_sq = (
            max(2 * (len(set(words)) - len(known_words)) - 1, 0) * unknown_idf_sq
        )
        return template_fraction * known_norm_sq >= threshold_sq * (
            known_norm_sq + unknown_norm_sq
        )

    return could_match


def _extract_candidate_passages(
    templates: Sequence[tuple[str, str]], min_similarity: float
) -> Column:
    """Return the distinct passages of ``text`` that pass the prefilter, which drops most before any shuffle."""
    could_match = build_similarity_prefilter(templates, min_similarity)

    def filter_candidates(batch: pa.Array) -> pa.Array:
        passages_by_file = (
            row.values.to_numpy(zero_copy_only=False) if row.is_valid else ()
            for row in batch
        )
        return pa.array(
            [list(filter(could_match, passages)) for passages in passages_by_file],
            pa.list_(pa.string()),
        )

    text = sanitize_utf8("text")
    full_text = array(when(col("is_license_file"), text).otherwise(""))
    all_passages = concat(
        full_text,
        *[
            split(text, pattern)
            for pattern in (
                _SENTENCE_END_PATTERN,
                _PARAGRAPH_END_PATTERN,
                _BLOCK_END_PATTERN,
            )
        ],
    )
    return arrow_udf(filter_candidates, "array<string>")(array_distinct(all_passages))


def _word_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, greatest(size(words) - 1, lit(0)))
    return transform(
        next_words, lambda word, index: concat_ws(" ", get(words, index), word)
    )


def _idf(doc_freq: int, n_templates: int) -> float:
    return 1 + math.log((1 + n_templates) / (1 + doc_freq))


def _build_template_index(
    templates: Sequence[tuple[str, str]],
) -> tuple[pa.Table, pa.Table]:
    """Return the vocabulary with IDF weights, and the templates' L2-normalised TF-IDF vectors as postings."""
    template_words = [re.findall(_WORD_PATTERN, text.lower()) for _, text in templates]
    term_counts = [
        Counter([*words, *map(" ".join, zip(words, words[1:]))])
        for words in template_words
    ]
    if not any(term_counts):
        raise ValueError("At least one template must hold a word.")
    idf = {
        term: _idf(n, len(templates))
        for term, n in Counter(
            term for counts in term_counts for term in counts
        ).items()
    }
    postings = []
    for template_id, ((spdx, _), counts) in enumerate(zip(templates, term_counts)):
        weights = {term: (1 + math.log(tf)) * idf[term] for term, tf in counts.items()}
        norm = math.hypot(*weights.values())
        postings += [
            {
                "term": term,
                "template": template_id,
                "license": spdx,
                "template_weight": weight / norm,
            }
            for term, weight in weights.items()
        ]
    return pa.table(
        {"term": list(idf), "idf": list(idf.values())}
    ), pa.Table.from_pylist(postings)


def _resolve_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """Resolve the ``inherited`` licence per ``repository`` and ``folders``, joining directories rather than files."""
    sort_key = struct(
        col("own.license") == UNKNOWN_LICENSE,
        -col("own.similarity"),
        "own.license",
        "path",
    )
    directory_licenses_df = aggregate_for_skew_join(
        files_df.filter("is_license_file").withColumnRenamed("folders", "ancestor"),
        ["repository", "ancestor"],
        min_by(col("own").withField("origin", lit("inherited")), sort_key).alias(
            "inherited"
        ),
    )
    ancestors_df = (
        files_df.select("repository", "folders")
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("folders"))))
        .withColumn("ancestor", F.slice("folders", 1, col("depth")))
    )
    ancestor_licenses_df = ancestors_df.join(
        directory_licenses_df, ["repository", "ancestor"]
    )
    return aggregate_for_skew_join(
        ancestor_licenses_df,
        ["repository", "folders"],
        max_by("inherited", "depth").alias("inherited"),
    )
